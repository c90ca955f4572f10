"""Reading the raw tables with their declared schemas.

Every read uses an explicit schema, never an inferred one, and checks the
file footer against it first, so a file whose columns or types drifted fails
loudly instead of producing NULL columns. Readers accept Parquet (the default)
or CSV; a JDBC source conforms the same way through :func:`conform_frame`.
Folders of typed snapshots, as the loading job writes them, are read too.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.functions.dates import ZERO_DATE, is_zero_date, parse_ymd
from dispensary.sources.schemas import BILL_MONTH, RAW_SCHEMAS, SNAPSHOT_SCHEMAS, TABLE_KEYS, UNIQUE_TABLES
from dispensary.sources.snapshots import exists


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}" + ("" if fmt == "snapshot" else f".{fmt}")


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", check: bool = True
) -> DataFrame:
    """Typed scan of one raw table stored as ``{root}/{name}.{fmt}``, or of its snapshot in ``{root}/{name}``."""
    schema = RAW_SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt in ("parquet", "snapshot"):
        if fmt == "snapshot":
            schema = SNAPSHOT_SCHEMAS.get(name, schema)
        if check:
            # the month folders of bills are no column of the files
            found = [field for field in _shape(spark.read.parquet(path).schema) if field[0] != BILL_MONTH]
            if found != [field for field in _shape(schema) if field[0] != BILL_MONTH]:
                raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {found}")
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def conform_frame(df: DataFrame, name: str) -> DataFrame:
    """Cast an externally read frame (for example a JDBC table) to the declared schema."""
    schema = RAW_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_stock(stock: DataFrame) -> DataFrame:
    """Stock batches with expiry text turned into a DATE and a zero-date flag.

    Valid ``YYYY-MM-DD`` text becomes its date; the zero date, NULL and text that
    is not a real date (``2025-02-30``) become NULL, and only the zero date sets
    ``expiry_is_zero``. Every batch is kept.
    """
    return stock.select(
        "stock_id", "medicine_id", "batch_no",
        parse_ymd("expiry_date").alias("expiry_date"),
        is_zero_date("expiry_date").alias("expiry_is_zero"),
        "quantity", "selling_price",
    )


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Drop verbatim repeats. Copies share the key, so de-duplicating on it is exact."""
    if name in UNIQUE_TABLES:
        return df
    key = TABLE_KEYS.get(name)
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


class Tables:
    """Lazy accessors for one folder of raw tables.

    Fact tables (bills, lines, purchases, logins) come as stored, repeats
    included: operators filter them first and then keep one row per key, so
    their filters reach the Parquet scan. Master tables carry no repeats.
    Stock comes conformed (``t.stock``) or raw (``t.raw('stock_batch')``).
    Employees and admins are the two roles of ``staff_account``.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str | None = None):
        """``fmt`` is 'parquet', 'csv' or 'snapshot'; by default a folder with a ``medicine`` subfolder holds snapshots."""
        self.spark = spark
        self.root = root
        self.fmt = fmt or ("snapshot" if exists(spark, table_path(root, "medicine", "snapshot")) else "parquet")

    def raw(self, name: str) -> DataFrame:
        """A table as exported. A snapshot's expiry dates become text again, NULL where the text was no date."""
        table = read_table(self.spark, self.root, name, self.fmt)
        if self.fmt == "snapshot" and name == "stock_batch":
            written = F.when(F.col("expiry_is_zero"), ZERO_DATE).otherwise(F.col("expiry_date").cast("string"))
            table = table.withColumn("expiry_date", written).drop("expiry_is_zero")
        return table

    def _clean(self, name: str) -> DataFrame:
        return dedupe(self.raw(name), name)

    @cached_property
    def medicine(self) -> DataFrame:
        return self._clean("medicine")

    @cached_property
    def stock(self) -> DataFrame:
        if self.fmt == "snapshot":
            return read_table(self.spark, self.root, "stock_batch", self.fmt)
        return conform_stock(self.raw("stock_batch"))

    @cached_property
    def vendor(self) -> DataFrame:
        return self._clean("vendor")

    @cached_property
    def staff_account(self) -> DataFrame:
        return self._clean("staff_account")

    @cached_property
    def employee(self) -> DataFrame:
        """Employee accounts: ``emp_id``, ``username``, ``email``."""
        return self.staff_account.filter(F.col("role") == "employee").select(
            F.col("account_id").alias("emp_id"), "username", "email"
        )

    @cached_property
    def admin(self) -> DataFrame:
        """Admin accounts: ``admin_id``, ``username``, ``email``."""
        return self.staff_account.filter(F.col("role") == "admin").select(
            F.col("account_id").alias("admin_id"), "username", "email"
        )

    @cached_property
    def bill(self) -> DataFrame:
        return self.raw("bill")

    @cached_property
    def bill_line(self) -> DataFrame:
        return self.raw("bill_line")

    @cached_property
    def purchase(self) -> DataFrame:
        return self.raw("purchase")

    @cached_property
    def purchase_line(self) -> DataFrame:
        return self.raw("purchase_line")

    @cached_property
    def staff_login(self) -> DataFrame:
        return self.raw("staff_login")

    @cached_property
    def sale_request(self) -> DataFrame:
        return self._clean("sale_request")

    @cached_property
    def purchase_request(self) -> DataFrame:
        return self._clean("purchase_request")

    @cached_property
    def change_request(self) -> DataFrame:
        return self._clean("change_request")

    @cached_property
    def stock_movement(self) -> DataFrame:
        return self._clean("stock_movement")
