"""Data-quality reports: dangling references and broken natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.operators.common import once


def _ids(targets: DataFrame, flag: str) -> DataFrame:
    return targets.select(F.col(targets.columns[0]).alias(f"_id_{flag}")).distinct().withColumn(flag, F.lit(True))


def _checks_on(rows: DataFrame, checks: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Run every reference check of one (already de-duplicated) table in a single pass.

    Each check is (check_name, column, target table whose first column holds the ids).
    A row fails a check when its value is NULL or matches no target id.
    """
    flagged = rows.select(*{col for _, col, _ in checks})
    aggs = []
    for i, (name, col, targets) in enumerate(checks):
        flag = f"_ok{i}"
        flagged = flagged.join(_ids(targets, flag), F.col(col) == F.col(f"_id_{flag}"), "left").drop(f"_id_{flag}")
        missing = F.col(flag).isNull()
        aggs += [F.count_if(missing).alias(f"_rows{i}"),
                 F.count_distinct(F.when(missing, F.col(col))).alias(f"_values{i}")]
    totals = flagged.agg(*aggs)
    # one aggregated row holds every check; stack turns it into one row per check
    cells = ", ".join(f"'{name}', _rows{i}, _values{i}" for i, (name, _, _) in enumerate(checks))
    return totals.selectExpr(f"stack({len(checks)}, {cells}) AS (check_name, rows, distinct_values)")


def orphan_references(bill: DataFrame, bill_line: DataFrame, purchase: DataFrame, purchase_line: DataFrame,
                      staff_login: DataFrame, stock: DataFrame, medicine: DataFrame, vendor: DataFrame,
                      employee: DataFrame, admin: DataFrame) -> DataFrame:
    """One row per reference check, comparing ids exactly; repeated rows count once.

    Each fact table is de-duplicated once and all of its checks share that pass.
    Lines are brought together by bill or purchase, which serves both their
    de-duplication and the join to it, as copies are verbatim.
    """
    lines = bill_line.select("bill_detail_id", "bill_id", "medicine_id").repartition("bill_id").distinct()
    purchase_lines = purchase_line.select("purchase_detail_id", "purchase_id", "medicine_id", "admin_id").repartition("purchase_id").distinct()
    bills = once(bill, "bill_id")
    buys = once(purchase, "purchase_id")
    parts = [
        _checks_on(bills, [("bill.emp_id", "emp_id", employee)]),
        _checks_on(lines, [
            ("bill_line.bill_id", "bill_id", bills.select("bill_id")),
            ("bill_line.medicine_id", "medicine_id", medicine),
        ]),
        _checks_on(buys, [("purchase.vendor_id", "vendor_id", vendor)]),
        _checks_on(purchase_lines, [
            ("purchase_line.purchase_id", "purchase_id", buys.select("purchase_id")),
            ("purchase_line.medicine_id", "medicine_id", medicine),
            ("purchase_line.admin_id", "admin_id", admin),
        ]),
        _checks_on(staff_login.distinct(), [("staff_login.emp_id", "emp_id", employee)]),
        _checks_on(stock, [("stock_batch.medicine_id", "medicine_id", medicine)]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
