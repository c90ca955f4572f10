"""Passing whole texts through Arrow-batched Python functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handled at once inside a task; a single longer text is still handled whole.
PIECE_BYTES = 1_000_000


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about PIECE_BYTES, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > PIECE_BYTES:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield batch.slice(first)


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], dict[str, list]]], fields: dict[str, str],
              text: str = "text") -> DataFrame:
    """Append columns computed from one text column.

    ``make`` is called once per task and returns a function from a list of
    UTF-8 texts (``bytes``, or None for null) to the new columns' values.
    ``fields`` names the new columns and their types; a column of ``df`` with
    the name of a new one is replaced.
    """
    new = {name.lower() for name in fields}
    kept = [name for name in df.columns if name.lower() not in new]
    schema = T.StructType([df.schema[name] for name in kept] +
                          [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields.items()])
    # the text may itself be replaced, so it travels under a name of its own
    source = df.select(*[df[f"`{name}`"] for name in kept], df[f"`{text}`"].cast("string").alias("__text"))
    types = {name: to_arrow(kind) for name, kind in fields.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for batch in pieces(whole, "__text"):
                found = compute(batch.column("__text").cast(pa.binary()).to_pylist())
                arrays = [batch.column(i) for i in range(len(kept))]
                arrays += [pa.array(found[name], type=kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *types])

    return source.mapInArrow(run, schema)


def to_arrow(kind: str) -> pa.DataType:
    """The Arrow type of a simple Spark type name or an array of one."""
    if kind.startswith("array<"):
        return pa.list_(to_arrow(kind[6:-1]))
    return {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind]
