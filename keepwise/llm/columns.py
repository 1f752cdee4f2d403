"""Shared helpers: running Arrow functions beside existing columns, and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keepwise.session import materialize

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_columns(docs: DataFrame, inputs: list[str], schema: str, compute: Callable[..., list],
                keep: list[str] | None = None, max_bytes: int = 16 << 20) -> DataFrame:
    """Add the columns of ``schema`` (DDL), computed from ``inputs`` by ``compute``.

    ``compute`` gets one Python list per input column and returns one list (or
    Arrow array) per new column.  It sees slices of at most ``max_bytes`` of
    input, or one row where a row is longer, so memory follows bytes, not row
    counts.  A new column replaces an existing one of the same name; ``keep``
    names the columns to carry along (all by default).
    """
    added = StructType.fromDDL(schema)
    new = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    read = list(dict.fromkeys(names + inputs))
    out_schema = StructType(kept + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(added)]
        for batch in batches:
            for part in slices(batch, [batch.schema.get_field_index(c) for c in inputs], max_bytes):
                made = compute(*(part.column(part.schema.get_field_index(c)).to_pylist() for c in inputs))
                columns = [part.column(part.schema.get_field_index(c)) for c in names]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(columns, names=out_schema.names)

    return docs.select(*[f"`{c}`" for c in read]).mapInArrow(run, out_schema)


def slices(batch: pa.RecordBatch, columns: list[int], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold at most ``max_bytes`` in ``columns``."""
    start, size = 0, 0
    if batch.num_rows == 0:
        return
    per_row = [sum(_row_bytes(batch.column(c), i) for c in columns) for i in range(batch.num_rows)] \
        if sum(batch.column(c).nbytes for c in columns) > max_bytes else []
    for i, n in enumerate(per_row):
        if size and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    yield batch.slice(start)


def _row_bytes(column: pa.Array, i: int) -> int:
    value = column[i]
    return len(value.as_buffer()) if value.is_valid and hasattr(value, "as_buffer") else 8


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage of steps that are read several times, and lets Spark
    delete the shuffle files behind the written table.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        if before is None:
            conf.unset(_CLEANUP)
        else:
            conf.set(_CLEANUP, before)
