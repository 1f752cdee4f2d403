"""Global ranks and exact quantiles without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned on the ordering keys and sorted inside
each partition; ``monotonically_increasing_id`` then numbers rows within a
partition, and a per-partition count (one row per partition) supplies the
offsets.  Every step is distributed; only the partition counts, bounded by the
number of partitions, are combined in one place.

The partitioned rows are stored before anything is derived from them: range
boundaries come from a sample, and two plans over the same rows may draw
different ones, so offsets and rows must come from one stored copy.

The ordering keys must be unique (add the table key as a final tie-break), so
that a recomputed partition reproduces the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _in_ranges(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Rows in range partitions.  Without a number given, Spark joins neighbouring ones that turn out small."""
    return df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)


def global_row_number(df: DataFrame, order: Sequence[str | Column],
                      name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based global row number in the given (unique) order."""
    keys = _order_columns(order)
    ranged = (_in_ranges(df, keys, partitions)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged
                         .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                         .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: a size bound that does not grow with the data.
    out = ranged.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_mid", "_pid", "_local", "_offset"))


def global_running_total(df: DataFrame, order: Sequence[str | Column], weight: str,
                         name: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Add the running total of ``weight`` in the given (unique) order, inclusive.

    Rows are range-partitioned on the keys; a window inside each range
    partition gives the partition's running total and one row per partition
    supplies the offsets, as in :func:`global_row_number`.
    """
    keys = _order_columns(order)
    ranged = materialize(_in_ranges(df, keys, partitions).withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_run", F.sum(weight).over(within))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: a size bound that does not grow with the data.
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_run")).drop("_pid", "_run", "_offset")


def exact_quantiles(df: DataFrame, column: str,
                    probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position p·(n−1).

    Returns one row with a column ``q{i}`` per probability (null for an empty
    input).  Equal values are first collapsed into (value, count) rows, with
    the counting done map-side, so a value shared by a large share of the
    rows (zero spend, one order) costs one row, not a hot partition.  The
    distinct values are then ordered with a distributed running count, and
    the value at rank L is the one whose count range covers L.
    """
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    n = counted.agg(F.sum("_c").alias("n"))
    ranked = global_running_total(counted, ["_v"], "_c", name="_upto")
    targets = []
    for i, p in enumerate(probabilities):
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1))
        targets.append(F.struct(F.lit(i).alias("i"),
                                (F.floor(pos) + 1).cast("long").alias("lo"),
                                (F.ceil(pos) + 1).cast("long").alias("hi"),
                                (pos - F.floor(pos)).alias("frac")))
    wanted = n.where(F.col("n") > 0).select(F.explode(F.array(*targets)).alias("t")).select("t.*")
    ends = wanted.select("i", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("_rank")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("_rank")))).alias("e")) \
        .select("i", "frac", "e.end", "e._rank")
    # At most two rows per probability: a fixed, tiny broadcast side of a range join.
    covers = (F.col("_rank") > F.col("_upto") - F.col("_c")) & (F.col("_rank") <= F.col("_upto"))
    hits = ranked.join(F.broadcast(ends), covers)
    per_p = hits.groupBy("i").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("end") == "lo", F.col("_v"))).alias("v_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("_v"))).alias("v_hi"))
    per_p = per_p.select("i", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    one = per_p.groupBy().agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probabilities))])
    return one
