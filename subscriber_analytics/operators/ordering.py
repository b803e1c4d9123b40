"""Source order, first-row-per-key selection, consecutive ids and running totals.

These operators avoid moving a key's rows, or all rows, into one task:

* `keep_first` is an aggregate (`min_by`), so Spark combines each key map-side
  before the shuffle; a key holding a third of all rows costs one partial
  row per input partition.
* `assign_consecutive_ids` range-partitions on the order plus a per-row
  tie-break, so even one huge group of identical keys is split across
  tasks. Each partition numbers its rows locally; a table of per-partition
  counts, one row per partition, gives the offsets.
* `running_totals` does the same with weights, summing each sorted
  partition with pandas before adding the partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_analytics.session import reliable_checkpoint

# Order in which user rows were delivered: file arrival, file, line.
SOURCE_ORDER = ("landed_at", "src_file", "line_no")

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """One row per key: the first in `order_by` order (ties: any of the tied rows).

    Columns and their order are kept. Rows tied on the whole order are
    expected to be copies of each other.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    first = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*df.columns)


def _range_partitioned(df: DataFrame, order: list, num_partitions: int | None) -> DataFrame:
    """Range-partition on `order`: a fixed count if given, else the session's
    shuffle partitions, which adaptive execution may merge when they are small."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def assign_consecutive_ids(
    df: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Number rows `start, start+1, ...` in `order_by` order, with no gaps.

    Rows tied on the whole order take adjacent ids in an arbitrary order; with
    `distinct` they are copies, of which one is kept, found where they are
    sorted so that the rows move only once.
    The ranged layout is checkpointed before counting, so the counts and
    the numbering read the same files even if an executor is lost.
    """
    tie = "_tie"
    order = [F.col(c) for c in order_by]
    if distinct:
        spread = _range_partitioned(df, order, num_partitions).dropDuplicates(list(order_by))
    else:
        order.append(F.col(tie))
        spread = _range_partitioned(df.withColumn(tie, F.monotonically_increasing_id()), order, num_partitions)
    ranged = (
        spread.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _PARTITION_BITS),
        )
        .drop(tie)
    )
    ranged = reliable_checkpoint(ranged)
    # One row per partition: the number of partitions bounds this table, so
    # broadcasting it is safe at any data size.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long")
    )
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    out: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sum of `weight` over the whole frame in `order_by` order.

    Like `assign_consecutive_ids` with weights: rows are range-partitioned
    (with a tie-break, so a run of equal keys is split too), each sorted
    partition is summed cumulatively with pandas, and one offset per
    partition, from a table of partition totals, makes the sums global.
    Rows tied on the whole order get their running sums in arbitrary order.
    """
    tie = "_tie"
    order = [F.col(c) for c in order_by] + [F.col(tie)]
    ranged = (
        _range_partitioned(df.withColumn(tie, F.monotonically_increasing_id()), order, num_partitions)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    local_name = "_local_total"
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField(local_name, T.LongType())])

    # Defined here so that it travels to the Python workers by value.
    def local_sums(batches):
        carry = 0
        for pdf in batches:
            sums = pdf[weight].astype("int64").cumsum() + carry
            if len(sums):
                carry = int(sums.iloc[-1])
            pdf[local_name] = sums
            yield pdf

    local = reliable_checkpoint(ranged.mapInPandas(local_sums, schema))
    totals = local.groupBy("_part").agg(F.sum(weight).alias("_total"))
    # One row per partition: bounded by the partition count.
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    summed = local.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col(local_name)).cast("long")
    )
    return summed.select(*df.columns, out)
