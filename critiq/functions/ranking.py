"""Distributed dense numbering and skew-safe positions within groups.

Neither helper routes a whole table or a whole group through one task:

* ``dense_index`` range-partitions the distinct keys, counts each partition
  (one small row per partition), and adds the running offset of the earlier
  partitions to each row's position inside its partition.
* ``position_in_group`` finds the position of each row of a group in the order
  of a global integer key.  It splits the key range into buckets, so a window
  never holds more than one bucket of one group, however large the group is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_index(keys: DataFrame, key: str, index_col: str = "index",
                num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` as 0..n-1 in ascending order.

    Strings order by their UTF-8 bytes (Spark's binary collation).  Returns
    ``(key, index_col)`` with ``index_col`` an int.
    """
    spark = keys.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = cut_lineage(distinct.repartitionByRange(n_parts, key).sortWithinPartitions(key))
    tagged = ranged.select(
        key,
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)).alias("_pos"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded, tiny frame
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(key, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)))


def position_in_group(df: DataFrame, group: str, order_key: str,
                      position_col: str = "position",
                      bucket_size: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its ``group`` by ``order_key``.

    ``order_key`` is a non-negative integer that is distinct within a group (for
    instance a global dense rank).  Rows are bucketed by ``order_key //
    bucket_size``; per-(group, bucket) counts give each bucket's starting
    offset, and a window inside one (group, bucket) gives the rest.  A window
    therefore sees at most ``bucket_size`` rows, and the per-group offset pass
    sees one row per non-empty bucket.
    """
    if bucket_size is None:
        top, largest = (df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"),
                                              F.max(order_key).alias("_k"))
                        .agg(F.max("_k"), F.max("_n")).first())
        bucket_size = max(64, int(math.isqrt(int(top or 0) + 1)) + 1)
        if (largest or 0) <= bucket_size:
            # every group fits in one bucket: a plain per-group window is just as bounded
            plain = Window.partitionBy(group).orderBy(order_key)
            return df.withColumn(position_col, (F.row_number().over(plain) - 1).cast("long"))
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_key) / F.lit(bucket_size)))
    counts = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    starts = counts.select(
        group, "_bucket",
        (F.sum("_bn").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_bn"))
        .alias("_start"))
    inner = Window.partitionBy(group, "_bucket").orderBy(order_key)
    return (bucketed
            .withColumn("_inner", F.row_number().over(inner) - 1)
            .join(starts, [group, "_bucket"])
            .withColumn(position_col, (F.col("_start") + F.col("_inner")).cast("long"))
            .drop("_bucket", "_inner", "_start"))


def ordered_running_sum(df: DataFrame, order: list[str], value: str,
                        sum_col: str = "running", step_col: str = "step",
                        num_partitions: int | None = None) -> DataFrame:
    """Global 1-based ``step`` and running sum of ``value`` in ``order``, without one-task windows.

    The rows are range-partitioned on ``order`` and checkpointed; each
    partition's total (one row per partition) gives its starting offset, and a
    window over one partition adds the rest.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    totals = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.sum(value).alias("_s"))
    before = Window.orderBy("_part")
    offsets = totals.select(
        "_part",
        (F.sum("_n").over(before) - F.col("_n")).alias("_n0"),
        (F.sum("_s").over(before) - F.col("_s")).alias("_s0"))
    inside = Window.partitionBy("_part").orderBy("_pos")
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(step_col, F.col("_n0") + F.row_number().over(inside))
            .withColumn(sum_col, F.col("_s0") + F.sum(value).over(
                inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("_part", "_pos", "_n0", "_s0"))
