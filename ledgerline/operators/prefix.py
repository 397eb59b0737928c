"""Per-key running maximum over earlier rows, without one task per key.

A window partitioned by key sorts all rows of a key in one task, so a key
holding a third of the rows holds a third of the work in one place. Here the
rows are instead range-sorted by (key, order) over all tasks and pinned with
a checkpoint; a hot key then spans several partitions. Inside each
(partition, key) slice a running window finds the maximum of earlier rows,
and a small per-(partition, key) summary carries each key's maximum from
earlier partitions into later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def max_before(df: DataFrame, key: str, order: str, value: str, name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same ``key`` with a smaller ``order`` (null if none).

    ``order`` should be unique within a key.
    """
    checkpoint_dir(df.sparkSession)
    cols = list(df.columns)
    ordered = df.orderBy(key, order).checkpoint(eager=True).withColumn("__part", F.spark_partition_id())
    inside = Window.partitionBy("__part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("__local", F.max(value).over(inside))
    slices = ordered.groupBy("__part", key).agg(F.max(value).alias("__slice_max"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("__part", key, F.max("__slice_max").over(earlier).alias("__carry"))
    joined = local.join(carry, ["__part", key], "left")
    return joined.select(*[F.col(f"`{c}`") for c in cols],
                         F.greatest(F.col("__local"), F.col("__carry")).alias(name))
