"""Gap-free row positions without moving all rows into one task.

``row_number()`` over an unpartitioned window sends every row to a single
task. Two ways avoid that here:

* ``rank_by`` (a numeric, unique order column such as ``line_no``): quantile
  bounds of that column cut it into ranges of similar size, ``row_number``
  runs inside each range, and per-range counts give each range's offset. The
  bounds are literals, so recomputation after a lost executor is identical;
  no checkpoint is written.
* ``with_positions`` (any order): the rows are globally sorted (a range
  shuffle spread over all tasks), pinned with a reliable checkpoint so that a
  lost executor recomputes exactly the same partitions, each partition is
  counted, and the running totals are added to the position inside each
  partition.

Either way the broadcast offsets hold one small row per range or partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

_PART = "__pos_part"
_MID = "__pos_mid"


def with_positions(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_pos") -> DataFrame:
    """Add ``name``: the 0-based, gap-free position of each row in ``order_by`` order.

    The order should be total (end with a unique column) for positions that do
    not depend on how the input is split. The result is the same for any input
    partitioning.
    """
    checkpoint_dir(df.sparkSession)
    cols = list(df.columns)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select(
        *[F.col(f"`{c}`") for c in cols],
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MID),
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, "__first", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    return tagged.join(F.broadcast(offsets), _PART).select(
        *[F.col(f"`{c}`") for c in cols],
        (F.col("__offset") + F.col(_MID) - F.col("__first")).cast("long").alias(name),
    )


def rank_by(df: DataFrame, col: str = "line_no", name: str = "row_pos", buckets: int | None = None) -> DataFrame:
    """Position of each row in ascending order of a unique column (file order for feeds).

    For an integral column no checkpoint is needed: approximate quantiles of
    the column (one pass over that column alone) cut it into ``buckets``
    ranges of similar size; each row's bucket comes from a binary search in
    the JVM, the per-bucket row counts (one small row per bucket) give each
    bucket's offset, and ``row_number`` runs inside each bucket. The bounds
    are literals in the plan, so any recomputation gives the same positions.
    Other column types fall back to ``with_positions``.
    """
    field = df.schema[col].dataType.typeName()
    if field not in ("long", "integer", "short", "byte"):
        return with_positions(df, [F.col(col).asc()], name)
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(col, probs, 1.0 / (4 * n)))) if n > 1 else []
    cols = list(df.columns)
    keyed = df.withColumn("__pos_key", F.col(col).cast("double"))
    if bounds:
        splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
        bucketed = Bucketizer(splits=splits, inputCol="__pos_key", outputCol="__pos_bucket",
                              handleInvalid="keep").transform(keyed)
        bucketed = bucketed.withColumn("__pos_bucket", F.col("__pos_bucket").cast("int"))
    else:
        # No inner bounds: the column is empty or holds a single value.
        bucketed = keyed.withColumn("__pos_bucket", F.lit(0))
    sizes = bucketed.groupBy("__pos_bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__pos_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pos_bucket", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__pos_bucket").orderBy(F.col(col).asc())
    ranked = bucketed.withColumn("__local", F.row_number().over(inside) - 1)
    return ranked.join(F.broadcast(offsets), "__pos_bucket").select(
        *[F.col(f"`{c}`") for c in cols], (F.col("__offset") + F.col("__local")).cast("long").alias(name))


def with_file_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the rows of a file scan 0, 1, ... in file order: by file path, split start, then place in split.

    Call it directly on ``spark.read...`` output, before any filter, so that the
    numbers describe the files. Inside one split ``monotonically_increasing_id``
    follows the file; the splits themselves are ordered by path and offset, so
    the result does not depend on how files were packed into tasks.
    """
    cols = list(df.columns)
    tagged = df.select(
        *[F.col(f"`{c}`") for c in cols],
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__in_split"),
    )
    out = with_positions(tagged, [F.col("__file"), F.col("__block"), F.col("__in_split")], name)
    return out.select(F.col(name), *[F.col(f"`{c}`") for c in cols])
