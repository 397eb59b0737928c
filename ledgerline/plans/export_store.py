"""Exports kept for comparison with later ones, so that only the parts that changed are read.

A stored export is split into parts by a hash of its key. Each part has a digest: its number of rows and a checksum of their
values that doesn't depend on their order. Two exports are compared by their digests first, which are one small row
for each part; rows are read and joined only where those differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 32
_PART = "export_part"


def _row_hash(columns: list[str], salt: int):
    """A hash of all values of a row. Nulls count, which Spark's hash passes over."""
    return F.xxhash64(F.lit(salt), *[x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def store_export(export: DataFrame, path: str, key: str, parts: int = PARTS) -> None:
    """Write ``export`` and the digests of its parts to ``path``, a new folder. Exports to be compared need the same ``parts``."""
    part = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(parts)).cast("int")
    export.withColumn(_PART, part).repartition(parts, _PART).write.partitionBy(_PART).parquet(f"{path}/rows")
    stored = export.sparkSession.read.parquet(f"{path}/rows")
    digests = stored.groupBy(_PART).agg(F.count("*").alias("n"), *[
        F.bit_xor(_row_hash(export.columns, salt)).alias(f"digest{salt}") for salt in (0, 1)])
    digests.withColumn("parts", F.lit(parts)).coalesce(1).write.parquet(f"{path}/digests")


def changed_parts(spark: SparkSession, current: str, previous: str) -> list[int]:
    """The parts in which two stored exports differ."""
    new, old = (spark.read.parquet(f"{path}/digests") for path in (current, previous))
    if new.select("parts").union(old.select("parts")).distinct().count() > 1:
        raise ValueError("the exports are stored in different numbers of parts and can't be compared")
    differ = new.exceptAll(old).union(old.exceptAll(new)).select(_PART).distinct()
    return sorted(r[0] for r in differ.collect())  # at most one row for each part


def read_parts(spark: SparkSession, path: str, parts: list[int]) -> DataFrame:
    """The rows of some parts of a stored export."""
    kept = {r[0] for r in spark.read.parquet(f"{path}/digests").select(_PART).collect()}  # one row for each part
    folders = [f"{path}/rows/{_PART}={part}" for part in parts if part in kept]
    return spark.read.parquet(*folders) if folders else spark.read.parquet(f"{path}/rows").drop(_PART).limit(0)
