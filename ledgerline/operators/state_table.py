"""Tables that keep one current row per key and take in changes without being written anew.

A state table is a folder. Its rows are split into parts by a hash of their key. ``merge_into`` reads only the parts that the
changes touch, writes those parts to new files, and then adds a version to the table's list: the folder of each part. Readers follow the last version,
so a job that ends before the list is written leaves the old state, and running it again is safe.

    <table>/changes/<id>/                 the changes of one merge
    <table>/parts/<id>/state_part=<n>/    rows of one part, as one merge left them
    <table>/versions/                     one small file for each merge: version, part, folder

Nothing is deleted. Folders that no recent version names can be removed when no job reads them. One job may write to a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 16
_PART = "state_part"
_VERSIONS = "version long, part int, parts int, folder string"

# ``merge(old, new)`` returns one row for each key of either side, in the columns of ``old``.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(keys: Sequence[str]) -> Merge:
    """A merge in which new rows take the place of old ones with their key."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        kept = old.alias("old").join(new.select(*keys).alias("new"), _same_key(keys), "left_anti")
        return kept.unionByName(new)
    return merge


def _same_key(keys: Sequence[str]) -> Column:
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(f"old.`{key}`").eqNullSafe(F.col(f"new.`{key}`"))
    return condition


def _current(spark: SparkSession, path: str) -> tuple[int, int | None, dict[int, str]]:
    """The last version, its number of parts and the folder of each part that has rows."""
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, {}
    last = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == last).collect() if last else []  # one row for each part
    return last or 0, rows[0].parts if rows else None, {r.part: r.folder for r in rows}


def read_state(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[int] | None = None) -> DataFrame:
    """The current rows of the table at ``path``, or those of the given parts. A table that nothing was merged into has none."""
    _, _, folders = _current(spark, path)
    return _rows(spark, path, schema, [f for part, f in folders.items() if parts is None or part in parts])


def _rows(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in folders])


def merge_into(path: str, changes: DataFrame, keys: Sequence[str], merge: Merge | None = None,
               schema: T.StructType | None = None, parts: int = PARTS) -> list[int]:
    """Merge ``changes`` into the state table at ``path`` and return the parts that were written.

    ``changes`` has at most one row per key. ``merge`` combines old and new rows (by default new rows replace
    old ones), and ``schema`` is that of the table where it differs from ``changes``. ``parts`` is fixed by the first merge: choose it so that
    a part fits into a task. Without changes no version is written.
    """
    spark = changes.sparkSession
    schema = schema or T.StructType([T.StructField(f.name, f.dataType) for f in changes.schema])
    version, known_parts, folders = _current(spark, path)
    parts = known_parts or parts
    part = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(parts)).cast("int")
    # Written once, since they are read several times.
    incoming = f"{path}/changes/{uuid.uuid4().hex}"
    changes.write.parquet(incoming)
    changes = spark.read.schema(changes.schema).parquet(incoming)
    touched = sorted(r[0] for r in changes.select(part).distinct().collect())  # at most one row for each part
    if not touched:
        return []
    old = _rows(spark, path, schema, [folders[p] for p in touched if p in folders])
    merged = (merge or upsert(keys))(old, changes).select(*[F.col(f"`{n}`") for n in schema.names])
    folder = f"parts/{uuid.uuid4().hex}"
    merged.withColumn(_PART, part).repartition(len(touched), _PART).write.partitionBy(_PART).parquet(f"{path}/{folder}")
    folders |= {p: f"{folder}/{_PART}={p}" for p in touched}
    listed = pa.table({"version": [version + 1] * len(folders), "part": list(folders), "parts": [parts] * len(folders),
                       "folder": list(folders.values())})
    # One file, which appears at once: until then the table is as it was.
    spark.createDataFrame(listed, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return touched
