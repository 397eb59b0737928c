"""Tables that the operations read, and intermediate tables that they write in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir, new_output_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a new table in the shared work folder and read back.

    Later steps read columns of that table instead of running ``df`` again, also after an executor is lost.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def through_pandas(docs: DataFrame, task: Callable, schema: str) -> DataFrame:
    """``docs.mapInPandas(task, schema)`` with ``doc_id`` as text on the way, since pandas rounds large numbers beside a null."""
    kind = docs.schema["doc_id"].dataType
    return docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(task, schema).withColumn("doc_id", F.col("doc_id").cast(kind))


def pinned(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage by a reliable checkpoint, for small tables that a loop goes on from."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
