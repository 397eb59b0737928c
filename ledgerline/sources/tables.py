"""Source tables: the CRM's relational tables and the feed exports, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` under ``root``. Filters and column selections made later reach the scan."""
    return spark.read.format(fmt).load(table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}")


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Scan a table of a live database in parallel slices of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).crm_client``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
