"""The corpus pipeline: from raw documents to sampled segmentations for training.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before it kept. Stages are
written as Parquet and read again, so a stage never runs twice, and a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.benchmark_overlap import find_benchmark_items
from ledgerline.llm.line_templates import drop_recurring_lines
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.quality_rules import fit_quality_rules, judge
from ledgerline.llm.segmentations import sample_segmentations
from ledgerline.llm.tables import read, written


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column with all others, so that no name clashes with what a stage computes."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("other_columns"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the text that the stage left."""
    return rows.select(*[F.col("text") if c == "text" else F.col("other_columns")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail the fixed limits or a learned quality rule."""
    rules = fit_quality_rules(docs, read(spark, tables_dir, "labels"))
    return _unpacked(judge(_packed(docs), rules).where("kept"), docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that recur across unrelated documents out of each text. ``n_chars`` stays that of the source text."""
    return _unpacked(drop_recurring_lines(_packed(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from a similarity of 0.8."""
    others = near_duplicate_groups(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut each text into pieces in two ways. The vocabulary lies in the folder ``TOKENIZER_DIR``."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("sampled pieces", sample_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
