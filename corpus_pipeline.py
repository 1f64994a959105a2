"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, and its result is written before
the next one reads it.  All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterline.llm import decontamination, exact_dedup, jobs, packing, quality, simhash
from quarterline.llm.storage import stored
from quarterline.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, jobs.quality_model(spark, root, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, placed in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_dir())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "pipeline")
    return STAGES[-1][1](spark, docs, root)
