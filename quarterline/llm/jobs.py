"""One entry point per operator: ``job(spark, root) -> DataFrame``.

``root`` is the folder of input tables as Parquet.  Each job runs its operator
over a whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm import (decontamination, exact_dedup, interpolated_lm, language, line_labels, packing,
                             page_text, quality, simhash, token_counts)
from quarterline.sources.tables import table_path


def tokenizer_dir() -> str:
    """The folder of public vocabulary files, named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def _remainder(column: str, divisor: int) -> Column:
    """The checksum of an id's text modulo ``divisor``: a fixed split of the rows."""
    return F.crc32(F.col(column).cast("string")) % divisor


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.mark_exact_duplicates(_read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(_read(spark, root, "documents"), tokenizer_dir(), keep_ids=False)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it is benchmark text, and whether that
    is enough to leave it out of training."""
    found = decontamination.find_contamination(_read(spark, root, "documents"),
                                               _read(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))
                        .alias("contaminated"), "matches")


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.QualityModel:
    """Learned from labelled documents outside the held-out quarter."""
    labels = _read(spark, root, "labels").where(_remainder("doc_id", 4) != 2)
    return quality.fit_quality(docs, labels)


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how likely it is of good quality."""
    docs = _read(spark, root, "documents")
    scored = quality.score_quality(docs, quality_model(spark, root, docs))
    return scored.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """For every document, what the quality rules count and whether it stays.  The
    line labeller learns from labelled documents outside the held-out quarter."""
    docs = _read(spark, root, "documents")
    labels = _read(spark, root, "labels").where(_remainder("doc_id", 4) != 2)
    return line_labels.apply_quality_rules(docs, line_labels.fit_lines(docs, labels))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of words and tokens."""
    return token_counts.count_tokens(_read(spark, root, "documents"), tokenizer_dir())


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its language; the held-out quarter teaches nothing."""
    docs = _read(spark, root, "documents")
    held_out = _remainder("doc_id", 4) == 2
    models = language.fit_languages(docs.where(~held_out), tokenizer_dir())
    found = language.identify_language(docs, models, tokenizer_dir())
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how likely a model of the other texts finds it; the
    held-out seventh teaches nothing."""
    held_out = _remainder("doc_id", 7) == 2
    scored = interpolated_lm.score_texts(_read(spark, root, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(_read(spark, root, "pages"), page_text.fit_page_model())
