"""Entry points that apply each text operator to whole tables.

Each has the form ``query(spark, tables_dir) -> DataFrame`` and reads the tables
it needs from ``tables_dir`` (``<name>.parquet`` each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.llm import (
    decontamination, host_rules, language_model, main_text, near_duplicates, packing, personal_data, phrases, quality,
    secrets, top_k, toxicity, whitening,
)
from basketlake.llm.common import documents_table
from basketlake.session import read_table


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under word counts and under the language model."""
    return language_model.score_language(documents_table(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.with_checksum(packing.pack_documents(documents_table(spark, tables_dir)))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.summarise(personal_data.find_personal_data(documents_table(spark, tables_dir)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies each document belongs to."""
    return near_duplicates.near_duplicate_classes(documents_table(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked credentials found in every document."""
    return secrets.summarise(secrets.find_secrets(documents_table(spark, tables_dir)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every twentieth vector."""
    return top_k.nearest(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(documents_table(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality.score_quality(documents_table(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document's toxicity."""
    return toxicity.score_toxicity(documents_table(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, judged with the failures of their host."""
    return host_rules.judge_documents(documents_table(spark, tables_dir))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the principal components, each scaled to variance one."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.best_phrases(documents_table(spark, tables_dir))
