"""From raw documents to packed training sequences, one operator after the other.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents the
stage before it kept.  All but the last return documents with their columns;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from basketlake.llm import decontamination, near_duplicates, packing, personal_data, quality
from basketlake.llm.common import documents_table, keep_batches_small, staged, working_tables
from basketlake.session import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with texts handed to Python in small batches, also when its result is written later.

    So the memory of the executors does not grow from stage to stage.  The settings
    stay in the session, unless it has its own.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        keep_batches_small(spark)
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


@in_small_batches
def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of one length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result before the next reads it.

    Only the last result stays.
    """
    docs = documents_table(spark, tables_dir)
    with working_tables(spark):
        for name, stage in STAGES:
            docs = staged(stage(spark, docs, tables_dir), name, lasting=(name, stage) == STAGES[-1])
    return docs
