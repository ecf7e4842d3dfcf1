"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.session import new_run_dir, read_table

SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

#: Folders to remove at the end of each :func:`working_tables` that runs, the innermost last.
_working: ContextVar[tuple[list[str], ...]] = ContextVar("working", default=())


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds`` (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def staged(df: DataFrame, name: str, partition_by: str | None = None, lasting: bool = False) -> DataFrame:
    """``df`` written to a fresh folder every executor can reach, and read back.

    Later steps then start from the written rows, so a lost executor never
    repeats the work before this point, and row numbers given before it stay.
    At the end of :func:`working_tables` the folder goes; a ``lasting`` one stays until the next outer end, if any.
    """
    spark: SparkSession = df.sparkSession
    folder = new_run_dir(spark, "text")
    working = _working.get()[:-1] if lasting else _working.get()
    if working:
        working[-1].append(folder)
    df.write.parquet(f"{folder}/{name}", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`staged` made, in whichever store it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`staged` writes meanwhile, but for the lasting ones.

    What is read after the block must rest on lasting tables alone.
    """
    folders: list[str] = []
    token = _working.set((*_working.get(), folders))
    try:
        yield
    finally:
        _working.reset(token)
        for folder in folders:
            _remove(spark, folder)


def keep_batches_small(spark: SparkSession) -> None:
    """Hand texts to Python in small portions from now on, where the session does not say how many at a time.

    For results that are written later, by the caller: Spark reads these settings only then.
    """
    for key, value in SMALL_BATCHES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def small_batches(spark: SparkSession, broadcasts: bool = True) -> Iterator[None]:
    """Hand texts to Python in small portions meanwhile, so that a worker holds few at a time.

    Without ``broadcasts``, joins do not send small tables to every executor of their
    own accord: a job of very many joins would fill the executors with them.  Holds for
    what runs inside, such as :func:`staged`; the session's own settings come back afterwards.
    """
    settings = SMALL_BATCHES if broadcasts else SMALL_BATCHES | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def filled_slots(slots: DataFrame, size: int) -> np.ndarray:
    """Which of ``size`` slots occur in the only column of ``slots``; the driver gets a bit for each, whatever the rows."""
    slot = F.col(slots.columns[0]) + 1
    bitmaps = slots.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    filled = np.zeros(size, dtype=bool)
    for row in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        part = filled[(row.bucket - 1) * len(bits) : row.bucket * len(bits)]
        part[:] = bits[: len(part)]
    return filled


def portions(texts: list[str | None], most: int, characters: int) -> Iterator[list[str | None]]:
    """The texts in order, at most ``most`` and about so many ``characters`` at a time; a longer text is alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > begin and (i - begin == most or size + length > characters):
            yield texts[begin:i]
            begin, size = i, 0
        size += length
    if texts:
        yield texts[begin:]


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int, folds: int | None = None, held_out: int = 0
) -> DataFrame:
    """At most ``max_rows`` labelled documents as ``(text, label)`` rows, to fit a classifier.

    The rows with the lowest hash of their id are taken, so the choice does not
    depend on how the tables are stored.  NULL labels are left out; with
    ``folds``, so are the documents of fold ``held_out``.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isNotNull() & F.col("labelled_id").isNotNull())
    if folds is not None:
        known = known.where(fold(F.col("labelled_id"), folds) != held_out)
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows)
    texts = documents.select(F.col("doc_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.join(F.broadcast(known), F.col("text_id") == F.col("labelled_id"))
    return matched.select("text_id", "text", "label")


def documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
