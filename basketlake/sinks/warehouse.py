"""The warehouse fact table and its external copy.

The fact table lives at an explicit location, so it outlives the session and its
catalog.  Each load is a Parquet table of its own in one of three places
there, and a log beside them (``loads``) says which load is current and which was
before it.  A load is written where neither of these lies and becomes current
when its line is added to the log, so a reader always finds one whole load:
:func:`read_fact_table` needs nothing but the location.

Default layout: files hold ranges of ``(order_id, product_id)`` that do not
overlap, each sorted, so an order with a large share of all lines is written and
read by several tasks, and file statistics let filters on orders skip files.
Their number follows the number of rows.  Most lines of a product describe it in
the same words, so on the way to their file they leave these out.

Bucketed layout (``buckets=n``): rows rebalanced by ``order_id`` and written into ``n``
buckets by ``order_id``, sorted within each bucket.  Jobs that group or
join on ``order_id`` then read it without a shuffle, but a bucket is read by
one task, so choose it only where no order, or bucket of orders, is large.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketlake.schemas import FACT_COLUMNS, FACT_SCHEMA
from basketlake.sources.lake import read_dataset

DEFAULT_DATABASE = "warehouse"
DEFAULT_TABLE = "order_fact"
ROWS_PER_FILE = 2_000_000

#: What a line says of its product.
DESCRIPTION = ["product_name", "aisle_id", "aisle", "department_id", "department"]
#: Products, most sold first, whose usual description every task knows; lines of others carry their own.
KNOWN_PRODUCTS = 50_000

#: Lines of the log: the place of a load, its buckets (0 for none) and the number of the load before it, if kept.
_LOADS_SCHEMA = "number long, place string, buckets int, before long"
_PLACES = ("load-a", "load-b", "load-c")


def create_database(spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None) -> None:
    """Create the warehouse database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _database_location(table_location: str, database: str) -> str:
    """A database folder beside the table's own folder, under the caller's output root."""
    parent = table_location.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/{database}.db"


def _log_path(location: str) -> str:
    return f"{location.rstrip('/')}/loads"


def _load(spark: SparkSession, location: str, number: int | None = None) -> Row | None:
    """The log's line of one load, by default the current one; None where there is none."""
    loads = read_dataset(spark, _log_path(location), _LOADS_SCHEMA)
    if loads is None:
        return None
    loads = loads if number is None else loads.where(F.col("number") == number)
    return loads.orderBy(F.desc("number")).first()


def _make_current(spark: SparkSession, location: str, load: tuple) -> None:
    spark.createDataFrame([load], _LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(location))


def read_fact_table(spark: SparkSession, location: str) -> DataFrame:
    """The current load of the fact table at ``location``, whatever session wrote it."""
    load = _load(spark, location)
    if load is None:
        raise ValueError(f"no fact table was loaded at {location}")
    return spark.read.schema(FACT_SCHEMA).parquet(f"{location.rstrip('/')}/{load.place}")


def _usual_descriptions(lines: DataFrame, products: int) -> DataFrame:
    """``product_id, usual``: how most lines describe each of the products sold most."""
    described = lines.where("product_id IS NOT NULL").groupBy("product_id", *DESCRIPTION).agg(F.count("*").alias("n"))
    # Ties are broken by the values, so a repeated task finds the same descriptions.
    most = F.max(F.struct("n", F.struct(*DESCRIPTION).alias("usual"))).alias("most")
    known = described.groupBy("product_id").agg(most, F.sum("n").alias("sold"))
    return known.orderBy(F.desc("sold"), "product_id").limit(products).select("product_id", "most.usual")


def in_order(lines: DataFrame, files: int, known_products: int = KNOWN_PRODUCTS) -> DataFrame:
    """The same lines in ``files`` sorted ranges of ``(order_id, product_id)``.

    A line that describes its product as usual moves without the description
    and gets it back in its range.
    """
    usual = F.broadcast(_usual_descriptions(lines, known_products))
    own = F.struct(*DESCRIPTION)
    rest = [c for c in lines.columns if c not in DESCRIPTION]
    short = lines.join(usual, "product_id", "left").select(*rest, F.when(~own.eqNullSafe(F.col("usual")), own).alias("own"))
    ranged = short.repartitionByRange(files, "order_id", "product_id").join(usual, "product_id", "left")
    ranged = ranged.withColumn("usual", F.coalesce("own", "usual"))
    whole = ranged.select(*[F.col(f"usual.{c}" if c in DESCRIPTION else c).alias(c) for c in lines.columns])
    return whole.sortWithinPartitions("order_id", "product_id")


def replace_fact_table(
    fact: DataFrame,
    location: str,
    table: str = DEFAULT_TABLE,
    database: str = DEFAULT_DATABASE,
    buckets: int | None = None,
    rows: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Replace the fact table wholly with ``fact`` and return it as read back.

    A load that fails leaves the old table as it was.  The load before the
    current one stays, for :func:`undo_fact_load`; the one before that is emptied.
    Only one writer may load a location at a time.  An empty input leaves an
    existing, empty table with the fact schema.  ``rows`` is the number of rows if
    known; else they are counted.  ``buckets`` selects the bucketed layout (see the
    module notes).
    """
    spark = fact.sparkSession
    create_database(spark, database, _database_location(location, database))
    current = _load(spark, location)
    before = _load(spark, location, current.before) if current and current.before is not None else None
    taken = [load.place for load in (current, before) if load]
    place = next(p for p in _PLACES if p not in taken)
    path = f"{location.rstrip('/')}/{place}"
    lines = fact.select(*FACT_COLUMNS)
    if buckets:
        writer = lines.hint("rebalance", int(buckets), "order_id").write
        writer = writer.bucketBy(int(buckets), "order_id").sortBy("order_id", "product_id")
    else:
        files = max(1, -(-(lines.count() if rows is None else rows) // rows_per_file))
        writer = in_order(lines, files).write
    loading = f"`{database}`.`{table}_{uuid.uuid4().hex[:12]}`"
    writer.mode("overwrite").format("parquet").option("path", path).saveAsTable(loading)
    number = current.number + 1 if current else 1
    _make_current(spark, location, (number, place, int(buckets or 0), current.number if current else None))
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.sql(f"ALTER TABLE {loading} RENAME TO `{database}`.`{table}`")
    for other in set(_PLACES) - {place, current.place if current else place}:
        older = f"{location.rstrip('/')}/{other}"
        if read_dataset(spark, older, FACT_SCHEMA) is not None:
            spark.createDataFrame([], FACT_SCHEMA).write.mode("overwrite").parquet(older)
    return spark.table(f"`{database}`.`{table}`")


def undo_fact_load(
    spark: SparkSession, location: str, table: str = DEFAULT_TABLE, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Make the load before the current one current again and return it.

    Fails, changing nothing, where no earlier load is kept: after one load, or
    after another undo.
    """
    current = _load(spark, location)
    before = _load(spark, location, current.before) if current and current.before is not None else None
    if before is None:
        raise ValueError(f"no earlier load of the fact table is kept at {location}")
    _make_current(spark, location, (current.number + 1, before.place, before.buckets, None))
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    return register_fact_table(spark, location, table, database)


def register_fact_table(
    spark: SparkSession,
    location: str,
    table: str = DEFAULT_TABLE,
    database: str = DEFAULT_DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Register the current load at ``location`` in this session's catalog.

    ``location`` may also be a folder of fact-table files; pass ``buckets`` when
    these were written with the bucketed layout.
    """
    create_database(spark, database, _database_location(location, database))
    load = _load(spark, location)
    path, buckets = (f"{location.rstrip('/')}/{load.place}", load.buckets) if load else (location, buckets)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    clustering = (
        f"CLUSTERED BY (order_id) SORTED BY (order_id, product_id) INTO {int(buckets)} BUCKETS " if buckets else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet "
        f"{clustering}LOCATION '{path}'"
    )
    return spark.table(f"`{database}`.`{table}`")


def load_external_warehouse(
    fact: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    max_connections: int = 16,
    batch_size: int = 10000,
) -> None:
    """Replace the rows of a table in an external database over JDBC.

    Partitions write in parallel (at most ``max_connections`` at once) in
    batched inserts; nothing passes through the Spark driver.  The table is
    truncated rather than dropped, so its definition on the database side
    survives.  The caller supplies the URL, driver and credentials.
    """
    props = dict(properties or {})
    props.setdefault("truncate", "true")
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("numPartitions", str(max_connections))
    fact.select(*FACT_COLUMNS).write.jdbc(url, table, mode="overwrite", properties=props)


def read_external_warehouse(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
