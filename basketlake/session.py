"""Session helpers: table locations and the shared work folder.

Jobs that write (zones, archives, checkpoints, the fact table) need a folder
every executor can reach.  It comes from the session: the library setting
``spark.basketlake.lakeRoot`` if given, else a folder under the cluster's
``spark.checkpoint.dir``.  Only when neither is set, as in a local test
session, is a fresh temporary folder taken and recorded as the session's
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.basketlake.lakeRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching one table stored as a single file or as a folder of parts.

    File streams need a folder or a pattern, not a bare file path.
    """
    return f"{table_path(tables_dir, name)}*"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    master = spark.conf.get("spark.master", "local")
    if master.startswith("local-cluster") or not master.startswith("local"):
        raise RuntimeError(f"set {LAKE_ROOT_CONF} or {CHECKPOINT_CONF} to a folder that every executor can reach")
    configured = tempfile.mkdtemp(prefix="basketlake-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, configured)
    try:
        spark.sparkContext.setCheckpointDir(configured)
    except Exception:
        pass
    return configured


def lake_root(spark: SparkSession) -> str:
    """Root folder under which jobs create their zones."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/basketlake"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, never shared with another run."""
    return f"{lake_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"

