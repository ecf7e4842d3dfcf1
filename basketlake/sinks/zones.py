"""Clean and rejected zones, written together in one pass.

Validated lines are written once, partitioned by ``zone`` (``clean`` or
``rejected``), so the raw input is scanned a single time for both zones and
both are replaced by the same job.  A zone is read back by partition
pruning, which also gives an empty table when a zone received no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.operators.quality import VALID
from basketlake.schemas import CLEAN_SCHEMA

ZONE = "zone"
CLEAN = "clean"
REJECTED = "rejected"
ZONED_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField(ZONE, T.StringType(), True)])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]


def zoned(validated: DataFrame) -> DataFrame:
    """Clean columns plus the zone each line belongs to."""
    zone = F.when(F.col(VALID), F.lit(CLEAN)).otherwise(F.lit(REJECTED))
    return validated.select(*CLEAN_COLUMNS, zone.alias(ZONE))


def replace_zones(validated: DataFrame, lines_dir: str) -> None:
    """Replace both zones with the validated lines (one scan, one write).

    The replacement is whole even in sessions that default to dynamic
    partition overwrite, so a zone that receives no rows ends up empty.
    """
    (
        zoned(validated)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(ZONE)
        .parquet(lines_dir)
    )


def read_zone(spark: SparkSession, lines_dir: str, zone: str) -> DataFrame:
    """One zone as typed lines; empty when the zone holds no rows."""
    df = spark.read.schema(ZONED_SCHEMA).parquet(lines_dir)
    return df.filter(F.col(ZONE) == zone).select(*CLEAN_COLUMNS)


def replace_zone(lines: DataFrame, zone_dir: str) -> None:
    """Replace a single zone folder with the given typed lines."""
    lines.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(zone_dir)


def read_zone_dir(spark: SparkSession, zone_dir: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(zone_dir).select(*CLEAN_COLUMNS)
