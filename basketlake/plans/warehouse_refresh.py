"""Rebuild clean, rejected and fact data from the whole raw zone.

One run, all from raw history (earlier outputs are replaced, not appended):

1. validate every raw line and write both zones in one pass, counting
   raw, clean and rejected rows with ``observe`` in that write stage;
2. read the clean zone back (the written files cut the lineage), conform it,
   replace the fact table and count the loaded rows from its files.

Stage counts must reconcile: raw = clean + rejected and loaded = clean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.quality import VALID, conform_fact, validate
from basketlake.plans.layout import LakeLayout
from basketlake.sinks.warehouse import DEFAULT_DATABASE, DEFAULT_TABLE, replace_fact_table
from basketlake.sinks.zones import CLEAN, REJECTED, read_zone, replace_zones

STAGE_COUNTS_SCHEMA = "raw_rows bigint, clean_rows bigint, rejected_rows bigint, loaded_rows bigint"


@dataclass
class RefreshResult:
    fact: DataFrame
    clean: DataFrame
    rejected: DataFrame
    raw_rows: int
    clean_rows: int
    rejected_rows: int
    loaded_rows: int

    def counts(self, spark: SparkSession) -> DataFrame:
        row = [(self.raw_rows, self.clean_rows, self.rejected_rows, self.loaded_rows)]
        return spark.createDataFrame(row, STAGE_COUNTS_SCHEMA)

    def check(self) -> None:
        if self.raw_rows != self.clean_rows + self.rejected_rows or self.loaded_rows != self.clean_rows:
            raise RuntimeError(
                f"stage counts do not reconcile: raw={self.raw_rows} clean={self.clean_rows} "
                f"rejected={self.rejected_rows} loaded={self.loaded_rows}"
            )


def _observed(observation: Observation) -> dict | None:
    """Metrics of a finished observation, or None when the plan reported none."""
    try:
        values = observation.get
    except Exception:
        return None
    return values or None


def refresh_warehouse(
    raw: DataFrame,
    layout: LakeLayout,
    keep_missing_department: bool = False,
    table: str = DEFAULT_TABLE,
    database: str = DEFAULT_DATABASE,
    buckets: int | None = None,
) -> RefreshResult:
    spark = raw.sparkSession
    validated = validate(raw, keep_missing_department)
    stage = Observation("validation")
    validated = validated.observe(
        stage,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(VALID)).alias("clean_rows"),
        F.count_if(~F.col(VALID)).alias("rejected_rows"),
    )
    replace_zones(validated, layout.lines)
    clean = read_zone(spark, layout.lines, CLEAN)
    rejected = read_zone(spark, layout.lines, REJECTED)
    seen = _observed(stage)
    if seen is None:
        # The optimizer drops the observed node from a plan it proves empty;
        # count the written zones instead (footer metadata only).
        seen = {"clean_rows": clean.count(), "rejected_rows": rejected.count()}
        seen["raw_rows"] = seen["clean_rows"] + seen["rejected_rows"]

    table_df = replace_fact_table(
        conform_fact(clean), layout.fact, table=table, database=database, buckets=buckets, rows=int(seen["clean_rows"])
    )
    # Counted from the written files (Parquet footers only).  An observation
    # below the write's shuffle could count a re-run map stage twice after an
    # executor loss; the zone counts above are taken in the write stage itself.
    load_seen = {"loaded_rows": table_df.count()}
    result = RefreshResult(
        fact=table_df,
        clean=clean,
        rejected=rejected,
        raw_rows=int(seen["raw_rows"]),
        clean_rows=int(seen["clean_rows"]),
        rejected_rows=int(seen["rejected_rows"]),
        loaded_rows=int(load_seen["loaded_rows"]),
    )
    result.check()
    return result
