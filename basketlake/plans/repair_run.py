"""Load the rejected lines that can be mended, next to the clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators.quality import conform_fact
from basketlake.operators.repair import repair_rejected_lines
from basketlake.plans.layout import LakeLayout
from basketlake.schemas import FACT_SCHEMA
from basketlake.sinks.warehouse import replace_fact_table
from basketlake.sinks.zones import CLEAN, REJECTED, read_zone


def load_repaired_lines(spark: SparkSession, layout: LakeLayout, catalog: DataFrame) -> DataFrame:
    """Mend the lake's rejected lines and replace the fact table with the clean and the mended ones.

    Both zones stay as they are, and the table is made from them anew, so a
    second run adds no line twice.  Returns the mended lines.
    """
    clean = read_zone(spark, layout.lines, CLEAN)
    repair_rejected_lines(read_zone(spark, layout.lines, REJECTED), clean, catalog).write.mode("overwrite").parquet(layout.repaired)
    repaired = spark.read.schema(FACT_SCHEMA).parquet(layout.repaired)
    replace_fact_table(conform_fact(clean).unionByName(repaired), layout.fact)
    return repaired
