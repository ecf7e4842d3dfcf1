"""Run every profiling report on one dataset and write each as a CSV file.

Each report reads only the columns it needs, so nothing of the dataset is
cached; it is a small aggregated table written with a header and no index
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketlake.operators import profiling
from basketlake.plans.concurrent import DEFAULT_WORKERS, run_all
from basketlake.sinks.reports import write_report_csv

# Report name -> function of the dataset.
PROFILE_REPORTS = {
    "schema": profiling.profile_schema,
    "nulls": profiling.profile_nulls,
    "distinct": profiling.profile_distinct,
    "numeric_summary": profiling.profile_numeric_summary,
    "quantiles": profiling.profile_quantiles,
    "top_categories": profiling.profile_top_categories,
    "null_rate_series": profiling.null_rate_series,
    "histogram": profiling.histogram,
    "boxplot_stats": profiling.boxplot_stats,
    "low_cardinality_top_values": profiling.low_cardinality_top_values,
    "lines_by_dow": profiling.lines_by_dow,
    "lines_by_hour": profiling.lines_by_hour,
}

INDEX_SCHEMA = "report string, path string, row_count bigint"


def _write_report(name: str, report, df: DataFrame, path: str):
    def action() -> tuple[str, str, int]:
        written = Observation(f"report-{name}")
        write_report_csv(report(df).observe(written, F.count(F.lit(1)).alias("rows")), path)
        return name, path, int(written.get.get("rows", 0))

    return action


def profile_dataset(df: DataFrame, out_dir: str, max_workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Write every report under ``out_dir`` and return an index of them.

    Reports are independent, so up to ``max_workers`` are computed at once.
    """
    actions = {}
    for name, report in PROFILE_REPORTS.items():
        if name.startswith("lines_by_"):
            column = "order_dow" if name.endswith("dow") else "order_hour_of_day"
            if column not in df.columns:
                continue
        actions[name] = _write_report(name, report, df, f"{out_dir.rstrip('/')}/{name}")
    index = list(run_all(actions, max_workers).values())
    return df.sparkSession.createDataFrame(index, INDEX_SCHEMA)
