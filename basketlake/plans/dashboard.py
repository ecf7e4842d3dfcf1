"""Rebuild the warehouse, then recompute every dashboard dataset on it.

The dashboard datasets read the freshly written fact table; with the
bucketed layout, per-order aggregations find their input already
partitioned by order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketlake.operators import analytics, basket
from basketlake.plans.concurrent import DEFAULT_WORKERS, run_all
from basketlake.plans.layout import LakeLayout
from basketlake.plans.warehouse_refresh import refresh_warehouse

# The eleven dashboard datasets, by name.
DASHBOARD_QUERIES = {
    "avg_days_between_orders": analytics.avg_days_between_orders,
    "avg_basket_size": analytics.avg_basket_size,
    "loyalty_segments": analytics.loyalty_segments,
    "orders_by_dow": analytics.orders_by_dow,
    "orders_by_hour": analytics.orders_by_hour,
    "top_departments": analytics.top_departments,
    "aisle_performance": analytics.aisle_performance,
    "top_products": analytics.top_products,
    "product_reorder_rate": analytics.product_reorder_rate,
    "market_basket_pairs": basket.market_basket_pairs,
    "basket_size_by_segment": analytics.basket_size_by_segment,
}

INDEX_SCHEMA = "dataset string, path string, row_count bigint"


def dashboard_datasets(fact: DataFrame) -> dict[str, DataFrame]:
    return {name: query(fact) for name, query in DASHBOARD_QUERIES.items()}


def _write_dataset(name: str, ds: DataFrame, path: str):
    def action() -> tuple[str, str, int]:
        written = Observation(f"dataset-{name}")
        ds.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return name, path, int(written.get.get("rows", 0))

    return action


def dashboard_refresh(raw: DataFrame, layout: LakeLayout, buckets: int | None = None,
                      max_workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Refresh the warehouse from ``raw``, write each dataset, return an index of them.

    The datasets are independent, so up to ``max_workers`` are written at once.
    """
    spark = raw.sparkSession
    result = refresh_warehouse(raw, layout, buckets=buckets)
    actions = {
        name: _write_dataset(name, ds, f"{layout.dashboard}/{name}")
        for name, ds in dashboard_datasets(result.fact).items()
    }
    index = list(run_all(actions, max_workers).values())
    return spark.createDataFrame(index, INDEX_SCHEMA)
