"""Landed documents and nested batches: edge cases and a brute-force parser."""

from __future__ import annotations

import json
import math

import pytest

from basketlake.schemas import LINE_FIELDS, ORDER_FIELDS, PAYLOAD_ROW_SCHEMA, PRODUCT_FIELDS, STRING_FIELDS
from basketlake.sources import archive, batches


def _docs(spark, bodies):
    rows = [(i + 1, f"orders_raw_20260501_{i:06d}.json", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_ROW_SCHEMA)


PRODUCT = {"product_id": 1, "product_name": "Bananas", "aisle_id": 24, "aisle": "fresh fruits",
           "department_id": 4, "department": "produce", "add_to_cart_order": 1, "reordered": 0}
ORDER = {"order_id": 10, "user_id": 2, "order_number": 3, "order_dow": 1, "order_hour_of_day": 9,
         "days_since_prior_order": 8.0, "eval_set": "prior"}


def _strict_loads(text):
    def reject(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=reject)


def _int_leaf(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) or math.isinf(v) else int(v)
    try:
        return int(str(v).strip())
    except ValueError:
        try:
            f = float(str(v).strip())
        except ValueError:
            return None
        return None if math.isnan(f) or math.isinf(f) else int(f)


def _double_leaf(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _text_leaf(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _leaf(name, v):
    if name in STRING_FIELDS:
        return _text_leaf(v)
    if name == "days_since_prior_order":
        return _double_leaf(v)
    return _int_leaf(v)


def brute_force_lines(rows):
    out = []
    for pid, body in rows:
        try:
            doc = _strict_loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("orders"), list):
            continue
        for order in doc["orders"]:
            if not isinstance(order, dict) or not isinstance(order.get("products"), list):
                continue
            for product in order["products"]:
                product = product if isinstance(product, dict) else {}
                vals = [_leaf(c, order.get(c)) for c in ORDER_FIELDS] + [_leaf(c, product.get(c)) for c in PRODUCT_FIELDS]
                out.append((pid, *vals))
    return out


def _norm(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def test_archive_round_trip_is_verbatim(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/order_payloads.parquet")
    target = f"{scratch_dir}/archive"
    archive.archive_payloads(docs, target)
    back = {r.payload_id: (r.batch_id, r.body) for r in archive.read_archive(spark, target).collect()}
    for r in docs.collect():
        assert back[r.payload_id][1] == r.body
        assert back[r.payload_id][0] == r.file_name[len("orders_raw_"):len("orders_raw_") + 15]
    archive.archive_payloads(docs.limit(1), target)
    assert archive.read_archive(spark, target).count() == docs.count() + 1


def test_batches_flatten_and_report(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/order_batches.parquet")
    expected = 0
    for r in rows.collect():
        for o in r.orders or []:
            expected += len(o.products or []) if o is not None else 0
    assert batches.flatten_orders(rows).count() == expected
    nulls = sum(1 for r in rows.collect() if r.orders is None)
    assert batches.batches_without_orders(rows).count() == nulls
    assert batches.flatten_orders(rows).columns == LINE_FIELDS + ["batch_id"]


def test_json_lines_landing(spark, sf001, scratch_dir):
    from basketlake.sources import landing

    docs = spark.read.parquet(f"{sf001}/order_payloads.parquet").collect()
    readable = []
    for r in docs:
        try:
            readable.append(json.dumps(json.loads(r.body)))
        except ValueError:
            continue
    with open(f"{scratch_dir}/batch.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(readable) + "\n")
    rows = landing.read_document_files(spark, scratch_dir, json_lines=True)
    assert rows.count() == len(readable) == rows.select("payload_id").distinct().count()
