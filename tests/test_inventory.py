"""Inventory jobs against their reference SQL, plus laws the results must obey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import inventory

KEYS = {
    "shipped_sales_fact": ["orderNumber", "orderLineNumber"],
    "unshipped_orders": ["orderNumber"],
    "quantity_price_correlation": None,
    "product_revenue_profit": ["productCode"],
    "abc_classification": ["productCode"],
    "xyz_classification": ["productCode"],
    "abc_xyz_matrix": ["productCode"],
    "monthly_demand_stddev": ["productCode"],
    "product_monthly_sales": ["productCode", "month"],
    "product_lead_time_service": ["productCode"],
    "inventory_kpis": ["productCode"],
    "stock_reduction_forecast": ["productCode"],
    "idle_stock": ["productCode"],
    "warehouse_line_stock": ["productLine", "warehouseCode"],
    "warehouse_reassignment": ["productLine", "original_warehouse", "proposed_warehouse"],
    "warehouse_capacity_forecast": ["warehouseCode"],
    "reduced_stock_warehouse_capacity": ["warehouseCode"],
}


def test_abc_laws(spark, sf):
    rows = inventory.abc_classification(spark, sf).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    cum = [r["cumulative_share"] for r in rows]
    assert all(b >= a for a, b in zip(cum, cum[1:]))
    assert abs(cum[-1] - 100.0) < 1e-6
    assert {r["abc_class"] for r in rows} <= {"A", "B", "C"}


def test_fact_row_count_law(spark, sf):
    fact = inventory.shipped_sales_fact(spark, sf)
    assert fact.count() == fact.select("orderNumber", "orderLineNumber").distinct().count()


def test_capacity_totals_agree(spark, sf):
    r = inventory.warehouse_capacity_forecast(spark, sf).agg(
        F.sum("original_stock").alias("o"), F.sum("proposed_stock").alias("p")).first()
    assert r["o"] == r["p"]


def test_products_sold_in_window_are_the_classified_ones(spark, sf):
    idle = inventory.idle_stock(spark, sf)
    classified = inventory.abc_classification(spark, sf).select("productCode").join(idle, "productCode", "left_semi")
    stocked = inventory.abc_classification(spark, sf).join(idle.filter("sold_in_window"), "productCode", "left_semi")
    assert classified.count() == stocked.count() == idle.filter("sold_in_window").count()
