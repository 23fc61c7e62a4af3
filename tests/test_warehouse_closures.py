"""Plans for closing a warehouse, against a search of all plans."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.plans.inventory import closures


def test_best_moves_equal_a_search_of_all_plans():
    rng = random.Random(4)
    for _ in range(150):
        stocks = [rng.randint(0, 60) for _ in range(rng.randint(1, 6))]
        held = [rng.randint(1, 90) for _ in range(rng.randint(1, 3))]
        capacity = [h * rng.uniform(1, 3) for h in held]

        def highest(plan):
            return max((h + sum(s for s, w in zip(stocks, plan) if w == i)) / c for i, (h, c) in enumerate(zip(held, capacity)))

        found, plan = closures.best_moves(stocks, held, capacity)
        assert found == pytest.approx(highest(plan))
        assert found == pytest.approx(min(map(highest, itertools.product(range(len(held)), repeat=len(stocks)))))


def test_closures_of_small_warehouses(spark):
    products = spark.createDataFrame(
        [("Cars", 30, "a"), ("Cars", None, "a"), ("Ships", 10, "a"), ("Cars", 50, "b"), ("Planes", 20, "c"), ("Cars", 5, "d"), (None, 7, None)],
        "productLine string, quantityInStock int, warehouseCode string")
    warehouses = spark.createDataFrame([("a", "80"), ("b", " 50.0"), ("c", "40"), ("d", "full"), ("e", "10")],
                                       "warehouseCode string, warehousePctCap string").selectExpr("*", "warehouseCode as warehouseName")
    rows = {(r[0], r[1]): tuple(r[2:]) for r in closures.closure_moves(products, warehouses).collect()}
    assert set(rows) == {("a", "Cars"), ("a", "Ships"), ("b", "Cars"), ("c", "Planes"), ("d", "Cars")}
    assert rows["a", "Cars"] == (30, "b", pytest.approx(80), True) and rows["a", "Ships"][:2] == (10, "c")
    assert rows["b", "Cars"] == (50, "c", pytest.approx(140), False)
    alone = closures.closure_moves(products, warehouses.filter("warehouseCode in ('a', 'd')")).collect()
    assert {tuple(r) for r in alone if r[0] == "a"} == {("a", "Cars", 30, None, None, False), ("a", "Ships", 10, None, None, False)}


def test_moves_give_the_reported_share(spark, sf):
    rows = closures.warehouse_closure_plan(spark, sf).collect()
    assert rows and all(r.new_warehouse != r.closed_warehouse for r in rows)
    assert len({(r.closed_warehouse, r.highest_pct_cap) for r in rows}) == len({r.closed_warehouse for r in rows})
