"""Where a warehouse's product lines go if it closes, so that the others are filled as little as possible."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.broadcast import with_scalars
from tessera.plans.inventory import known_warehouses
from tessera.sources import read_table

MOVES = ("closed_warehouse string, productLine string, stock long, new_warehouse string, highest_pct_cap double, has_room boolean")


def best_moves(stocks: list[int], held: list[int], capacity: list[float]) -> tuple[float, list[int]]:
    """The receiver of each stock, and the highest share of a receiver's capacity in use, as low as it can be.

    Branch and bound: large stocks are placed first, each where it fills least, and a
    branch ends once it can't beat the best plan found.
    """
    order, held = sorted(range(len(stocks)), key=lambda i: -stocks[i]), list(held)
    already = max(h / c for h, c in zip(held, capacity))
    least = max(already, (sum(held) + sum(stocks)) / sum(capacity))
    best, plan, chosen = math.inf, [0] * len(stocks), [0] * len(stocks)

    def place(k: int, highest: float) -> None:
        nonlocal best, plan
        if k == len(order):
            best, plan = highest, list(chosen)
            return
        stock = stocks[order[k]]
        for share, w in sorted(((h + stock) / c, w) for w, (h, c) in enumerate(zip(held, capacity))):
            if max(highest, share) >= best or best <= least:
                return
            held[w] += stock
            chosen[order[k]] = w
            place(k + 1, max(highest, share))
            held[w] -= stock

    place(0, already)
    return best, plan


def closure_moves(products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row for each warehouse and product line it holds: the line's stock and the warehouse that takes it in.

    A warehouse's capacity follows from its stock and the percentage in use.  Where
    either is missing or not above 0, it takes nothing in.  If no other warehouse can, the move has no target.
    """
    lines = products.join(warehouses.select("warehouseCode"), "warehouseCode").groupBy("warehouseCode", "productLine").agg(
        F.coalesce(F.sum("quantityInStock"), F.lit(0)).cast("long").alias("stock"))
    totals = lines.groupBy("warehouseCode").agg(F.sum("stock").alias("held"))
    # One short row for each warehouse; all of them are needed to place any line.
    receivers = totals.join(known_warehouses(warehouses), "warehouseCode").filter("held > 0 and pct_cap > 0").agg(
        F.sort_array(F.collect_list(F.struct("warehouseCode", "held", (100 * F.col("held") / F.col("pct_cap")).alias("capacity")))).alias("receivers"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        code = rows["warehouseCode"].iloc[0]
        others = [r for r in rows["receivers"].iloc[0] if r["warehouseCode"] != code]
        out = rows[["warehouseCode", "productLine", "stock"]].set_axis(["closed_warehouse", "productLine", "stock"], axis=1)
        if not others:
            return out.assign(new_warehouse=None, highest_pct_cap=None, has_room=False)
        highest, moves = best_moves(out["stock"].tolist(), [r["held"] for r in others], [r["capacity"] for r in others])
        return out.assign(new_warehouse=[others[w]["warehouseCode"] for w in moves], highest_pct_cap=100 * highest, has_room=highest <= 1)

    return with_scalars(lines, receivers).groupBy("warehouseCode").applyInPandas(plan, MOVES)


def warehouse_closure_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every warehouse, the best places for its product lines if it closed."""
    return closure_moves(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "warehouses"))
