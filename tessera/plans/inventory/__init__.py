"""Inventory analytics of a wholesaler: sales facts, ABC/XYZ classes, lead times,
safety stock, turnover and warehouse re-planning.

All product-level figures start from one frame, the *window lines*: order lines
of orders with status exactly 'Shipped' and an order date on or after the
window start, with lines repeated in every column counted once.

Plan shape (per job): headers are filtered at the scan (status, date pushed
down), joined to lines on ``orderNumber`` and the repeated lines removed in the
same shuffle (the dedupe key contains the join key, so Spark reuses the join's
partitioning).  Lines are then aggregated per (product, month) with map-side
partial aggregation, so a product holding a third of all lines is combined on
the map side before any shuffle.  Products and warehouses are joined only after
aggregation (one row per product), never to the raw lines, except in the line
fact itself, where adaptive execution splits a hot product's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import month_start, number_from_text, safe_ratio
from tessera.operators.broadcast import with_scalars
from tessera.operators.ordering import ranked_running_total
from tessera.session import job_path
from tessera.sources import read_table, save_table

DEFAULT_START = "2004-06-01"
SHIPPED = "Shipped"
# Days per year used by the daily-sales figures.
DAYS_PER_YEAR = 360
# Service-level factor for safety stock (about 95 % cycle service).
SAFETY_Z = 1.65
# ABC thresholds on cumulative revenue share, XYZ thresholds on the coefficient of variation.
ABC_LIMITS = (40.0, 80.0)
XYZ_LIMITS = (40.0, 60.0)
# Default line moves of the warehouse re-plan, and of the reduced-stock re-plan.
DEFAULT_MOVES = {"Ships": "Westmoor", "Trains": "Eastgate", "Trucks and Buses": "Westmoor"}
DEFAULT_REDUCED_MOVES = {"Vintage Cars": "Southbay", "Planes": "Southbay",
                         "Motorcycles": "Southbay", "Classic Cars": "Southbay"}

LINE_COLUMNS = ["orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach"]


# ---------------------------------------------------------------------------
# Building blocks on DataFrames


def window_lines(order_lines: DataFrame, order_headers: DataFrame,
                 start: str = DEFAULT_START, status: str = SHIPPED) -> DataFrame:
    """Shipped order lines of the window, exact repeats once, with the order's dates."""
    headers = (order_headers
               .filter((F.col("status") == F.lit(status))
                       & (F.col("orderDate") >= F.lit(start).cast("date")))
               .select("orderNumber", "orderDate", "requiredDate", "shippedDate"))
    # The status is the same in every row; left out until repeats are gone, it needs no sort.
    return (order_lines.select(*LINE_COLUMNS)
            .join(headers, "orderNumber")
            .dropDuplicates(LINE_COLUMNS)
            .withColumn("status", F.lit(status)))


def known_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouses with the used capacity as a number."""
    return warehouses.select(
        "warehouseCode", "warehouseName",
        number_from_text("warehousePctCap").alias("pct_cap"))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Per (product, month): units, revenue and number of lines."""
    return (lines.groupBy("productCode", month_start("orderDate").alias("month"))
            .agg(F.sum("quantityOrdered").cast("bigint").alias("units"),
                 F.sum(F.col("quantityOrdered") * F.col("priceEach")).cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def product_stats(lines: DataFrame) -> DataFrame:
    """Per product: units, revenue, lines, months, demand std and price/lead averages.

    Two aggregation stages (month, then product) share one input scan; the
    second stage only sees one row per (product, month).
    """
    per_line = lines.select(
        "productCode", "quantityOrdered", "priceEach",
        month_start("orderDate").alias("month"),
        F.datediff("shippedDate", "orderDate").alias("company_lead"),
        F.datediff("requiredDate", "orderDate").alias("customer_lead"),
    )
    monthly = (per_line.groupBy("productCode", "month")
               .agg(F.sum("quantityOrdered").cast("bigint").alias("m_units"),
                    F.sum(F.col("quantityOrdered") * F.col("priceEach")).alias("m_revenue"),
                    F.count(F.lit(1)).alias("m_lines"),
                    F.sum("priceEach").alias("m_price_sum"),
                    F.sum("company_lead").alias("m_lead_sum"),
                    F.count("company_lead").alias("m_lead_n"),
                    F.sum("customer_lead").alias("m_cust_sum"),
                    F.count("customer_lead").alias("m_cust_n"),
                    F.sum(F.col("company_lead") - F.col("customer_lead")).alias("m_delay_sum"),
                    F.count(F.col("company_lead") - F.col("customer_lead")).alias("m_delay_n"),
                    F.count_if(F.col("company_lead") >= 0).alias("m_served")))
    return (monthly.groupBy("productCode")
            .agg(F.sum("m_units").cast("bigint").alias("units"),
                 F.sum("m_revenue").cast("decimal(38,2)").alias("revenue"),
                 F.sum("m_lines").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).cast("int").alias("months"),
                 F.stddev_samp(F.col("m_units").cast("double")).alias("demand_std"),
                 F.sum("m_price_sum").alias("price_sum"),
                 F.sum("m_lead_sum").alias("lead_sum"),
                 F.sum("m_lead_n").alias("lead_n"),
                 F.sum("m_cust_sum").alias("cust_sum"),
                 F.sum("m_cust_n").alias("cust_n"),
                 F.sum("m_delay_sum").alias("delay_sum"),
                 F.sum("m_delay_n").alias("delay_n"),
                 F.sum("m_served").alias("served"))
            .withColumn("mean_line_quantity", safe_ratio(F.col("units"), F.col("lines")))
            .withColumn("mean_price", F.col("price_sum").cast("double") / F.col("lines"))
            .withColumn("avg_lead_days", safe_ratio(F.col("lead_sum"), F.col("lead_n"))))


def _products(products: DataFrame) -> DataFrame:
    return products.select("productCode", "productName", "productLine",
                           "quantityInStock", "buyPrice", "warehouseCode")


def _stats_with_products(order_lines: DataFrame, order_headers: DataFrame,
                         products: DataFrame, start: str) -> DataFrame:
    lines = window_lines(order_lines, order_headers, start)
    return product_stats(lines).join(_products(products), "productCode")


def abc_frame(stats: DataFrame, limits: tuple[float, float] = ABC_LIMITS) -> DataFrame:
    """Revenue share, rank, cumulative share and ABC class per product."""
    total = stats.agg(F.sum("revenue").cast("double").alias("_total"), F.count(F.lit(1)).alias("_n"))
    shares = (with_scalars(stats, total)
              .withColumn("revenue_share",
                          F.try_divide(F.col("revenue").cast("double") * 100.0, F.col("_total")))
              .drop("_total"))
    ranked = ranked_running_total(
        shares, [F.col("revenue_share").desc(), F.col("productCode").asc()],
        "revenue_share", rank_col="rank", running_col="cumulative_share")
    a, b = limits
    return (ranked
            .withColumn("item_share", F.col("rank") * 100.0 / F.col("_n"))
            .withColumn("abc_class",
                        F.when(F.col("cumulative_share") <= a, "A")
                         .when(F.col("cumulative_share") <= b, "B").otherwise("C"))
            .drop("_n"))


def xyz_class(cv: Column, limits: tuple[float, float] = XYZ_LIMITS) -> Column:
    x, y = limits
    return F.when(cv <= x, "X").when(cv <= y, "Y").otherwise("Z")


def _kpi_columns(z: float) -> list[Column]:
    sales = F.col("units")
    lead = F.col("avg_lead_days")
    safety = F.col("demand_std") * F.when(lead >= 0, F.sqrt(lead)) * F.lit(z)
    daily = sales.cast("double") / DAYS_PER_YEAR
    end_stock = (F.col("quantityInStock").cast("bigint") - sales)
    avg_stock = (F.col("quantityInStock").cast("bigint") + end_stock).cast("double") / 2.0
    return [
        daily.alias("daily_avg_sales"),
        safety.alias("safety_stock"),
        (safety + daily * lead).alias("reorder_point"),
        end_stock.alias("end_stock"),
        F.try_divide(sales.cast("double") * 100.0, avg_stock).alias("inventory_turnover"),
    ]


def _load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def shipped_sales_fact(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                       output: str | None = None) -> DataFrame:
    """Line-level fact of the window with product, order and warehouse attributes.

    Saved as a parquet table (replacing any previous version) and returned from
    the saved copy.
    """
    products, warehouses, lines, headers = _load(
        spark, base_dir, "products", "warehouses", "order_lines", "order_headers")
    fact = (window_lines(lines, headers, start)
            .join(_products(products), "productCode")
            .join(known_warehouses(warehouses), "warehouseCode")
            .select("orderNumber", "orderLineNumber", "productCode", "productName",
                    "productLine", "quantityInStock", "buyPrice", "quantityOrdered",
                    "priceEach", "orderDate", "requiredDate", "shippedDate", "status",
                    "warehouseCode", "warehouseName",
                    F.col("pct_cap").alias("warehousePctCap")))
    target = output or job_path(spark, "shipped_sales_fact", base_dir, start)
    return save_table(fact, target)


def unshipped_orders(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Orders of the window whose status is set and is not exactly 'Shipped'."""
    (headers,) = _load(spark, base_dir, "order_headers")
    return (headers.filter((F.col("orderDate") >= F.lit(start).cast("date"))
                           & F.col("status").isNotNull() & (F.col("status") != SHIPPED))
            .select("orderNumber", "orderDate", "shippedDate", "status", "comments"))


def quantity_price_correlation(spark: SparkSession, base_dir: str,
                               start: str = DEFAULT_START) -> DataFrame:
    """Pearson correlation of quantity and unit price over the window lines."""
    lines, headers = _load(spark, base_dir, "order_lines", "order_headers")
    q = F.col("quantityOrdered").cast("double")
    p = F.col("priceEach").cast("double")
    agg = window_lines(lines, headers, start).agg(
        F.count(F.lit(1)).alias("n"), F.corr(q, p).alias("r"),
        F.var_pop(q).alias("vq"), F.var_pop(p).alias("vp"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.when((F.col("n") >= 2) & (F.col("vq") > 0) & (F.col("vp") > 0), F.col("r"))
         .cast("double").alias("correlation"))


def product_revenue_profit(spark: SparkSession, base_dir: str,
                           start: str = DEFAULT_START) -> DataFrame:
    """Revenue, profit, daily sales value and inventory value per product."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start)
    units = F.col("units")
    price = F.col("buyPrice")
    profit = (F.col("revenue") - units * price).cast("decimal(38,2)")
    return s.select(
        "productCode", "productName", "units", "revenue",
        profit.alias("profit"),
        (units.cast("double") / DAYS_PER_YEAR * F.col("mean_price")).alias("daily_avg_sales"),
        safe_ratio(profit, units).alias("profit_per_unit"),
        (F.col("quantityInStock") * price).cast("decimal(38,2)").alias("start_inventory_value"),
        ((F.col("quantityInStock") - units) * price).cast("decimal(38,2)").alias("end_inventory_value"),
    )


def abc_classification(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Products ranked by revenue share with cumulative share and ABC class."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    abc = abc_frame(_stats_with_products(lines, headers, products, start))
    return abc.select(F.col("rank").cast("int").alias("rank"), "productCode", "productName", "units", "revenue",
                      "revenue_share", "cumulative_share", "item_share", "abc_class")


def abc_class_history(spark: SparkSession, base_dir: str, limits: tuple[float, float] = ABC_LIMITS) -> DataFrame:
    """ABC class of each product over the twelve months up to every month, next to its class a month before.

    A product's revenue of a month counts in that month and the eleven after it, so lines are read once.  All months are
    ranked together in one distributed order; what the months before add to a rank or sum is taken off again.
    """
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    monthly = monthly_sales(window_lines(lines, headers, start="0001-01-01")).join(products.select("productCode"), "productCode", "left_semi")
    windows = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda later: F.add_months("month", later)))
    yearly = with_scalars(monthly, monthly.agg(F.max("month").alias("_last"))).select("productCode", "revenue", "_last", windows.alias("month")).filter(
        F.col("month") <= F.col("_last")).groupBy("month", "productCode").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    ranked = ranked_running_total(yearly, [F.col("month"), F.col("revenue").desc(), F.col("productCode")], "revenue")
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = ranked.groupBy("month").agg(F.sum("revenue").alias("_all"), F.count("*").alias("_products")).select(
        "month", "_all", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_all", "_products")))

    def share(revenue: Column) -> Column:
        return F.try_divide(revenue.cast("double") * 100.0, F.col("_all").cast("double"))

    a, b = limits
    # One row for each calendar month.
    classed = ranked.join(F.broadcast(months), "month").select(
        "month", "productCode", "revenue", (F.col("rank") - F.col("_products_before")).cast("int").alias("rank"),
        share(F.col("revenue")).alias("revenue_share"), share(F.col("running_total") - F.col("_all_before")).alias("cumulative_share")).withColumn(
        "abc_class", F.when(F.col("cumulative_share") <= a, "A").when(F.col("cumulative_share") <= b, "B").otherwise("C"))
    before = Window.partitionBy("productCode").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return classed.withColumn("previous_class", F.when(follows, F.lag("abc_class").over(before)))


def xyz_classification(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Products classed by the variation of their monthly shipped quantity."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start)
    return s.select("productCode", "productName", "months",
                    F.col("demand_std").alias("monthly_std"), "mean_line_quantity",
                    _cv_expr().alias("cv")).withColumn("xyz_class", xyz_class(F.col("cv")))


def abc_xyz_matrix(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """ABC revenue class and XYZ variability class side by side, with the segment."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start).withColumn("cv", _cv_expr())
    abc = abc_frame(s)
    return (abc.withColumn("xyz_class", xyz_class(F.col("cv")))
            .withColumn("segment", F.concat("abc_class", "xyz_class"))
            .select("rank", "productCode", "productName", "units", "revenue_share",
                    "cumulative_share", "item_share", "cv", "abc_class", "xyz_class", "segment"))


def _cv_expr() -> Column:
    return F.try_divide(F.col("demand_std") * 100.0, F.col("mean_line_quantity"))


def monthly_demand_stddev(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Sample standard deviation of monthly shipped quantity per product."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start)
    return s.select("productCode", "productName", "months", "demand_std")


def product_monthly_sales(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Units, revenue and line count per product and calendar month of the window."""
    lines, headers = _load(spark, base_dir, "order_lines", "order_headers")
    return monthly_sales(window_lines(lines, headers, start)).select(
        "productCode", "month", "units", "revenue", "lines")


def product_lead_time_service(spark: SparkSession, base_dir: str,
                              start: str = DEFAULT_START) -> DataFrame:
    """Average company and customer lead time, delay and service rate per product."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start)
    return s.select(
        "productCode", "productName", "lines",
        F.col("avg_lead_days").alias("avg_company_lead_days"),
        safe_ratio(F.col("cust_sum"), F.col("cust_n")).alias("avg_customer_lead_days"),
        safe_ratio(F.col("delay_sum"), F.col("delay_n")).alias("avg_delay_days"),
        safe_ratio(F.col("served") * 100, F.col("lines")).alias("service_rate"),
    )


def inventory_kpis(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                   z: float = SAFETY_Z) -> DataFrame:
    """Safety stock, reorder point and inventory turnover per product."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start)
    daily, safety, reorder, end_stock, turnover = _kpi_columns(z)
    return s.select("productCode", "productName", "quantityInStock",
                    F.col("units").alias("sales"), daily, "avg_lead_days", "demand_std",
                    safety, reorder, end_stock, turnover)


def stock_runout_dates(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Dates on which the window's demand brought each product to its reorder point and used up its stock.

    Demand is summed per product and day before the running sum, so a window holds one row per day.
    """
    lines, headers = _load(spark, base_dir, "order_lines", "order_headers")
    so_far = Window.partitionBy("productCode").orderBy("orderDate").rowsBetween(Window.unboundedPreceding, 0)
    days = window_lines(lines, headers, start).groupBy("productCode", "orderDate").agg(
        F.sum("quantityOrdered").alias("sold")).withColumn("sold", F.sum("sold").over(so_far))
    kpis = inventory_kpis(spark, base_dir, start).select("productCode", "productName", "quantityInStock", "reorder_point")
    left = F.col("quantityInStock") - F.col("sold")
    return (days.join(kpis, "productCode")
            .groupBy("productCode", "productName", "quantityInStock", "reorder_point")
            .agg(F.min(F.when(left <= F.col("reorder_point"), F.col("orderDate"))).alias("reorder_date"),
                 F.min(F.when(left < 0, F.col("orderDate"))).alias("runout_date"))
            .withColumn("notice_days", F.date_diff("runout_date", "reorder_date")))


def products_shipped_together(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Pairs of products that are shipped in the same orders, with lift and whether they share a warehouse.

    Pairs are formed inside an order only, and counted before they are moved.
    """
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    orders = headers.filter((F.col("status") == SHIPPED) & (F.col("orderDate") >= F.lit(start).cast("date"))).select("orderNumber")
    held = (lines.select("orderNumber", "productCode").join(orders, "orderNumber")
            .join(products.select("productCode"), "productCode", "left_semi").distinct())
    other = held.select("orderNumber", F.col("productCode").alias("product_b"))
    pairs = (held.withColumnRenamed("productCode", "product_a").join(other, "orderNumber")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    single = held.groupBy("productCode").agg(F.count(F.lit(1)).alias("orders")).join(
        products.select("productCode", "warehouseCode"), "productCode")

    def side(s: str) -> DataFrame:
        return single.select(F.col("productCode").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}"),
                             F.col("warehouseCode").alias(f"_at_{s}"))

    n = held.agg(F.count_distinct("orderNumber").alias("_n"))
    return with_scalars(pairs.join(side("a"), "product_a").join(side("b"), "product_b"), n).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        (F.col("_at_a") == F.col("_at_b")).alias("same_warehouse"))


def stock_reduction_forecast(spark: SparkSession, base_dir: str,
                             start: str = DEFAULT_START) -> DataFrame:
    """How far stock can be cut to last-window sales, and the resulting turnover."""
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    s = _stats_with_products(lines, headers, products, start)
    stock = F.col("quantityInStock")
    sales = F.col("units")
    pct = F.when(stock > sales, (stock - sales) * 100.0 / stock).otherwise(F.lit(0.0))
    fq = stock - stock * F.col("pct_reduction") / 100.0
    favg = (F.col("forecast_qty") + (F.col("forecast_qty") - sales)) / 2.0
    turnover = _kpi_columns(SAFETY_Z)[4]
    return (s.withColumn("pct_reduction", pct.cast("double"))
            .withColumn("forecast_qty", fq.cast("double"))
            .withColumn("forecast_avg_stock", favg.cast("double"))
            .select("productCode", "productName", stock.alias("stock"), sales.alias("sales"),
                    "pct_reduction", "forecast_qty", "forecast_avg_stock",
                    F.try_divide(sales.cast("double") * 100.0, F.col("forecast_avg_stock"))
                     .alias("forecast_turnover"),
                    turnover,
                    F.when(sales > stock, sales - stock).otherwise(F.lit(0)).cast("bigint")
                     .alias("stock_to_purchase")))


def warehouse_line_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock and product count per product line and warehouse."""
    products, warehouses = _load(spark, base_dir, "products", "warehouses")
    return (products.join(known_warehouses(warehouses), "warehouseCode")
            .groupBy("productLine", "warehouseCode", "warehouseName", "pct_cap")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("quantityInStock").cast("bigint").alias("stock"))
            .select("productLine", "warehouseCode", "warehouseName", "products", "stock", "pct_cap"))


def _moves_column(moves: dict[str, str], line: Column) -> Column:
    if not moves:
        return F.lit(None).cast("string")
    pairs = [x for k, v in moves.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[line]


def _counted_products(products: DataFrame, warehouses: DataFrame, order_lines: DataFrame,
                      moves: dict[str, str]) -> DataFrame:
    """Products with a known warehouse and any order line, with their proposed warehouse.

    The ordered-product set is reduced to distinct product codes before the
    semi join; the distinct runs partial aggregation per map task, so a product
    with a huge share of lines sends one row per task, not all its lines.
    """
    ordered = order_lines.select("productCode").distinct()
    return (products.join(ordered, "productCode", "left_semi")
            .join(known_warehouses(warehouses), "warehouseCode")
            .withColumn("proposed_warehouse",
                        F.coalesce(_moves_column(moves, F.col("productLine")), F.col("warehouseName"))))


def warehouse_reassignment(spark: SparkSession, base_dir: str,
                           moves: dict[str, str] | None = None) -> DataFrame:
    """Stock per product line under its original and its proposed warehouse."""
    products, warehouses, lines = _load(spark, base_dir, "products", "warehouses", "order_lines")
    counted = _counted_products(products, warehouses, lines,
                                DEFAULT_MOVES if moves is None else moves)
    return (counted.groupBy("productLine", F.col("warehouseName").alias("original_warehouse"),
                            "proposed_warehouse")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("quantityInStock").cast("bigint").alias("stock"))
            .select("productLine", "original_warehouse", "proposed_warehouse", "products", "stock"))


def _capacity_rows(warehouses: DataFrame, original: DataFrame, proposed: DataFrame) -> DataFrame:
    """One row per warehouse with original/proposed stock (0 when none) and capacities.

    The per-warehouse aggregates are first cut to the known warehouses.
    """
    w = known_warehouses(warehouses)
    original = original.join(w.select("warehouseCode"), "warehouseCode", "left_semi")
    proposed = proposed.join(w.select("warehouseName"), "warehouseName", "left_semi")
    out = (w.join(original, "warehouseCode", "left")
           .join(proposed, "warehouseName", "left")
           .withColumn("original_stock", F.coalesce("original_stock", F.lit(0)).cast("bigint"))
           .withColumn("proposed_stock", F.coalesce("proposed_stock", F.lit(0)).cast("bigint")))
    return out.select(
        "warehouseCode", "warehouseName", "original_stock", "proposed_stock", "pct_cap",
        F.try_divide(F.col("pct_cap") * F.col("proposed_stock"),
                     F.col("original_stock").cast("double")).alias("proposed_pct_cap"))


def warehouse_capacity_forecast(spark: SparkSession, base_dir: str,
                                moves: dict[str, str] | None = None) -> DataFrame:
    """Each warehouse's used capacity after moving product lines."""
    products, warehouses, lines = _load(spark, base_dir, "products", "warehouses", "order_lines")
    counted = _counted_products(products, warehouses, lines,
                                DEFAULT_MOVES if moves is None else moves)
    original = counted.groupBy("warehouseCode").agg(
        F.sum("quantityInStock").alias("original_stock"))
    proposed = counted.groupBy(F.col("proposed_warehouse").alias("warehouseName")).agg(
        F.sum("quantityInStock").alias("proposed_stock"))
    return _capacity_rows(warehouses, original, proposed)


def reduced_stock_warehouse_capacity(spark: SparkSession, base_dir: str,
                                     start: str = DEFAULT_START,
                                     moves: dict[str, str] | None = None) -> DataFrame:
    """Warehouse capacity when stock is cut to window sales and chosen lines move."""
    products, warehouses, lines, headers = _load(
        spark, base_dir, "products", "warehouses", "order_lines", "order_headers")
    moves = DEFAULT_REDUCED_MOVES if moves is None else moves
    w = known_warehouses(warehouses)
    original = products.groupBy("warehouseCode").agg(
        F.sum("quantityInStock").alias("original_stock"))
    sales = window_lines(lines, headers, start).groupBy("productCode").agg(
        F.sum("quantityOrdered").alias("reduced_qty"))
    sold = (sales.join(_products(products), "productCode")
            .join(w.select("warehouseCode", F.col("warehouseName").alias("current_name")),
                  "warehouseCode", "left")
            .withColumn("target", F.coalesce(_moves_column(moves, F.col("productLine")),
                                             F.col("current_name"))))
    proposed = sold.groupBy(F.col("target").alias("warehouseName")).agg(
        F.sum("reduced_qty").alias("proposed_stock"))
    return _capacity_rows(warehouses, original, proposed)


def idle_stock(spark: SparkSession, base_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Every product in stock with its last shipped sale, the days since then and the money tied up in it.

    Days are counted up to the newest order of any status.  A product that never
    sold has neither a last sale nor idle days.
    """
    lines, headers, products = _load(spark, base_dir, "order_lines", "order_headers", "products")
    shipped = headers.filter(F.col("status") == SHIPPED).select("orderNumber", "orderDate")
    last_sales = (lines.select("orderNumber", "productCode").join(shipped, "orderNumber")
                  .groupBy("productCode").agg(F.max("orderDate").alias("last_sold")))
    stocked = _products(products).filter(F.col("quantityInStock") > 0).join(last_sales, "productCode", "left")
    return with_scalars(stocked, headers.agg(F.max("orderDate").alias("_newest"))).select(
        "productCode", "productName", "productLine", "quantityInStock",
        (F.col("quantityInStock") * F.col("buyPrice")).cast("decimal(38,2)").alias("stock_value"),
        "last_sold", F.datediff("_newest", "last_sold").alias("idle_days"),
        F.coalesce(F.col("last_sold") >= F.lit(start).cast("date"), F.lit(False)).alias("sold_in_window"))
