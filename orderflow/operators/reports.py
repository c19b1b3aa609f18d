"""Sales reports over the curated (or cleansed, or raw) order lines.

Every report is a grouped aggregation with map-side partial aggregation, so
a hot key (one product holding a large share of rows) is combined inside
each task before the shuffle.  Top-n reports end in ``TakeOrderedAndProject``
(no full sort), and per-group top-n filters on ``row_number`` so Spark adds a
partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.operators.ordering import add_running_total
from orderflow.schema import FLAG_COLUMN, NET_COLUMN


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _gross() -> Column:
    return F.sum("SalesAmount").alias("gross")


def _net() -> Column:
    return F.sum(NET_COLUMN).alias("net")


def _discount() -> Column:
    return F.sum("DiscountAmount").alias("discount")


def _units() -> Column:
    return F.sum("OrderQuantity").cast("bigint").alias("units")


def _orders() -> Column:
    return F.count_distinct("OrderNumber").alias("orders")


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top ``n`` rows of a small aggregated frame with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_shipping_backlog(rows: DataFrame) -> DataFrame:
    """Per calendar day: lines ordered and shipped, lines still open at its end, and those of them overdue.

    A line is open from its order date until the day before it ships, and overdue from its due date on.  Lines
    without both dates, or shipped before they were ordered, don't count.  Lines are summed per day first, so
    the running totals pass over one row a day, however many lines there are.
    """
    lines = rows.where("Shipdate >= Orderdate").select("Orderdate", "Duedate", "Shipdate")
    late = F.when(F.col("Duedate") < F.col("Shipdate"), F.greatest("Orderdate", "Duedate"))
    # Lines ordered and shipped on one day are never open.
    late = F.when(F.col("Orderdate") < F.col("Shipdate"), late)
    event = lambda day, *steps: F.struct(day.alias("day"), *(F.lit(n).alias(c) for c, n in zip(("ordered", "shipped", "late"), steps)))
    events = F.array(
        event(F.col("Orderdate"), 1, 0, 0), event(F.col("Shipdate"), 0, 1, 0), event(late, 0, 0, 1), event(F.when(late.isNotNull(), F.col("Shipdate")), 0, 0, -1)
    )
    steps = lines.select(F.explode(events).alias("event")).select("event.*").where("day is not null")
    steps = steps.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("ordered", "shipped", "late")))
    days = lines.agg(F.min("Orderdate").alias("first"), F.max("Shipdate").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    daily = days.join(steps, "day", "left").fillna(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day", "ordered", "shipped", F.sum(F.col("ordered") - F.col("shipped")).over(so_far).alias("open_lines"), F.sum("late").over(so_far).alias("overdue_lines")
    )


DAILY_SHIPPING_BACKLOG_SQL = """
, shipped AS (SELECT Orderdate, Duedate, Shipdate FROM raw WHERE Shipdate >= Orderdate),
days AS (SELECT CAST(unnest(generate_series(CAST(min(Orderdate) AS TIMESTAMP), CAST(max(Shipdate) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM shipped)
SELECT day, count(*) FILTER (Orderdate = day) AS ordered, count(*) FILTER (Shipdate = day) AS shipped,
       count(*) FILTER (Shipdate > day) AS open_lines, count(*) FILTER (Shipdate > day AND Duedate <= day) AS overdue_lines
FROM days LEFT JOIN shipped ON Orderdate <= day AND Shipdate >= day GROUP BY day
"""


def top_products(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest net sales, with their gross sales.

    NULL net sums rank last; ties break on ProductName (code-point order).
    """
    agg = curated.groupBy("ProductName").agg(
        F.sum(NET_COLUMN).alias(NET_COLUMN), F.sum("SalesAmount").alias("SalesAmount")
    )
    return agg.orderBy(_desc(NET_COLUMN), F.col("ProductName").asc()).limit(n)


def top_product_categories(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (product, category) pairs with the highest net sales, ranked over all pairs."""
    agg = curated.groupBy("ProductName", "Category").agg(F.sum(NET_COLUMN).alias(NET_COLUMN))
    return agg.orderBy(_desc(NET_COLUMN), F.col("ProductName").asc(), F.col("Category").asc()).limit(n)


def net_sales_by_category(curated: DataFrame) -> DataFrame:
    """Lines, units, gross and net sales per Category."""
    return curated.groupBy("Category").agg(_lines(), _units(), _gross(), _net())


def top_subcategories(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` subcategories with the highest net sales, ranked 1..n."""
    agg = curated.groupBy("Subcategory").agg(_lines(), _gross(), _net())
    top = _ranked_top(agg, [_desc("net"), F.col("Subcategory").asc()], n)
    return top.select("rank", "Subcategory", "lines", "gross", "net")


def _top_per_group(agg: DataFrame, group: str, item: str, n: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(_desc("net"), F.col(item).asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(group, "rank", item, "net")


def top_products_per_category(curated: DataFrame, n: int = 10) -> DataFrame:
    """Within each Category, its ``n`` products with the highest net sales."""
    agg = curated.groupBy("Category", "ProductName").agg(_net())
    return _top_per_group(agg, "Category", "ProductName", n)


def top_products_per_region(curated: DataFrame, n: int = 5) -> DataFrame:
    """Within each SalesRegion, its ``n`` products with the highest net sales."""
    agg = curated.groupBy("SalesRegion", "ProductName").agg(_net())
    return _top_per_group(agg, "SalesRegion", "ProductName", n)


def net_sales_by_region(curated: DataFrame) -> DataFrame:
    """Lines, distinct orders, gross, discount and net sales per SalesRegion."""
    return curated.groupBy("SalesRegion").agg(_lines(), _orders(), _gross(), _discount(), _net())


def sales_by_promotion(curated: DataFrame) -> DataFrame:
    """Lines, flagged (discounted) lines, gross, discount and net sales per PromotionName."""
    flagged = F.count_if(F.col(FLAG_COLUMN) == "YES").alias("flagged")
    return curated.groupBy("PromotionName").agg(_lines(), flagged, _gross(), _discount(), _net())


def discount_flag_summary(curated: DataFrame) -> DataFrame:
    """Lines, NULL discounts, gross, discount and net sales per discount flag."""
    null_discount = F.count_if(F.col("DiscountAmount").isNull()).alias("null_discount")
    return curated.groupBy(FLAG_COLUMN).agg(_lines(), null_discount, _gross(), _discount(), _net())


def monthly_net_sales(curated: DataFrame) -> DataFrame:
    """Lines, distinct orders, gross and net sales per (year, month) of Orderdate."""
    keyed = curated.withColumn("year", F.year("Orderdate")).withColumn("month", F.month("Orderdate"))
    return keyed.groupBy("year", "month").agg(_lines(), _orders(), _gross(), _net())


def monthly_sales_restatements(curated: DataFrame) -> DataFrame:
    """How each month of arrival changed the net sales of each order month, from curated rows with their ``received_at``.

    Months of arrival are in UTC.  ``revision`` counts an order month's arrivals from 0; lines without an order
    date share a NULL month.
    """
    arrived = F.to_utc_timestamp(F.col("received_at"), F.current_timezone())
    months = curated.groupBy(F.trunc("Orderdate", "month").alias("order_month"), F.trunc(arrived.cast("date"), "month").alias("report_month"))
    added = months.agg(_lines(), F.coalesce(F.sum(NET_COLUMN), F.lit(0)).cast("decimal(38,6)").alias("net_added"))
    order = Window.partitionBy("order_month").orderBy("report_month")
    after = F.sum("net_added").over(order).cast("decimal(38,6)")
    return added.select(
        "order_month", "report_month", (F.row_number().over(order) - 1).alias("revision"), "lines", "net_added",
        (after - F.col("net_added")).cast("decimal(38,6)").alias("net_before"), after.alias("net_after"),
    )


def net_sales_year_over_year(curated: DataFrame) -> DataFrame:
    """Net sales per (SalesRegion, year, month) of Orderdate beside the same month one year earlier.

    ``prior_net`` is NULL when the region has no lines in that month of the
    previous year; ``change_ratio`` is NULL when ``prior_net`` is NULL or 0.
    Lines without an Orderdate are left out.  The comparison is a window over
    the monthly aggregate partitioned by (region, month of year), so each
    window partition holds one row per year.
    """
    monthly = (
        curated.where(F.col("Orderdate").isNotNull())
        .groupBy("SalesRegion", F.year("Orderdate").alias("year"), F.month("Orderdate").alias("month"))
        .agg(_lines(), _net())
    )
    w = Window.partitionBy("SalesRegion", "month").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("net").over(w))
    out = monthly.withColumn("prior_net", prior).withColumn("change", F.col("net") - F.col("prior_net"))
    ratio = F.when(F.col("prior_net") != 0, F.col("change").cast("double") / F.col("prior_net").cast("double"))
    return out.select("SalesRegion", "year", "month", "lines", "net", "prior_net", "change", ratio.alias("change_ratio"))


def net_sales_rollup(curated: DataFrame) -> DataFrame:
    """Lines, gross and net sales by region > category > product, with subtotals and a grand total.

    ``level`` counts the rolled-up columns: 0 for the finest rows, 3 for the
    grand total.
    """
    level = (F.grouping("SalesRegion") + F.grouping("Category") + F.grouping("ProductName")).cast("int")
    out = curated.rollup("SalesRegion", "Category", "ProductName").agg(
        level.alias("level"), _lines(), _gross(), _net()
    )
    return out.select("level", "SalesRegion", "Category", "ProductName", "lines", "gross", "net")


def order_totals(curated: DataFrame) -> DataFrame:
    """Lines, units, gross and net sales per OrderNumber (exact text)."""
    return curated.groupBy("OrderNumber").agg(_lines(), _units(), _gross(), _net())


def largest_orders(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the highest gross sales, ranked 1..n."""
    top = _ranked_top(totals, [_desc("gross"), F.col("OrderNumber").asc()], n)
    return top.select("rank", "OrderNumber", "lines", "units", "gross", "net")


def distinct_products_by_region(curated: DataFrame) -> DataFrame:
    """Exact distinct products and orders per SalesRegion."""
    return curated.groupBy("SalesRegion").agg(
        F.count_distinct("ProductName").alias("products"), _orders()
    )


def product_first_last_order(curated: DataFrame) -> DataFrame:
    """First and last order date, lines and distinct orders per ProductName."""
    return curated.groupBy("ProductName").agg(
        F.min("Orderdate").alias("first_order"), F.max("Orderdate").alias("last_order"), _lines(), _orders()
    )


def running_net_sales_by_region(curated: DataFrame) -> DataFrame:
    """Daily lines and net sales per region with a running total over the dates.

    The window runs over the (region, date) aggregate, whose size per region
    is bounded by the number of calendar days, never over the order lines.
    """
    daily = (
        curated.where(F.col("Orderdate").isNotNull())
        .groupBy("SalesRegion", "Orderdate")
        .agg(_lines(), F.coalesce(F.sum(NET_COLUMN), F.lit(0)).cast("decimal(38,6)").alias("net"))
    )
    w = Window.partitionBy("SalesRegion").orderBy("Orderdate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_net", F.sum("net").over(w).cast("decimal(38,6)"))


def pareto_products(curated: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top products that together earn at least ``share`` of all net sales.

    Products with a NULL net are left out.  The running sum is computed over
    range partitions of the product totals, never in one task.
    """
    from decimal import Decimal

    per_product = (
        curated.groupBy("ProductName").agg(_net()).where(F.col("net").isNotNull())
    )
    order = [F.col("net").desc(), F.col("ProductName").asc()]
    ranked, total = add_running_total(per_product, order, "net", "cumulative", position="_k")
    if total is None:
        return ranked.select(
            F.lit(None).cast("int").alias("rank"), "ProductName", "net",
            F.col("cumulative").cast("decimal(38,6)"), F.lit(None).cast("double").alias("cumulative_share"),
        ).where(F.lit(False))
    threshold = Decimal(str(share)) * Decimal(total)
    kept = ranked.where((F.col("cumulative") - F.col("net")) < F.lit(threshold))
    return kept.select(
        (F.col("_k") + 1).cast("int").alias("rank"),
        "ProductName",
        "net",
        F.col("cumulative").cast("decimal(38,6)").alias("cumulative"),
        (F.col("cumulative").cast("double") / F.lit(float(total))).alias("cumulative_share"),
    )


def color_share_by_category(cleansed: DataFrame) -> DataFrame:
    """Lines per (Category, Color) and their share of the category's lines."""
    counts = cleansed.groupBy("Category", "Color").agg(_lines())
    w = Window.partitionBy("Category")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(w))


def net_sales_pivot(
    curated: DataFrame,
    row: str = "SalesRegion",
    column: str = "Category",
    values: list[str] | None = None,
) -> DataFrame:
    """Net sales per ``row`` value with one column per ``column`` value and a ``total``.

    Each cell is the net sales of the lines with that pair of values (NULL
    where there are none, or none with a known net); ``total`` covers every
    line of the row, including lines whose ``column`` is NULL, which get no
    column of their own.  Column names ignore case in Spark SQL, so a value
    that equals an earlier name up to case (``ACCESSORIES``, ``Accessories``)
    is named with a suffix ``_1``, ``_2``, ...  The column values are the sorted distinct values,
    found by a small aggregate; pass ``values`` to fix the columns instead.  The cells are conditional sums in one aggregation, so
    every task combines its lines per row value before the shuffle.
    """
    if values is None:
        found = curated.where(F.col(column).isNotNull()).select(column).distinct().collect()
        values = sorted(r[0] for r in found)
    values = list(dict.fromkeys(values))  # a value given twice makes one column
    names = _distinct_names([str(v) for v in values], taken=[row, "total"])
    cells = [F.sum(F.when(F.col(column) == F.lit(v), F.col(NET_COLUMN))).alias(n) for v, n in zip(values, names)]
    return curated.groupBy(row).agg(*cells, F.sum(NET_COLUMN).alias("total"))


def _distinct_names(names: list[str], taken: list[str]) -> list[str]:
    """Column names unique without regard to case: a name clashing with an earlier one gets ``_1``, ``_2``, ..."""
    used = {t.lower() for t in taken}
    out = []
    for name in names:
        candidate, k = name, 0
        while candidate.lower() in used:
            k += 1
            candidate = f"{name}_{k}"
        used.add(candidate.lower())
        out.append(candidate)
    return out


def product_category_conflicts(cleansed: DataFrame) -> DataFrame:
    """Products filed under two or more categories (NA ignored), with the sorted categories."""
    pairs = (
        cleansed.where(F.col("Category") != "NA")
        .groupBy("ProductName", "Category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_product = pairs.groupBy("ProductName").agg(
        F.sort_array(F.collect_list("Category")).alias("categories"), F.sum("n").cast("bigint").alias("lines")
    )
    return per_product.where(F.size("categories") >= 2)


def ship_delay_by_region(raw: DataFrame) -> DataFrame:
    """Order-to-ship days (mean, min, max), late and early shipments per SalesRegion."""
    o, s, d = F.col("Orderdate"), F.col("Shipdate"), F.col("Duedate")
    days = F.when(o.isNotNull() & s.isNotNull(), F.datediff(s, o))
    return raw.groupBy("SalesRegion").agg(
        F.count_if(o.isNotNull() & s.isNotNull()).alias("dated_lines"),
        F.avg(days).cast("double").alias("avg_days"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(s.isNotNull() & d.isNotNull() & (s > d)).alias("late_lines"),
        F.count_if(s < o).alias("early_lines"),
    )


def stale_sales_amounts(raw: DataFrame) -> DataFrame:
    """Raw lines whose stated SalesAmount differs from OrderQuantity x UnitPrice."""
    expected = F.col("OrderQuantity") * F.col("UnitPrice")
    rows = raw.where(
        F.col("SalesAmount").isNotNull() & F.col("OrderQuantity").isNotNull() & F.col("UnitPrice").isNotNull()
    ).withColumn("expected", expected)
    rows = rows.where(F.col("SalesAmount") != F.col("expected"))
    return rows.select(
        "OrderNumber", "ProductName", "OrderQuantity", "UnitPrice", "SalesAmount", "expected",
        (F.col("SalesAmount") - F.col("expected")).alias("difference"),
    )


def deduplicate_order_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the 17 typed columns, with its number of copies."""
    from orderflow.schema import ORDER_COLUMNS

    return raw.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# The same reports stated in DuckDB SQL over ``curated`` / ``cleansed`` / ``raw``
# views; tests compare each Spark report with its statement.
TOP_PRODUCTS_SQL = """
SELECT ProductName, sum(salesamt_pstded) AS salesamt_pstded, sum(SalesAmount) AS SalesAmount
FROM curated GROUP BY ProductName
ORDER BY salesamt_pstded DESC NULLS LAST, ProductName LIMIT 10"""

TOP_PRODUCT_CATEGORIES_SQL = """
SELECT ProductName, Category, sum(salesamt_pstded) AS salesamt_pstded
FROM curated GROUP BY ProductName, Category
ORDER BY salesamt_pstded DESC NULLS LAST, ProductName, Category LIMIT 10"""

NET_SALES_BY_CATEGORY_SQL = """
SELECT Category, count(*) AS lines, sum(OrderQuantity)::BIGINT AS units,
       sum(SalesAmount) AS gross, sum(salesamt_pstded) AS net
FROM curated GROUP BY Category"""

TOP_SUBCATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY net DESC NULLS LAST, Subcategory)::INT AS rank, *
FROM (SELECT Subcategory, count(*) AS lines, sum(SalesAmount) AS gross, sum(salesamt_pstded) AS net
      FROM curated GROUP BY Subcategory)
ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT Category, rank, ProductName, net FROM (
  SELECT Category, ProductName, net,
         row_number() OVER (PARTITION BY Category ORDER BY net DESC NULLS LAST, ProductName)::INT AS rank
  FROM (SELECT Category, ProductName, sum(salesamt_pstded) AS net FROM curated GROUP BY ALL))
WHERE rank <= 10"""

TOP_PRODUCTS_PER_REGION_SQL = """
SELECT SalesRegion, rank, ProductName, net FROM (
  SELECT SalesRegion, ProductName, net,
         row_number() OVER (PARTITION BY SalesRegion ORDER BY net DESC NULLS LAST, ProductName)::INT AS rank
  FROM (SELECT SalesRegion, ProductName, sum(salesamt_pstded) AS net FROM curated GROUP BY ALL))
WHERE rank <= 5"""

NET_SALES_BY_REGION_SQL = """
SELECT SalesRegion, count(*) AS lines, count(DISTINCT OrderNumber) AS orders, sum(SalesAmount) AS gross,
       sum(DiscountAmount) AS discount, sum(salesamt_pstded) AS net
FROM curated GROUP BY SalesRegion"""

SALES_BY_PROMOTION_SQL = """
SELECT PromotionName, count(*) AS lines, count_if(DiscountAmount_Y_N = 'YES') AS flagged,
       sum(SalesAmount) AS gross, sum(DiscountAmount) AS discount, sum(salesamt_pstded) AS net
FROM curated GROUP BY PromotionName"""

DISCOUNT_FLAG_SUMMARY_SQL = """
SELECT DiscountAmount_Y_N, count(*) AS lines, count_if(DiscountAmount IS NULL) AS null_discount,
       sum(SalesAmount) AS gross, sum(DiscountAmount) AS discount, sum(salesamt_pstded) AS net
FROM curated GROUP BY DiscountAmount_Y_N"""

MONTHLY_NET_SALES_SQL = """
SELECT year(Orderdate)::INT AS year, month(Orderdate)::INT AS month, count(*) AS lines,
       count(DISTINCT OrderNumber) AS orders, sum(SalesAmount) AS gross, sum(salesamt_pstded) AS net
FROM curated GROUP BY ALL"""

# Over a ``curated`` view with received_at.
MONTHLY_SALES_RESTATEMENTS_SQL = """
SELECT order_month, report_month, (row_number() OVER m - 1)::INT AS revision, lines, net_added,
       coalesce(sum(net_added) OVER (m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(38,6) AS net_before,
       (sum(net_added) OVER (m ROWS UNBOUNDED PRECEDING))::DECIMAL(38,6) AS net_after
FROM (SELECT date_trunc('month', Orderdate)::DATE AS order_month, date_trunc('month', received_at)::DATE AS report_month,
             count(*) AS lines, coalesce(sum(salesamt_pstded), 0)::DECIMAL(38,6) AS net_added FROM curated GROUP BY 1, 2)
WINDOW m AS (PARTITION BY order_month ORDER BY report_month)"""

NET_SALES_ROLLUP_SQL = """
SELECT (grouping(SalesRegion) + grouping(Category) + grouping(ProductName))::INT AS level,
       SalesRegion, Category, ProductName, count(*) AS lines, sum(SalesAmount) AS gross,
       sum(salesamt_pstded) AS net
FROM curated GROUP BY ROLLUP (SalesRegion, Category, ProductName)"""

ORDER_TOTALS_SQL = """
SELECT OrderNumber, count(*) AS lines, sum(OrderQuantity)::BIGINT AS units, sum(SalesAmount) AS gross,
       sum(salesamt_pstded) AS net
FROM curated GROUP BY OrderNumber"""

LARGEST_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY gross DESC NULLS LAST, OrderNumber)::INT AS rank, *
FROM (""" + ORDER_TOTALS_SQL + """)
ORDER BY rank LIMIT 10"""

DISTINCT_PRODUCTS_BY_REGION_SQL = """
SELECT SalesRegion, count(DISTINCT ProductName) AS products, count(DISTINCT OrderNumber) AS orders
FROM curated GROUP BY SalesRegion"""

PRODUCT_FIRST_LAST_ORDER_SQL = """
SELECT ProductName, min(Orderdate) AS first_order, max(Orderdate) AS last_order, count(*) AS lines,
       count(DISTINCT OrderNumber) AS orders
FROM curated GROUP BY ProductName"""

RUNNING_NET_SALES_BY_REGION_SQL = """
SELECT *, sum(net) OVER (PARTITION BY SalesRegion ORDER BY Orderdate) AS running_net
FROM (SELECT SalesRegion, Orderdate, count(*) AS lines, coalesce(sum(salesamt_pstded), 0) AS net
      FROM curated WHERE Orderdate IS NOT NULL GROUP BY ALL)"""

PARETO_PRODUCTS_SQL = """
SELECT rank, ProductName, net, cumulative, cumulative::DOUBLE / total::DOUBLE AS cumulative_share
FROM (SELECT row_number() OVER w::INT AS rank, ProductName, net, sum(net) OVER w AS cumulative,
             sum(net) OVER () AS total
      FROM (SELECT ProductName, sum(salesamt_pstded) AS net FROM curated GROUP BY ProductName
            HAVING sum(salesamt_pstded) IS NOT NULL)
      WINDOW w AS (ORDER BY net DESC, ProductName ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE cumulative - net < 0.8 * total"""

COLOR_SHARE_BY_CATEGORY_SQL = """
SELECT Category, Color, lines, lines::DOUBLE / sum(lines) OVER (PARTITION BY Category) AS share
FROM (SELECT Category, Color, count(*) AS lines FROM cleansed GROUP BY Category, Color)"""

NET_SALES_PIVOT_SQL = """
SELECT p.*, t.total
FROM (PIVOT (SELECT SalesRegion, Category, salesamt_pstded FROM curated WHERE Category IS NOT NULL)
      ON Category USING sum(salesamt_pstded) GROUP BY SalesRegion) p
JOIN (SELECT SalesRegion, sum(salesamt_pstded) AS total FROM curated GROUP BY SalesRegion) t
  ON p.SalesRegion IS NOT DISTINCT FROM t.SalesRegion"""

NET_SALES_YEAR_OVER_YEAR_SQL = """
SELECT m.SalesRegion, m.year, m.month, m.lines, m.net, p.net AS prior_net, m.net - p.net AS change,
       CASE WHEN p.net <> 0 THEN (m.net - p.net)::DOUBLE / p.net::DOUBLE END AS change_ratio
FROM (SELECT SalesRegion, year(Orderdate) AS year, month(Orderdate) AS month,
             count(*) AS lines, sum(salesamt_pstded) AS net
      FROM curated WHERE Orderdate IS NOT NULL GROUP BY ALL) AS m
LEFT JOIN (SELECT SalesRegion, year(Orderdate) AS year, month(Orderdate) AS month, sum(salesamt_pstded) AS net
           FROM curated WHERE Orderdate IS NOT NULL GROUP BY ALL) AS p
  ON p.SalesRegion IS NOT DISTINCT FROM m.SalesRegion AND p.month = m.month AND p.year = m.year - 1"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT ProductName, list_sort(list(DISTINCT Category)) AS categories, count(*) AS lines
FROM cleansed WHERE Category <> 'NA' GROUP BY ProductName HAVING count(DISTINCT Category) >= 2"""

SHIP_DELAY_BY_REGION_SQL = """
SELECT SalesRegion,
       count_if(Orderdate IS NOT NULL AND Shipdate IS NOT NULL) AS dated_lines,
       avg(Shipdate - Orderdate)::DOUBLE AS avg_days,
       min(Shipdate - Orderdate)::INT AS min_days, max(Shipdate - Orderdate)::INT AS max_days,
       count_if(Shipdate > Duedate) AS late_lines, count_if(Shipdate < Orderdate) AS early_lines
FROM raw GROUP BY SalesRegion"""

STALE_SALES_AMOUNTS_SQL = """
SELECT OrderNumber, ProductName, OrderQuantity, UnitPrice, SalesAmount,
       OrderQuantity * UnitPrice AS expected, SalesAmount - OrderQuantity * UnitPrice AS difference
FROM raw
WHERE SalesAmount IS NOT NULL AND OrderQuantity IS NOT NULL AND UnitPrice IS NOT NULL
  AND SalesAmount <> OrderQuantity * UnitPrice"""

DEDUPLICATE_ORDER_LINES_SQL = """
SELECT *, count(*) AS copies FROM raw GROUP BY ALL"""
