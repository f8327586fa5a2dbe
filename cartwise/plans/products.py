"""Products: categories, rating bands, brands, top products and returns by category.

Order lines are the largest table and one promoted product can hold a tenth
of them. Wherever the measures allow it, lines are aggregated per product
before they meet the catalogue, so the hot product is combined map-side and
the join sees one row per product. Where orders must stay apart, the lines of
frequent products are spread over many tasks. Lines are restricted to fulfilled orders
with a semi join, which never duplicates a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.bands import RATING_BANDS, RATING_BANDS_CONTIGUOUS, band
from cartwise.functions.numeric import count_mean, exact_sum, pct_r, ratio_r, round_r
from cartwise.functions.scopes import fulfilled, status_is
from cartwise.operators.ranking import top_per_group
from cartwise.operators.shares import key_order, top_n, with_share_of_few
from cartwise.operators.skew import frequent_keys, spread_join
from cartwise.plans import _sql


def fulfilled_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order is fulfilled; repeated identical lines all count."""
    return items.join(orders.where(fulfilled()).select("order_id"), "order_id", "left_semi")


def _in_catalogue(
    lines: DataFrame, items: DataFrame, products: DataFrame, *cols: str
) -> DataFrame:
    """Lines with columns of their product; the lines of a bestseller are dealt over many tasks."""
    known = products.select("product_id", *cols)
    return spread_join(lines, known, "product_id", frequent_keys(items, "product_id"), "inner")


def _first_in_order(*cols: str) -> Column:
    """Whether a row is the first of its order_id with these values.

    A join on order_id sorts the rows anyway; distinct() would hold all of them in a hash table as well.
    """
    w = Window.partitionBy("order_id").orderBy(*cols)
    return F.rank().over(w) == F.row_number().over(w)


def fulfilled_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: what its fulfilled lines add up to."""
    return _product_sales(fulfilled_lines(items, orders))


def _product_sales(lines: DataFrame) -> DataFrame:
    """Per product: lines, units, priced lines and exact line revenue."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.count("quantity").alias("_qty_lines"),
        F.sum("item_total").alias("_rev"),
        F.count("item_total").alias("_priced"),
    )


def _with_catalogue(per_product: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    return per_product.join(
        products.select("product_id", "rating", *cols), "product_id", "inner"
    ).withColumn(
        "_rating_sum", F.col("rating") * F.col("_lines")
    ).withColumn(
        "_rated_lines", F.when(F.col("rating").isNotNull(), F.col("_lines"))
    )


def _line_measures(grouped) -> DataFrame:
    """Revenue, mean line value and line-weighted mean rating of grouped product sales."""
    return grouped.agg(
        F.sum("_rev").alias("_rev"),
        F.sum("_priced").alias("_priced"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rated_lines").alias("_rated_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_qty_lines").alias("_qty_lines"),
        F.count(F.lit(1)).alias("_products"),
    )


def _column(df: DataFrame, name: str, kind: str) -> Column:
    """A column that not every caller's table has; NULL where it is missing."""
    return (F.col(name) if name in df.columns else F.lit(None).cast(kind)).alias(name)


def category_orders(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and distinct orders per category, order status and calendar month: a small table behind all category figures.

    Lines get their category first and then meet their order, so they are shuffled twice and
    no order has to be looked up again to count it once. Order ids may repeat: orders counts an order once
    for each status, sold_orders once in all and month_orders once a month; the last two count fulfilled orders alone.
    Sums named line_ take a line once, the others once for each row of its order.
    """
    amounts = items.select("order_id", "product_id", _column(items, "quantity", "int"), _column(items, "item_total", "decimal(18,2)"))
    rated = products.select("product_id", "category", _column(products, "rating", "decimal(3,2)"))
    lines = _in_catalogue(amounts, items, rated, "category", "rating").select(
        "order_id", "category", "rating", "quantity", "item_total", _first_in_order("category").alias("_first")
    )
    date = _column(orders, "order_date", "timestamp_ntz")
    placed = orders.select(
        "order_id",
        "order_status",
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.coalesce(fulfilled(), F.lit(False)).alias("_sold"),
    ).select(
        "*",
        _first_in_order("order_status").alias("_of_status"),
        (F.col("_sold") & _first_in_order("_sold")).alias("_sale"),
        (F.col("_sold") & _first_in_order("_sold", "year", "month")).alias("_of_month"),
    )
    once = lambda c: F.when(F.col("_sale"), F.col(c))
    return lines.join(placed, "order_id").groupBy("category", "order_status", "year", "month").agg(
        F.count_if(F.col("_first") & F.col("_of_status")).alias("orders"),
        F.count_if(F.col("_first") & F.col("_sale")).alias("sold_orders"),
        F.count_if(F.col("_first") & F.col("_of_month")).alias("month_orders"),
        F.sum(once("quantity")).alias("line_units"),
        F.sum(once("item_total")).alias("line_revenue"),
        F.count(once("item_total")).alias("line_priced"),
        F.sum(once("rating")).alias("line_ratings"),
        F.count(once("rating")).alias("line_rated"),
        F.sum("quantity").alias("units"),
        F.sum("item_total").alias("revenue"),
    )


def category_performance(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Fulfilled orders, units, revenue, line value, rating and order value per category.

    An order counts once in every category it touches.
    """
    g = category_orders(items, products, orders).where(fulfilled()).groupBy("category").agg(
        F.sum("sold_orders").alias("total_orders"),
        F.sum("line_units").alias("units_sold"),
        F.sum("line_revenue").alias("_rev"),
        ratio_r(F.sum("line_revenue"), F.sum("line_priced")).alias("avg_item_value"),
        ratio_r(F.sum("line_ratings"), F.sum("line_rated")).alias("avg_rating"),
    )
    return g.select(
        "category",
        "total_orders",
        "units_sold",
        round_r("_rev", 0).alias("total_revenue"),
        "avg_item_value",
        "avg_rating",
        ratio_r(F.col("_rev"), F.col("total_orders")).alias("avg_order_value"),
    ).orderBy(F.desc_nulls_last("total_revenue"), *key_order("category"))


def rating_band_sales(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    contiguous: bool = False,
    integer_avg: bool = True,
) -> DataFrame:
    """Fulfilled sales per rating band: products sold, units, units per line, revenue.

    The default bands leave ratings between 3.9 and 4.0 and between 4.4 and 4.5
    unbanded, together with unrated products; contiguous=True closes them. Units per line
    are an integer mean, or with integer_avg=False the mean rounded to two places.
    """
    per_product = _with_catalogue(fulfilled_sales(items, orders), products)
    bands = RATING_BANDS_CONTIGUOUS if contiguous else RATING_BANDS
    banded = per_product.withColumn("rating_category", band(F.col("rating"), bands))
    g = banded.groupBy("rating_category").agg(
        F.count(F.lit(1)).alias("num_products"),
        F.sum("_units").alias("total_units_sold"),
        F.sum("_qty_lines").alias("_qty_lines"),
        F.sum("_rev").alias("_rev"),
    )
    return g.select(
        "rating_category",
        "num_products",
        "total_units_sold",
        count_mean(F.col("total_units_sold"), F.col("_qty_lines"), integer_avg).alias("avg_units_per_product"),
        round_r("_rev", 0).alias("total_revenue"),
    ).orderBy(F.desc_nulls_last("total_revenue"), *key_order("rating_category"))


def rating_band_sales_contiguous(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Rating band sales with closed bands; only unrated products fall outside."""
    return rating_band_sales(items, products, orders, contiguous=True)


def _group_line_measures(items: DataFrame, products: DataFrame, keys: list[str]) -> DataFrame:
    per_product = _with_catalogue(_product_sales(items), products, *keys)
    g = _line_measures(per_product.groupBy(*keys))
    return g.select(
        *keys,
        F.round("_rev", 0).alias("_rounded"),
        round_r("_rev", 0).alias("total_revenue"),
        ratio_r(F.col("_rev"), F.col("_priced")).alias("avg_item_value"),
        ratio_r(F.col("_rating_sum"), F.col("_rated_lines")).alias("avg_rating"),
    )


def brand_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, mean line value and line-weighted rating per brand, all statuses."""
    g = _group_line_measures(items, products, ["brand"])
    return g.orderBy(F.desc_nulls_last("_rounded"), *key_order("brand")).drop("_rounded")


def top_products(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n (name, category) pairs with most rounded line revenue, all statuses."""
    g = _group_line_measures(items, products, ["product_name", "category"])
    return top_n(
        g, [F.desc_nulls_last("_rounded"), *key_order("product_name", "category")], n
    ).select("product_name", "total_revenue", "avg_item_value", "avg_rating", "category")


def top_product_category_mix(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """How the n top revenue products spread over categories."""
    counts = top_products(items, products, n).groupBy("category").agg(
        F.count(F.lit(1)).alias("num_products")
    )
    return with_share_of_few(counts, "num_products", "pct").orderBy(
        F.desc("num_products"), *key_order("category")
    )


def rating_sales_correlation(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Pearson correlation of rating with fulfilled units and revenue over rated products.

    Unsold rated products count with 0 units and 0 revenue. A constant variable
    or fewer than two products gives NULL.
    """
    sales = fulfilled_sales(items, orders)
    rated = products.where(F.col("rating").isNotNull()).select("product_id", "rating")
    per_product = rated.join(sales, "product_id", "left").select(
        F.col("rating").cast("double").alias("r"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("double").alias("u"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("v"),
    )

    def corr(a: str, b: str):
        return F.try_divide(
            F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)
        )

    return per_product.agg(
        F.count(F.lit(1)).alias("num_products"),
        corr("r", "u").alias("corr_rating_units"),
        corr("r", "v").alias("corr_rating_revenue"),
    )


def top_products_per_category(
    items: DataFrame, products: DataFrame, orders: DataFrame, n: int = 3
) -> DataFrame:
    """The n best selling products of each category by fulfilled line revenue.

    The rank filter lets Spark keep only the top rows of each category per
    partition before the shuffle.
    """
    sales = fulfilled_sales(items, orders).join(
        products.select("product_id", "product_name", "category"), "product_id", "inner"
    )
    ranked = top_per_group(
        sales.select(
            "category",
            "product_id",
            "product_name",
            F.col("_rev").cast("decimal(38,2)").alias("revenue"),
            F.col("_units").alias("units"),
        ),
        ["category"],
        [F.desc_nulls_last("revenue"), F.asc("product_id")],
        n,
        "product_rank",
    )
    return ranked.select(
        "category",
        F.col("product_rank").cast("int"),
        "product_id",
        "product_name",
        "revenue",
        "units",
    ).orderBy(F.col("category").asc_nulls_first(), "product_rank")


def return_rate_by_category(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Share of the orders touching each category that were returned or cancelled."""
    lost = lambda status: F.sum(F.when(status_is(status), F.col("orders")).otherwise(0))
    g = category_orders(items, products, orders).groupBy("category").agg(
        F.sum("orders").alias("orders"),
        lost("returned").alias("returned_orders"),
        lost("cancelled").alias("cancelled_orders"),
    )
    return g.select(
        "category",
        "orders",
        "returned_orders",
        "cancelled_orders",
        pct_r(F.col("returned_orders"), F.col("orders")).alias("return_rate_pct"),
        pct_r(F.col("returned_orders") + F.col("cancelled_orders"), F.col("orders")).alias(
            "lost_rate_pct"
        ),
    ).orderBy(F.desc("orders"), *key_order("category"))


def category_monthly_revenue(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Fulfilled line revenue, units and orders per category and calendar month."""
    return (
        category_orders(items, products, orders)
        .where(fulfilled() & F.col("year").isNotNull())
        .groupBy("category", "year", "month")
        .agg(
            exact_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("month_orders").alias("orders"),
        )
        .orderBy(F.col("category").asc_nulls_first(), "year", "month")
    )


_LINES = f"""
lines AS (
  SELECT i.*, p.category, p.rating, p.brand, p.product_name
  FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
  WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE {_sql.FULFILLED}))
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {_LINES},
g AS (SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity) AS units_sold,
             sum(item_total) AS rev, count(item_total) AS priced, sum(rating) AS rs, count(rating) AS rc
      FROM lines GROUP BY category)
SELECT category, total_orders, CAST(units_sold AS BIGINT) AS units_sold, {_sql.r('rev', 0)} AS total_revenue,
       {_sql.rdiv('rev', 'priced', 2, 1, n_money=True)} AS avg_item_value,
       {_sql.rdiv('rs', 'rc', 2, 1, n_money=True)} AS avg_rating,
       {_sql.rdiv('rev', 'total_orders', 2, 1, n_money=True)} AS avg_order_value
FROM g
"""

_RATING_BAND = """
WITH {lines},
b AS (SELECT CASE {cases} END AS rating_category, * FROM lines),
g AS (SELECT rating_category, count(DISTINCT product_id) AS num_products, sum(quantity) AS units,
             count(quantity) AS ql, sum(item_total) AS rev FROM b GROUP BY 1)
SELECT rating_category, num_products, CAST(units AS BIGINT) AS total_units_sold,
       CAST(CASE WHEN ql = 0 THEN NULL ELSE trunc(units / ql) END AS BIGINT) AS avg_units_per_product,
       {rev} AS total_revenue
FROM g
"""

RATING_BAND_SALES_SQL = _RATING_BAND.format(
    lines=_LINES,
    cases="WHEN rating < 3.0 THEN 'Low (<3.0)' WHEN rating BETWEEN 3.0 AND 3.9 THEN 'Medium (3.0-3.9)' "
    "WHEN rating BETWEEN 4.0 AND 4.4 THEN 'Good (4.0 - 4.4)' WHEN rating >= 4.5 THEN 'Excellent (4.5+)'",
    rev=_sql.r("rev", 0),
)

RATING_BAND_SALES_CONTIGUOUS_SQL = _RATING_BAND.format(
    lines=_LINES,
    cases="WHEN rating < 3.0 THEN 'Low (<3.0)' WHEN rating < 4.0 THEN 'Medium (3.0-3.9)' "
    "WHEN rating < 4.5 THEN 'Good (4.0 - 4.4)' WHEN rating >= 4.5 THEN 'Excellent (4.5+)'",
    rev=_sql.r("rev", 0),
)

_ALL_LINES = """
lines AS (SELECT i.*, p.category, p.rating, p.brand, p.product_name
          FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id)
"""

_GROUP_MEASURES = f"""
round(sum(item_total), 0) AS rounded, {_sql.r('sum(item_total)', 0)} AS total_revenue,
{_sql.mean('item_total')} AS avg_item_value,
{_sql.rdiv('sum(rating)', 'count(rating)', 2, 1, n_money=True)} AS avg_rating
"""

BRAND_REVENUE_SQL = f"""
WITH {_ALL_LINES}
SELECT brand, total_revenue, avg_item_value, avg_rating FROM (
  SELECT brand, {_GROUP_MEASURES} FROM lines GROUP BY brand)
"""

_TOP_PRODUCTS = f"""
top AS (
  SELECT product_name, category, {_GROUP_MEASURES} FROM lines GROUP BY product_name, category
  ORDER BY rounded DESC NULLS LAST, product_name ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 10)
"""

TOP_PRODUCTS_SQL = f"""
WITH {_ALL_LINES}, {_TOP_PRODUCTS}
SELECT product_name, total_revenue, avg_item_value, avg_rating, category FROM top
"""

TOP_PRODUCT_CATEGORY_MIX_SQL = f"""
WITH {_ALL_LINES}, {_TOP_PRODUCTS},
g AS (SELECT category, count(*) AS num_products FROM top GROUP BY category),
t AS (SELECT sum(num_products) AS total FROM g)
SELECT category, num_products, {_sql.pct('num_products', 'total')} AS pct FROM g, t
"""

RATING_SALES_CORRELATION_SQL = f"""
WITH s AS (
  SELECT i.product_id, sum(i.quantity) AS units, sum(i.item_total) AS rev
  FROM shop_order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE {_sql.FULFILLED})
  GROUP BY i.product_id),
p AS (
  SELECT CAST(p.rating AS DOUBLE) AS r, CAST(coalesce(s.units, 0) AS DOUBLE) AS u,
         CAST(coalesce(s.rev, 0) AS DOUBLE) AS v
  FROM shop_products p LEFT JOIN s ON s.product_id = p.product_id WHERE p.rating IS NOT NULL)
SELECT count(*) AS num_products,
       covar_samp(r, u) / NULLIF(stddev_samp(r) * stddev_samp(u), 0) AS corr_rating_units,
       covar_samp(r, v) / NULLIF(stddev_samp(r) * stddev_samp(v), 0) AS corr_rating_revenue
FROM p
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_LINES},
g AS (SELECT category, product_id, product_name, CAST(sum(item_total) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units FROM lines GROUP BY category, product_id, product_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id)
                     AS INTEGER) AS product_rank FROM g)
SELECT category, product_rank, product_id, product_name, revenue, units FROM r WHERE product_rank <= 3
"""

RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH l AS (
  SELECT DISTINCT p.category, o.order_id, o.order_status
  FROM shop_order_items i JOIN shop_products p ON i.product_id = p.product_id
  JOIN shop_orders o ON o.order_id = i.order_id),
g AS (SELECT category, count(*) AS orders,
             count(*) FILTER (WHERE order_status = 'returned') AS returned_orders,
             count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders
      FROM l GROUP BY category)
SELECT category, orders, returned_orders, cancelled_orders,
       {_sql.pct('returned_orders', 'orders')} AS return_rate_pct,
       {_sql.pct('returned_orders + cancelled_orders', 'orders')} AS lost_rate_pct
FROM g
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT p.category, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(sum(i.item_total) AS DECIMAL(38,2)) AS revenue, CAST(sum(i.quantity) AS BIGINT) AS units,
       count(DISTINCT i.order_id) AS orders
FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
WHERE o.{_sql.FULFILLED} AND o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""
