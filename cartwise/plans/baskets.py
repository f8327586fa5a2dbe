"""What is bought together: companions of each product, and tips for each buyer.

A basket is the set of known products on one fulfilled order. Its products are paired within the
row that holds the basket, so that lines are shuffled once and pairs arrive already counted. Very large
baskets are cut into blocks first, and pairs of blocks are dealt over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.scopes import fulfilled
from cartwise.operators.ranking import top_per_group
from cartwise.operators.skew import frequent_keys, spread_join
from cartwise.plans import _sql

# Products of a basket that one row pairs with as many others.
BLOCK = 500


def baskets(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """order_id, user_id and the distinct known products, sorted, of each fulfilled order that has any."""
    known = spread_join(
        items.select("order_id", "product_id"),
        products.select("product_id"),
        "product_id",
        frequent_keys(items, "product_id"),
        "left_semi",
    )
    return _sets(known, orders)


def _sets(lines: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.where(fulfilled()).select("order_id", "user_id")
    return (
        lines.join(buyers, "order_id")
        .groupBy("order_id", "user_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    )


def pair_counts(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Baskets that hold both a and b, for a <= b; for a = b, the baskets that hold a."""
    whole = sets.where(F.size("products") <= block).select(
        F.col("products").alias("left"), F.col("products").alias("right")
    )
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    blocks = sets.where(F.size("products") > block).select(
        F.transform(starts, lambda at: F.slice("products", at, block)).alias("blocks")
    )
    cut = (
        blocks.select("blocks", F.posexplode("blocks").alias("at", "left"))
        .select("left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
        .repartition("left", "right")
    )
    firsts = whole.unionByName(cut).select(F.explode("left").alias("a"), "right")
    return (
        firsts.select("a", F.explode("right").alias("b"))
        .where(F.col("a") <= F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def _companions(counts: DataFrame, alone: DataFrame, n: int) -> DataFrame:
    """The n companions of each product from pair_counts(); alone are the rows in which a is b, of those to choose from."""
    ways = F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("c")), F.struct(F.col("b").alias("p"), F.col("a").alias("c")))
    both = counts.where(F.col("a") < F.col("b")).select(F.explode(ways).alias("w"), "together")
    weighed = both.select(
        F.col("w.p").alias("product_id"), F.col("w.c").alias("companion_id"), F.col("together").alias("orders_together")
    ).join(alone.select(F.col("a").alias("companion_id"), F.col("together").alias("companion_orders")), "companion_id")
    order = [F.desc("orders_together"), F.asc("companion_orders"), F.asc("companion_id")]
    return top_per_group(weighed, ["product_id"], order, n, "companion_rank")


def frequently_bought_together(
    items: DataFrame, orders: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """The n products that share most fulfilled orders with each product.

    Of equally frequent companions the one in fewer orders comes first, as it says more. lift is how
    many times more often the two meet than if they were bought independently.
    """
    sets = baskets(items, orders, products)
    counts = pair_counts(sets)
    alone = counts.where(F.col("a") == F.col("b"))
    own = alone.select(F.col("a").alias("product_id"), F.col("together").alias("_own"))
    # Counted from the products, so that Spark reuses the shuffle behind the pairs.
    total = sets.agg(F.count_if(F.size("products") > 0).cast("double").alias("_baskets"))
    return (
        _companions(counts, alone, n)
        .join(own, "product_id")
        .crossJoin(F.broadcast(total))
        .select(
            "product_id",
            F.col("companion_rank").cast("int").alias("companion_rank"),
            "companion_id",
            "orders_together",
            "companion_orders",
            (F.col("orders_together") * F.col("_baskets") / (F.col("_own").cast("double") * F.col("companion_orders"))).alias("lift"),
        )
    )


def product_recommendations(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    n: int = 5,
    companions: int = 10,
) -> DataFrame:
    """The n products for each user that go best with what the user bought, without what they bought.

    Each product is listed as a companion of itself, with no weight. So the sum over a user's
    purchases shows by itself which of the candidates were bought.

    Unknown products are dropped once the pairs are counted: by then each is a few rows, not many order lines.
    """
    sets = _sets(items.select("order_id", "product_id"), orders)
    known = products.select("product_id")
    counts = pair_counts(sets)
    alone = counts.where(F.col("a") == F.col("b")).join(known.withColumnRenamed("product_id", "a"), "a", "left_semi")
    itself = alone.select(
        F.col("a").alias("product_id"), F.col("a").alias("tip"), F.lit(0).cast("bigint").alias("weight")
    )
    tips = _companions(counts, alone, companions).join(known, "product_id", "left_semi").select(
        "product_id", F.col("companion_id").alias("tip"), F.col("orders_together").alias("weight")
    ).unionByName(itself)
    bought = sets.select("user_id", F.explode("products").alias("product_id"))
    scored = (
        spread_join(bought, tips, "product_id", frequent_keys(items, "product_id"), "inner", distinct=True)
        .groupBy("user_id", F.col("tip").alias("product_id"))
        .agg(F.sum("weight").alias("score"), F.max(F.col("tip") == F.col("product_id")).alias("_bought"))
        .where(~F.col("_bought"))
    )
    best = top_per_group(scored, ["user_id"], [F.desc("score"), F.asc("product_id")], n, "recommendation_rank")
    return best.join(users.select("user_id"), "user_id", "left_semi").select(
        "user_id", F.col("recommendation_rank").cast("int").alias("recommendation_rank"), "product_id", "score"
    )


_COMPANIONS = f"""
b AS (SELECT DISTINCT i.order_id, o.user_id, i.product_id
      FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id
      WHERE {_sql.FULFILLED} AND i.product_id IN (SELECT product_id FROM shop_products)),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
c AS (SELECT p.*, n.baskets AS companion_orders,
             row_number() OVER (PARTITION BY p.product_id
                                ORDER BY orders_together DESC, n.baskets, companion_id) AS companion_rank
      FROM p JOIN n ON n.product_id = p.companion_id QUALIFY companion_rank <= 10)
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH {_COMPANIONS}
SELECT c.product_id, CAST(companion_rank AS INTEGER) AS companion_rank, companion_id, orders_together, companion_orders,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (n.baskets * companion_orders) AS lift
FROM c JOIN n ON n.product_id = c.product_id
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {_COMPANIONS},
u AS (SELECT DISTINCT user_id, product_id FROM b WHERE user_id IN (SELECT user_id FROM shop_users)),
s AS (SELECT u.user_id, c.companion_id AS product_id, CAST(sum(c.orders_together) AS BIGINT) AS score
      FROM u JOIN c ON c.product_id = u.product_id GROUP BY ALL),
f AS (SELECT s.* FROM s ANTI JOIN u ON u.user_id = s.user_id AND u.product_id = s.product_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER)
       AS recommendation_rank, product_id, score
FROM f QUALIFY recommendation_rank <= 5
"""
