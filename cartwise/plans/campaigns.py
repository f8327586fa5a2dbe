"""Whom to address: the audience of each e-mail campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.scopes import fulfilled
from cartwise.plans import _sql
from cartwise.plans.quality import normalized_email

# Days after their first order from which buyers get the second offer instead of product tips.
OFFER_AFTER_DAYS = 30
FIRST_ORDER_DISCOUNT = 15


def campaign_audience(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person to write to: those who never bought, and those who bought once.

    Accounts whose addresses differ only in case or surrounding spaces are one person, whose orders
    add up before they are counted. Someone with one order on each of two accounts is no
    one-time buyer.
    """
    per_user = orders.where(fulfilled()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.to_date(F.max("order_date")).alias("_last")
    )
    people = (
        users.select("user_id", normalized_email().alias("email_normalized"))
        .where(F.col("email_normalized") != "")
        .join(per_user, "user_id", "left")
        .groupBy("email_normalized")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("_orders"), F.lit(0)).alias("_orders"),
            F.max("_last").alias("_last"),
        )
    )
    as_of = orders.agg(F.to_date(F.max("order_date")).alias("_as_of"))
    never, once = F.col("_orders") == 0, (F.col("_orders") == 1) & F.col("_last").isNotNull()
    since = F.datediff("_as_of", "_last")
    later = F.when(since >= OFFER_AFTER_DAYS, "second_order_offer").otherwise("product_tips")
    return people.where(never | once).crossJoin(F.broadcast(as_of)).select(
        "email_normalized",
        F.when(never, "first_order_discount").otherwise(later).alias("campaign"),
        F.when(never, FIRST_ORDER_DISCOUNT).alias("discount_pct"),
        "accounts",
        since.alias("days_since_order"),
    )


CAMPAIGN_AUDIENCE_SQL = rf"""
WITH u AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized FROM shop_users),
p AS (SELECT email_normalized, count(DISTINCT u.user_id) AS accounts, count(order_id) AS n, max(order_date) AS last
      FROM u LEFT JOIN (SELECT * FROM shop_orders WHERE {_sql.FULFILLED}) o ON o.user_id = u.user_id
      WHERE email_normalized <> '' GROUP BY 1),
d AS (SELECT *, date_diff('day', CAST(last AS DATE), (SELECT CAST(max(order_date) AS DATE) FROM shop_orders)) AS days FROM p)
SELECT email_normalized,
       CASE WHEN n = 0 THEN 'first_order_discount' WHEN days >= 30 THEN 'second_order_offer' ELSE 'product_tips' END AS campaign,
       CASE WHEN n = 0 THEN 15 END AS discount_pct, accounts, CAST(days AS INTEGER) AS days_since_order
FROM d WHERE n = 0 OR (n = 1 AND last IS NOT NULL)
"""
