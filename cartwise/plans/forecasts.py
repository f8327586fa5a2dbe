"""Forecasts fitted on the order history, each with a backtest that never sees what it predicts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.scopes import fulfilled

# What is known of a buyer at the cutoff.
VALUE_FEATURES = [
    "log_orders", "log_recent_orders", "log_latest_orders", "log_spend", "log_recent_spend", "log_order_value", "log_recency", "log_tenure",
]
# Earlier horizons from which the model learns.
PERIODS_LEARNT = 3


def _log(value: Column) -> Column:
    """log(1 + x), with negative and missing amounts as nothing."""
    return F.log1p(F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0)))


def value_frame(users: DataFrame, orders: DataFrame, horizon_days: int = 90, periods: int = PERIODS_LEARNT) -> DataFrame:
    """Per past buyer and period: what is known at the period's start, and the spend from then on.

    Period 0 runs from its cutoff, horizon_days before the last order's date, to the end of the history; each
    further period is one horizon earlier, and ends where the one after it starts. Features come from fulfilled orders dated
    before the period alone. All periods are summed in one pass over the orders.
    """
    as_of = orders.agg(F.to_date(F.max("order_date")).alias("_as_of"))
    sold = orders.where(fulfilled() & F.col("order_date").isNotNull()).crossJoin(F.broadcast(as_of)).select(
        "user_id",
        "total_amount",
        F.datediff(F.to_date("order_date"), F.date_sub("_as_of", horizon_days)).alias("_day"),
        F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("period"),
    )
    dated = sold.withColumn("_at", F.col("_day") + F.col("period") * horizon_days).where(
        (F.col("period") == 0) | (F.col("_at") < horizon_days)
    )
    old = F.col("_at") < 0
    within = lambda days: F.col("_at").between(-days, -1)
    spent = lambda when: F.sum(F.when(when, F.col("total_amount")))
    per_user = dated.groupBy("user_id", "period").agg(
        F.count_if(old).alias("_orders"),
        F.count_if(within(horizon_days)).alias("_recent"),
        F.count_if(within(horizon_days // 3)).alias("_latest"),
        spent(old).alias("_spend"),
        spent(within(horizon_days)).alias("_recent_spend"),
        F.max(F.when(old, F.col("_at"))).alias("_last"),
        F.min("_at").alias("_first"),
        F.coalesce(spent(~old), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )
    return per_user.where(F.col("_orders") > 0).join(users.select("user_id"), "user_id", "left_semi").select(
        "user_id",
        "period",
        _log(F.col("_orders")).alias("log_orders"),
        _log(F.col("_recent")).alias("log_recent_orders"),
        _log(F.col("_latest")).alias("log_latest_orders"),
        _log(F.col("_spend")).alias("log_spend"),
        _log(F.col("_recent_spend")).alias("log_recent_spend"),
        _log(F.col("_spend").cast("double") / F.col("_orders")).alias("log_order_value"),
        _log(-F.col("_last")).alias("log_recency"),
        _log(-F.col("_first")).alias("log_tenure"),
        "spend",
    )


def customer_value_forecast(users: DataFrame, orders: DataFrame, horizon_days: int = 90, seed: int = 7) -> DataFrame:
    """Predicted and actual spend of every past buyer in the last horizon_days of the history.

    Most buyers spend nothing in a quarter and a few spend much. A forest of regression trees predicts the mean
    spend of buyers with a like history, zeros included, so it is never negative nor beyond what was seen.
    It learns from the quarters before the cutoff. Where these hold no buyer, everyone gets 0.
    """
    frame = VectorAssembler(inputCols=VALUE_FEATURES, outputCol="features").transform(value_frame(users, orders, horizon_days))
    now = frame.where(F.col("period") == 0)
    # Whole amounts add up to the same in any order, and the forest draws its samples by place in the
    # data, so the same history gives the same forest whatever came after it.
    past = frame.where(F.col("period") > 0).select(
        "user_id", "period", "features", F.greatest(F.round(F.col("spend").cast("double")), F.lit(0.0)).alias("label")
    )
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    past = past.repartition(tasks, "user_id").sortWithinPartitions("user_id", "period")
    if past.isEmpty():
        return now.select("user_id", F.lit(0.0).alias("predicted_spend"), F.col("spend").alias("actual_spend"))
    forest = RandomForestRegressor(numTrees=50, maxDepth=6, minInstancesPerNode=20, seed=seed).fit(past)
    return forest.transform(now).select("user_id", F.col("prediction").alias("predicted_spend"), F.col("spend").alias("actual_spend"))


def product_demand_forecast(
    products: DataFrame, orders: DataFrame, items: DataFrame, horizon_days: int = 30, periods: int = 6
) -> DataFrame:
    """Units of each product in the last horizon, as they would have been predicted, and in the next one.

    A single month says little about a product that sells a few units, so its share of sales comes from several months.
    How much sells in all comes from the latest two, which follow the trend. The backtest uses no order dated
    after its cutoff; the forecast is the same rule one horizon later.
    """
    as_of = orders.agg(F.to_date(F.max("order_date")).alias("_as_of"))
    sold = orders.where(fulfilled() & F.col("order_date").isNotNull()).crossJoin(F.broadcast(as_of)).select(
        "order_id", F.floor(F.datediff("_as_of", F.to_date("order_date")) / horizon_days).cast("int").alias("_ago")
    )
    units = items.join(sold.where(F.col("_ago") <= periods), "order_id").groupBy("product_id", "_ago").agg(
        F.sum("quantity").cast("bigint").alias("_units")
    )
    within = lambda first, last: F.coalesce(F.sum(F.when(F.col("_ago").between(first, last), F.col("_units"))), F.lit(0))
    recent = 2

    def windows() -> list[Column]:
        return [
            within(0, 0).alias("actual_units"),
            within(1, periods).alias("_before"),
            within(1, recent).alias("_latest_before"),
            within(0, periods - 1).alias("_now"),
            within(0, recent - 1).alias("_latest_now"),
        ]

    per_product = units.groupBy("product_id").agg(*windows())
    totals = units.agg(*[w.alias(f"_all_{i}") for i, w in enumerate(windows())])
    level = lambda latest, long: F.coalesce(F.try_divide(F.greatest(F.col(latest), F.lit(0)) / recent, F.col(long)), F.lit(0.0))
    expected = lambda own, rate: F.greatest(F.coalesce(own, F.lit(0)), F.lit(0)).cast("double") * rate
    return (
        products.select("product_id")
        .join(per_product, "product_id", "left")
        .crossJoin(F.broadcast(totals))
        .select(
            "product_id",
            F.coalesce("actual_units", F.lit(0)).alias("actual_units"),
            expected(F.col("_before"), level("_all_2", "_all_1")).alias("backtest_units"),
            expected(F.col("_now"), level("_all_4", "_all_3")).alias("forecast_units"),
        )
    )
