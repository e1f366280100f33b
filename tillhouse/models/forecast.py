"""Forecast daily category demand as the product of recent level, yearly seasonality and shop-wide weekly seasonality.

The level and yearly seasonality use medians, so a bulk order does not inflate the forecast for the following weeks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lit,
    median,
    month,
    sequence,
    try_divide,
    weekday,
    when,
    year,
)

from tillhouse.analytics.periods import last_day, with_age
from tillhouse.functions.times import month_start
from tillhouse.operators.categories import get_product_category_names
from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop

HORIZON_DAYS = 28
LEVEL_DAYS = 56
# Smoothing constant added to each month's median daily units to dampen noise in low-volume categories.
SEASON_PRIOR_UNITS = 3


def backtest_demand(shop: Shop, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return actual and forecast daily units per category for the last ``horizon_days``, fitted on earlier days."""
    recent_days = horizon_days + LEVEL_DAYS
    daily_units = _aggregate_daily_units(shop, horizon_days)
    is_train = col("age") >= horizon_days
    daily_units = daily_units.join(
        _compute_weekly_seasonality(daily_units.where(is_train)), "weekday", "left"
    )
    daily_units = daily_units.withColumn(
        "steady", when(col("rhythm") > 0, col("units") / col("rhythm"))
    )

    recent = _with_yearly_seasonality(
        daily_units.where(col("age") < recent_days), daily_units.where(is_train)
    )
    level = median(when(is_train, col("steady") / col("season"))).over(
        Window.partitionBy("category_name")
    )
    forecast = greatest(level * col("season") * col("rhythm"), lit(0.0))
    holdout = recent.withColumn("forecast_units", forecast).where(~is_train)
    return holdout.select(
        "category_name", "day", col("units").alias("actual_units"), "forecast_units"
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily ordered units per category, backtested on the last four weeks of history."""
    return backtest_demand(Shop.open(spark, data_dir))


def _aggregate_daily_units(shop: Shop, min_days: int) -> DataFrame:
    """Sum ordered units per category and day, filling gaps with zero.

    The calendar goes back only to the first order, unless ``min_days`` requires more, because earlier days would be
    mistaken for zero demand.
    """
    orders = with_age(shop.shop_orders)
    lines = skew_join(
        shop.order_lines.drop("line_id"), orders.select("order_id", "age"), ["order_id"]
    )
    product_units = lines.groupBy("product_id", "age").agg(
        F.sum("quantity").alias("units")
    )
    grouped = product_units.join(
        get_product_category_names(shop), "product_id"
    ).groupBy("category_name", "age")
    max_age = orders.select(F.max("age")).scalar()
    categories = (
        shop.categories.select("category_name").distinct().withColumn("oldest", max_age)
    )
    ages = sequence(lit(0), greatest("oldest", lit(min_days - 1)))
    calendar = categories.dropna().select("category_name", explode(ages).alias("age"))
    daily_units = calendar.join(
        grouped.agg(F.sum("units").alias("units")), ["category_name", "age"], "left"
    ).fillna(0)
    daily_units = daily_units.withColumn(
        "day", date_sub(last_day(shop.shop_orders), "age")
    )
    return materialize(
        daily_units.withColumns(
            {"weekday": weekday("day"), "month": month_start("day")}
        )
    )


def _compute_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Return the ratio of each weekday's mean demand to the overall daily mean."""
    mean = try_divide(F.sum("units"), count("*"))
    by_weekday = history.groupBy("weekday").agg(mean.alias("mean"))
    weekday_factor = try_divide("mean", history.select(mean).scalar())
    return materialize(by_weekday.select("weekday", weekday_factor.alias("rhythm")))


def _with_yearly_seasonality(daily_units: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``season``: typical daily demand in the same month of prior years, or 1 if no prior year qualifies.

    A year qualifies only if the category had sales in every month that ``daily_units`` spans, so that year-over-year
    growth is not mistaken for seasonality.
    """
    baseline = when(
        F.sum("units") > 0, greatest(median("steady"), lit(0.0)) + SEASON_PRIOR_UNITS
    )
    baselines = (
        history.groupBy("category_name", col("month").alias("then"))
        .agg(baseline.alias("typical"))
        .dropna()
    )
    by_category = Window.partitionBy("category_name")
    months = (
        daily_units.select("category_name", "month")
        .distinct()
        .withColumn("wanted", count("*").over(by_category))
    )
    years_back = year("month") - year("then")
    seasonal_factors = (
        months.withColumn("of_year", month("month"))
        .join(
            baselines.withColumn("of_year", month("then")), ["category_name", "of_year"]
        )
        .where(years_back > 0)
        .withColumn(
            "known", count("*").over(Window.partitionBy("category_name", years_back))
        )
        .where(col("known") == col("wanted"))
        .groupBy("category_name", "month")
        .agg(avg("typical").alias("season"))
    )
    return daily_units.join(
        seasonal_factors, ["category_name", "month"], "left"
    ).fillna(1.0, ["season"])
