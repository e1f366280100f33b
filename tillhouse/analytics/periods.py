"""Date range helpers. Reports use the latest order date as their as-of date, never the system clock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode, sequence

from tillhouse.functions.times import to_day


def last_day(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery."""
    return orders.select(F.max(to_day("created_at"))).scalar()


def with_age(orders: DataFrame) -> DataFrame:
    """Add ``age``, the number of calendar days between each order and the latest order."""
    return orders.withColumn("age", datediff(last_day(orders), to_day("created_at")))


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing date in the range of a DataFrame with one row per ``day``."""
    date_range = daily.select(sequence(F.min("day"), F.max("day")).alias("days"))
    return date_range.select(explode("days").alias("day")).join(daily, "day", "left")
