"""Series shaping: 24-hour grids, gap-free day ranges, yesterday/today pivots,
and day-over-day change.

Grids are generated from bounds Spark derives from the data (24 hours, or the
days between the first and last day), so their size is bounded by the
calendar, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent_change


def hours(spark: SparkSession) -> DataFrame:
    """The 24 hours ``'00'``..``'23'`` as column ``hour``."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def hour_fill(spark: SparkSession, series: DataFrame, fill: dict[str, Column]) -> DataFrame:
    """Align a per-hour series to all 24 hours; missing hours take ``fill`` values.

    ``series`` has at most 24 rows, so the join never grows with the data.
    """
    filled = hours(spark).join(series, "hour", "left")
    return filled.select(
        "hour", *[F.coalesce(F.col(name), value).alias(name) for name, value in fill.items()]
    ).orderBy("hour")


def fill_days(per_day: DataFrame, fill: dict[str, Column], column: str = "day") -> DataFrame:
    """Align a table with one row per day to every calendar day between its first and
    last day; missing days take ``fill``.

    Each row stands for its own day and those up to the next row's, so the work
    grows with the number of days, and the rows behind ``per_day`` are computed
    once, which a grid joined back to it would not guarantee under adaptive
    execution. The window runs in one task, over one row per day.
    """
    until = F.coalesce(F.date_sub(F.lead(column).over(Window.orderBy(column)), 1), F.col(column))
    days = per_day.where(F.col(column).isNotNull()).select(column, *fill, until.alias("_until")).select(
        F.explode(F.sequence(column, "_until", F.expr("interval 1 day"))).alias("_day"), column, *fill)
    own = F.col("_day") == F.col(column)
    return days.select(F.col("_day").alias(column), *[
        F.coalesce(F.when(own, F.col(name)), value).alias(name) for name, value in fill.items()])


def fill_day_hours(per_day_hour: DataFrame, fill: dict[str, Column]) -> DataFrame:
    """Align a ``(day, hour)`` table to 24 hours of every day between its first and
    last day; missing cells take ``fill``."""
    hours_of_day = per_day_hour.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct(*fill)))).alias("_hours"))
    days = fill_days(hours_of_day, {"_hours": F.lit(None)})
    cells = days.select("day", "_hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        "day", "_hours", F.lpad(F.col("_h").cast("string"), 2, "0").alias("hour"))
    found = F.element_at(F.col("_hours"), F.col("hour"))
    return cells.select("day", "hour", *[F.coalesce(found[name], value).alias(name) for name, value in fill.items()])


def with_change_pct(per_day: DataFrame, value: str, column: str = "day",
                    name: str = "change_pct") -> DataFrame:
    """Add the percent change of ``value`` on the previous row by ``column``.

    The window has no partition key: it runs in one task over one row per
    day, a table whose size is the number of days, not of events.
    """
    order = Window.orderBy(column)
    return per_day.withColumn(name, percent_change(F.col(value), F.lag(value).over(order)))


def yesterday_today(per_day_hour: DataFrame, day: str, value: str, zero: Column) -> DataFrame:
    """Pivot ``(day, hour, value)`` rows of the day before ``day`` and of ``day``
    into ``(hour, yesterday, today)``; a missing side is ``zero``."""
    target = F.to_date(F.lit(day))
    side = (F.when(F.col("day") == target, F.lit("today"))
            .when(F.col("day") == F.date_sub(target, 1), F.lit("yesterday")))
    tagged = per_day_hour.withColumn("_side", side).where(F.col("_side").isNotNull())
    pivoted = tagged.groupBy("hour").pivot("_side", ["yesterday", "today"]).agg(F.sum(value))
    return pivoted.select(
        "hour",
        F.coalesce(F.col("yesterday"), zero).alias("yesterday"),
        F.coalesce(F.col("today"), zero).alias("today"),
    ).orderBy("hour")
