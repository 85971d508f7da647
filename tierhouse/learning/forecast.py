"""Daily revenue forecasts per country."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.numbers import TOTAL_TYPE
from tierhouse.scratch import cut_lineage


def revenue_forecast(
    orders: DataFrame,
    customers: DataFrame,
    first_day: date,
    days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Return forecast and actual daily revenue per country for `days` days from `first_day`.

    The forecast is a global day-of-week seasonality multiplied by the country's level. Both are
    medians over the `lookback_weeks` before `first_day`, which makes them robust to promotions and
    outages. As a result, a country with sales on fewer than half of its days is forecast as 0.
    `flat` is the baseline: the country's mean over the previous `days` days. Orders from unknown
    customers are grouped under a null country.
    """
    series = cut_lineage(
        _daily_series(orders, customers, first_day, max(7 * lookback_weeks, days), days)
    )

    history = series.filter("offset < 0")
    weekday = F.pmod("offset", F.lit(7))
    daily_totals = history.groupBy("offset").agg(F.sum("actual").alias("total"))
    weekday_medians = dict(
        daily_totals.groupBy(weekday).agg(F.median("total")).collect()
    )
    seasonality = F.get(
        F.lit([max(weekday_medians.get(day, 0.0), 0.0) for day in range(7)]), weekday
    )

    country_window = Window.partitionBy("country")
    is_history = F.col("offset") < 0
    revenue = F.col("actual").cast("double")
    level = F.median(F.when(is_history, F.try_divide(revenue, seasonality))).over(
        country_window
    )
    baseline = F.avg(F.when(F.col("offset").between(-days, -1), revenue)).over(
        country_window
    )
    return (
        series.withColumns(
            {"forecast": F.zeroifnull(level) * seasonality, "flat": baseline}
        )
        .filter(~is_history)
        .withColumn("forecast_date", F.date_add(F.lit(first_day), "offset"))
        .select("country", "forecast_date", "forecast", "actual", "flat")
    )


def _daily_series(
    orders: DataFrame,
    customers: DataFrame,
    first_day: date,
    lookback_days: int,
    days: int,
) -> DataFrame:
    """Return daily `actual` revenue per country, indexed by `offset` in days from `first_day`.

    Only countries with an order before `first_day` are included. Missing days are filled with 0.
    """
    offset = F.datediff("order_date", F.lit(first_day))
    # Orders before the lookback window only establish that a country exists, so clamp them to one
    # offset. This limits each customer or country to at most one row per day of the series.
    customer_revenue = (
        orders.filter(offset < days)
        .groupBy(
            "customer_id", F.greatest(offset, F.lit(-lookback_days - 1)).alias("offset")
        )
        .agg(F.sum("amount").alias("revenue"))
    )
    return (
        customer_revenue.join(
            customers.select("customer_id", "country"), "customer_id", "left"
        )
        .groupBy("country", "offset")
        .agg(F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))
        .groupBy("country")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(offset, revenue))) AS by_offset"
            )
        )
        .filter("array_min(map_keys(by_offset)) < 0")
        .selectExpr("*", f"explode(sequence({-lookback_days}, {days - 1})) AS offset")
        .selectExpr("country", "offset", "zeroifnull(by_offset[offset]) AS actual")
    )


@dataclass(frozen=True)
class ForecastError:
    """Total absolute error of the forecast and of the flat baseline over the holdout period."""

    forecast: float
    flat: float


def evaluate_forecast(forecasts: DataFrame) -> ForecastError:
    """Evaluate the output of `revenue_forecast` against actual revenue."""
    error_exprs = (
        f"zeroifnull(sum(abs({name} - actual)))" for name in ("forecast", "flat")
    )
    return ForecastError(*forecasts.selectExpr(*error_exprs).first())
