"""Daily order volume forecast per region, used to book carrier capacity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import DateRange
from lanewise.functions.arithmetic import coalesce_zero, ratio
from lanewise.functions.dates import period_starts, in_date_range
from lanewise.sources.scratch import materialize
from lanewise.sources.warehouse import read_orders

FORECAST_PERIOD = DateRange(date(2026, 6, 1), date(2026, 6, 28))

# Both are whole weeks, so the date ranges being compared contain the same weekdays.
_LEVEL_DAYS = 13 * 7
_YEAR_DAYS = 52 * 7
# Pseudo-count for additive smoothing, which shrinks each factor towards 1.
_PRIOR_ORDERS = 30


def _lookback_range(end_exclusive: date, days: int) -> DateRange:
    return DateRange(
        end_exclusive - timedelta(days=days), end_exclusive - timedelta(days=1)
    )


def _prior_year_range(date_range: DateRange) -> DateRange:
    return DateRange(*(day - timedelta(days=_YEAR_DAYS) for day in date_range))


def _sum_orders_if(condition: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col("orders"))))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)


def regional_volume_forecast(
    fact: DataFrame, period: DateRange = FORECAST_PERIOD
) -> DataFrame:
    """Return forecast and actual orders per region and day of ``period``.

    The forecast uses only earlier orders. It is the region's daily mean over the last 13 weeks,
    times a weekday factor, times a seasonal factor (last year's change going into the same weeks).
    The factors are pooled across all regions to reduce noise for low-volume regions.
    """
    daily_orders = materialize(
        fact.dropna(subset="dest_region")
        .groupBy("dest_region", F.col("order_date").alias("date"))
        .agg(F.count("*").alias("orders"))
    )
    history = daily_orders.where(F.col("date") < F.lit(period.first))
    lookback = _lookback_range(period.first, _LEVEL_DAYS)
    seasonality = _compute_network_seasonality(history, lookback, period)
    regions = history.groupBy("dest_region").agg(
        _sum_orders_if(in_date_range("date", lookback)).alias("recent")
    )

    forecast_dates = F.explode(
        period_starts(F.lit(period.first), F.lit(period.last), "day")
    )
    level = ratio("recent", F.least(F.col("pattern.history_days"), F.lit(_LEVEL_DAYS)))
    forecast = (
        level * F.col("pattern.weekdays")[F.weekday("date")] * F.col("pattern.season")
    )
    return (
        regions.withColumn("pattern", seasonality.scalar())
        .withColumn("date", forecast_dates)
        .join(daily_orders, ["dest_region", "date"], "left")
        .select(
            "dest_region",
            "date",
            coalesce_zero("orders").alias("actual_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _compute_network_seasonality(
    history: DataFrame, lookback: DateRange, period: DateRange
) -> DataFrame:
    """Return one struct with the days of history, seven weekday factors and the seasonal factor."""
    in_last_year = in_date_range("date", _lookback_range(period.first, _YEAR_DAYS))
    weekday_factors = [
        _smoothed_ratio(
            _sum_orders_if(in_last_year & (F.weekday("date") == day)),
            _sum_orders_if(in_last_year) / 7,
        )
        for day in range(7)
    ]
    prior_lookback = _prior_year_range(lookback)
    horizon_days = (period.last - period.first).days + 1
    seasonal_factor = _smoothed_ratio(
        _sum_orders_if(in_date_range("date", _prior_year_range(period))),
        _sum_orders_if(in_date_range("date", prior_lookback))
        * horizon_days
        / _LEVEL_DAYS,
    )
    return history.agg(
        F.struct(
            F.datediff(F.lit(period.first), F.min("date")).alias("history_days"),
            F.array(*weekday_factors).alias("weekdays"),
            F.when(F.min("date") <= F.lit(prior_lookback.first), seasonal_factor)
            .otherwise(1.0)
            .alias("season"),
        )
    )


def run_regional_volume_forecast(
    spark: SparkSession, data_dir: str, period: DateRange = FORECAST_PERIOD
) -> DataFrame:
    """Forecast each region's daily orders four weeks ahead."""
    return regional_volume_forecast(read_orders(spark, data_dir), period)
