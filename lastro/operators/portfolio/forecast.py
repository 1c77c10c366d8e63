"""Net worth forecasts based on each user's recorded monthly balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_percentile,
    array,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    median,
    try_divide,
)

from lastro.functions.amounts import exact_sum, zero_if_null
from lastro.functions.periods import month_number

MIN_TRAINING_MONTHS = 6

# Weight of the population trend, as an equivalent number of a user's own monthly changes.
_PRIOR_WEIGHT = 2


def compute_monthly_totals(allocations: DataFrame) -> DataFrame:
    """Compute each user's `total` for every month with a non-null amount."""
    grouped = allocations.dropna(subset=["amount"]).groupBy("user_id", "year_month")
    return grouped.agg(exact_sum("amount").alias("total"))


def forecast_net_worth(
    allocations: DataFrame,
    first_month: date,
    horizon_months: int = 12,
    max_relative_trend: float = 0.1,
) -> DataFrame:
    """Return forecasts and actuals from `first_month` onward, training on earlier months.

    Net worth grows mostly through regular saving, so the last total is extrapolated linearly.
    A user's trend is their median monthly change, which is robust to months with a missing
    asset class. It is shrunk toward the mean relative trend of all users, with more shrinkage for
    shorter histories. Each user's input to that mean is clipped to +/- `max_relative_trend` of
    their net worth per month.
    """
    totals = compute_monthly_totals(allocations)
    user_window = Window.partitionBy("user_id").orderBy("year_month")
    month = month_number("year_month")
    total = col("total")
    monthly_change = try_divide(
        total - lag(total).over(user_window), month - lag(month).over(user_window)
    )
    user_stats = (
        totals.filter(col("year_month") < first_month)
        .withColumn("change", monthly_change)
        .groupBy("user_id")
        .agg(
            count("*").alias("months_seen"),
            F.max(month).alias("last_month"),
            max_by(total, "year_month").alias("last_total"),
            zero_if_null(median("change")).alias("own_pace"),
        )
        .filter(col("months_seen") >= MIN_TRAINING_MONTHS)
    )

    last_total = col("last_total")
    user_trend = col("own_pace")
    num_changes = col("months_seen") - 1
    limit = lit(max_relative_trend)
    relative_trend = greatest(least(user_trend / last_total, limit), -limit)
    mean_trend = try_divide(exact_sum(relative_trend), count("*"))
    population_trend = (
        user_stats.filter(last_total > 0).agg(zero_if_null(mean_trend)).scalar()
    )
    trend = (
        num_changes * user_trend + _PRIOR_WEIGHT * population_trend * F.abs(last_total)
    ) / (num_changes + _PRIOR_WEIGHT)

    forecast_months = array(
        *(
            add_months(lit(first_month), months_ahead)
            for months_ahead in range(horizon_months)
        )
    )
    actuals = totals.toDF("user_id", "forecast_month", "actual_total")
    months_ahead = month_number("forecast_month") - col("last_month")
    return (
        user_stats.withColumn("forecast_month", explode(forecast_months))
        .join(
            actuals.filter(col("forecast_month") >= first_month),
            actuals.columns[:2],
            "left",
        )
        .withColumn("forecast_total", last_total + trend * months_ahead)
        .select(
            "user_id", "forecast_month", "last_total", "actual_total", "forecast_total"
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecast and a last-value baseline."""
    actual = col("actual_total")
    median_errors = (
        approx_percentile(F.abs(col(prediction_col) - actual) / actual, 0.5).alias(name)
        for name, prediction_col in {
            "model_error": "forecast_total",
            "repeat_error": "last_total",
        }.items()
    )
    return forecasts.filter(actual > 0).agg(
        count("*").alias("months_tested"), *median_errors
    )
