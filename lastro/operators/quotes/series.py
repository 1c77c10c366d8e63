"""Per-series price reports. A series has one row per day, which bounds each window partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    product,
    regr_intercept,
    regr_slope,
    row_number,
    year,
)

from lastro.functions.periods import projection_dates
from lastro.markets import PERCENT
from lastro.operators.quotes.prices import (
    growth_factor,
    get_market_prices,
    get_usable_quotes,
)
from lastro.operators.timeline import valid_until
from lastro.schemas import SERIES_KEY


def series_date_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("quote_date")


def latest_quotes(quotations: DataFrame, as_of: date) -> DataFrame:
    """Return each series' latest usable quote with its age and change from the previous quote."""
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("quote_date"))
    ranked = get_usable_quotes(quotations, as_of).withColumn(
        "rank", row_number().over(latest_first)
    )
    previous_value = lead("quote_value").over(latest_first)
    with_previous = ranked.filter(col("rank") <= 2).select(
        *SERIES_KEY,
        "quote_date",
        "quote_value",
        lead("quote_date").over(latest_first).alias("previous_date"),
        previous_value.alias("previous_value"),
        (100 * (col("quote_value") - previous_value) / previous_value).alias(
            "change_pct"
        ),
        datediff(lit(as_of), "quote_date").alias("age_days"),
        "rank",
    )
    return with_previous.filter(col("rank") == 1).drop("rank")


def find_gaps(quotations: DataFrame, as_of: date, min_days: int = 5) -> DataFrame:
    """Find gaps of at least `min_days` in usable prices. `is_open` flags gaps reaching `as_of`."""
    gap_end = valid_until(SERIES_KEY, "quote_date", lit(as_of))
    gaps = get_market_prices(quotations, as_of).select(
        *SERIES_KEY,
        date_add("quote_date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "quote_date").alias("missing_days"),
        (gap_end == as_of).alias("is_open"),
        col("quote_value").alias("value_before"),
    )
    return gaps.filter(col("missing_days") >= min_days)


def compute_compounded_rates(quotations: DataFrame) -> DataFrame:
    """Compound monthly interest rates since inception and year to date."""
    rates = quotations.filter(
        (col("currency") == PERCENT) & col("quote_value").isNotNull()
    )
    cumulative_window = Window.partitionBy("asset").orderBy("quote_date")
    ytd_window = Window.partitionBy("asset", year("quote_date")).orderBy("quote_date")
    growth = product(growth_factor())
    return rates.select(
        "asset",
        "quote_date",
        col("quote_value").alias("monthly_rate"),
        growth.over(cumulative_window).alias("growth_index"),
        (100 * (growth.over(ytd_window) - 1)).alias("year_to_date_pct"),
    )


def project_trends(quotations: DataFrame, as_of: date) -> DataFrame:
    """Extrapolate each series' least-squares trend to year end and 3, 5 and 10 years ahead."""
    day_offset = datediff("quote_date", lit(as_of))
    per_series = get_market_prices(quotations, as_of).groupBy(*SERIES_KEY)
    trends = per_series.agg(
        count("*").alias("points"),
        regr_slope("quote_value", day_offset).alias("slope_per_day"),
        regr_intercept("quote_value", day_offset).alias("value_today"),
    )
    targets = trends.filter(col("points") >= 2).withColumn(
        "target_date", explode(projection_dates(as_of))
    )
    projected_change = col("slope_per_day") * datediff("target_date", lit(as_of))
    projected_value = (col("value_today") + projected_change).alias("projected_value")
    return targets.select(
        *SERIES_KEY, "target_date", "points", "slope_per_day", projected_value
    )
