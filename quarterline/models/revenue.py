"""Forecast each issuer's next first-quarter revenue."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    last,
    lit,
    log,
    max_by,
    percentile_approx,
    when,
)

from quarterline.functions.facts import ASSETS, REVENUE
from quarterline.functions.numbers import binned_median
from quarterline.functions.periods import quarter_number
from quarterline.operators.documents import get_latest_amounts, read_filing_documents
from quarterline.sources.files import materialize

logger = logging.getLogger(__name__)

# Weight of an issuer's full-year turnover, as an equivalent number of first-quarter observations.
ALL_YEAR_WEIGHT = 0.5
# A value this many times above or below the issuer's median is assumed to be in the wrong unit.
OUTLIER_FACTOR = 10


class ForecastErrors(NamedTuple):
    """Median absolute log errors of the forecast and of the naive year-ago baseline."""

    forecast: float | None
    year_ago: float | None


def extract_revenue_and_assets(documents: DataFrame) -> DataFrame:
    """Return year-to-date `revenue` and `assets` per ticker and period, or null if not positive."""
    fact_keys = {"revenue": REVENUE, "assets": ASSETS}
    return get_latest_amounts(documents, fact_keys).select(
        "ticker",
        col("tahun").try_cast("int").alias("year"),
        quarter_number().alias("quarter"),
        *(when(col(name) > 0, col(name)).alias(name) for name in fact_keys),
    )


def _nullify_outliers(log_value: Column) -> Column:
    median = percentile_approx(log_value, 0.5).over(Window.partitionBy("ticker"))
    return when(F.abs(log_value - median) < math.log(OUTLIER_FACTOR), log_value)


def forecast_first_quarter(financials: DataFrame, year: int) -> DataFrame:
    """Return each ticker's `predicted_revenue` for Q1 (TW1) of `year`; null without prior revenue.

    Revenue is modelled in log space as size times asset turnover. Size is the last reported assets,
    extrapolated at the market growth rate. Seasonality varies by issuer, so turnover is the
    issuer's Q1 average, shrunk towards its full-year average. Each issuer has one row per period,
    so the window partitions are small.
    """
    time = col("time")
    quarter = col("quarter")
    log_run_rate = col("pace")
    running_window = Window.partitionBy("ticker").orderBy(time)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = financials.filter(col("year") < year).select(
        "ticker",
        quarter,
        ((col("year") - year) * 4 + quarter - 1).alias("time"),
        _nullify_outliers(log("revenue") - log(quarter)).alias("pace"),
        _nullify_outliers(log("assets")).alias("size"),
    )
    growth_rates = history.select(
        (
            log_run_rate - first(log_run_rate).over(running_window.rangeBetween(-4, -4))
        ).alias("rate")
    )
    yearly_growth = growth_rates.agg(binned_median(col("rate"))).first()[0] or 0.0

    trend = time * yearly_growth / 4
    detrended_size = col("size") - trend
    size_fill_values = (
        last(detrended_size, True).over(running_window),
        first(detrended_size, True).over(full_window),
        lit(0.0),
    )
    turnover = log_run_rate - trend - col("size")
    q1_turnover = when(quarter == 1, turnover)
    full_year_turnover = F.sum(turnover * quarter) / F.sum(
        when(log_run_rate.isNotNull(), quarter)
    )
    q1_weight = count(q1_turnover) / (count(q1_turnover) + ALL_YEAR_WEIGHT)
    seasonality = coalesce(
        q1_weight * (avg(q1_turnover) - full_year_turnover), lit(0.0)
    )
    return (
        history.withColumn("size", coalesce(*size_fill_values))
        .groupBy("ticker")
        .agg(
            exp(max_by("size", time) + full_year_turnover + seasonality).alias(
                "predicted_revenue"
            )
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> ForecastErrors:
    """Compute the forecast and year-ago baseline errors over rows with a known actual revenue."""
    errors = (
        binned_median(F.abs(log(name) - log("actual_revenue")), places=4)
        for name in ("predicted_revenue", "year_ago_revenue")
    )
    return ForecastErrors(*forecasts.agg(*errors).first())


def forecast_revenues(documents: DataFrame, year: int) -> DataFrame:
    """Return year-ago, actual (if reported) and predicted Q1 (TW1) revenue for each ticker that
    has a year-ago value."""
    financials = materialize(extract_revenue_and_assets(documents))

    def get_q1_revenue(filing_year: int) -> Column:
        return F.max(
            when((col("year") == filing_year) & (col("quarter") == 1), col("revenue"))
        )

    actuals = financials.groupBy("ticker").agg(
        get_q1_revenue(year - 1).alias("year_ago_revenue"),
        get_q1_revenue(year).alias("actual_revenue"),
    )
    predictions = forecast_first_quarter(financials, year)
    return actuals.dropna(subset="year_ago_revenue").join(predictions, "ticker")


def revenue_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Forecast each issuer's Q1 (TW1) revenue using only data from prior years."""
    forecasts = materialize(
        forecast_revenues(read_filing_documents(spark, data_dir), year)
    )
    logger.info(
        "median errors of the revenue forecast: %s", compute_forecast_errors(forecasts)
    )
    return forecasts
