"""Issuer-level financial metrics and ratios, based on each filing's latest document."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    first,
    size,
    try_element_at,
    try_subtract,
    when,
)

from quarterline.functions import numbers
from quarterline.functions.facts import (
    ASSETS,
    EQUITY,
    INSTANT,
    LIABILITIES,
    PROFIT,
    REVENUE,
    YEAR_TO_DATE,
    make_suffix_predicate,
)
from quarterline.functions.numbers import add_amounts, negate, ratio
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    quarter_index,
    quarter_number,
)
from quarterline.operators.documents import (
    get_latest_facts,
    get_latest_amounts,
    read_filing_documents,
)
from quarterline.operators.metrics import metric_amounts, with_sector
from quarterline.sources.inputs import read_input

# The balance sheet concepts that make up each source of funding.
FUNDING_CONCEPTS = {
    "borrowings": ("ShortTermLoans", "LongTermLoans", "BondsIssued"),
    "deposits": ("DemandDeposits", "SavingsDeposits", "TimeDeposits"),
    "reserves": ("ClaimReserves", "UnearnedPremiums"),
}


def _lag_quarters(amount_col: str, n_quarters: int, series_col: str) -> Column:
    """Return the amount exactly `n_quarters` earlier in the ticker's series, or null if missing.

    A series has one row per period, so window partitions stay small.
    """
    window = Window.partitionBy("ticker", series_col).orderBy("quarter")
    return first(amount_col).over(window.rangeBetween(-n_quarters, -n_quarters))


def sum_funding(documents: DataFrame) -> DataFrame:
    """Sum each filing's funding by source and in total, and count the non-null terms."""
    concepts = [concept for group in FUNDING_CONCEPTS.values() for concept in group]
    filings = get_latest_amounts(
        documents, {concept: concept + INSTANT for concept in concepts}
    )
    sums = (
        numbers.sum_if_exists(*map(col, terms)).alias(name)
        for name, terms in {**FUNDING_CONCEPTS, "funding": concepts}.items()
    )
    n_terms = size(array_compact(array(*concepts))).cast("long")
    return filings.select(*FILING_KEY, *sums, n_terms.alias("n_terms"))


def sum_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funding per filing. Null terms count as zero, but an all-null sum stays null."""
    return sum_funding(read_filing_documents(spark, data_dir))


def derive_ratios(documents: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Compute leverage, net margin and annualized returns for each filing.

    A ratio is null unless its denominator is positive.
    """
    fact_keys = {
        "assets": ASSETS,
        "liabilities": LIABILITIES,
        "equity": EQUITY,
        "revenue": REVENUE,
        "profit": PROFIT,
    }
    assets, liabilities, equity, revenue, profit = map(col, fact_keys)
    return with_sector(get_latest_amounts(documents, fact_keys), sector_map).select(
        *FILING_KEY,
        "sector",
        ratio(liabilities, equity).alias("debt_to_equity"),
        ratio(profit, revenue).alias("net_margin"),
        (ratio(profit, assets) * 4 / quarter_number()).alias("return_on_assets"),
        (ratio(profit, equity) * 4 / quarter_number()).alias("return_on_equity"),
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report debt to equity, net margin, return on assets and return on equity per filing."""
    return derive_ratios(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
    )


def derive_bank_figures(documents: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Compute loans, deposits, net interest income and loan ratios for each bank filing."""
    fact_keys = {
        "loans": "LoansGross" + INSTANT,
        "allowance": "LoanLossAllowance" + INSTANT,
        "interest_income": "InterestIncome" + YEAR_TO_DATE,
        "interest_expense": "InterestExpense" + YEAR_TO_DATE,
        **{concept: concept + INSTANT for concept in FUNDING_CONCEPTS["deposits"]},
    }
    banks = sector_map.filter(col("sector") == "banks").select(
        col("emiten").alias("ticker")
    )
    filings = get_latest_amounts(documents, fact_keys).join(
        banks, "ticker", "left_semi"
    )
    loans = col("loans")
    deposits = col("deposits")
    return filings.withColumn(
        "deposits", numbers.sum_if_exists(*map(col, FUNDING_CONCEPTS["deposits"]))
    ).select(
        col("ticker").alias("emiten"),
        *PERIOD_KEY,
        loans,
        deposits,
        try_subtract("interest_income", "interest_expense").alias("net_interest"),
        ratio(loans, deposits).alias("loan_to_deposit"),
        ratio(col("allowance"), loans).alias("allowance_ratio"),
    )


def bank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bank-specific metrics."""
    return derive_bank_figures(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
    )


def split_year_to_date(documents: DataFrame) -> DataFrame:
    """Derive single-quarter and trailing twelve-month (TTM) amounts from year-to-date facts."""
    ytd_facts = (
        get_latest_facts(documents, make_suffix_predicate(YEAR_TO_DATE))
        .select(*FILING_KEY, "fact_key", col("number").alias("ytd_amount"))
        .withColumn("quarter", quarter_index())
    )
    lag_columns = {
        f"ago_{n}": _lag_quarters("ytd_amount", n, "fact_key") for n in (1, 2, 3, 4)
    }
    ytd = col("ytd_amount")
    quarter_of_year = quarter_number()
    prior_year_total = try_element_at(array(*lag_columns), quarter_of_year)
    quarter_amount = try_subtract(ytd, "ago_1")
    ttm_amount = add_amounts(ytd, col("last_year"), negate(col("ago_4")))
    return (
        ytd_facts.withColumns(lag_columns)
        .withColumn("last_year", prior_year_total)
        .filter(ytd.isNotNull())
        .select(
            *FILING_KEY,
            "fact_key",
            ytd,
            when(quarter_of_year == 1, ytd)
            .otherwise(quarter_amount)
            .alias("quarter_amount"),
            when(quarter_of_year == 4, ytd)
            .otherwise(ttm_amount)
            .alias("trailing_amount"),
        )
    )


def quarterly_from_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-to-date facts as quarterly and TTM amounts; null if a required period is missing."""
    return split_year_to_date(read_filing_documents(spark, data_dir))


def compute_yoy_growth(amounts: DataFrame) -> DataFrame:
    """Compute the prior-year amount and year-over-year growth of each filing's non-null metrics."""
    amount = col("amount")
    year_ago_amount = col("year_ago_amount")
    return (
        amounts.filter(amount.isNotNull())
        .withColumn("quarter", quarter_index())
        .withColumn("year_ago_amount", _lag_quarters("amount", 4, "metric"))
        .select(
            col("ticker").alias("emiten"),
            *PERIOD_KEY,
            "metric",
            "sector",
            amount,
            year_ago_amount,
            ratio(try_subtract(amount, year_ago_amount), year_ago_amount).alias(
                "growth"
            ),
        )
    )


def metric_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector metric with the same quarter of the previous year."""
    amounts = metric_amounts(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
        read_input(spark, data_dir, "metric_rules"),
    )
    return compute_yoy_growth(amounts)
