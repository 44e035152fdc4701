"""Build facts and documents from the element log and track changes between filing versions."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    lit,
    max_by,
    median,
    months_between,
    sequence,
    size,
    struct,
    try_subtract,
    when,
)

from quarterline.functions.facts import (
    ASSETS,
    EQUITY,
    LIABILITIES,
    PROFIT,
    REVENUE,
    local_name,
)
from quarterline.functions.numbers import to_number
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    format_iso_timestamp,
    quarter_end,
)
from quarterline.functions.text import strip_or_empty
from quarterline.operators.archives import TAXONOMY_NAME
from quarterline.operators.elements import (
    VERSION,
    VERSION_KEY,
    assemble_documents,
    element_facts,
    read_filing_elements,
    pivot_version_amounts,
    build_version_sequence,
)
from quarterline.operators.instances import INSTANCE_NAME
from quarterline.operators.joins import fits_broadcast, lookup_join
from quarterline.operators.metrics import with_sector
from quarterline.operators.newest import get_latest_per_key
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

HEADLINE_FIGURES = {
    "total_assets": ASSETS,
    "total_liabilities": LIABILITIES,
    "total_equity": EQUITY,
    "cash_on_hand": "CashOnHand_CurrentInstant",
    "revenue": REVENUE,
    "net_profit": PROFIT,
    "prior_net_profit": "NetProfit_PriorYtd",
    "earnings_per_share": "EarningsPerShare_CurrentYtd",
}


def deduplicate_version_facts(elements: DataFrame) -> DataFrame:
    """Return the last fact per version and key, with an occurrence count that excludes replays."""
    return get_latest_per_key(
        element_facts(elements),
        VERSION_KEY,
        ["pos"],
        ["fact_name", "context_ref", "fact_value", "pos"],
        n_occurrences=count_distinct("pos"),
    )


def facts_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last fact per key from raw elements, stripping namespaces and whitespace."""
    return deduplicate_version_facts(read_filing_elements(spark, data_dir))


def compare_text_policies(elements: DataFrame) -> DataFrame:
    """Find facts whose verbatim value (`old_value`) differs from the stripped one (`new_value`).

    The verbatim policy skips facts with null text, so it may miss a key or keep an earlier fact.
    """
    text = col("element_text")
    last_values = (
        element_facts(elements)
        .groupBy(*VERSION_KEY)
        .agg(
            max_by(text, when(text.isNotNull(), col("pos"))).alias("old_value"),
            max_by(text.isNull(), "pos").alias("ends_empty"),
        )
    )
    old = col("old_value")
    last_is_null = col("ends_empty")
    reason = (
        when(old.isNull(), "missing_in_old")
        .when(last_is_null, "earlier_fact")
        .otherwise("white_space")
    )
    new = when(last_is_null, "").otherwise(strip_or_empty(old))
    compared = last_values.select(
        *VERSION_KEY, old, new.alias("new_value"), reason.alias("reason")
    )
    return compared.filter(~old.eqNullSafe(col("new_value")))


def fact_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts the one-off ingest and the scheduled extract would store differently, and why."""
    return compare_text_policies(read_filing_elements(spark, data_dir))


def find_key_collisions(elements: DataFrame) -> DataFrame:
    """Find duplicate fact keys within a version and count their distinct tags, names and values."""
    facts = element_facts(elements).select(*VERSION_KEY, "pos", "tag", "fact_value")
    flagged_keys = facts.groupBy(*VERSION_KEY).agg(
        (F.min("pos") < F.max("pos")).alias("shared")
    )
    duplicate_keys = materialize(flagged_keys.filter("shared").drop("shared"))
    # Duplicate rows do not change the result, but would skew a shuffle join.
    facts = facts if fits_broadcast(duplicate_keys) else facts.distinct()
    return (
        lookup_join(facts, duplicate_keys, VERSION_KEY, ["pos"], "left_semi")
        .groupBy(*VERSION_KEY)
        .agg(
            count_distinct("pos").alias("n_facts"),
            count_distinct("tag").alias("n_tags"),
            count_distinct(local_name(col("tag"))).alias("n_names"),
            count_distinct("fact_value").alias("n_values"),
            max_by("fact_value", "pos").alias("kept_value"),
        )
        .withColumn("conflicting", col("n_values") > 1)
    )


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts lost in flattening because elements of one instance share a name and context."""
    return find_key_collisions(read_filing_elements(spark, data_dir))


def build_filing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per filing, using only its latest version."""
    return assemble_documents(read_filing_elements(spark, data_dir)).select(
        *FILING_KEY,
        lit(INSTANCE_NAME).alias("instance_filename"),
        lit(TAXONOMY_NAME).alias("taxonomy_filename"),
        "facts",
        size("facts").cast("long").alias("n_facts"),
        format_iso_timestamp(col("received_at")).alias("processed_date"),
    )


def pivot_facts(elements: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Pivot the amounts in each filing's latest version, without filling nulls from older ones."""
    return get_latest_per_key(
        pivot_version_amounts(elements, keys), FILING_KEY, ["received_at"]
    )


def facts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long-format facts to one row per filing, with a numeric column per headline figure."""
    return pivot_facts(read_filing_elements(spark, data_dir), HEADLINE_FIGURES)


def diff_versions(elements: DataFrame) -> DataFrame:
    """Return the keys each re-filing added, removed or changed relative to the previous version.

    Each fact is exploded into two comparisons: as the new side for its own version and the old
    side for the next. A single aggregation per comparison selects the last fact on each side,
    which avoids a self-join. Filings with only one version are filtered out beforehand.
    """

    def build_side(later_col: str, earlier_col: str, is_new: bool) -> Column:
        timestamps = col(later_col).alias("received_at"), col(earlier_col).alias(
            "previous_at"
        )
        return struct(*timestamps, lit(is_new).alias("is_new"))

    def last_value(condition: Column) -> Column:
        return max_by("fact_value", when(condition, col("pos")))

    refiled = build_version_sequence(elements).filter(
        coalesce("previous_at", "next_at").isNotNull()
    )
    facts = element_facts(elements).select(*VERSION_KEY, "pos", "fact_value")
    # Duplicate rows do not change the result, but would skew a shuffle join.
    facts = facts if fits_broadcast(refiled) else facts.distinct()
    sides = array(
        build_side("received_at", "previous_at", True),
        build_side("next_at", "received_at", False),
    )
    old = col("old_value")
    new = col("new_value")
    is_new = col("is_new")
    changes = (
        lookup_join(facts, refiled, VERSION, ["fact_key", "pos"])
        .select(*FILING_KEY, "fact_key", "pos", "fact_value", inline(sides))
        .filter(col("received_at").isNotNull() & col("previous_at").isNotNull())
        .groupBy(*VERSION_KEY, "previous_at")
        .agg(
            last_value(~is_new).alias("old_value"),
            last_value(is_new).alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("difference", try_subtract(to_number(new), to_number(old)))
    )
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return changes.filter(~col("difference").eqNullSafe(0)).select(
        *VERSION_KEY,
        "previous_at",
        change_kind.alias("change_kind"),
        old,
        new,
        "difference",
    )


def refiling_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each re-filing, ignoring differences in number formatting."""
    return diff_versions(read_filing_elements(spark, data_dir))


def measure_timeliness(elements: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return total, late and re-filed filing counts and first-arrival lag per period and sector.

    A filing is late if it arrives after the run date, one month and one day after quarter end.
    Lags are whole days, so the median's aggregation state is a small histogram that merges cheaply.
    """
    filings = elements.groupBy(*FILING_KEY).agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    arrival_date = col("first_at").cast("date")
    run_date = add_months(date_add(quarter_end(), 1), 1)
    lag_days = datediff(arrival_date, quarter_end())
    return (
        with_sector(filings, sector_map)
        .groupBy(*PERIOD_KEY, "sector")
        .agg(
            count("*").alias("n_filings"),
            count_if(arrival_date > run_date).alias("n_late"),
            count_if(col("last_at") > col("first_at")).alias("n_refiled"),
            median(lag_days).alias("median_lag"),
            F.max(lag_days).cast("long").alias("max_lag"),
        )
    )


def filing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and the number of filings that miss the scheduled run or are re-filed."""
    return measure_timeliness(
        read_filing_elements(spark, data_dir), read_input(spark, data_dir, "sector_map")
    )


def build_month_end_snapshots(
    elements: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Return each ticker's figures from its latest period and version as of each month end.

    Versions are reduced to the latest period and version per month, then forward-filled with a
    running maximum, so a ticker's window has at most one row per month however often it files.
    """
    keys = {"total_assets": ASSETS, "total_equity": EQUITY, "net_profit": PROFIT}
    order_cols = [*PERIOD_KEY, "received_at"]
    start = last_day(lit(first))
    end = last_day(lit(last))
    month = greatest(last_day(col("received_at").cast("date")), start)
    versions = pivot_version_amounts(elements, keys).withColumn("month", month)
    monthly = get_latest_per_key(
        versions.filter(col("month") <= end), ["ticker", "month"], order_cols
    )

    ticker_window = Window.partitionBy("ticker").orderBy("month")
    valid_to = coalesce(add_months(lead("month").over(ticker_window), -1), end)
    intervals = monthly.select(
        "ticker",
        "month",
        months_between(last_day(valid_to), "month").cast("int").alias("more_months"),
        F.max(struct(*order_cols, *keys)).over(ticker_window).alias("known"),
    )
    return intervals.withColumn(
        "step", explode(sequence(lit(0), "more_months"))
    ).select(last_day(add_months("month", "step")).alias("as_of"), "ticker", "known.*")


def point_in_time_fundamentals(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2023, 5, 31),
    last: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Report each issuer's month-end fundamentals without look-ahead bias, for backtesting."""
    return build_month_end_snapshots(read_filing_elements(spark, data_dir), first, last)
