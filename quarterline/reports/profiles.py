"""Fact profiling: key usage, value distributions and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quarterline.functions.numbers import to_number
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    format_quarter_label,
    period_label,
    quarter_index,
    index_to_tahun,
    index_to_triwulan,
)
from quarterline.functions.text import strip_or_empty
from quarterline.operators.documents import (
    get_latest_facts,
    get_latest_fact_keys,
    read_filing_documents,
)
from quarterline.operators.elements import (
    VERSION_KEY,
    element_facts,
    read_filing_elements,
)
from quarterline.operators.metrics import build_rule_terms
from quarterline.sources.inputs import read_input

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def profile_keys(documents: DataFrame) -> DataFrame:
    """Profile each fact key: filing and ticker counts, counts of numeric, empty and text values,
    numeric range, maximum value length, and first and last period."""
    value = col("fact_value")
    number = col("number")
    is_empty = number.isNull() & (strip_or_empty(value) == "")
    return (
        get_latest_facts(documents)
        .withColumn("is_empty", is_empty)
        .groupBy("fact_key")
        .agg(
            count("*").alias("n_filings"),
            count_distinct("ticker").alias("n_tickers"),
            count(number).alias("n_numbers"),
            count_if("is_empty").alias("n_empty"),
            count_if(number.isNull() & ~col("is_empty")).alias("n_text"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            coalesce(F.max(length(value)), lit(0)).cast("long").alias("max_chars"),
            format_quarter_label(F.min(quarter_index())).alias("first_period"),
            format_quarter_label(F.max(quarter_index())).alias("last_period"),
        )
    )


def fact_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and value types for every stored fact key, as a reference for formulas."""
    return profile_keys(read_filing_documents(spark, data_dir))


def compare_key_usage(documents: DataFrame) -> DataFrame:
    """Compare each key's filing count between consecutive quarters that both have filings."""
    quarter, row_count = col("quarter"), col("n")

    def pair_with_previous_quarter(counts: DataFrame, *keys: str) -> DataFrame:
        sides = array(
            struct(
                quarter.alias("quarter"), lit(0).alias("before"), row_count.alias("now")
            ),
            struct(
                (quarter + 1).alias("quarter"),
                row_count.alias("before"),
                lit(0).alias("now"),
            ),
        )
        grouped = counts.select(*keys, inline(sides)).groupBy("quarter", *keys)
        return grouped.agg(
            F.sum("before").alias("n_before"), F.sum("now").alias("n_now")
        )

    def count_by_quarter(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*PERIOD_KEY, *keys).agg(count("*").alias("n"))
        return pair_with_previous_quarter(
            counts.withColumn("quarter", quarter_index()), *keys
        )

    fact_keys = get_latest_fact_keys(documents)
    key_counts = count_by_quarter(
        fact_keys.withColumn("fact_key", explode("keys")), "fact_key"
    )
    filing_counts = count_by_quarter(documents.select(*FILING_KEY).distinct())
    totals = filing_counts.toDF("quarter", "all_before", "all_now").filter(
        "all_before * all_now > 0"
    )
    previous = col("n_before")
    current = col("n_now")
    return key_counts.join(broadcast(totals), "quarter").select(
        index_to_tahun(quarter).alias("tahun"),
        index_to_triwulan(quarter).alias("triwulan"),
        "fact_key",
        previous,
        current,
        (previous / col("all_before")).alias("share_before"),
        (current / col("all_now")).alias("share_now"),
        when(previous == 0, "new")
        .when(current == 0, "dropped")
        .otherwise("kept")
        .alias("change_kind"),
    )


def fact_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarter-over-quarter schema drift: new keys, dropped keys and changes in usage."""
    return compare_key_usage(read_filing_documents(spark, data_dir))


def measure_rule_coverage(
    documents: DataFrame, sector_map: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count each distinct rule's sector filings: in total, with its key, and with a numeric value."""
    counts = (
        build_rule_terms(documents, sector_map, rules)
        .groupBy(*rules.columns)
        .agg(
            count("*").alias("n_filings"),
            count_if("present").alias("n_present"),
            count("number").alias("n_numbers"),
        )
    )
    rule_counts = rules.distinct().join(counts, rules.columns, "left").fillna(0)
    return rule_counts.withColumn("coverage", try_divide("n_numbers", "n_filings"))


def metric_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each sector formula term is reported; 0 indicates an unused rule."""
    return measure_rule_coverage(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
        read_input(spark, data_dir, "metric_rules"),
    )


def estimate_quantiles(elements: DataFrame) -> DataFrame:
    """Return the exact count and range and the approximate quantiles of each numeric fact key."""
    numeric_values = (
        element_facts(elements)
        .select(*VERSION_KEY, "pos", to_number(col("fact_value")).alias("number"))
        .distinct()
    )
    levels = list(QUANTILES.values())
    summary = numeric_values.groupBy("fact_key").agg(
        count("number").alias("n_numbers"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        percentile_approx(
            col("number").cast("double"), levels, QUANTILE_ACCURACY
        ).alias("q"),
    )
    quantiles = {name: col("q")[index] for index, name in enumerate(QUANTILES)}
    return summary.filter(col("n_numbers") > 0).withColumns(quantiles).drop("q")


def approx_fact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric fact's quantiles across all filing versions, for plausibility checks."""
    return estimate_quantiles(read_filing_elements(spark, data_dir))


def estimate_distinct_values(elements: DataFrame) -> DataFrame:
    """Estimate distinct tickers and values for each concept, per period and over `all` periods.

    The facts are read once into HyperLogLog sketches per period, which are then merged. Values
    are hashed first because the sketch ignores empty strings.
    """
    source_cols = {"approx_tickers": "ticker", "approx_values": "fact_value"}
    sketches = (
        element_facts(elements)
        .groupBy("fact_name", period_label().alias("period"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(c), SKETCH_BITS).alias(n)
                for n, c in source_cols.items()
            )
        )
    )
    return (
        sketches.withColumn("period_label", explode(array("period", lit("all"))))
        .groupBy("fact_name", "period_label")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_cols
            )
        )
    )


def approx_distinct_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate issuer and value cardinality per concept, to distinguish codes from measures."""
    return estimate_distinct_values(read_filing_elements(spark, data_dir))
