"""Consistency checks across an issuer's filings and against the taxonomy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    lead,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from quarterline.functions.facts import INSTANT, YEAR_TO_DATE, make_suffix_predicate
from quarterline.functions.numbers import abs_amount, sum_amounts, to_number
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    format_quarter_label,
    period_label,
    quarter_index,
)
from quarterline.operators.documents import (
    get_latest_facts,
    get_latest_fact_values,
    explode_facts,
    read_filing_documents,
)
from quarterline.operators.graphs import compute_leaf_weights
from quarterline.operators.joins import lookup_join
from quarterline.sources.inputs import read_input

PRIOR_YEAR_TO_DATE = "_PriorYtd"
PRIOR_YEAR_END = "_PriorYearEndInstant"

SCALE_ERROR_FACTOR = 100
MIN_HISTORY = 5


def find_gaps(documents: DataFrame) -> DataFrame:
    """Find ranges of missing quarters from each ticker's first filing to the table's last quarter."""
    filed_quarters = documents.select(
        "ticker", quarter_index().alias("quarter")
    ).distinct()
    max_quarter = documents.agg(F.max(quarter_index())).scalar()
    next_filed_quarter = lead("quarter").over(
        Window.partitionBy("ticker").orderBy("quarter")
    )
    gap_start = col("quarter") + 1
    gap_end = coalesce(col("following") - 1, col("horizon"))
    return (
        filed_quarters.withColumn("following", next_filed_quarter)
        .withColumn("horizon", max_quarter)
        .filter(gap_end >= gap_start)
        .select(
            "ticker",
            format_quarter_label(gap_start).alias("from_period"),
            format_quarter_label(gap_end).alias("to_period"),
            (gap_end - gap_start + 1).cast("long").alias("n_missing"),
            col("following").isNull().alias("ongoing"),
        )
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarters with no stored filing after each issuer's first filing."""
    return find_gaps(read_filing_documents(spark, data_dir))


def find_restatements(documents: DataFrame) -> DataFrame:
    """Find comparative figures that differ from the amounts originally filed.

    Each comparative joins to at most one fact. Most match as strings, so only mismatches are parsed.
    """

    def get_facts(*contexts: str) -> DataFrame:
        return explode_facts(
            get_latest_fact_values(documents, keep=make_suffix_predicate(*contexts))
        )

    fact_key = col("fact_key")
    is_flow = fact_key.endswith(PRIOR_YEAR_TO_DATE)
    concept = regexp_replace(
        fact_key, rf"(?:{PRIOR_YEAR_TO_DATE}|{PRIOR_YEAR_END})\z", ""
    )
    comparatives = get_facts(PRIOR_YEAR_TO_DATE, PRIOR_YEAR_END).select(
        "ticker",
        struct(*PERIOD_KEY).alias("later"),
        (col("tahun").try_cast("int") - 1).cast("string").alias("tahun"),
        when(is_flow, col("triwulan")).otherwise("TW4").alias("triwulan"),
        fact_key,
        concat(concept, when(is_flow, YEAR_TO_DATE).otherwise(INSTANT)).alias(
            "first_key"
        ),
        "fact_value",
    )
    originals = get_facts(YEAR_TO_DATE, INSTANT).toDF(
        *FILING_KEY, "first_key", "first_value"
    )
    original = col("original_amount")
    restated = col("restated_amount")
    return (
        comparatives.join(originals, [*FILING_KEY, "first_key"])
        .filter(col("first_value") != col("fact_value"))
        .withColumn("original_amount", to_number(col("first_value")))
        .withColumn("restated_amount", to_number(col("fact_value")))
        .filter(original != restated)
        .select(
            "ticker",
            "later.*",
            fact_key,
            period_label().alias("original_period"),
            original,
            restated,
            try_subtract(restated, original).alias("difference"),
        )
    )


def comparative_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prior-year figures that were restated in a later filing."""
    return find_restatements(read_filing_documents(spark, data_dir))


def find_scale_errors(documents: DataFrame) -> DataFrame:
    """Find balances at least 100 times larger or smaller than their historical median magnitude.

    Each history has one value per period. Comparisons use the two middle values as decimals, so
    a value exactly on the threshold is classified without rounding error.
    """
    balances = get_latest_facts(documents, make_suffix_predicate(INSTANT))
    amount = col("number")
    history = col("history")
    entry = when(
        amount != 0, struct(abs_amount(amount).alias("size"), amount, *PERIOD_KEY)
    )
    histories = (
        balances.groupBy("ticker", "fact_key")
        .agg(sort_array(collect_list(entry)).alias("history"))
        .filter(size(history) >= MIN_HISTORY)
        .withColumn("lower", get(history, shiftright(size(history) - 1, 1))["size"])
        .withColumn("upper", get(history, shiftright(size(history), 1))["size"])
    )
    magnitude = col("size")
    median_low = col("lower")
    median_high = col("upper")
    scaled_up = try_multiply(magnitude, lit(SCALE_ERROR_FACTOR))
    upper_threshold = try_multiply(
        try_add(median_low, median_high), lit(SCALE_ERROR_FACTOR // 2)
    )
    direction = when(magnitude >= upper_threshold, "too_large").when(
        scaled_up - median_low <= median_high - scaled_up, "too_small"
    )
    return (
        histories.select("ticker", "fact_key", median_low, median_high, inline(history))
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .select(
            *FILING_KEY,
            "fact_key",
            amount.alias("amount"),
            ((median_low.cast("double") + median_high.cast("double")) / 2).alias(
                "typical"
            ),
            "direction",
        )
    )


def scale_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balances that were probably entered in the wrong unit."""
    return find_scale_errors(read_filing_documents(spark, data_dir))


def roll_up_concepts(documents: DataFrame, concept_links: DataFrame) -> DataFrame:
    """Compare each parent concept's reported amount with the weighted sum of its leaves, per
    filing. A concept's amount is its balance, falling back to its year-to-date amount.

    The taxonomy is flattened first, so facts are joined and summed once regardless of depth.
    """
    leaf_weights = compute_leaf_weights(
        concept_links.select(
            col("parent_name").alias("parent"),
            col("child_name").alias("term"),
            "weight",
        )
    )
    self_links = leaf_weights.select("parent", col("parent").alias("term")).distinct()
    parent_lookup = leaf_weights.unionByName(self_links, allowMissingColumns=True)

    fact_key = col("fact_key")
    amount = col("number")
    is_balance = fact_key.endswith(INSTANT)
    suffix_length = when(is_balance, len(INSTANT)).otherwise(len(YEAR_TO_DATE))
    concept_amounts = (
        get_latest_facts(documents, make_suffix_predicate(INSTANT, YEAR_TO_DATE))
        .groupBy(
            *FILING_KEY, left(fact_key, length(fact_key) - suffix_length).alias("term")
        )
        .agg(max_by(amount, when(amount.isNotNull(), is_balance)).alias("number"))
        .filter(amount.isNotNull())
    )
    is_leaf = col("term") != col("parent")
    computed_amount = col("computed_amount")
    weighted_terms = lookup_join(
        concept_amounts, parent_lookup, ["term"], FILING_KEY
    ).withColumn("share", try_multiply(amount, "weight"))
    no_overflow = count("share") == count_if(is_leaf)
    return (
        weighted_terms.groupBy(*FILING_KEY, col("parent").alias("concept"))
        .agg(
            when(no_overflow, sum_amounts(col("share"))).alias("computed_amount"),
            F.max(when(~is_leaf, amount)).alias("reported_amount"),
        )
        .filter(computed_amount.isNotNull())
        .withColumn("difference", try_subtract("reported_amount", computed_amount))
    )


def concept_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each total from its leaf concepts and compare it with the reported total."""
    return roll_up_concepts(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "concept_links"),
    )
