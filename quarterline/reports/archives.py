"""Reports on archive contents: members, XBRL contexts and misattributed filings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    nullif,
    sha2,
    struct,
    transform,
)

from quarterline.functions.facts import get_fact_value
from quarterline.functions.periods import FILING_KEY, parse_date, quarter_end
from quarterline.functions.text import strip, strip_or_null
from quarterline.operators.archives import (
    is_ok,
    path_error_status,
    parse_archive_contents,
    stripped_facts,
    unpack_archives,
)
from quarterline.operators.graphs import connected_components
from quarterline.operators.joins import lookup_join
from quarterline.sources.files import materialize
from quarterline.sources.landing import read_landed_files

ENTITY_CODE = "EntityCode_CurrentInstant"
PERIOD_END = "PeriodEndDate_CurrentInstant"


def _filter_candidate_archives(landed: DataFrame) -> DataFrame:
    """Return the files whose path is valid for a filing archive."""
    return landed.filter(path_error_status().isNull())


def find_instances(landed: DataFrame) -> DataFrame:
    """Return each extractable XBRL instance's name, size and hash, with archive member counts."""
    fields = ["member_name", "file_size", "content_sha256", "n_members", "n_matches"]
    parsed = parse_archive_contents(landed.select("archive_id", "file_bytes"), fields)
    return parsed.filter(col("member_name").isNotNull())


def archive_instance_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the XBRL instance in each archive, regardless of its directory or filename case."""
    return find_instances(read_landed_files(spark, data_dir))


def resolve_contexts(landed: DataFrame) -> DataFrame:
    """Return the entity, dates and fact count per valid archive and declared or referenced context.

    Declarations and references are concatenated and aggregated, so each archive is parsed once.
    """
    archives = _filter_candidate_archives(landed).select("archive_id", "file_bytes")
    parsed = parse_archive_contents(archives, ["elements", "contexts"])

    def build_entry(context_ref: Column, index: Column, declaration: Column) -> Column:
        return struct(
            context_ref.alias("context_ref"), index.alias("i"), declaration.alias("c")
        )

    declarations = transform(
        "contexts", lambda c, index: build_entry(c["context_ref"], index, c)
    )
    references = transform(
        "elements.context_ref", lambda ref: build_entry(ref, lit(None), lit(None))
    )
    context = col("context")
    return (
        parsed.select("archive_id", inline(concat(declarations, references)))
        .groupBy("archive_id", "context_ref")
        .agg(
            max_by("c", "i").alias("context"),
            count_if(col("i").isNull()).alias("n_facts"),
        )
        .select(
            "archive_id",
            "context_ref",
            context.isNotNull().alias("declared"),
            strip_or_null(context["entity_code"]).alias("entity_code"),
            *(
                parse_date(strip(context[name])).alias(name)
                for name in ("start_date", "end_date", "instant_date")
            ),
            "n_facts",
        )
    )


def xbrl_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contextRef and flag those that are referenced but not declared."""
    return resolve_contexts(read_landed_files(spark, data_dir))


def find_misattributed(landed: DataFrame) -> DataFrame:
    """Return valid archives whose reported entity code or period end does not match their path."""
    parsed = parse_archive_contents(_filter_candidate_archives(landed), ["elements"])
    id_elements = F.filter(
        "elements", lambda e: e["fact_name"].isin("EntityCode", "PeriodEndDate")
    )
    fact_keys = {"entity_code": ENTITY_CODE, "period_end": PERIOD_END}
    facts = stripped_facts(id_elements)
    reported = parsed.select(
        "archive_id",
        *FILING_KEY,
        *(
            nullif(get_fact_value(facts, key), lit("")).alias(name)
            for name, key in fact_keys.items()
        ),
    )
    mismatches = {
        "wrong_ticker": col("entity_code") != col("ticker"),
        "wrong_period": col("period_end") != quarter_end().cast("string"),
    }
    flagged = reported.withColumns(
        {
            name: coalesce(condition, lit(False))
            for name, condition in mismatches.items()
        }
    )
    return flagged.filter(col("wrong_ticker") | col("wrong_period"))


def misattributed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale downloads that were saved under the wrong ticker or quarter."""
    return find_misattributed(read_landed_files(spark, data_dir))


def _find_shared_contents(landed: DataFrame) -> DataFrame:
    """Return one row per ticker and valid shared archive, with the minimum ticker sharing it.

    Files are compared by hash first, so only one file per shared hash is unpacked.
    """
    archives = _filter_candidate_archives(landed).filter(col("file_bytes").isNotNull())
    ticker_digests = materialize(
        archives.groupBy(sha2("file_bytes", 256).alias("digest"), "ticker").agg(
            F.min("archive_id").alias("archive_id")
        )
    )
    shared_digests = materialize(
        ticker_digests.groupBy("digest")
        .agg(
            F.min("ticker").alias("least"),
            F.min("archive_id").alias("archive_id"),
            count("*").alias("n_tickers"),
        )
        .filter(col("n_tickers") > 1)
    )
    valid_digests = materialize(
        unpack_archives(archives.join(shared_digests, "archive_id"))
        .filter(is_ok())
        .select("digest", "least")
    )
    return lookup_join(ticker_digests, valid_digests, ["digest"], ["ticker"]).select(
        "ticker", "least"
    )


def group_by_shared_archives(landed: DataFrame) -> DataFrame:
    """Return the group's minimum ticker and size, and `n_shared`, per ticker sharing a valid archive.

    Tickers sharing an archive are linked only to the minimum ticker, avoiding all-pairs edges.
    """
    shared = _find_shared_contents(landed)
    edges = shared.filter(col("ticker") != col("least")).toDF("high", "low")
    groups = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = groups.groupBy("group_ticker").agg(count("*").alias("group_size"))
    shared_counts = shared.groupBy("ticker").agg(count("*").alias("n_shared"))
    return (
        lookup_join(groups, group_sizes, ["group_ticker"], ["ticker"])
        .join(shared_counts, "ticker")
        .select("ticker", "group_ticker", "group_size", "n_shared")
    )


def shared_archive_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tickers that share archives, so their filings can be downloaded again."""
    return group_by_shared_archives(read_landed_files(spark, data_dir))
