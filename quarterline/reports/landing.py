"""Reports on landing zone files, missing filings and ticker coverage."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline_outer,
    length,
    lit,
    sha2,
    struct,
    substring,
)

from quarterline.functions.paths import (
    FILING_URL_TEMPLATE,
    file_name,
    build_filing_url,
    has_extension,
    json_name,
)
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    format_iso_midnight,
    timestamp_ntz_literal,
    month_label,
    quarter_index,
    reported_quarter_index,
    index_to_tahun,
    index_to_triwulan,
)
from quarterline.functions.prices import BAR_KEY
from quarterline.operators.archives import (
    ARRIVAL_ORDER,
    reconcile_expected_filings,
    path_error_status,
    filter_files_by_ticker,
    unpack_archives,
)
from quarterline.operators.bars import read_dated_bars
from quarterline.operators.documents import read_filing_documents
from quarterline.operators.joins import fits_broadcast
from quarterline.operators.newest import get_latest_per_key
from quarterline.sources.inputs import read_input
from quarterline.sources.landing import read_landed_files
from quarterline.sources.tickers import read_listed_tickers

ZIP_SIGNATURE = b"PK\x03\x04"


def describe_files(landed_files: DataFrame) -> DataFrame:
    """Return each file's filing key, name and size, with flags for a ZIP extension and signature."""
    content = col("file_bytes")
    path = col("file_path")
    return landed_files.select(
        "archive_id",
        *FILING_KEY,
        file_name(path).alias("file_name"),
        length(content).cast("long").alias("file_size"),
        has_extension(path, "zip").alias("zip_name"),
        substring(content, 1, 4).eqNullSafe(lit(ZIP_SIGNATURE)).alias("zip_signature"),
        "modified_at",
    )


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing zone without unpacking them."""
    return describe_files(read_landed_files(spark, data_dir))


def select_latest_archives(landed_files: DataFrame) -> DataFrame:
    """Return each filing's latest completed download, with file and distinct content counts."""
    completed_files = landed_files.filter(path_error_status().isNull())
    return get_latest_per_key(
        completed_files.withColumn("digest", sha2("file_bytes", 256)),
        FILING_KEY,
        ARRIVAL_ORDER,
        ["archive_id", "file_path", "modified_at"],
        n_files=count("*"),
        n_contents=count_distinct("digest"),
    )


def newest_archive_per_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each filing's latest .zip file, download count and number of distinct versions."""
    return select_latest_archives(read_landed_files(spark, data_dir))


def find_new_paths_since(landed_files: DataFrame, listed_at: dt.datetime) -> DataFrame:
    """Find paths first seen at or after `listed_at`. Rewriting an older path does not make it new."""
    return (
        landed_files.groupBy("file_path")
        .agg(
            F.min("modified_at").alias("first_modified_at"), count("*").alias("n_files")
        )
        .filter(col("first_modified_at") >= timestamp_ntz_literal(listed_at))
        .withColumn("finished", has_extension(col("file_path"), "zip"))
    )


def new_files(
    spark: SparkSession, data_dir: str, listed_at: dt.datetime = dt.datetime(2025, 5, 1)
) -> DataFrame:
    """Report paths added since the last listing and whether each download is complete."""
    return find_new_paths_since(read_landed_files(spark, data_dir), listed_at)


def count_arrivals(landed_files: DataFrame) -> DataFrame:
    """Return each arrival date's reporting quarter, total file count and count for other quarters."""
    arrival_date = col("arrival_date")
    quarter = reported_quarter_index(arrival_date)
    return (
        landed_files.withColumn("arrival_date", col("modified_at").cast("date"))
        .groupBy("arrival_date")
        .agg(
            count("*").alias("n_files"),
            count_if(quarter_index() != quarter).alias("n_other"),
        )
        .select(
            "arrival_date",
            index_to_tahun(quarter).alias("tahun"),
            index_to_triwulan(quarter).alias("triwulan"),
            month_label(arrival_date).alias("month_label"),
            format_iso_midnight(arrival_date).alias("iso_date"),
            "n_files",
            col("n_other").alias("n_other_period"),
        )
    )


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each arrival date's reporting quarter and number of out-of-period files."""
    return count_arrivals(read_landed_files(spark, data_dir))


def build_expected_filings(tickers: DataFrame, filings: DataFrame) -> DataFrame:
    """Pair every ticker with every period in `filings`. The periods are few enough for one array."""
    periods = (
        filings.select(*PERIOD_KEY).distinct().agg(collect_list(struct(*PERIOD_KEY)))
    )
    ticker_periods = tickers.withColumn("periods", periods.scalar())
    return ticker_periods.select("ticker", inline_outer("periods")).filter(
        col("tahun").isNotNull()
    )


def plan_downloads(
    tickers: DataFrame,
    documents: DataFrame,
    landed_files: DataFrame,
    url_template: str = FILING_URL_TEMPLATE,
) -> DataFrame:
    """Return the URL and landed file count for each expected filing that has no document."""
    landed_counts = landed_files.groupBy(*FILING_KEY).agg(count("*").alias("n_landed"))
    return (
        build_expected_filings(tickers, documents)
        .join(documents.select(*FILING_KEY).distinct(), list(FILING_KEY), "left_anti")
        .join(landed_counts, list(FILING_KEY), "left")
        .select(
            *FILING_KEY,
            build_filing_url(url_template).alias("url"),
            json_name().alias("json_name"),
            coalesce("n_landed", lit(0)).alias("n_landed"),
        )
    )


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a download manifest of the listed tickers' filings that are missing from the store."""
    return plan_downloads(
        read_listed_tickers(spark, data_dir),
        read_filing_documents(spark, data_dir),
        read_landed_files(spark, data_dir),
    )


def summarize_run_outcomes(tickers: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return each ticker's outcome and total and failed file counts for every period with files."""
    ticker_files = landed_files.filter(col("ticker").isNotNull())
    # If the ticker list is too large to broadcast, unpacking the unlisted tickers' files is cheaper
    # than shuffling all file contents.
    unpacked = unpack_archives(
        filter_files_by_ticker(ticker_files, tickers)
        if fits_broadcast(tickers)
        else ticker_files
    )
    return reconcile_expected_filings(
        build_expected_filings(tickers, ticker_files), unpacked
    )


def ticker_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status of every listed ticker for each quarter with landed files.

    A filing is loaded, failed (with a reason) or not downloaded.
    """
    return summarize_run_outcomes(
        read_listed_tickers(spark, data_dir), read_landed_files(spark, data_dir)
    )


def reconcile_tickers(
    tickers_with_header: DataFrame,
    tickers_without_header: DataFrame,
    sector_map: DataFrame,
    documents: DataFrame,
    bars: DataFrame,
) -> DataFrame:
    """Return list membership, filing count and bar count for every ticker found in any source.

    The sources are unioned and aggregated once to avoid a chain of full outer joins.
    """
    tickers_by_source = {
        "headed": tickers_with_header,
        "headerless": tickers_without_header,
        "sector_map": sector_map.select(col("emiten").alias("ticker")),
        "filing": documents.select(*FILING_KEY).distinct().select("ticker"),
    }
    unioned = bars.select(*BAR_KEY).distinct().withColumn("source", lit("bar"))
    for source, source_df in tickers_by_source.items():
        unioned = unioned.unionByName(source_df.withColumn("source", lit(source)), True)

    def count_source_rows(source: str) -> Column:
        return count_if(col("source") == source)

    return unioned.groupBy("ticker").agg(
        (count_source_rows("headed") > 0).alias("in_headed_list"),
        (count_source_rows("headerless") > 0).alias("in_headerless_list"),
        (count_source_rows("sector_map") > 0).alias("in_sector_map"),
        count_source_rows("filing").alias("n_filings"),
        count_source_rows("bar").alias("n_bar_days"),
        F.max("bar_date").alias("last_bar_date"),
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per ticker, including listed tickers without data and unlisted ones with data."""
    return reconcile_tickers(
        read_listed_tickers(spark, data_dir, headed=True),
        read_listed_tickers(spark, data_dir, headed=False),
        read_input(spark, data_dir, "sector_map"),
        read_filing_documents(spark, data_dir),
        read_dated_bars(spark, data_dir),
    )
