"""Tests with synthetic values at type limits: overflow returns null instead of failing the job."""

import datetime as dt
from decimal import Decimal

import pytest

from quarterline.catalog import discover_queries
from tests.tables import build_fact_list, write_tables

MAX_DECIMAL_TEXT = "9" * 34 + ".9999"
NOON = dt.datetime(2025, 6, 2, 12)


@pytest.fixture(scope="module")
def limits_dir(tmp_path_factory):
    prior_facts = build_fact_list(NetProfit_CurrentYtd=f"-{MAX_DECIMAL_TEXT}")
    current_facts = build_fact_list(
        NetProfit_PriorYtd=MAX_DECIMAL_TEXT,
        TotalAssets_CurrentInstant=MAX_DECIMAL_TEXT,
        TotalLiabilities_CurrentInstant=-1,
        TotalEquity_CurrentInstant=MAX_DECIMAL_TEXT,
    )
    filings = [
        ("AAA", "2024", prior_facts),
        ("AAA", "2025", current_facts),
        ("BBB", "2025", current_facts),
    ]
    return write_tables(
        tmp_path_factory.mktemp("limits"),
        filing_docs=[
            (doc_id, ticker, year, "TW1", None, facts, NOON)
            for doc_id, (ticker, year, facts) in enumerate(filings)
        ],
        xbrl_elements=[
            (
                "AAA",
                "2025",
                "TW1",
                NOON.replace(minute=minute),
                1,
                "Cash",
                "Now",
                None,
                value,
            )
            for minute, value in enumerate([f"-{MAX_DECIMAL_TEXT}", MAX_DECIMAL_TEXT])
        ],
        trade_ticks=[
            (trade_id, "AAA", NOON, NOON, 5.0, 2**62) for trade_id in range(3)
        ],
    )


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("balance_sheet_check", "difference", {None, Decimal(1)}),
        ("sector_totals", "total_assets", {None}),
        ("comparative_restatements", "difference", {None}),
        ("refiling_changes", "difference", {None}),
        ("daily_ohlcv", "volume", {None}),
        ("ticks_bar_reconciliation", "tape_volume", {None}),
        ("stream_intraday_bars", "volume", {None}),
    ],
)
def test_result_is_null_only_on_overflow(spark, limits_dir, name, column, values):
    assert {
        row[column] for row in discover_queries()[name](spark, limits_dir).collect()
    } == values
