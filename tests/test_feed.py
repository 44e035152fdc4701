"""Tests for price spike detection on synthetic closing prices."""

import datetime as dt

from quarterline.reports.feed import find_spikes

CLOSES = {
    "up and back": [100, 100, 10_000, 100],
    "down and back": [100, 1, 100, 100],
    "never back": [100, 10_000, 4_000, 4_000],
    "between two spikes": [100, 10_000, 100, 10_000, 100],
    "split and merged": [100, 10, 100],
}
SPLITS = {("split and merged", 2): 10.0, ("split and merged", 3): 0.1}


def test_find_spikes_flags_only_outliers_that_revert_to_baseline(spark):
    rows = [
        (ticker, dt.date(2025, 6, day), float(close), SPLITS.get((ticker, day), 1.0))
        for ticker, closes in CLOSES.items()
        for day, close in enumerate(closes, 1)
    ]
    closes_df = spark.createDataFrame(
        rows, ["ticker", "bar_date", "close_price", "split"]
    )
    spikes_df = find_spikes(closes_df).selectExpr(
        "ticker", "day(bar_date)", "direction", "expected_close"
    )
    assert set(spikes_df.collect()) == {
        ("up and back", 3, "up", 100),
        ("down and back", 2, "down", 100),
        ("between two spikes", 2, "up", 100),
        ("between two spikes", 4, "up", 100),
    }
