"""Tests that sketch-based reports match exact results within their error bounds."""

from quarterline.reports.profiles import (
    QUANTILES,
    approx_distinct_fact_values,
    approx_fact_quantiles,
)
from quarterline.reports.tape import approx_busiest_tickers
from quarterline.sql import with_shared_subqueries
from tests.tables import run_sql


def test_quantiles_are_observed_values_within_rank_error(spark, any_size_dir):
    query = """
        SELECT fact_key, list(number) AS numbers FROM element_facts
        WHERE number IS NOT NULL GROUP BY fact_key"""
    numbers_by_key = {
        r["fact_key"]: r["numbers"]
        for r in run_sql(with_shared_subqueries(query), any_size_dir)
    }
    rows = approx_fact_quantiles(spark, any_size_dir).collect()
    assert sorted(row.fact_key for row in rows) == sorted(numbers_by_key)
    for row in rows:
        numbers = numbers_by_key[row.fact_key]
        n, values = len(numbers), [float(number) for number in numbers]
        assert (row.n_numbers, row.min_number, row.max_number) == (
            n,
            min(numbers),
            max(numbers),
        )
        assert row.p05 <= row.p50 <= row.p95
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values) <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= row[name] for value in values) >= (quantile - 0.01) * n - 1
            )


def test_distinct_counts_are_within_five_percent(spark, any_size_dir):
    query = """
        SELECT fact_name, coalesce(period, 'all'),
               count(DISTINCT ticker), count(DISTINCT fact_value)
        FROM element_facts GROUP BY GROUPING SETS ((fact_name, period), (fact_name))"""
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(with_shared_subqueries(query), any_size_dir)
    )
    approx_rows = sorted(approx_distinct_fact_values(spark, any_size_dir).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(approx_row[2:], exact_row[2:]):
            assert estimate >= 1 and abs(estimate - count) <= max(3, 0.05 * count)


def test_busiest_tickers_include_heavy_hitters_and_exclude_rare_tickers(
    spark, any_size_dir
):
    query = """
        SELECT traded_at::DATE AS day, ticker, count(*) AS n,
               sum(n) OVER (PARTITION BY day) AS total
        FROM trade_ticks GROUP BY day, ticker"""
    rows = approx_busiest_tickers(spark, any_size_dir).collect()
    rows_by_key = {(row.trade_date, row.ticker): row for row in rows}
    assert rows and len(rows_by_key) == len(rows)
    for day, ticker, n, total in map(dict.values, run_sql(query, any_size_dir)):
        if row := rows_by_key.pop((day, ticker), None):
            assert row.n_day_rows == total
            assert n >= 0.0025 * total >= abs(row.approx_rows - n)
        else:
            assert n <= 0.005 * total
    assert not rows_by_key
