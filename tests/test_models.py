"""Test the models against held-out data and synthetic anomalies."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from quarterline.functions.facts import ASSETS, LIABILITIES
from quarterline.models import anomalies, peers, revenue, rules, sectors
from quarterline.operators.documents import read_filing_documents
from quarterline.operators.metrics import SECTORS
from quarterline.sources.inputs import read_input
from quarterline.sql import with_shared_subqueries
from tests.tables import assert_same_rows, build_fact_list, run_sql, write_tables

PERIODS = [
    (str(year), f"TW{quarter}") for year in (2023, 2024) for quarter in (1, 2, 3, 4)
]


def write_filings(folder, filings, **tables):
    documents = [
        (doc_id, *filing_key, None, build_fact_list(**values), dt.datetime(2025, 1, 1))
        for doc_id, (filing_key, values) in enumerate(filings.items())
    ]
    return write_tables(folder, filing_docs=documents, **tables)


@pytest.mark.parametrize(
    ("model", "key"),
    [
        (sectors.sector_classifier, ["ticker"]),
        (anomalies.filing_anomaly_scores, ["ticker", "tahun", "triwulan"]),
    ],
)
def test_models_cover_every_issuer_and_filing_in_edge_case_data(
    spark, awkward_dir, model, key
):
    expected = read_filing_documents(spark, awkward_dir).select(*key).distinct()
    assert sorted(model(spark, awkward_dir).select(*key).collect()) == sorted(
        expected.collect()
    )


def test_sector_classifier_beats_majority_class_baseline(spark, large_dir):
    rows = sectors.sector_classifier(spark, large_dir).collect()
    labeled = [row for row in rows if row.known_sector]
    held_out = [row for row in labeled if row.held_out]
    [(majority_class, _)] = Counter(
        row.known_sector for row in labeled if not row.held_out
    ).most_common(1)
    assert len(held_out) >= 100 and {row.predicted_sector for row in rows} == set(
        SECTORS
    )
    for eval_rows in (held_out, labeled):
        errors = sum(row.predicted_sector != row.known_sector for row in eval_rows)
        assert (
            errors <= sum(row.known_sector != majority_class for row in eval_rows) / 2
        )


def test_sector_classifier_learns_minority_classes_and_logs_accuracy(
    spark, tmp_path, caplog
):
    rng = random.Random(2)
    filings = {}
    sector_map = []
    for i in range(1_000):
        ticker = f"T{i}{'A' if i % 5 == 0 else 'Z'}"
        sector = ["banks", "insurance", "retail"][min(i // 15, 2)]
        names = [
            "Assets",
            f"Own{i}",
            *(f"Common{n}" for n in rng.sample(range(20), 10)),
        ]
        names += [] if sector == "retail" else [f"{sector}One", f"{sector}Two"]
        filings[ticker, *PERIODS[0]] = {f"{name}_Now": 1 for name in names}
        sector_map.append((ticker, sector))
    folder = write_filings(tmp_path, filings, sector_map=sector_map)
    with caplog.at_level("INFO", "quarterline"):
        rows = sectors.sector_classifier(spark, folder).collect()
    assert all(row.predicted_sector == row.known_sector for row in rows)
    assert "held-out tickers: 1.0" in caplog.text


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    sector_map = read_input(spark, sample_dir, "sector_map")
    issuers = sectors.build_issuer_features(
        read_filing_documents(spark, sample_dir), sector_map
    )
    corrupted_label = when(col("held_out"), "banks").otherwise(col("known_sector"))

    def predict(df):
        return sorted(
            sectors.predict_sectors(df).select("ticker", "predicted_sector").collect()
        )

    assert predict(issuers.withColumn("known_sector", corrupted_label)) == predict(
        issuers
    )
    untrained_predictions = predict(issuers.withColumn("held_out", lit(True)))
    assert {sector for _, sector in untrained_predictions} == {"non_special"}


def test_peer_clusters_are_compact_and_deterministic(spark, market_dir):
    rows = sorted(peers.issuer_peer_clusters(spark, market_dir).collect())
    points = np.array([[row[name] for name in peers.FEATURES] for row in rows])
    points, clusters = points / points.std(axis=0), np.array(
        [row.cluster_no for row in rows]
    )
    assert set(clusters) == set(range(peers.N_CLUSTERS))

    centroids = np.array(
        [points[clusters == n].mean(axis=0) for n in range(peers.N_CLUSTERS)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= len(points) * points.var(
        axis=0
    ).sum() / 2
    assert sorted(peers.issuer_peer_clusters(spark, market_dir).collect()) == rows


def test_peer_features_use_latest_filing(spark, data_dir):
    statement = """
        SELECT ticker, log10(assets::DOUBLE) AS log_assets,
               least(greatest(liabilities::DOUBLE / assets::DOUBLE, 0), 2) AS leverage,
               least(greatest(profit::DOUBLE / revenue::DOUBLE, -1), 1) AS net_margin
        FROM (FROM filings QUALIFY quarter_no = max(quarter_no) OVER (PARTITION BY ticker))
        WHERE assets > 0 AND revenue > 0 AND liabilities IS NOT NULL AND profit IS NOT NULL
    """
    actual = peers.issuer_peer_clusters(spark, data_dir).drop("cluster_no")
    assert_same_rows(actual, run_sql(with_shared_subqueries(statement), data_dir))


def test_clustering_handles_fewer_issuers_than_clusters(spark):
    profiles = [("A", 1.0, 0.5, 0.0), ("B", 1.0, 0.5, 0.0), ("C", 9.0, 0.5, 0.0)]
    df = spark.createDataFrame(profiles, ["ticker", *peers.FEATURES])
    a, b, c = (row.cluster_no for row in sorted(peers.cluster_profiles(df).collect()))
    assert a == b != c


def test_revenue_forecast_beats_prior_year_baseline(spark, large_dir):
    forecasts = revenue.revenue_forecast(spark, large_dir)
    eval_rows = forecasts.dropna().collect()

    def compute_error(column):
        ratios = (float(row[column]) / float(row.actual_revenue) for row in eval_rows)
        return statistics.median(abs(math.log(ratio)) for ratio in ratios)

    errors = compute_error("predicted_revenue"), compute_error("year_ago_revenue")
    assert len(eval_rows) >= 200 and errors[0] < errors[1]
    assert np.allclose(revenue.compute_forecast_errors(forecasts), errors, atol=1e-4)


def test_revenue_forecast_has_no_leakage_from_target_year(spark, data_dir):
    def predict(documents):
        rows = revenue.forecast_revenues(documents, 2025).collect()
        return {row.ticker: row.predicted_revenue for row in rows}

    documents = read_filing_documents(spark, data_dir)
    predictions = predict(documents)
    assert predictions and all(0 < value < math.inf for value in predictions.values())
    assert predict(documents.filter("tahun < '2025'")) == predictions


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(5)

    def make_normal_facts(size, quarter):
        assets = round(size * rng.uniform(0.9, 1.1))
        sales = size * quarter * rng.uniform(0.1, 0.12)
        debt = round(assets * rng.uniform(0.5, 0.6))
        return {
            "TotalAssets_CurrentInstant": assets,
            "TotalLiabilities_CurrentInstant": debt,
            "TotalEquity_CurrentInstant": assets - debt,
            "TotalRevenue_CurrentYtd": round(sales),
            "NetProfit_CurrentYtd": round(sales * rng.uniform(0.05, 0.15)),
        }

    filings = {
        (f"T{n}", tahun, triwulan): make_normal_facts(
            10 ** (6 + n / 4), int(triwulan[2])
        )
        for n in range(20)
        for tahun, triwulan in PERIODS
    }
    filings["T3", *PERIODS[2]]["TotalRevenue_CurrentYtd"] *= 1_000
    filings["T7", *PERIODS[5]]["TotalEquity_CurrentInstant"] *= 2
    filings["T9", *PERIODS[0]] = {}
    rows = anomalies.filing_anomaly_scores(
        spark, write_filings(tmp_path, filings)
    ).collect()

    ranked = sorted(rows, key=lambda row: -(row.anomaly_score or -1))
    assert len(ranked) == len(filings) and ranked[-1][:3] == ("T9", *PERIODS[0])
    top_features = {row[:3]: row.main_figure for row in ranked[:2]}
    assert top_features["T3", *PERIODS[2]] in ("log_revenue", "log_turnover")
    assert top_features["T7", *PERIODS[5]] == "balance_gap"


def test_more_extreme_ratio_gets_higher_anomaly_score(spark, tmp_path):
    debts = {f"T{i}": 50 + i for i in range(9)} | {"BAD": 1e3, "WORSE": 1e5}
    filings = {
        (ticker, *PERIODS[0]): {ASSETS: 100, LIABILITIES: debt}
        for ticker, debt in debts.items()
    }
    rows = anomalies.filing_anomaly_scores(
        spark, write_filings(tmp_path, filings)
    ).collect()
    scores = {row.ticker: row.anomaly_score for row in rows}
    assert scores["WORSE"] > 50 * scores["BAD"] > 50 * scores["T0"]


def test_rule_suggestions_exclude_costs_taxes_payables_and_totals(spark, sample_dir):
    rows = rules.metric_rule_suggestions(spark, sample_dir).collect()
    names = (
        "CostOfSales IncomeTax FinanceCosts InterestExpense TradePayables OtherAssets"
    )
    names += " TotalRevenue CashAndEquivalents Borrowings"
    for name in names.split():
        assert {row.metric for row in rows if row.fact_key.startswith(f"{name}_")} == {
            None
        }, name


def test_fact_values_disambiguate_similarly_named_keys(spark, tmp_path):
    facts = {"InterestIncome": 50, "FeeIncome": 7, "OtherIncome": 3, "TotalRevenue": 57}
    reconciled = {
        "InterestIncome": 40,
        "OtherIncome": 2,
        "TotalRevenue": 40,
        "IncomeTax": 5,
    }
    filings = {
        (ticker, *PERIODS[0]): {
            f"{name}_Ytd": value for name, value in ticker_facts.items()
        }
        for ticker, ticker_facts in {
            "A": facts,
            "B": reconciled,
            "C": {"RentIncomeNet": 1},
        }.items()
    }
    terms = [
        ("non_special", "revenue", f"{name}Income_Ytd")
        for name in ("Interest", "Lease")
    ]
    folder = write_filings(tmp_path, filings, metric_rules=terms)
    suggestions = rules.metric_rule_suggestions(spark, folder)
    assert {
        row.fact_key: (row.metric, row.reason) for row in suggestions.collect()
    } == {
        "FeeIncome_Ytd": ("revenue", "closes_gap"),
        "RentIncomeNet_Ytd": ("revenue", "name_only"),
        "OtherIncome_Ytd": (None, "complete_without_it"),
        "IncomeTax_Ytd": (None, "no_such_term"),
        "TotalRevenue_Ytd": (None, "no_such_term"),
    }


def test_rule_suggestions_recover_held_out_rules(spark, sample_dir):
    all_rules = read_input(spark, sample_dir, "metric_rules")
    is_held_out = (col("sector") == "non_special") & col("fact_key").isin(
        "LongTermLoans_CurrentInstant", "CashOnHand_CurrentInstant"
    )
    held_out = all_rules.filter(is_held_out)
    known = all_rules.join(held_out.select("fact_key"), "fact_key", "left_anti")
    suggestions = rules.suggest_rules(
        read_filing_documents(spark, sample_dir),
        read_input(spark, sample_dir, "sector_map"),
        known,
    )
    suggested = set(suggestions.select(all_rules.columns).collect())
    assert held_out.distinct().count() == 2 and set(held_out.collect()) <= suggested
    assert not suggested & set(known.select(all_rules.columns).collect())
