"""Test that a refresh processes only rows that can affect a metric and handles edge cases."""

import datetime as dt

import pytest

from quarterline.operators.elements import documents_of_versions
from quarterline.plans import refresh
from quarterline.sources.warehouse import Sources
from tests.tables import NO_BROADCAST_CONF, collect_sorted_rows, settings, write_tables

EARLIER, FIRST_RUN, LATER = (dt.datetime(2025, 5, day) for day in (1, 2, 9))
RULES = [("non_special", "cash", "Cash_Now")] * 2 + [("non_special", "cash", None)]


def log(folder, rows):
    """Create Sources from one quarter's (ticker, received_at, pos, tag, text) element rows."""
    elements = [
        (ticker, "2025", "TW1", *rest, "Now", None, text)
        for ticker, *rest, text in rows
    ]
    return Sources.in_folder(
        write_tables(folder, xbrl_elements=elements, metric_rules=RULES)
    )


def test_refresh_assembles_only_new_facts_used_by_rules(
    warehouse, tmp_path, monkeypatch
):
    def assembly_spy(elements, *args):
        captured_texts.append(sorted(row.element_text for row in elements.collect()))
        return documents_of_versions(elements, *args)

    captured_texts = []
    monkeypatch.setattr(refresh, "documents_of_versions", assembly_spy)
    rows = [("AAA", EARLIER, 1, "Cash", "1"), ("AAA", EARLIER, 2, "Unused", "2")]
    rows += [("AAA", LATER, 1, "{urn:a}Cash", "3"), ("AAA", LATER, 2, "Unused", "4")]
    sources = log(tmp_path / "log", rows)
    refresh.refresh_metrics(warehouse, sources, FIRST_RUN)
    refresh.refresh_metrics(warehouse, sources)
    assert captured_texts == [["1"], ["3"]]


@pytest.mark.parametrize("is_large", [False, True])
def test_edge_case_versions_are_fully_published(
    spark, warehouse, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr("quarterline.operators.metrics._MAX_LISTED_RULES", 1)
    # Synthetic cases: a version matching no rule, duplicates, and null texts, tags and keys.
    rows = [
        *((ticker, EARLIER, 1, "Cash", "1") for ticker in ("BARE", "BLANK", "COPY")),
        ("BARE", LATER, 1, "Unused", "2"),
        ("BLANK", LATER, 1, "Cash", "3"),
        ("BLANK", LATER, 2, "Cash", None),
        *[("COPY", LATER, 1, "Cash", "4"), ("COPY", LATER, 2, None, "5")] * 2,
        (None, LATER, 1, "Cash", "6"),
        ("UNDATED", None, 1, "Cash", "7"),
    ]
    sources = log(tmp_path / "log", rows)
    backdated = log(tmp_path / "backdated", [*rows, ("LATE", EARLIER, 1, "Cash", "8")])
    with settings(spark, NO_BROADCAST_CONF if is_large else {}):
        assert refresh.refresh_metrics(warehouse, sources, FIRST_RUN) == 3
        assert refresh.refresh_metrics(warehouse, sources) == 3
        assert refresh.refresh_metrics(warehouse, sources) == 0
        assert refresh.refresh_metrics(warehouse, backdated) == 1
    published = collect_sorted_rows(
        refresh.refreshed_amounts(warehouse), "emiten", "amount"
    )
    assert published == [("BARE", None), ("BLANK", None), ("COPY", 4), ("LATE", 8)]
