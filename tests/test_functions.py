"""Tests for the text, number, period, path and fact list functions."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, struct

from quarterline.functions import facts, numbers, paths, periods, prices, text
from quarterline.functions.periods import Period
from quarterline.sources.inputs import FACT_LIST
from tests import awkward, brute_force
from tests.tables import settings

MAX_DECIMAL = Decimal("9" * 34 + ".9999")


def evaluate_expression(spark, column_fn, dtype, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_strip_handles_unicode_whitespace(spark):
    values = ["\t\n x y\u00a0\u3000", "\u200bx", "", None]
    assert evaluate_expression(spark, text.strip, "string", values) == [
        "x y",
        "\u200bx",
        "",
        None,
    ]


def test_numbers_are_parsed_as_exact_decimals(any_mode):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("0011599.+-eE ,", k=rng.randint(1, 7)))
        for _ in range(3_000)
    ]
    values += (
        awkward.VALID_NUMBERS
        + awkward.INVALID_NUMBERS
        + [None, str(MAX_DECIMAL), f"{MAX_DECIMAL}5"]
    )
    values += [
        "1e33",
        "1e34",
        "1e-999999999",
        "1e999999999",
        "0e999999999",
        "0" * 60 + "7",
    ]
    values += [
        "0." + "0" * 50 + "1e52",
        "1" + "0" * 50 + "e-49",
        "5\n",
        "Infinity",
        "0x10",
        "1f",
    ]
    values += ["12e2147483646", "-1e2147483647", "1e-2147483648", "1e99999999999"]
    expected = [brute_force.number(value) for value in values]
    assert (
        evaluate_expression(any_mode, numbers.to_number, "string", values) == expected
    )


def test_value_kind_classifies_parse_failures(any_mode):
    def classify(col):
        return numbers.value_kind(col, numbers.to_number(col))

    values = [" 5 ", "1e40", "1e2147483647", "12e2147483646", None, "\u00a0", "1,000"]
    kinds = evaluate_expression(any_mode, classify, "string", values)
    assert kinds == ["number", *["too_large"] * 3, "empty", "empty", "text"]


def test_sums_are_exact_and_null_only_on_all_null_input_or_overflow(any_mode):
    amounts = [
        None,
        Decimal(0),
        Decimal("0.0001"),
        MAX_DECIMAL,
        MAX_DECIMAL.copy_negate(),
    ]
    triples = list(itertools.product(amounts, repeat=3))
    expected = [
        brute_force.total([t for t in terms if t is not None]) for terms in triples
    ]

    def sum_row_wise(terms):
        return numbers.sum_if_exists(terms[0], terms[1], terms[2])

    dtype = f"array<{numbers.AMOUNT_TYPE}>"
    assert (
        evaluate_expression(any_mode, sum_row_wise, dtype, map(list, triples))
        == expected
    )

    groups_df = any_mode.createDataFrame(
        list(enumerate(map(list, triples))), f"id int, terms {dtype}"
    )
    terms_df = groups_df.select("id", explode("terms").alias("term"))
    totals_df = terms_df.groupBy("id").agg(numbers.sum_amounts(F.col("term")))
    assert [total for _, total in sorted(totals_df.collect())] == expected


def test_sum_if_exists_requires_at_least_one_column():
    with pytest.raises(ValueError):
        numbers.sum_if_exists()


def test_reporting_period_is_previous_quarter(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=n) for n in range(1_096)]
    expected = [
        (
            f"{day.year - 1}TW4"
            if day.month <= 3
            else f"{day.year}TW{(day.month - 1) // 3}"
        )
        for day in days
    ]
    labels = evaluate_expression(
        spark,
        lambda d: periods.format_quarter_label(periods.reported_quarter_index(d)),
        "date",
        days,
    )
    assert labels == expected
    assert [str(Period.reported_on(day)) for day in days] == expected


def test_timestamps_round_trip_through_iso_format(spark):
    def round_trip(timestamp):
        return periods.parse_timestamp(periods.format_iso_timestamp(timestamp))

    assert (
        evaluate_expression(spark, round_trip, "timestamp_ntz", awkward.TIMESTAMPS)
        == awkward.TIMESTAMPS
    )


def test_parse_filing_path_uses_trailing_segments(spark):
    cases = {
        "2025/TW1/AAA/instance.zip": "AAA",
        "file:/a/2024/TW4/B B/": "B B",
        "12025/TW1/AAA/x.zip": None,
        "2025/TW5/AAA/x.zip": None,
        "2025/TW1//x.zip": None,
        "2025/TW1/AAA/more/x.zip": None,
    }
    tickers = evaluate_expression(
        spark, lambda path: paths.parse_filing_path(path)["ticker"], "string", cases
    )
    assert tickers == list(cases.values())


def test_symbol_requires_ticker_and_exact_suffix(spark):
    symbols = ["AAA.JK", "Z.JK.JK", ".JK", "AAA.jk", "AAA"]
    assert evaluate_expression(spark, prices.symbol_ticker, "string", symbols) == [
        "AAA",
        "Z.JK",
        *[None] * 3,
    ]


def test_fact_list_functions_follow_dict_semantics(spark):
    rng = random.Random(2)
    entries = [
        None,
        *((key, "n", "c", value) for key in (*"abc", None) for value in (*"12", None)),
    ]
    fact_lists = [
        None,
        *(rng.choices(entries, k=rng.randint(0, 6)) for _ in range(300)),
    ]

    def summarize_facts(facts_col):
        deduped = facts.deduplicate_facts(facts_col)
        return struct(
            deduped, facts.count_facts(facts_col), facts.get_fact_value(facts_col, "a")
        )

    for fact_list, (deduped, n_facts, value) in zip(
        fact_lists, evaluate_expression(spark, summarize_facts, FACT_LIST, fact_lists)
    ):
        expected = {
            entry[0]: entry[3] for entry in fact_list or [] if entry and entry[0]
        }
        assert {fact.fact_key: fact.fact_value for fact in deduped} == expected
        assert (len(deduped), n_facts, value) == (
            len(expected),
            len(expected),
            expected.get("a"),
        )
