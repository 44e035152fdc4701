"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupt archives, XML and JSON. Values are sampled from
short lists, so ties, duplicates and key collisions are common.
"""

import datetime as dt
import json
import random
import warnings

from tests.tables import build_zip

NAN, INF = float("nan"), float("inf")

TICKERS = [
    "AAA",
    "aaa",
    "BNKA",
    "BNKB",
    "FIN",
    "INS",
    "A B",
    "Z.JK",
    "\u00c9",
    "\U0001f4c8",
    "50%",
]
PERIODS = [(str(year), f"TW{q}") for year in (2023, 2024) for q in (1, 2, 3, 4)] + [
    ("2025", "TW1")
]
BAD_PERIODS = [("2024", "Audit"), ("24", "TW1"), ("2100", "TW1")]
BAD_PERIODS += [("2024", "tw1"), ("2024\n", "TW1")]

VALID_NUMBERS = [
    "0",
    "1",
    "1.0",
    "+1",
    "7",
    "-7",
    "100",
    "700",
    "0.07",
    "1e2",
    "2.5E3",
    "5.",
    ".5",
    "-0",
]
VALID_NUMBERS += [
    " 42 ",
    "\u00a042\u3000",
    "\n\t9\r\n",
    "0.00005",
    "-0.00004",
    "123456789012345678.9",
]
INVALID_NUMBERS = [
    "",
    " ",
    "\u2003",
    "1,000",
    "(5)",
    "NaN",
    "5d",
    "1e",
    ".",
    "1 2",
    "\u0663",
    "1e40",
]
INVALID_NUMBERS += [
    'say "\\n" \\',
    "two\nlines\u2028",
    "\U0001f600",
    "9" * 35,
    "1e2147483647",
]

BALANCE_CONCEPTS = [
    "TotalAssets",
    "TotalLiabilities",
    "TotalEquity",
    "SharesOutstanding",
    "CashOnHand",
]
BALANCE_CONCEPTS += [
    "LoansGross",
    "LoanLossAllowance",
    "DemandDeposits",
    "TimeDeposits",
    "BondsIssued",
]
FLOW_CONCEPTS = [
    "TotalRevenue",
    "NetProfit",
    "InterestIncome",
    "InterestExpense",
    "ExplanatoryNote",
]
CONCEPTS = [(name, "CurrentInstant") for name in BALANCE_CONCEPTS]
CONCEPTS += [(name, "CurrentYtd") for name in FLOW_CONCEPTS]
CONCEPTS += [("TotalAssets", "PriorYearEndInstant"), ("NetProfit", "PriorYtd")]
CONCEPTS += [("CashOnHand", "CurrentYtd"), ("totalassets", "CurrentInstant")]
CONCEPTS += [
    ("A_B", "C"),
    ("A", "B_C"),
    ("A", " C"),
    ("TotalRevenue_Segment1", "CurrentYtd"),
]

# Includes midnights at rule boundaries and a time in New York's daylight saving gap.
TIMESTAMPS = [
    dt.datetime.fromisoformat(text)
    for text in (
        "2023-02-10T08:00 2023-05-31T23:59:59.999999 2023-06-01T00:00 2024-03-10T02:30:00.5 "
        "2024-05-01T23:00 2024-05-02T00:00 2025-02-01T10:00 2025-04-30T23:59:59 2025-05-01T00:00 "
        "2025-05-01T12:00 2025-05-20T00:00 2025-06-10T09:30:00.000120 2025-06-30T23:59:59 "
        "2025-07-01T00:00"
    ).split()
]
TRADING_DAYS = [
    dt.date(2025, 5, 2) + dt.timedelta(days=n) for n in range(62) if n % 7 not in (1, 2)
]


def _random_value(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices([VALID_NUMBERS, INVALID_NUMBERS, [None]], [16, 3, 1])[0]
    )


def _random_filing(rng: random.Random) -> tuple[str, str, str]:
    period = rng.choice(rng.choices([PERIODS, PERIODS[-1:], BAD_PERIODS], [8, 2, 1])[0])
    return (rng.choice([*TICKERS, "AAA", "AAA", ""]), *period)


def _random_price(rng: random.Random) -> float | None:
    if rng.random() < 0.07:
        return rng.choice([None, NAN, INF, -INF, 0.0, -3.0, 10_000.0])
    return rng.choice([94.0, 95.0, 100.0, 100.0, 100.1, 105.0, 106.0, 200.0])


def _random_measures(rng: random.Random, volumes: list[int]) -> tuple:
    actions = [0.0] * 12 + [None, None, NAN, -1.0, 0.5, 2.0]
    volume = rng.choice([*volumes, 0, -5, None])
    return (
        *(_random_price(rng) for _ in range(4)),
        volume,
        rng.choice(actions),
        rng.choice(actions),
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _make_ticker_lines() -> list[tuple]:
    lines = [
        "\ufeffAAA",
        " aaa\u00a0,x",
        '"BNKA",x',
        '"FIN',
        "",
        ",none",
        '" A B "x"',
        "AAA",
        "\t",
    ]
    lines += ["Z.JK", "\u00c9", "\U0001f4c8", "50%", "NODATA"]
    lines += ['"C,D"', ' "E"', "#F", "\ufeff\ufeffG"]
    lines_by_file = {
        "daily.csv": ["\ufeffemiten", *lines],
        "more.csv": ["", "AAA", "emiten"],
    }
    lines_by_file |= {"market.csv": ["BNKB", *lines[:12]], "only_header.csv": ["INS"]}
    return [
        (file_name, line_no, file_name != "market.csv", line)
        for file_name, file_lines in lines_by_file.items()
        for line_no, line in enumerate(file_lines, 1)
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    def generate_facts() -> list | None:
        concepts = rng.sample(CONCEPTS, rng.randint(15, len(CONCEPTS)))
        concepts += rng.choices(CONCEPTS, k=rng.choice([0, 0, 5]))
        entries = [
            (f"{name}_{ref}", name, ref, _random_value(rng)) for name, ref in concepts
        ]
        entries += rng.choice([[], [], [None], [(None, "A", "C", "1")]])
        return rng.choices(
            [rng.sample(entries, len(entries)), [], None, [None]], [25, 1, 1, 1]
        )[0]

    file_infos = [
        ("instance.xbrl", "Taxonomy.xsd", 99),
        ("instance.xbrl", None, None),
        None,
    ]
    doc_ids = rng.sample(range(-50, 10_000), 220)
    return [
        (
            doc_id,
            *_random_filing(rng),
            rng.choice(file_infos),
            generate_facts(),
            rng.choice(TIMESTAMPS),
        )
        for doc_id in doc_ids
    ]


def _generate_elements(rng: random.Random) -> list[tuple]:
    versions = {(*_random_filing(rng), rng.choice(TIMESTAMPS)) for _ in range(150)}
    versions |= {("AAA", *PERIODS[-1], timestamp) for timestamp in TIMESTAMPS}
    rows = []
    for version in sorted(versions):
        rows.append((*version, 0, "{urn:x}context", rng.choice([None, ""]), None, "1"))
        for pos, (name, ref) in enumerate(
            rng.choices(CONCEPTS, k=rng.choice([0, 30, 50])), 1
        ):
            tag = rng.choice(["{urn:a}", "{urn:b}", ""]) + name
            text = rng.choice([_random_value(rng), "1", "1", " 1"])
            rows.append((*version, pos, tag, ref, rng.choice([None, "money"]), text))
    return _with_duplicates(rng, rows)


def _generate_unit_tables(rng: random.Random) -> dict[str, list[tuple]]:
    unit_ids = ["money", "money", "money", "u2", "Money", "money ", ""]
    measures = ["cur:XTS"] * 4 + [
        " cur:XTS\n",
        "cur:XQA",
        "cur:xts",
        "x:shares",
        "",
        " ",
        None,
    ]
    divisors = [None] * 5 + ["", "\u00a0", " x:shares"]
    distinct_elements = sorted(set(_generate_elements(rng)), key=lambda row: row[:5])
    versions = sorted({row[:4] for row in distinct_elements})[5:] + [
        ("NONE", *PERIODS[0], TIMESTAMPS[0])
    ]
    declarations = [
        (
            *version,
            pos,
            rng.choice(unit_ids),
            rng.choice(measures),
            rng.choice(divisors),
        )
        for version in versions
        for pos in range(4)
    ]
    elements = [
        (*row[:7], rng.choice([*unit_ids, None]), row[8]) for row in distinct_elements
    ]
    return {
        "unit_elements": _with_duplicates(rng, elements),
        "unit_declarations": _with_duplicates(rng, declarations),
    }


def _generate_instance_xml(rng: random.Random, ticker: str) -> bytes:
    def build_element(name: str, ref: str) -> str:
        text = (_random_value(rng) or "").replace("&", "&amp;")
        body = rng.choice(
            [text] * 6
            + [
                f"<![CDATA[{text}]]>",
                f"{text}<!-- c -->5",
                f"{text}<?pi?>&#49;",
                "&lt;b&gt;",
            ]
            + [f'{text}<b:In contextRef="CurrentYtd">2</b:In>tail', "<i/>late"]
        )
        tag = rng.choice(["a:", "b:", ""]) + name
        attribute = rng.choice(["contextRef"] * 9 + ["a:contextRef"])
        return f'<{tag} {attribute}="{rng.choice([ref] * 12 + [""])}">{body}</{tag}>'

    def build_context(context_id: str) -> str:
        day = rng.choice(
            ["2025-03-31", " 2024-02-29\n", "2023-02-29", "2025-3-31", "", "0000-01-01"]
        )
        period = rng.choice(
            [f"<instant>{day}</instant>", f"<a:startDate>{day}</a:startDate><endDate/>"]
        )
        entity = rng.choice(
            [f"<e><b:identifier> {ticker} </b:identifier></e>", "<identifier/>", ""]
        )
        body = f"{entity}<p>{period}</p><identifier>X</identifier>"
        return f'<a:context id="{context_id}">{body}</a:context>'

    parts = [
        build_element(*concept)
        for concept in rng.choices(CONCEPTS, k=rng.choice([0, 25, 25, 40]))
    ]
    parts += [
        build_context(rng.choice(["CurrentInstant", "CurrentYtd", "Unused", ""]))
        for _ in range(4)
    ]
    if rng.random() < 0.8:
        entity_code = rng.choice([ticker, ticker, "AAA", " "])
        period_end = rng.choice(["2025-03-31", "", "x"])
        parts += [
            f'<EntityCode contextRef="CurrentInstant"> {entity_code}</EntityCode>'
        ]
        parts += [
            f'<PeriodEndDate contextRef="CurrentInstant">{period_end}</PeriodEndDate>'
        ]
    root = '<xbrl xmlns="urn:x" xmlns:a="urn:a" xmlns:b="urn:b" contextRef="Root">'
    encoding = rng.choice(["UTF-8", "UTF-8", "UTF-16", "ISO-8859-1"])
    text = f'<?xml version="1.0" encoding="{encoding}"?>{root}{"".join(parts)}</xbrl>'
    return text.encode(encoding, "xmlcharrefreplace")


def _generate_archive_bytes(rng: random.Random, ticker: str) -> bytes | None:
    xml = _generate_instance_xml(rng, ticker)
    other_xml = _generate_instance_xml(rng, ticker)
    valid_zip = build_zip(("instance.xbrl", xml), ("Taxonomy.xsd", ""))
    with warnings.catch_warnings(action="ignore"):
        duplicate_member_zip = build_zip(
            ("instance.xbrl", xml), ("instance.xbrl", other_xml)
        )
    valid_archives = [
        valid_zip,
        duplicate_member_zip,
        b"junk in front" + valid_zip,
        build_zip(("sub/", ""), ("sub/Instance.XBRL", xml)),
        build_zip(
            ("old_instance.xbrl", "x"),
            ("a/instance.xbrl", other_xml),
            ("INSTANCE.XBRL", xml),
        ),
        build_zip(("instance.xbrl", "<empty/>")),
    ]
    invalid_archives = [
        None,
        b"",
        b"<html>\xff\xc3 \xe2\x82" + "\u00e9".encode() * 600,
        valid_zip[: len(valid_zip) // 2],
        valid_zip[:60] + bytes([valid_zip[60] ^ 1]) + valid_zip[61:],
        build_zip(),
        build_zip(("instance.xbrl/", ""), ("instance.xml", xml)),
        build_zip(("instance.xbrl", b"")),
        build_zip(("instance.xbrl", xml[:-9])),
        build_zip(("instance.xbrl", '<x:a contextRef="C"/>')),
        build_zip(("instance.xbrl", b'<?xml version="1.0" encoding="nope"?><a/>')),
        build_zip(("draft/instance.xbrl", "<cut"), ("instance.xbrl", xml)),
    ]
    return rng.choice(rng.choices([valid_archives, invalid_archives], [3, 1])[0])


def _generate_archives(rng: random.Random) -> list[tuple]:
    file_names = ["instance.zip"] * 14 + [
        "A (1).ZIP",
        "x.zip.crdownload",
        "e.HTM",
        "e.html",
        "",
        "zip",
    ]
    rows = []
    for archive_id in rng.sample(range(-50, 10_000), 200):
        ticker, tahun, triwulan = _random_filing(rng)
        path = f"{rng.choice(['landing/', 'landing/', '', '/a/b/'])}{tahun}/{triwulan}/{ticker}/"
        path = rng.choices([path, "", "TW1/AAA/"], [30, 1, 1])[0] + rng.choice(
            file_names
        )
        reuse_content = rows and rng.random() < 0.05
        content = (
            rng.choice(rows)[-1]
            if reuse_content
            else _generate_archive_bytes(rng, ticker)
        )
        rows.append((archive_id, path, rng.choice(TIMESTAMPS), content))
    return rows


def _generate_json_files(rng: random.Random) -> list[tuple]:
    def generate_document() -> str:
        ticker, tahun, triwulan = _random_filing(rng)
        facts = {
            f"{name}_{ref}": {"value": _random_value(rng), "context": ref, "name": name}
            for name, ref in CONCEPTS[:4]
        }
        facts |= rng.choice(
            [{}, {}, {"": None}, {"Odd": [1]}, {"TotalAssets_CurrentInstant": "5"}]
        )
        timestamp = rng.choice(TIMESTAMPS).isoformat()
        invalid_timestamps = [
            timestamp + "Z",
            "2025-02-30T00:00:00",
            "2025-01-01T24:00:00",
        ]
        invalid_timestamps += [timestamp[:10], 5, None]
        fields = {
            "file_info": rng.choice(
                [{"file_size": 1}, {"file_size": "large"}, None, []]
            ),
            "ticker": rng.choice([ticker] * 12 + [None, 5, [ticker]]),
            "tahun": rng.choice([tahun] * 12 + [2025]),
            "triwulan": triwulan,
            "facts": rng.choice(
                [facts] * 8 + [{}, None, [facts], json.dumps(facts), 3]
            ),
            "processed_date": rng.choice(
                [{"$date": timestamp}] * 9
                + [{"$date": t} for t in invalid_timestamps]
                + [timestamp, {}]
            ),
        }
        sampled_fields = [item for item in fields.items() if rng.random() < 0.98]
        return json.dumps(
            dict(rng.sample(sampled_fields, len(sampled_fields))),
            indent=rng.choice([None, 2]),
        )

    texts = [generate_document() for _ in range(150)]
    doc_template = (
        '{"ticker": "AAA", "tahun": "2025", "triwulan": "TW1", "facts": {%s}}'
    )
    assets_template = '"TotalAssets_CurrentInstant": {"value": "%s"}'
    valid_json = doc_template % (assets_template % 1)
    texts += [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        f" \n{valid_json}\t",
        f"[{valid_json}]",
        valid_json[:-1],
    ]
    texts += [
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json + " x",
        valid_json.replace('"', "'"),
    ]
    texts += [
        "\ufeff" + valid_json,
        doc_template % '"a": NaN',
        doc_template % '"a": 01',
    ]
    texts += [doc_template % '"a": "\n"', doc_template % ","]
    texts += [
        doc_template % f"{assets_template % 1}, {assets_template % 2}",
        doc_template % '"a": {"value": "1", "value": "2"}',
    ]
    texts += [
        doc_template % '"TotalAssets_CurrentInstant": {"value": "1", "value": "2"}'
    ]
    return [(file_id, "AAA.json", text) for file_id, text in enumerate(texts)]


def _generate_downloads(rng: random.Random) -> list[tuple]:
    symbols = [f"{ticker}.JK" for ticker in TICKERS] * 3
    symbols += [".JK", "AAA", "AAA.jk", "AAA.JK ", "Z.JK"]
    rows = [
        (
            download_id,
            rng.choice(symbols),
            rng.choice(TIMESTAMPS[-5:]),
            rng.choice([*TRADING_DAYS[-12:], TRADING_DAYS[3], None]),
            *_random_measures(rng, [10, 10, 20, 2**33]),
        )
        for download_id in range(400)
    ]
    return _with_duplicates(rng, rows)


def _generate_stored_bars(rng: random.Random) -> list[tuple]:
    def generate_date_string() -> str | None:
        day = rng.choice(TRADING_DAYS[:-3])
        invalid_dates = [
            None,
            "",
            "NaT",
            "2025-02-30T00:00:00",
            "1899-12-31",
            "2025-5-2T00:00:00",
        ]
        valid_dates = [f"{day}T00:00:00", f"{day}T23:00:00-07:00", str(day)]
        return rng.choice(rng.choices([valid_dates, invalid_dates], [30, 1])[0])

    return [
        (
            f"{rng.getrandbits(96):024x}",
            rng.choice([*TICKERS[:-1], "AAA", "AAA", ""]),
            generate_date_string(),
            *_random_measures(rng, [10, 10, 20, 2**31 - 1, 2**31 - 1]),
            rng.choice(TIMESTAMPS[-5:]),
        )
        for _ in range(1_200)
    ]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    times = [
        dt.time(0),
        dt.time(2, 31),
        dt.time(9, 4, 59, 999_999),
        dt.time(9, 5),
        dt.time(23, 59),
    ]
    days = [
        dt.date(2025, 3, 9),
        TRADING_DAYS[0],
        TRADING_DAYS[1] - dt.timedelta(days=1),
        *TRADING_DAYS[-6:],
    ]
    rows = []
    for trade_id in rng.sample(range(10_000), 1_200):
        traded_at = dt.datetime.combine(rng.choice(days), rng.choice(times))
        received_at = traded_at + dt.timedelta(days=rng.choice([0, 0, 3, 40]))
        quantity = rng.choice([100, 100, 300, 2**33, 0, -1, None])
        rows.append(
            (
                trade_id,
                rng.choice(TICKERS),
                traded_at,
                received_at,
                _random_price(rng),
                quantity,
            )
        )
    return _with_duplicates(rng, rows)


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sectors = {"BNKA": "banks", "BNKB": "banks", "FIN": "financing", "INS": "insurance"}
    sectors |= {"aaa": "Banks", "A B": "banks ", "Z.JK": None, "UNUSED": "investment"}
    fact_keys = [f"{name}_{ref}" for name, ref in CONCEPTS] + ["Never_CurrentInstant"]
    rules = [
        (sector, metric, rng.choice(fact_keys))
        for sector in ("banks", "financing", "non_special", "investment", "funds")
        for metric in (
            "cash",
            "cash",
            "cash",
            "revenue",
            "revenue",
            "total_assets",
            "Odd metric",
        )
    ]
    links = "Liquid:CashOnHand:1 Liquid:TimeDeposits:1 Net:LoansGross:1 Net:LoanLossAllowance:-1"
    links += " TotalAssets:Liquid:1 TotalAssets:Net:1 TotalAssets:CashOnHand:-1 Net:Liquid:-1"
    links += " Loop:Loop:1 Ring1:Ring2:1 Ring2:Ring1:1 Ring2:NetProfit:1"
    links += " Feeder:Ring1:1 Feeder:Net:1"
    links += " Deep0:TotalAssets:1" + "".join(
        f" Deep{n + 1}:Deep{n}:-1" for n in range(6)
    )
    edges = (link.split(":") for link in links.split())
    return {
        "ticker_lines": _make_ticker_lines(),
        "sector_map": list(sectors.items()),
        "metric_rules": rules + rules[:4],
        "concept_links": [
            (parent, child, int(weight)) for parent, child, weight in edges
        ],
        "filing_archives": _generate_archives(rng),
        "xbrl_elements": _generate_elements(rng),
        "filing_docs": _generate_documents(rng),
        "filing_json": _generate_json_files(rng),
        "bar_downloads": _generate_downloads(rng),
        "stored_bars": _generate_stored_bars(rng),
        "trade_ticks": _generate_ticks(rng),
        **_generate_unit_tables(rng),
    }
