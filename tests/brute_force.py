"""Pure Python reference implementations of the archive and JSON queries that SQL cannot express.

They share no code with the library and use a different XML API. Each has the same name as its
query and takes a data directory.
"""

import datetime as dt
import decimal
import functools
import hashlib
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from xml.dom import minidom

from tests.tables import read_rows

FILING_KEY_COLUMNS = ("ticker", "tahun", "triwulan")
RUN_PERIOD = ("2025", "TW1")
SPECIAL_SECTORS = ("banks", "financing", "investment", "insurance")
METRICS = (
    "total_assets total_liabilities total_equity cash receivables borrowings revenue net_profit "
    "deposits reserves"
).split()
EXACT_DECIMAL_CONTEXT = decimal.Context(
    prec=200, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN
)


def number(text: str | None) -> decimal.Decimal | None:
    text = (text or "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    value = decimal.Decimal(text)
    if value and value.adjusted() > 40:
        return None
    return to_decimal_or_none(
        value.quantize(
            decimal.Decimal("0.0001"), decimal.ROUND_HALF_UP, EXACT_DECIMAL_CONTEXT
        )
    )


def to_decimal_or_none(value: decimal.Decimal) -> decimal.Decimal | None:
    return value if value.copy_abs() < 10**34 else None


def total(values: list) -> decimal.Decimal | None:
    values = [value for value in values if value is not None]
    return (
        to_decimal_or_none(functools.reduce(EXACT_DECIMAL_CONTEXT.add, values))
        if values
        else None
    )


def _filing_key_to_dict(filing: tuple | None) -> dict:
    return dict(zip(FILING_KEY_COLUMNS, filing or (None, None, None)))


def _parse_filing_key(ticker: object, tahun: object, triwulan: object) -> tuple | None:
    all_strings = all(isinstance(part, str) for part in (ticker, tahun, triwulan))
    is_valid = (
        all_strings
        and ticker
        and re.fullmatch("(19|20)[0-9]{2}/TW[1-4]", f"{tahun}/{triwulan}")
    )
    return (ticker, tahun, triwulan) if is_valid else None


def _listed(data_dir: str, headed: bool = True) -> set[str]:
    tickers = set()
    for row in read_rows(data_dir, "ticker_lines"):
        line = row["line_text"].removeprefix("\ufeff")
        if row["headed"] == headed and (row["line_no"] > 1 or not headed):
            field = line.split('"')[1] if line.startswith('"') else line.split(",")[0]
            tickers.add(field.strip())
    return tickers - {""}


def _get_direct_text(element: minidom.Element) -> str | None:
    text_parts = []
    for node in element.childNodes:
        if node.nodeType == node.ELEMENT_NODE:
            break
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            text_parts.append(node.data)
    return "".join(text_parts) or None


def _parse_archive(content: bytes | None, root_only: bool = False) -> dict:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        pattern = r"instance\.xbrl" if root_only else r"(.*/)?instance\.xbrl"
        matches = [
            m for m in archive.infolist() if re.fullmatch(pattern, m.filename, re.I)
        ]
        if not matches:
            return {"status": "member_missing"}
        extracted = {
            "xml": archive.read(matches[0]),
            "matches": matches,
            "members": archive.namelist(),
        }
    except Exception:
        return {"status": "bad_zip"}
    try:
        root = minidom.parseString(extracted["xml"]).documentElement
    except Exception:
        return extracted | {"status": "bad_xml"}
    facts = [
        (
            element.localName,
            element.getAttribute("contextRef"),
            _get_direct_text(element),
        )
        for element in root.getElementsByTagName("*")
        if element.getAttribute("contextRef")
    ]
    facts_by_key = {
        f"{name}_{ref}": (name, ref, (text or "").strip()) for name, ref, text in facts
    }
    return extracted | {
        "status": "ok",
        "root": root,
        "facts": facts,
        "keyed": facts_by_key,
    }


@functools.cache
def _read_landed_files(data_dir: str) -> list[dict]:
    """Return the landed files with their filing key, status and content, oldest first."""
    files = []
    for row in read_rows(data_dir, "filing_archives"):
        *folders, file_name = row["file_path"].split("/")
        filing = (
            _parse_filing_key(folders[-1], *folders[-3:-1])
            if len(folders) >= 3
            else None
        )
        parsed = _parse_archive(row["file_bytes"])
        if not filing:
            parsed["status"] = "bad_path"
        elif file_name.lower().endswith((".html", ".htm")):
            parsed["status"] = "error_page"
        elif not file_name.lower().endswith(".zip"):
            parsed["status"] = "not_archive"
        files.append(row | parsed | {"filing": filing})
    return sorted(files, key=lambda file: (file["modified_at"], file["archive_id"]))


def _read_valid_files(data_dir: str) -> list[dict]:
    return [file for file in _read_landed_files(data_dir) if file["status"] == "ok"]


def _build_document_store(
    data_dir: str, period: tuple | None = None
) -> dict[tuple, dict]:
    store, listed_tickers = {}, _listed(data_dir)
    documents = read_rows(data_dir, "filing_docs")
    for row in sorted(documents, key=lambda row: (row["processed_at"], row["doc_id"])):
        entries = [tuple(fact.values()) for fact in row["facts"] or [] if fact]
        store[_parse_filing_key(*(row[column] for column in FILING_KEY_COLUMNS))] = {
            "archive_id": None,
            "doc_id": row["doc_id"],
            "file_size": (row["file_info"] or {}).get("file_size"),
            "keyed": {entry[0]: entry[1:] for entry in entries if entry[0] is not None},
            "origin": "store",
        }
    for file in _read_valid_files(data_dir):
        if file["filing"][0] in listed_tickers:
            metadata = {
                "doc_id": None,
                "file_size": len(file["xml"]),
                "origin": "archive",
            }
            store[file["filing"]] = file | metadata
    return {
        filing: doc
        for filing, doc in store.items()
        if filing and period in (None, filing[1:])
    }


def _iter_metric_terms(data_dir: str, period: tuple | None = None):
    sectors = {
        row["emiten"]: row["sector"] for row in read_rows(data_dir, "sector_map")
    }
    rules = {tuple(row.values()) for row in read_rows(data_dir, "metric_rules")}
    for filing, document in _build_document_store(data_dir, period).items():
        sector = (
            sectors[filing[0]]
            if sectors.get(filing[0]) in SPECIAL_SECTORS
            else "non_special"
        )
        terms = defaultdict(list)
        for _, metric, key in (rule for rule in rules if rule[0] == sector):
            terms[metric].append(number(document["keyed"].get(key, [None])[-1]))
        yield dict(
            zip(("emiten", *FILING_KEY_COLUMNS[1:]), filing)
        ), sector, terms, document["origin"]


def quarterly_filings_etl(data_dir):
    return [
        key | {"sector": sector} | {metric: total(terms[metric]) for metric in METRICS}
        for key, sector, terms, _ in _iter_metric_terms(data_dir, RUN_PERIOD)
    ]


def filings_backfill(data_dir):
    return [
        key
        | {"metric": metric, "sector": sector, "amount": total(values)}
        | {"n_terms": len(values) - values.count(None), "origin": origin}
        for key, sector, terms, origin in _iter_metric_terms(data_dir)
        for metric, values in terms.items()
    ]


def filings_extract(data_dir):
    return [
        _filing_key_to_dict(filing)
        | {"fact_key": key, "fact_name": name, "context_ref": ref, "fact_value": value}
        | {"origin": document["origin"]}
        for filing, document in _build_document_store(data_dir, RUN_PERIOD).items()
        for key, (name, ref, value) in document["keyed"].items()
    ]


def filings_extract_resume(data_dir):
    return [
        _filing_key_to_dict(filing)
        | {name: document[name] for name in ("archive_id", "doc_id", "file_size")}
        | {"n_facts": len(document["keyed"])}
        for filing, document in _build_document_store(data_dir).items()
    ]


def standalone_filings_ingest(data_dir):
    store = {}
    listed_tickers = _listed(data_dir, headed=False)
    for file in _read_landed_files(data_dir):
        if (
            file["filing"]
            and file["filing"][0] in listed_tickers
            and file["filing"][1:] == RUN_PERIOD
        ):
            parsed = _parse_archive(file["file_bytes"], root_only=True)
            if parsed["status"] == "ok":
                non_null_facts = {
                    f"{f[0]}_{f[1]}": f for f in parsed["facts"] if f[2] is not None
                }
                store[file["filing"][0]] = (file["archive_id"], non_null_facts)
    return [
        {
            "ticker": ticker,
            "fact_key": key,
            "tahun": RUN_PERIOD[0],
            "triwulan": RUN_PERIOD[1],
        }
        | {
            "fact_name": name,
            "context_ref": ref,
            "fact_value": text,
            "archive_id": archive_id,
        }
        for ticker, (archive_id, facts) in store.items()
        for key, (name, ref, text) in facts.items()
    ]


def archive_status(data_dir):
    """Return the status of each landed file, omitting the free-text `error` column."""

    def get_excerpt(file):
        if file["status"] == "error_page" and file["file_bytes"] is not None:
            return file["file_bytes"].decode("utf-8", "replace")[:500]
        return None

    return [
        {
            "archive_id": file["archive_id"],
            "ticker": _filing_key_to_dict(file["filing"])["ticker"],
        }
        | {"status": file["status"], "excerpt": get_excerpt(file)}
        for file in _read_landed_files(data_dir)
    ]


def archive_instance_member(data_dir):
    return [
        {"archive_id": file["archive_id"], "member_name": file["matches"][0].filename}
        | {
            "file_size": len(file["xml"]),
            "content_sha256": hashlib.sha256(file["xml"]).hexdigest(),
        }
        | {"n_members": len(file["members"]), "n_matches": len(file["matches"])}
        for file in _read_landed_files(data_dir)
        if "xml" in file
    ]


def xbrl_facts(data_dir):
    return [
        {"archive_id": file["archive_id"], "pos": pos}
        | _filing_key_to_dict(file["filing"])
        | {"fact_name": name, "context_ref": ref, "fact_key": f"{name}_{ref}"}
        | {"fact_value": (text or "").strip(), "value_num": number(text)}
        for file in _read_valid_files(data_dir)
        for pos, (name, ref, text) in enumerate(file["facts"], 1)
    ]


def _parse_or_none(text: object, pattern: str, parse):
    try:
        return parse(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except (TypeError, ValueError):
        return None


def xbrl_contexts(data_dir):
    def find_text(context, tag):
        matches = context.getElementsByTagNameNS("*", tag) if context else []
        return (_get_direct_text(matches[0]) or "").strip() or None if matches else None

    def parse_date(context, tag):
        return _parse_or_none(
            find_text(context, tag), r"\d{4}-\d\d-\d\d", dt.date.fromisoformat
        )

    rows = []
    for file in _read_valid_files(data_dir):
        contexts = file["root"].getElementsByTagNameNS("*", "context")
        declared = {c.getAttribute("id"): c for c in contexts if c.getAttribute("id")}
        fact_counts = Counter(ref for _, ref, _ in file["facts"])
        for ref in declared.keys() | fact_counts.keys():
            context = declared.get(ref)
            rows.append(
                {
                    "archive_id": file["archive_id"],
                    "context_ref": ref,
                    "declared": ref in declared,
                }
                | {"entity_code": find_text(context, "identifier")}
                | {
                    "start_date": parse_date(context, "startDate"),
                    "end_date": parse_date(context, "endDate"),
                }
                | {
                    "instant_date": parse_date(context, "instant"),
                    "n_facts": fact_counts[ref],
                }
            )
    return rows


def ticker_run_report(data_dir):
    rows, files = [], _read_landed_files(data_dir)
    for period in {file["filing"][1:] for file in files if file["filing"]}:
        for ticker in _listed(data_dir):
            filing_files = [
                file for file in files if file["filing"] == (ticker, *period)
            ]
            valid_files = [file for file in filing_files if file["status"] == "ok"]
            latest = (
                valid_files
                or filing_files
                or [{"status": "no_download", "archive_id": None}]
            )[-1]
            rows.append(
                _filing_key_to_dict((ticker, *period))
                | {
                    "outcome": "loaded" if valid_files else latest["status"],
                    "archive_id": latest["archive_id"],
                }
                | {
                    "n_files": len(filing_files),
                    "n_failed": len(filing_files) - len(valid_files),
                }
            )
    return rows


def misattributed_archives(data_dir):
    rows = []
    for file in _read_valid_files(data_dir):
        ticker, tahun, triwulan = file["filing"]
        entity_code, period_end = (
            file["keyed"].get(f"{name}_CurrentInstant", [""])[-1] or None
            for name in ("EntityCode", "PeriodEndDate")
        )
        quarter_end = {"TW1": "03-31", "TW2": "06-30", "TW3": "09-30", "TW4": "12-31"}[
            triwulan
        ]
        mismatches = {"wrong_ticker": entity_code not in (None, ticker)}
        mismatches["wrong_period"] = period_end not in (None, f"{tahun}-{quarter_end}")
        if any(mismatches.values()):
            reported = {"entity_code": entity_code, "period_end": period_end}
            rows.append(
                {"archive_id": file["archive_id"]}
                | _filing_key_to_dict(file["filing"])
                | reported
                | mismatches
            )
    return rows


def shared_archive_groups(data_dir):
    tickers_by_content = defaultdict(set)
    for file in _read_valid_files(data_dir):
        tickers_by_content[file["file_bytes"]].add(file["filing"][0])
    shared_ticker_sets = [
        tickers for tickers in tickers_by_content.values() if len(tickers) > 1
    ]
    groups = []
    for tickers in shared_ticker_sets:
        overlapping = [group for group in groups if group & tickers]
        groups = [group for group in groups if group not in overlapping] + [
            tickers.union(*overlapping)
        ]
    return [
        {"ticker": ticker, "group_ticker": min(group), "group_size": len(group)}
        | {"n_shared": sum(ticker in tickers for tickers in shared_ticker_sets)}
        for group in groups
        for ticker in group
    ]


def stream_archive_ingest(data_dir):
    def count_facts(file):
        if file["status"] != "ok":
            return {"n_facts": None, "n_numbers": None}
        values = [number(value) for _, _, value in file["keyed"].values()]
        return {"n_facts": len(values), "n_numbers": len(values) - values.count(None)}

    return [
        {"archive_id": file["archive_id"], "status": file["status"]}
        | _filing_key_to_dict(file["filing"])
        | count_facts(file)
        for file in _read_landed_files(data_dir)
    ]


def stream_filing_upsert(data_dir):
    store = {file["filing"]: file for file in _read_valid_files(data_dir)}
    return [
        _filing_key_to_dict(filing)
        | {"fact_key": key, "archive_id": file["archive_id"], "fact_value": value}
        for filing, file in store.items()
        for key, (_, _, value) in file["keyed"].items()
    ]


def stream_landing_monitor(data_dir):
    sizes_by_hour_status = defaultdict(list)
    for file in _read_landed_files(data_dir):
        hour = file["modified_at"].replace(minute=0, second=0, microsecond=0)
        sizes_by_hour_status[hour, file["status"]].append(
            len(file["file_bytes"] or b"")
        )
    return [
        {
            "hour_start": hour,
            "status": status,
            "n_files": len(sizes),
            "n_bytes": sum(sizes),
        }
        for (hour, status), sizes in sizes_by_hour_status.items()
    ]


def filing_json_import(data_dir):
    def get_field(value, name):
        return value.get(name) if isinstance(value, dict) else None

    rows = []
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    for file in read_rows(data_dir, "filing_json"):
        row = {"file_id": file["file_id"], "status": "bad_json"} | _filing_key_to_dict(
            None
        )
        rows.append(
            row := row | dict.fromkeys(["processed_at", "n_facts", "total_assets"])
        )
        try:
            document = json.loads(file["json_text"], parse_constant=int)
        except (TypeError, ValueError):
            continue
        filing = _parse_filing_key(
            *(get_field(document, column) for column in FILING_KEY_COLUMNS)
        )
        if filing:
            facts = document.get("facts")
            timestamp = get_field(document.get("processed_date"), "$date")
            row |= _filing_key_to_dict(filing) | {"status": "superseded"}
            row["processed_at"] = _parse_or_none(
                timestamp, timestamp_pattern, dt.datetime.fromisoformat
            )
            row["n_facts"] = len(facts) if isinstance(facts, dict) else 0
            assets = get_field(facts, "TotalAssets_CurrentInstant")
            row["total_assets"] = number(get_field(assets, "value"))
        elif isinstance(document, dict):
            row["status"] = "no_filing"
    valid_rows = [row for row in rows if row["ticker"]]
    valid_rows.sort(
        key=lambda row: (row["processed_at"] or dt.datetime.min, row["file_id"])
    )
    for row in {
        tuple(row[column] for column in FILING_KEY_COLUMNS): row for row in valid_rows
    }.values():
        row["status"] = "current"
    return rows


def document_replace_by_key(data_dir: str) -> list[dict]:
    def build_upsert_row(doc_id: int | None, file: dict) -> tuple:
        run_time = dt.datetime(2025, 7, 1)
        action = "insert" if doc_id is None else "replace"
        sizes = len(file["xml"]), len(file["keyed"])
        return doc_id, *file["filing"], action, file["archive_id"], run_time, *sizes

    rows, pending_upserts = [], {
        file["filing"]: file for file in _read_valid_files(data_dir)
    }
    for row in sorted(
        read_rows(data_dir, "filing_docs"), key=lambda row: row["doc_id"]
    ):
        filing = tuple(row[column] for column in FILING_KEY_COLUMNS)
        if filing in pending_upserts:
            rows.append(build_upsert_row(row["doc_id"], pending_upserts.pop(filing)))
            continue
        fact_keys = {fact["fact_key"] for fact in row["facts"] or [] if fact} - {None}
        sizes = (row["file_info"] or {}).get("file_size"), len(fact_keys)
        rows.append((row["doc_id"], *filing, "keep", None, row["processed_at"], *sizes))
    rows += [build_upsert_row(None, file) for file in pending_upserts.values()]
    columns = (
        "doc_id",
        *FILING_KEY_COLUMNS,
        "action",
        "archive_id",
        "processed_at",
        "file_size",
        "n_facts",
    )
    return [dict(zip(columns, row)) for row in rows]
