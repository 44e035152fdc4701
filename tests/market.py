"""A small synthetic market dataset written to disk: CSV lists, rules and a landing directory."""

import datetime as dt
import os
from pathlib import Path

from quarterline.sources.warehouse import Sources
from tests.tables import build_instance_zip

RUN_DATE = dt.date(2025, 5, 1)

_FILES = {
    "ticker_lists": '\ufeffemiten\r\nBANK,first\r\n\r\n" SHOP "\r\nLOST\r\nIDLE\r\nBANK',
    "sector_map": "emiten,sector\nBANK,banks\nSHOP,retail\n",
    "metric_rules": """sector,metric,fact_key
banks,cash,Cash_Now
banks,cash,Reserve_Now
non_special,cash,Cash_Now
""",
    "bar_downloads": """download_id,symbol,fetched_at,bar_date,open_price,high_price,low_price,\
close_price,volume,dividends,stock_splits
1,BANK.JK,2025-04-30T17:00:00,2025-04-30,10,12,9,11,100,,
2,BANK.JK,2025-05-01T17:00:00,2025-05-01,11,13,10,12,5000000000,0.5,
3,SHOP.JK,2025-05-01T17:00:00,2025-05-01,5,5,5,5,,,
4,IDLE.JK,2025-05-01T17:00:00,,,,,,,,
5,GONE.JK,2025-05-01T17:00:00,2025-05-01,1,1,1,1,1,,
""",
}


def write_landing_file(
    sources: Sources, relative_path: str, content: bytes, minute: int = 0
) -> None:
    """Write a landing file and set its mtime to `minute` minutes past noon on the run date."""
    file_path = Path(sources.landing, relative_path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(content)
    mtime = dt.datetime.combine(RUN_DATE, dt.time(12, minute)).timestamp()
    os.utime(file_path, (mtime, mtime))


def write_market_sources(base_dir: Path) -> Sources:
    """Write the sample source files under `base_dir` and return their paths.

    BANK and SHOP have filings, LOST's downloads failed, IDLE has no filings and GONE is not listed.
    """
    for name, content in _FILES.items():
        (base_dir / f"{name}.csv").write_bytes(content.encode())
    paths = {name: str(base_dir / f"{name}.csv") for name in _FILES}
    sources = Sources(landing=str(base_dir / "landing"), **paths)
    write_landing_file(
        sources, "2024/TW4/BANK/instance.zip", build_instance_zip(Cash_Now=1)
    )
    write_landing_file(
        sources,
        "2025/TW1/BANK/instance.zip",
        build_instance_zip(Cash_Now=" 10 ", Reserve_Now=5),
    )
    write_landing_file(
        sources,
        "2025/TW1/SHOP/instance.zip",
        build_instance_zip(Cash_Now=7, Reserve_Now=5),
    )
    write_landing_file(sources, "2025/TW1/LOST/instance.zip", b"PK\x03\x04 cut off")
    write_landing_file(
        sources, "2025/TW1/LOST/error.html", b"<h1>Not found</h1>", minute=1
    )
    write_landing_file(
        sources, "2025/TW1/GONE/instance.zip", build_instance_zip(Cash_Now=3)
    )
    return sources
