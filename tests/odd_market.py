"""A small synthetic market dataset covering the data quality issues that the schemas allow.

Text values are corrupted on purpose. Each table is skewed, with about a third of its rows on one key.
"""

import math
from datetime import date, timedelta
from random import Random

import pyarrow as pa

from barwright.defaults import BENCHMARK, TODAY
from tests.builders import (
    FRIDAY,
    timestamp_at,
    make_day_file_name,
    make_list_html,
    make_list_page,
    make_quote,
    make_quote_frame,
    raw_row,
    weekdays,
)

PLAIN_TICKERS = [
    BENCHMARK,
    "TWIN3",
    "TWIN4",
    "FROZ3",
    "RARE3",
    "GONE3",
    "LATE3",
    "VOID3",
    "IDLE3",
]
# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    " PAD3 ",
    "twin3",
    "TWIN3.SA",
    "AÇÃO3",
    "A/B=%41*",
    "007",
    "Ｚ3",
    "𝔸3",
]
TICKERS = [*PLAIN_TICKERS, *EDGE_CASE_TICKERS]
INVALID_FILE_NAMES = [
    "b3_20250230.parquet",
    "b3_00000101.parquet",
    "b3_2025021T.parquet",
    "b3_2025031.parquet",
    "b3_20250214 (1).parquet",
    "b3_20250306.parquet.tmp",
    "B3_20250305.PARQUET",
    "old_b3_20250227.parquet",
]
SESSIONS = [
    day
    for i, day in enumerate(weekdays(130))
    if i % 23 != 7 and day != date(2025, 2, 25)
]
QUOTED_DAYS = weekdays(12, date(2025, 3, 7))
BUCKETS = ["busy", "busy", "quiet", "Busy", "ção", "unused"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows in random order for every table with a declared schema."""
    rng = Random(seed)
    downloads = _generate_downloads(rng)
    tables = {
        "raw_bars": _generate_raw_bars(rng),
        "ticker_pages": _generate_ticker_pages(rng),
        "downloads": downloads,
        "quote_frames": _generate_quote_frames(rng, downloads),
        "single_quotes": _generate_single_quotes(rng, downloads),
        "store_objects": _generate_store_objects(rng),
        "schedule_firings": _generate_schedule_firings(rng),
        "refresh_runs": _generate_refresh_runs(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def generate_edge_case_wide_quotes(seed: int = 1) -> pa.Table:
    """Generate wide-format watchlist polls with every row duplicated and one ticker's close column missing."""
    rng = Random(seed)
    fields = ("open", "high", "low", "close", "adj_close", "volume")
    columns = [
        f"{ticker}_{field}"
        for ticker in ("twin3", "twin4", "void3")
        for field in fields
    ]
    columns.remove("void3_close")
    polls = [
        {
            "poll_id": poll_id,
            "quoted_at": timestamp_at(day, poll_id),
            **{name: _generate_vendor_number(rng) for name in columns},
        }
        for poll_id in range(3)
        for day in QUOTED_DAYS
    ]
    return pa.Table.from_pylist(polls * 2)


def _generate_raw_bars(rng: Random) -> list[dict]:
    rows, prices = [], dict.fromkeys(TICKERS, 20.0)
    for session_index, day in enumerate(SESSIONS):
        market_return = rng.gauss(0, 0.01)
        issuer_return = rng.gauss(0, 0.03)
        is_missing = {
            "RARE3": session_index % 9 != 0,
            "GONE3": session_index > 55,
            "LATE3": session_index < 110,
        }
        for ticker in (ticker for ticker in TICKERS if not is_missing.get(ticker)):
            has_shared_issuer = ticker.upper().startswith("TWIN")
            daily_return = market_return + (
                issuer_return + rng.gauss(0, 0.003)
                if has_shared_issuer
                else rng.gauss(0, 0.02)
            )
            if ticker != "IDLE3" and not (ticker == "FROZ3" and session_index % 20 < 8):
                prices[ticker] *= (
                    0.5 if (ticker, session_index) == ("007", 80) else 1 + daily_return
                )
            for copy_index in range(
                7 if ticker == BENCHMARK else rng.choice([1] * 12 + [2, 3])
            ):
                volume = 0 if ticker == "IDLE3" else int(rng.lognormvariate(8, 1.2))
                row = raw_row(
                    day, ticker, round(prices[ticker] + copy_index / 100, 2), vol=volume
                )
                row["landed_at"] += timedelta(
                    hours=rng.choice([0] * 15 + [-4, 7, 22, 200, 2000])
                )
                has_defect = (
                    ticker in ("FROZ3", "GONE3", " PAD3 ", "AÇÃO3")
                    and rng.random() < 0.2
                )
                row |= (
                    {"close": None}
                    if ticker == "VOID3"
                    else _generate_row_defect(rng, row) if has_defect else {}
                )
                rows += [row] * rng.choice([1] * 20 + [2])
        if session_index % 10 == 0:
            rows += [raw_row(day, None), raw_row(day, "")]
    rows += [
        raw_row(FRIDAY, ticker, file_name=name)
        for name in INVALID_FILE_NAMES
        for ticker in ("TWIN3", "TWIN3", None)
    ]
    # Add one file with no tickers, one with no close prices, and one with a mistyped year.
    rows += [
        raw_row(date(2025, 2, 16), None),
        raw_row(date(2025, 2, 22), "TWIN3", None),
    ]
    rows += [raw_row(FRIDAY, "GONE3", file_name="b3_02250228.parquet")]
    return [
        {**row, "row_id": row_id}
        for row, row_id in zip(rows, _generate_ids(rng, len(rows)))
    ]


def _generate_row_defect(rng: Random, row: dict) -> dict:
    return rng.choice(
        [
            *(
                {name: value}
                for name in ("open", "high", "low", "close")
                for value in (None, 0.0)
            ),
            *({"vol": volume} for volume in (None, 0, -5, 2**40)),
            {"close": -1.0},
            {"close": row["close"] * 100},
            {"high": row["low"], "low": row["high"]},
            dict.fromkeys(("open", "high", "low", "close", "vol")),
        ]
    )


def _generate_ticker_pages(rng: Random) -> list[dict]:
    ticker_pool = [*TICKERS, "", "&nbsp;TW<b>IN</b> &#52;", "R&amp;D3", "NEVER3"]
    defects = [
        {"http_status": None},
        {"http_status": 503},
        {"html": None},
        {"html": make_list_html()},
        {"html": f"<!-- {make_list_html('HIDDEN3')} -->"},
        {"html": make_list_html("BARE3").replace("tbody", "div")},
    ]
    crawls = [
        (f"https://lists.example/{name}", day)
        for name in "abc"
        for day in weekdays(10, TODAY)
    ]
    pages = [
        make_list_page(
            0, FRIDAY, "TWIN3", base_url="https://lists.example/zero", page_no=0
        )
    ]
    for url, day in crawls:
        for page_no in rng.choices([-1, 0, 1, 1, 1, 2, 2, 3, 4], k=rng.randrange(7)):
            page = make_list_page(
                0, day, *rng.choices(ticker_pool, k=6), base_url=url, page_no=page_no
            )
            pages.append(page | rng.choice(defects) if rng.random() < 0.25 else page)
    for page_no in (*range(1, 55), *range(56, 60)):
        tickers = rng.choices(ticker_pool, k=3)
        pages.append(
            make_list_page(
                0,
                TODAY,
                BENCHMARK,
                *tickers,
                base_url="https://lists.example/long",
                page_no=page_no,
            )
        )
    return [
        {**page, "page_id": page_id}
        for page, page_id in zip(pages, _generate_ids(rng, len(pages)))
    ]


def _generate_downloads(rng: Random) -> list[dict]:
    ticker_pool = [*TICKERS, "", None, "NEVER3"]
    ticker_lists = [
        [BENCHMARK, *rng.choices(ticker_pool, k=rng.randrange(1, 9))] for _ in range(40)
    ]
    ticker_lists += [[ticker] for ticker in rng.choices(ticker_pool[:4], k=10)]
    ticker_lists += [
        None,
        [],
        [None],
        [""],
        [None, None],
        ["TWIN3", "TWIN3"],
        ["TWIN3", None],
    ]
    return [
        {
            "download_id": download_id,
            "requested_at": timestamp_at(rng.choice(QUOTED_DAYS), 2),
            "tickers": tickers,
        }
        for download_id, tickers in zip(
            _generate_ids(rng, len(ticker_lists)), ticker_lists
        )
    ]


def _generate_quote_frames(rng: Random, downloads: list[dict]) -> list[dict]:
    unknown_download = {
        "download_id": 10**15,
        "requested_at": timestamp_at(FRIDAY),
        "tickers": ["TWIN3"],
    }
    frame_downloads = [
        *rng.choices(downloads, k=110),
        *[downloads[0]] * 60,
        unknown_download,
    ]
    frames = []
    for frame_id, download in zip(
        _generate_ids(rng, len(frame_downloads)), frame_downloads
    ):
        tickers = [
            ticker
            for ticker in download["tickers"] or []
            if ticker != "NEVER3" and rng.random() < 0.85
        ]
        quotes = [
            make_quote(ticker or "", **_generate_vendor_values(rng))
            for ticker in [*tickers, *rng.sample(TICKERS, 2)]
        ]
        quotes += [None, make_quote("", symbol=None), make_quote("", symbol="TWIN3")]
        day = FRIDAY if download is downloads[0] else rng.choice(QUOTED_DAYS)
        frame = {
            "download_id": download["download_id"],
            "received_at": download["requested_at"]
            + timedelta(seconds=rng.choice([-1, 0, 60, 60, 3600, 3601])),
            "quoted_at": timestamp_at(day, rng.choice([0, 0, 23.99])),
            "quotes": rng.choice([quotes] * 12 + [[], None]),
        }
        frames += [make_quote_frame(frame_id, day) | frame] * rng.choice([1, 1, 1, 2])
    return frames


def _generate_single_quotes(rng: Random, downloads: list[dict]) -> list[dict]:
    rows = []
    for download in [*rng.choices(downloads[35:], k=120), *[downloads[40]] * 60]:
        quoted_at = timestamp_at(rng.choice(QUOTED_DAYS[:4]), rng.choice([0, 13]))
        row = {
            "download_id": download["download_id"],
            "quoted_at": quoted_at,
            **_generate_vendor_values(rng),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_store_objects(rng: Random) -> list[dict]:
    key_templates = ["raw/{}"] * 9 + [
        "raw/{}.tmp",
        "raw/copy/{}",
        "raw/ç_{}",
        "raw/.{}.crc",
        "refined/{}",
        "{}",
    ]
    objects = {
        ("marker only", "b3_daily/raw/"): timestamp_at(FRIDAY),
        ("elsewhere", "notes.txt"): timestamp_at(FRIDAY),
    }
    objects |= {
        ("quiet", f"b3_daily/raw/{name}"): timestamp_at(FRIDAY)
        for name in INVALID_FILE_NAMES
    }
    for bucket in BUCKETS[:-1]:
        for day in SESSIONS[:20] + SESSIONS[70:]:
            key = "b3_daily/" + rng.choice(key_templates).format(
                make_day_file_name(day)
            )
            objects[bucket, key] = timestamp_at(
                day, rng.choice([20, 26.5, 33, 48, 100])
            )
    return [
        {
            "bucket_name": bucket,
            "object_key": key,
            "size_bytes": rng.choice([0, 9, 9]),
            "modified_at": modified_at,
        }
        for (bucket, key), modified_at in objects.items()
    ]


def _generate_schedule_firings(rng: Random) -> list[dict]:
    firings = [
        {
            "firing_id": firing_id,
            "bucket_name": rng.choice(BUCKETS),
            "job_name": rng.choice(
                ["ingest", "ingest", "refresh", "refresh", "Refresh"]
            ),
            "fired_at": timestamp_at(
                SESSIONS[0],
                24 * rng.choice([150, rng.randrange(190), rng.randrange(190)]) + 9,
            ),
        }
        for firing_id in _generate_ids(rng, 900)
    ]
    return firings + firings[:50]


def _generate_refresh_runs(rng: Random) -> list[dict]:
    runs = [
        {
            "run_id": 1000,
            "bucket_name": "quiet",
            "started_at": timestamp_at(SESSIONS[-9]),
            "ended_at": None,
        }
    ]
    for run_id in range(90):
        start = timestamp_at(rng.choice(SESSIONS), rng.choice([8, 9, 10]))
        end = start + timedelta(hours=rng.choice([-1, 0, 1, 2, 80]))
        runs.append(
            {
                "run_id": run_id,
                "bucket_name": rng.choice(BUCKETS),
                "started_at": start,
                "ended_at": end,
            }
        )
    return runs


def _generate_vendor_values(rng: Random) -> dict:
    return {
        name: _generate_vendor_number(rng)
        for name in ("open", "high", "low", "close", "adj_close", "volume")
    }


def _generate_vendor_number(rng: Random) -> float | None:
    return rng.choice([None, math.nan, 0.0, -2.5, 20.0, 20.0, 20.0, 20.004, 21.75, 5e9])


def _generate_ids(rng: Random, count: int) -> list[int]:
    """Generate unique, non-contiguous IDs in random order. IDs may be negative."""
    return rng.sample(range(-(10**12), 10**13), count)
