"""Generate a small synthetic market dataset covering edge cases.

All names, corrupted CSV lines and malformed JSON below are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from barwright.functions.measures import MEASURES
from tests.tables import MINUTE, bar, make_quote, make_segment_tables, utc

EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.5]
EDGE_CASE_PAIRS = ["", "001", "A/B=C", "_hidden", "aaabbb", "É+ %2F*", "VARVAR"]

# (pair, start time, length in minutes). Pairs listed more than once have a long gap.
HISTORIES = [
    ("ZOLVAR", "2025-11-18 20:00", 3600),
    ("ZOLVAR", "2025-11-23 21:50", 1700),
    ("ZOLAAA", "2025-11-20 22:30", 300),
    ("ZOLBBB", "2025-11-20 22:40", 300),
    ("AAAVAR", "2025-11-20 22:30", 300),
    ("VARAAA", "2025-11-20 23:00", 200),
    ("AAABBB", "2025-11-20 23:00", 200),
    ("AAABBB", "2025-11-21 21:30", 200),
    ("AAABBB", "2025-11-22 23:50", 20),
    ("AAABBB", "2025-11-24 23:50", 30),
    ("CCCBBB", "2020-11-20 23:50", 20),
    ("CCCBBB", "2020-11-21 23:50", 20),
    ("CCCBBB", "2020-11-23 23:50", 30),
    ("DDDEEE", "2024-12-31 23:00", 120),
    ("FFFGGG", "1969-12-31 23:30", 60),
    ("HHHIII", "2025-11-22 10:00", 15),
    ("JJJKKK", "2023-03-10 21:50", 20),
    ("JJJKKK", "2023-03-13 20:50", 20),
    ("LLLMMM", "2024-02-29 12:00", 1),
    ("OFFGRD", "2025-11-20 23:40:30.25", 60),
    ("OFFGRD", "2025-11-21 21:55:30.25", 10),
    ("OFFGRD", "2025-11-20 23:45", 30),
    ("OFFGRD", "2025-11-24 00:00", 3),
    *[(pair, "2025-11-20 23:50", 25) for pair in EDGE_CASE_PAIRS],
]
OUTAGE_PERIOD = (utc("2025-11-20 23:57"), utc("2025-11-21 00:03"))
STALE_PRICE_PERIOD = (utc("2025-11-18 23:56"), utc("2025-11-19 00:05"))
FETCH_TIMES = [
    utc("2025-11-23 00:00"),
    utc("2025-11-24 00:00"),
    utc("2025-11-24 12:00"),
    utc("2025-11-26 00:00"),
]


def _generate_ticks(rng: Random):
    """Yield (pair, timestamp, price) for each minute in ``HISTORIES``, except for random gaps and the outage."""
    for pair, start, n_minutes in HISTORIES:
        price, gap_remaining = 1.25, 0
        for ts in (utc(start) + step * MINUTE for step in range(n_minutes)):
            price = round(price * math.exp(rng.gauss(0, 2e-4)), 5)
            if not gap_remaining and not OUTAGE_PERIOD[0] <= ts < OUTAGE_PERIOD[1]:
                yield pair, ts, price
            gap_remaining = (
                rng.choice([1, 1, 2, 7])
                if rng.random() < 0.03
                else max(gap_remaining - 1, 0)
            )


def _corrupt_row(rng: Random, row: dict, columns, probability: float = 0.01) -> dict:
    return {
        **row,
        **{
            name: rng.choice(EDGE_CASE_NUMBERS)
            for name in columns
            if rng.random() < probability
        },
    }


def _generate_vendor_bars(rng: Random) -> list[dict]:
    rows, late_rows = [], []
    for pair, ts, price in _generate_ticks(rng):
        if pair == "ZOLVAR" and STALE_PRICE_PERIOD[0] <= ts < STALE_PRICE_PERIOD[1]:
            rows.append(bar(ts, 1.25, pair))
            continue
        close = price * rng.choice([10, 1.01, 0.997]) if rng.random() < 0.004 else price
        high = price + rng.random() / 5000
        low = price - rng.random() / 5000
        row = bar(
            ts,
            price,
            pair,
            high=high,
            low=low,
            close=close,
            volume=rng.randint(0, 400) / 4,
        )
        rows.append(_corrupt_row(rng, row, MEASURES))
        late_rows += [
            _corrupt_row(rng, row, MEASURES, 0.2)
            for _ in range(3)
            if rng.random() < 0.02
        ]
        if rng.random() < 0.005:
            rows.append(
                {**row, "ts": rng.choice([None, ts + timedelta(seconds=rng.random())])}
            )
    late_rows += [
        bar("2025-11-19 12:00", rng.choice([1.25, 1.25, 1.25, 1.26, None]), "ZOLVAR")
        for _ in range(2500)
    ]
    late_rows += [
        bar(None, 1.0, "NODATE"),
        bar("2024-12-31 23:59:30", 1.0, "DDDEEE"),
        bar("2025-11-22 23:59:01"),
    ]
    late_rows += [
        bar(f"2025-11-21 10:0{minute}", 2.0, "NOOPEN", open=None)
        for minute in (0, 1, 4)
    ]
    late_rows += [
        bar(utc("2025-11-20 22:30") + step * MINUTE, 3.0, "ZOLPEG")
        for step in range(45)
    ]
    rng.shuffle(late_rows)

    downloads = [
        {"download_id": rng.randint(1, 12), "fetched_at": rng.choice(FETCH_TIMES)}
        for _ in rows + late_rows
    ]
    bars = [{**row, **download} for row, download in zip(rows + late_rows, downloads)]
    # A late-arriving first bar shifts this pair's minute grid so that no grid point falls in the new year.
    bars += [bar(ts, 4.0, "SHIFTS") for ts in ("2024-12-31 23:58", "2025-01-01 00:00")]
    bars.append(bar("2024-12-31 23:56:30", 5.0, "SHIFTS", fetched_at=FETCH_TIMES[-1]))
    return [{**row, "bar_id": 97 * index - 5000} for index, row in enumerate(bars)]


def _generate_quotes(rng: Random) -> list[dict]:
    rows = []
    for pair, ts, price in _generate_ticks(rng):
        for _ in range(rng.choice([0, 1, 2, 3])):
            side = rng.choices(["bid", "ask", "BID", "ask ", None], [48, 48, 1, 1, 2])[
                0
            ]
            quote_ts = (
                None
                if rng.random() < 0.01
                else ts + timedelta(seconds=rng.choice([0, 0, 30.25, 59.999999]))
            )
            row = make_quote(
                quote_ts,
                price + rng.randint(-1, 4) / 1e4,
                pair,
                side=side,
                size=rng.randint(0, 9) / 2,
            )
            rows.append(_corrupt_row(rng, row, ["price", "size"], 0.02))
    for _ in range(3000):
        rows.append(
            make_quote(
                "2025-11-19 12:00",
                1 + rng.random() / 99,
                "ZOLVAR",
                side=rng.choice(["bid", "ask"]),
            )
        )
    rows += [
        make_quote(
            utc("2025-11-17 23:00") + 5 * step * MINUTE, 2.0, "STEADY", side="ask"
        )
        for step in range(700)
    ]
    rng.shuffle(rows)
    rows = [{**row, "seq": seq} for seq, row in enumerate(rows)]
    return rows + rng.choices(rows, k=300) + [rows[0]] * 500


def _generate_requests(rng: Random) -> list[dict]:
    rows = []
    for _ in range(80):
        pair, start, n_minutes = rng.choice(HISTORIES)
        start_ts = utc(start) + rng.choice([-3000, -7, 0, 3.5]) * MINUTE
        end_times = [
            start_ts,
            start_ts + n_minutes * MINUTE,
            start_ts + timedelta(days=900),
            start_ts - MINUTE,
            None,
        ]
        rows.append(
            {
                "pair": pair,
                "interval_minutes": rng.choice(
                    [1, 1, 5, 7, 60, 1440, 10080, 0, -5, None]
                ),
                "side": rng.choice(["bid", "bid", "ask", "ask", "Bid", None]),
                "start_ts": start_ts,
                "end_ts": rng.choices(end_times, [1, 6, 4, 1, 1])[0],
            }
        )
    year_boundary = {
        "start_ts": utc("2024-12-31 23:59:30"),
        "end_ts": utc("2025-01-01 00:30"),
    }
    return [
        *rows,
        {"pair": "DDDEEE", "interval_minutes": 1, "side": "bid", **year_boundary},
    ]


HEADERS = [
    "timestamp,open,high,low,close,volume",
    "UTC,Close,Open,High,Low,Volume,Remark",
    " Volume , UTC,Open , High,Low,Close",
    "timestamp,open,high,low,close",
    "timestamp,Open,open,UTC,CLOSE,close,,volume",
    "time,open,close",
]
TIMESTAMP_FORMATTERS = [
    lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}+00:00",
    lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z",
    lambda ts: f"{ts + timedelta(hours=5, minutes=30):%d.%m.%Y %H:%M:%S}.000 +05:30",
    lambda ts: f"{ts:%d/%m/%Y %H:%M}",
    lambda ts: f"{ts + timedelta(hours=14):%Y-%m-%d %H:%M:%S}",
    lambda ts: f"{ts - timedelta(hours=12):%d.%m.%Y %H:%M:%S}",
]
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "NA",
        "NaN",
        "nan",
        "Infinity",
        "1e3",
        "+.5",
        "-5.",
        "1E+2",
        ".",
        "1e",
        "1d",
        "0x10",
        "１",
        "1\t",
    ],
    *[
        "2025",
        "22:00:00",
        "2025-02-30 00:00:00",
        "2025-11-20 24:00:00",
        "2025-11-20 23:59:60",
        "31/11/2025 10:00",
    ],
    *[
        "2025-11-20 23:00:00+18:01",
        "2025-11-20 23:00:00 +01:00",
        "20.11.2025 23:00:00.0000",
        "2025-11-20 23:00",
    ],
]


def _generate_segments(rng: Random, bars: list[dict]) -> dict[str, list[dict]]:
    files = [
        ("ABSENT", None),
        ("ZOLVAR", None),
        ("HEADER", HEADERS[0]),
        ("BLANKS", "\n\n \n,"),
    ]
    for pair, start, _ in HISTORIES + HISTORIES[:9]:
        header, format_ts = rng.choice(HEADERS), rng.choice(TIMESTAMP_FORMATTERS)
        start_ts = utc(start) + rng.choice([0, 0, 10, 40]) * MINUTE
        lines = []
        for row in bars:
            if (
                row["pair"] == pair
                and row["ts"]
                and start_ts <= row["ts"] < start_ts + 40 * MINUTE
            ):
                values = {
                    **row,
                    "timestamp": format_ts(row["ts"]),
                    "utc": format_ts(row["ts"]),
                }
                fields = [
                    str(values.get(name.strip().lower(), "größe"))
                    for name in header.split(",")
                ]
                line = ",".join(
                    rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.04 else field
                    for field in fields
                )
                variants = [
                    line,
                    f" {line} ",
                    f"{line},",
                    line.rpartition(",")[0],
                    header,
                    "",
                ]
                lines.append(rng.choices(variants, [40, 2, 1, 2, 1, 1])[0])
        files.append(
            (
                pair,
                "\n".join(
                    [header, *(lines if rng.random() < 0.8 else reversed(lines))]
                ),
            )
        )
    tables = make_segment_tables(files)
    tables["segment_lines"].append(
        {"file_id": 999, "line_no": 1, "line": "2025-11-20 23:00:00,1,1,1,1,1"}
    )
    return tables


def _format_iso(ts: datetime) -> str:
    return f"{ts:%Y-%m-%dT%H:%M:%S}Z"


def _generate_metadata(rng: Random, metadata: dict) -> str | None:
    valid = json.dumps(metadata, indent=2)
    malformed = [
        valid[:40],
        f"{valid} junk",
        f"[{valid}]",
        "null",
        "",
        None,
        "{}",
        valid.replace('"', "'"),
    ]
    overrides = [
        {"pair": 7},
        {"total_rows": "5"},
        {"total_rows": 5.0},
        {"missing_bars": 2**63},
    ]
    overrides += [{"to": None}, {"Pair": "x"}]
    return rng.choice(
        [
            valid,
            rng.choice(malformed),
            json.dumps({**metadata, **rng.choice(overrides)}),
        ]
    )


def _generate_published_tables(rng: Random) -> dict[str, list[dict]]:
    deliveries, rows, stored_files = [], [], []
    for index in range(60):
        delivery_id = index * 30_000
        pair, start, _ = rng.choice(
            [
                HISTORIES[0],
                HISTORIES[7],
                HISTORIES[10],
                HISTORIES[12],
                *HISTORIES[-7:-4],
            ]
        )
        times = [
            utc(start) + (rng.choice([0, 5]) + step) * MINUTE
            for step in range(rng.choice([0, 20]))
        ]
        times = (
            times
            if index % 3 == 0
            else [utc(start) + step * MINUTE for step in range(index % 9 * 3)]
        )
        bars = [
            {**bar(ts, rng.choice([1.0, 1.0, 1.1])), "ts_text": _format_iso(ts)}
            for ts in times
        ]
        for line_no, row in enumerate(bars):
            row.update(
                delivery_id=delivery_id,
                line_no=line_no * 9000,
                missing_bar=rng.random() < 0.3,
            )
            if index % 2 and rng.random() < 0.2:
                corrupt_ts = [
                    None,
                    "",
                    row["ts_text"][:-1],
                    "2025-02-30T00:00:00Z",
                    _format_iso(row["ts"] + timedelta(days=2)),
                ]
                row.update(
                    _corrupt_row(rng, row, MEASURES, 0.2),
                    missing_bar=rng.choice([None, True, False]),
                )
                row.update(ts_text=rng.choice([row["ts_text"], *corrupt_ts]))
        rows += bars

        missing_ts = [row["ts_text"] or "" for row in bars if row["missing_bar"]]
        bounds = {"from": bars[0]["ts_text"], "to": bars[-1]["ts_text"]} if bars else {}
        metadata = {
            "pair": pair,
            **bounds,
            "total_rows": len(bars),
            "missing_bars": len(missing_ts),
            "source": "Süd",
        }
        with_extras = [
            *missing_ts,
            *missing_ts,
            " x",
            _format_iso(OUTAGE_PERIOD[0]),
            "2025-11-22T10:00:00Z",
        ]
        reported_ts = rng.choice([missing_ts, missing_ts[1:], with_extras])
        contents = {
            ".csv": None,
            "_gap_summary.txt": "",
            "_meta.json": _generate_metadata(rng, metadata),
            "_missing_timestamps.txt": "\n".join([*reported_ts, ""]),
            "_meta.json.bak": "{}",
        }
        for suffix, content in contents.items():
            if rng.random() < 0.9:
                name = f"{pair}_1m_UTC_2025-11-20_2025-11-21{suffix}"
                file = {
                    "file_name": name,
                    "size_bytes": len(content or ""),
                    "modified_at": FETCH_TIMES[0],
                }
                stored_files.append(
                    {"delivery_id": delivery_id, **file, "content": content}
                )
        if index != 7:
            dates = {"from_date": date(2025, 11, 20), "to_date": date(2025, 11, 21)}
            deliveries.append({"delivery_id": delivery_id, "pair": pair, **dates})
    return {
        "deliveries": deliveries,
        "delivered_bars": rows,
        "stored_files": stored_files,
    }


def _generate_closures() -> list[dict]:
    closures = [
        (None, "2025-11-20 23:58:30.25", "2025-11-21 00:01:30.25"),
        (None, "2025-11-20 23:59", "2025-11-21 00:01"),
        ("VAR", "2025-11-21 09:00", "2025-11-24 03:00"),
        ("ZOL", "2025-11-21 08:30", "2025-11-21 09:30"),
        ("OFF", "2025-11-21 05:00", "2025-11-21 05:00:30"),
        ("AAA", "2025-11-21 12:00", "2025-11-21 11:00"),
        ("bbb", "2020-01-01 00:00", "2026-01-01 00:00"),
        ("KKK", "2020-01-01 00:00", "2026-01-01 00:00"),
        ("", "2025-11-20 00:00", "2025-11-21 00:00"),
        ("BBB", "2025-11-21 12:00", None),
    ]
    return [
        {"currency": code, "start_ts": utc(start), "end_ts": end and utc(end)}
        for code, start, end in closures * 2
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    bars = _generate_vendor_bars(rng)
    return {
        "vendor_bars": bars,
        "fx_quotes": _generate_quotes(rng),
        "extract_requests": _generate_requests(rng),
        "market_closures": _generate_closures(),
        **_generate_segments(rng, bars),
        **_generate_published_tables(rng),
    }
