"""Helpers for building small test input tables. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from barwright.functions.measures import PRICES
from barwright.sources.tables import SCHEMAS

MINUTE = timedelta(minutes=1)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def bar(
    ts: datetime | str | None,
    price: float | None = 1.0,
    pair: str = "AAABBB",
    **changes,
) -> dict:
    """Build a ``vendor_bars`` row with all OHLC prices set to ``price``, unless overridden by ``changes``."""
    ts = utc(ts) if isinstance(ts, str) else ts
    load_metadata = {"download_id": 1, "fetched_at": utc("2025-01-01 00:00")}
    return {
        "pair": pair,
        "ts": ts,
        **dict.fromkeys(PRICES, price),
        "volume": 1.0,
        **load_metadata,
        **changes,
    }


def make_quote(
    ts: datetime | str | None,
    price: float | None = 1.0,
    pair: str = "AAABBB",
    **changes,
) -> dict:
    """Build an ``fx_quotes`` row on the bid side, unless overridden by ``changes``."""
    ts = utc(ts) if isinstance(ts, str) else ts
    return {
        "pair": pair,
        "ts": ts,
        "side": "bid",
        "price": price,
        "size": 1.0,
        **changes,
    }


def make_segment_tables(
    files: Sequence[tuple[str, str | None]],
) -> dict[str, list[dict]]:
    """Build ``segment_files`` and ``segment_lines`` rows from ``(pair, text)`` tuples; ``None`` text marks a missing file."""
    file_rows, line_rows = [], []
    for file_id, (pair, text) in enumerate(files, start=1):
        header, *body = [None] if text is None else text.split("\n")
        file_name = f"{pair}_1m_raw_{file_id}.csv"
        file_rows.append(
            {
                "pair": pair,
                "label": str(file_id),
                "file_name": file_name,
                "header": header,
            }
        )
        line_rows += [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in enumerate(body, start=1)
        ]
    return {"segment_files": file_rows, "segment_lines": line_rows}


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet, empty unless provided. A missing first column defaults to the row number."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        rows = [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(tables.get(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            data_dir / f"{name}.parquet",
            row_group_size=1000,
        )
    return str(data_dir)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by ``sort_columns``."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def collect_tuples(df: DataFrame, *sort_columns: str) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df, *sort_columns)]
