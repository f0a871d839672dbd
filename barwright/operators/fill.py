"""Gap-filling strategies for the minute grid, used to build continuous weekday bars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from barwright.functions import clock
from barwright.functions.measures import MEASURES, PRICES
from barwright.operators.grid import align


@dataclass(frozen=True)
class FillStrategy:
    """The expressions to forward-fill along the grid (``carry``) and the ``output`` columns derived from them."""

    carry: Mapping[str, Column]
    output: Mapping[str, Column]


def no_fill() -> FillStrategy:
    """Leave gaps as nulls."""
    return FillStrategy(carry={}, output={})


def forward_fill(columns: Sequence[str] = MEASURES) -> FillStrategy:
    """Forward-fill nulls in ``columns`` (all five measures by default) with no age limit."""
    return FillStrategy(
        carry={f"last_{name}": col(name) for name in columns},
        output={name: col(f"last_{name}") for name in columns},
    )


def forward_fill_with_source() -> FillStrategy:
    """Forward-fill and add ``source_ts``, the timestamp of the most recent bar with a non-null open."""
    base_strategy = forward_fill()
    return FillStrategy(
        carry={
            **base_strategy.carry,
            "last_real_ts": when(isnotnull("open"), col("ts")),
        },
        output={**base_strategy.output, "source_ts": col("last_real_ts")},
    )


def limited_forward_fill(max_minutes: int) -> FillStrategy:
    """Forward-fill only from values at most ``max_minutes`` old."""
    minute = clock.epoch_minute("ts")
    observed_at = {f"{name}_minute": when(isnotnull(name), minute) for name in MEASURES}
    recent_values = {
        name: when(minute - col(f"{name}_minute") <= max_minutes, col(f"last_{name}"))
        for name in MEASURES
    }
    return FillStrategy(
        carry={**forward_fill().carry, **observed_at}, output=recent_values
    )


def prior_close_fill() -> FillStrategy:
    """Fill missing minutes with the last real close for all prices and zero volume. Real bars are unchanged."""
    fill_values = {**dict.fromkeys(PRICES, col("prior_close")), "volume": lit(0.0)}
    return FillStrategy(
        carry={"prior_close": when(isnotnull("open"), col("close"))},
        output={
            name: when(col("missing_bar"), fill_values[name]).otherwise(col(name))
            for name in MEASURES
        },
    )


def continuous_bars(
    bars: DataFrame, fill: FillStrategy | None = None, *, weekdays_only: bool = True
) -> DataFrame:
    """Align deduplicated ``bars`` to the minute grid, flag the gaps and fill them (forward fill by default).

    With ``weekdays_only``, weekend bars are not returned but still feed the fill, so Sunday evening values
    carry into Monday. ``pair`` may be of any type, so any series can be processed by aliasing its key to ``pair``.
    """
    fill = fill or forward_fill()
    return (
        align(bars, fill.carry, weekdays_only=weekdays_only)
        .withColumns(dict(fill.output))
        .drop(*fill.carry)
    )


def to_delivery_format(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert continuous bars to the client delivery schema, with the timestamp as an ISO string."""
    return bars.select(
        "pair",
        clock.format_iso("ts").alias("timestamp"),
        *MEASURES,
        "missing_bar",
        *extra_cols,
    )
