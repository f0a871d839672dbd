"""Swing (zigzag) detection: each pair's alternating peaks and troughs.

Confirming a swing depends on all preceding bars, but days can still be processed in parallel.
The extreme carried into a day only matters until a bar replaces it, and that bar must be one of
the day's first few new highs or lows. The end-of-day state is therefore precomputed for each of
these candidates (*entries*). A sequential scan over one row per day then selects the matching
entries, and each day is replayed from its resolved start state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from barwright.functions import clock
from barwright.operators.bars import priced_bars
from barwright.operators.joins import join_group_summary
from barwright.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)
from barwright.sources.tables import read_table

register_module_by_value(__name__)

# The state holds the direction, the current extreme, and the running count of confirmed swings.
STATE_SCHEMA = "rising BOOLEAN, minute BIGINT, price DOUBLE, swings BIGINT"
ENTRIES_SCHEMA = (
    f"ARRAY<STRUCT<close DOUBLE, rising BOOLEAN, outcome STRUCT<{STATE_SCHEMA}>>>"
)
SWINGS_SCHEMA = f"ARRAY<STRUCT<{STATE_SCHEMA}, confirmed BIGINT>>"


@dataclass(frozen=True)
class SwingRule:
    """Reversal thresholds: ``close <= fall * high`` confirms a peak and ``close >= rise * low`` confirms a trough."""

    fall: float
    rise: float

    def direction_after(
        self, close: float, extreme: float, rising: bool
    ) -> bool | None:
        """Return whether the price is rising after ``close`` replaces ``extreme``, or ``None`` if not replaced."""
        if rising:
            return (
                True
                if close > extreme
                else False if close <= self.fall * extreme else None
            )
        return (
            False if close < extreme else True if close >= self.rise * extreme else None
        )

    def entries(self, minutes: np.ndarray, closes: np.ndarray) -> list[dict]:
        """Return the day's bars that could first replace the carried-over extreme, each with its end-of-day state."""
        minutes, closes = minutes.tolist(), closes.tolist()
        candidates, low, high = [], math.inf, 0.0
        for idx, close in enumerate(closes):
            candidates += [
                (idx, rising)
                for rising, is_new in ((True, close > high), (False, close < low))
                if is_new
            ]
            low, high = min(low, close), max(high, close)
            if low <= self.fall * high and high >= self.rise * low:
                break

        # Iterate in reverse so that most paths quickly reach a memoized outcome.
        outcomes: dict[tuple[int, bool], dict] = {}
        for candidate in reversed(candidates):
            path = [candidate]
            for idx in range(candidate[0] + 1, len(closes)):
                extreme_idx, rising = path[-1]
                if (
                    direction := self.direction_after(
                        closes[idx], closes[extreme_idx], rising
                    )
                ) is not None:
                    path.append((idx, direction))
                    if path[-1] in outcomes:
                        break
            extreme_idx, rising = path[-1]
            outcomes.setdefault(
                path[-1],
                dict(
                    rising=rising,
                    minute=minutes[extreme_idx],
                    price=closes[extreme_idx],
                    swings=0,
                ),
            )
            for step, next_step in zip(path[-2::-1], path[::-1]):
                outcome = outcomes[next_step]
                outcomes[step] = (
                    outcome
                    if step[1] == next_step[1]
                    else {**outcome, "swings": outcome["swings"] + 1}
                )
        return [
            dict(close=closes[i], rising=rising, outcome=outcomes[i, rising])
            for i, rising in candidates
        ]

    def start_states(self, daily_entries: pd.DataFrame) -> pd.DataFrame:
        """Resolve each day's start state for a single pair from the precomputed entries."""
        state = dict(rising=True, minute=0, price=0.0, swings=0)
        states = []
        for pair, day, entries in daily_entries.sort_values("day")[
            ["pair", "day", "entries"]
        ].itertuples(index=False):
            states.append({"pair": pair, "day": day, **state})
            for entry in entries:
                if (
                    self.direction_after(
                        entry["close"], state["price"], state["rising"]
                    )
                    == entry["rising"]
                ):
                    n_confirmed = entry["outcome"]["swings"] + int(
                        entry["rising"] != state["rising"]
                    )
                    state = {
                        **entry["outcome"],
                        "swings": state["swings"] + n_confirmed,
                    }
                    break
        return pd.DataFrame(states)

    def replay(
        self, minutes: np.ndarray, closes: np.ndarray, start_state: tuple
    ) -> list[dict]:
        """Replay a day's closes from ``start_state`` and return the swings they confirm."""
        rising, minute, price, n_swings = start_state
        confirmed_swings = []
        for bar_minute, close in zip(minutes.tolist(), closes.tolist()):
            if (direction := self.direction_after(close, price, rising)) is None:
                continue
            if direction != rising:
                n_swings += 1
                confirmed_swings.append(
                    dict(
                        rising=rising,
                        minute=minute,
                        price=price,
                        swings=n_swings,
                        confirmed=bar_minute,
                    )
                )
            rising = direction
            minute = bar_minute
            price = close
        return confirmed_swings


def find_swings(bars: DataFrame, rule: SwingRule) -> DataFrame:
    """Find the confirmed peaks and troughs in the closes of priced ``bars``."""

    @pandas_udf(ENTRIES_SCHEMA)
    def entries_udf(minutes: pd.Series, closes: pd.Series) -> pd.Series:
        return pd.Series(map(rule.entries, minutes, closes))

    @pandas_udf(SWINGS_SCHEMA)
    def replay_udf(
        minutes: pd.Series, closes: pd.Series, start_states: pd.DataFrame
    ) -> pd.Series:
        return pd.Series(
            map(rule.replay, minutes, closes, start_states.itertuples(index=False))
        )

    sorted_bars = sort_array(collect_list(struct("minute", "close")))
    day_vectors = materialize(
        bars.groupBy("pair", "day").agg(
            sorted_bars["minute"].alias("minutes"), sorted_bars["close"].alias("closes")
        )
    )
    start_states = (
        day_vectors.select(
            "pair", "day", entries_udf("minutes", "closes").alias("entries")
        )
        .repartition(get_shuffle_partitions(bars.sparkSession), "pair")
        .groupBy("pair")
        .applyInPandas(
            lambda daily_entries: rule.start_states(daily_entries),
            f"pair STRING, day BIGINT, {STATE_SCHEMA}",
        )
    )
    swings = replay_udf(
        "minutes", "closes", struct("rising", "minute", "price", "swings")
    )
    return (
        join_group_summary(day_vectors, start_states, ["pair", "day"])
        .select("pair", inline(swings))
        .select(
            "pair",
            col("swings").alias("swing_no"),
            when(col("rising"), "peak").otherwise("trough").alias("kind"),
            clock.minute_to_timestamp(col("minute")).alias("extreme_ts"),
            "price",
            clock.minute_to_timestamp(col("confirmed")).alias("confirmed_ts"),
        )
    )


def price_swings(
    spark: SparkSession, data_dir: str, *, fall: float = 0.999, rise: float = 1.001
) -> DataFrame:
    """Return the alternating peaks and troughs in each pair's closes, with their confirmation times.

    The initial direction is rising. Use ``confirmed_ts`` rather than ``extreme_ts`` to avoid look-ahead bias.
    """
    return find_swings(
        priced_bars(read_table(spark, data_dir, "vendor_bars")), SwingRule(fall, rise)
    )
