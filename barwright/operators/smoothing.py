"""Exponential smoothing over each pair's full history, parallelized by day.

Smoothing is linear: a day's final state is the result of smoothing its rows from a zero state, plus
its initial state decayed once per row. The initial states can therefore be computed from daily
summaries, after which each day runs the standard recurrence independently.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from barwright.operators.joins import join_group_summary
from barwright.session import register_module_by_value

register_module_by_value(__name__)


class SmoothingSpec(NamedTuple):
    """Parameters of the recurrence ``result = weight * column + (1 - weight) * previous_result``."""

    column: str
    weight: float


def with_exponential_smoothing(
    bars: DataFrame, specs: Mapping[str, SmoothingSpec]
) -> DataFrame:
    """Add a smoothed column per spec, seeded with the pair's first value. Requires ``day`` and a unique ``minute``."""
    if not all(0 < spec.weight <= 1 for spec in specs.values()):
        raise ValueError("weights must lie above 0 and not above 1")
    row_struct = struct(
        "minute",
        *[name for name in bars.columns if name not in ("pair", "day", "minute")],
    )
    days = bars.groupBy("pair", "day").agg(
        sort_array(collect_list(row_struct)).alias("rows")
    )

    recurrence_udf = arrow_udf(_run_recurrence, "ARRAY<DOUBLE>")
    smoothed_cols = {
        name: recurrence_udf(col("rows")[column], f"{name}_start", lit(float(weight)))
        for name, (column, weight) in specs.items()
    }
    return (
        join_group_summary(days, _compute_initial_states(days, specs), ["pair", "day"])
        .withColumns(smoothed_cols)
        .select("pair", "day", inline(arrays_zip("rows", *smoothed_cols)))
        .select("*", "rows.*")
        .select(*bars.columns, *smoothed_cols)
    )


def _run_recurrence(
    days: pa.Array, start_states: pa.Array, weights: pa.Array
) -> pa.Array:
    """Apply the smoothing recurrence row by row, vectorized across all days in the batch."""
    values = days.flatten().to_numpy(zero_copy_only=False).copy()
    lengths = days.value_lengths().to_numpy()
    states = start_states.to_numpy().copy()
    weights = weights.to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for step in range(lengths.max(initial=0)):
        active_days = np.flatnonzero(lengths > step)
        indices = offsets[active_days] + step
        weight = weights[active_days]
        values[indices] = states[active_days] = (
            weight * values[indices] + (1 - weight) * states[active_days]
        )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compute_initial_states(
    days: DataFrame, specs: Mapping[str, SmoothingSpec]
) -> DataFrame:
    """Compute the initial state for each pair and day by running the recurrence over daily summaries."""
    rows, history = col("rows"), col("history")

    def smooth_from_zero(column: str, weight: float) -> Column:
        return aggregate(
            rows[column],
            lit(0.0),
            lambda state, value: weight * value + (1 - weight) * state,
        )

    def accumulate_states(name: str) -> Column:
        def append_state(acc: Column, day: Column) -> Column:
            # Apply the decay in two halves: a full day's factor could underflow even when the decayed state would not.
            half_decay = F.pow(1 - specs[name].weight, day["steps"] / 2)
            return array_append(
                acc, element_at(acc, -1) * half_decay * half_decay + day[f"{name}_gain"]
            )

        return aggregate(
            F.slice(history, 1, size(history) - 1),
            array(history[0][f"{name}_first"]),
            append_state,
        )

    summary = struct(
        "day",
        size(rows).alias("steps"),
        *[
            smooth_from_zero(*spec).alias(f"{name}_gain")
            for name, spec in specs.items()
        ],
        *[
            rows[0][column].alias(f"{name}_first")
            for name, (column, _) in specs.items()
        ],
    )
    initial_states = {f"{name}_start": accumulate_states(name) for name in specs}
    return (
        days.groupBy("pair")
        .agg(sort_array(collect_list(summary)).alias("history"))
        .withColumns({"day": history["day"], **initial_states})
        .select("pair", inline(arrays_zip("day", *initial_states)))
    )
