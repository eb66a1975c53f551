"""Levels of a series and the points where they shift."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import ship_package

#: Totals this close count as equal.
TOLERANCE = 1e-9


def level_starts(y: np.ndarray, penalty: float) -> list[int]:
    """Where each period starts when squared deviations from the periods' means plus ``penalty`` a period are least.

    Of equally good divisions the one with fewest periods is taken.
    """
    n = len(y)
    total, square = np.append(0.0, np.cumsum(y)), np.append(0.0, np.cumsum(y * y))
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)]  # cost, periods and last start up to each point
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = square[end] - square[:end] - (total[end] - total[:end]) ** 2 / (end - starts)
        costs = np.array([b[0] for b in best]) + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(costs <= costs.min() + TOLERANCE)
        start = min(near, key=lambda s: (best[s][1], s))
        best.append((float(costs[start]), best[start][1] + 1, int(start)))
    found, end = [], n
    while end:
        end = best[end][2]
        found.append(end)
    return found[::-1]


def level_periods(series: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """The periods of steady level of each key's series: (key, period, from_, to_, points, level, change).

    Works on logarithms, so shifts are relative; values must be above 0.  The
    series of one key is short, such as one value a month.  A period costs
    3 ln(n) times the noise, which is half the mean squared step between
    neighbours, so that noise alone makes no period.
    """
    ship_package(series.sparkSession)
    kind = series.schema

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(time)
        y = np.log(rows[value].to_numpy(float))
        noise = float(np.mean(np.diff(y) ** 2)) / 2 if len(y) > 1 else 0.0
        starts = level_starts(y, 3 * np.log(len(y)) * noise)
        ends = [*starts[1:], len(y)]
        level = np.array([np.exp(y[a:b].mean()) for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame({
            key: rows[key].iloc[0], "period": range(1, len(starts) + 1), "from_": rows[time].iloc[starts].to_numpy(),
            "to_": rows[time].iloc[[e - 1 for e in ends]].to_numpy(), "points": [b - a for a, b in zip(starts, ends, strict=True)],
            "level": level, "change": [None, *(level[1:] / level[:-1] - 1)],
        })

    schema = f"{key} {kind[key].dataType.simpleString()}, period int, from_ {kind[time].dataType.simpleString()}, to_ {kind[time].dataType.simpleString()}, points long, level double, change double"
    return series.select(key, time, value).groupBy(key).applyInPandas(divide, schema)
