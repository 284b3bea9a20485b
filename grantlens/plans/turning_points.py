"""Years in which the funding of a research field changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.lists import is_level
from grantlens.operators.labels import explode_labels

PERIODS = "field string, first_year int, last_year int, mean_funding double"


def split_series(values: np.ndarray, penalty: float) -> list[int]:
    """Where to start each period, so that squared distances to the periods' means are least in all.

    Every period costs ``penalty`` more. Exact: dynamic programming over the end of the last period.
    """
    total = np.concatenate(([0.0], np.cumsum(values)))
    squares = np.concatenate(([0.0], np.cumsum(values**2)))
    best, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=int)
    for end in range(1, len(values) + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        cost = best[begin] + spread + penalty
        start[end] = int(cost.argmin())
        best[end] = cost[start[end]]
    starts, at = [], len(values)
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def _periods(series: pd.DataFrame, strictness: float) -> pd.DataFrame:
    years = np.arange(series["start_year"].min(), series["start_year"].max() + 1)
    values = series.set_index("start_year")["funding"].reindex(years, fill_value=0).to_numpy(dtype=float)
    # The variance within a period, from neighbouring years: a lasting change is in one of the differences.
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
    starts = split_series(values, strictness * noise * np.log(len(values) + 1) + 1e-9)
    ends = [*starts[1:], len(values)]
    return pd.DataFrame(
        {
            "field": series["field"].iloc[0],
            "first_year": years[starts].astype("int32"),
            "last_year": (years[np.array(ends) - 1]).astype("int32"),
            "mean_funding": [values[a:b].mean() for a, b in zip(starts, ends)],
        }
    )


def funding_turning_points(p: DataFrame, strictness: float = 3.0) -> DataFrame:
    """field, first_year, last_year, mean_funding: periods of even yearly funding of every 4-digit group.

    A year without projects counts as 0, unknown funding too. A field has a turning point where a new
    period starts; a higher ``strictness`` finds fewer. The rows are summed up by field and year before any series is looked at, so one has as
    many values as there are years.
    """
    known = explode_labels(p.where("start_year IS NOT NULL"), "fields", "field", "start_year", "funding")
    yearly = (
        known.where(is_level(F.col("field"), 4))
        .groupBy("field", "start_year")
        .agg(F.coalesce(F.sum("funding"), F.lit(0)).alias("funding"))
    )
    return yearly.groupBy("field").applyInPandas(lambda series: _periods(series, strictness), PERIODS)
