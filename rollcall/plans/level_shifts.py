"""Lasting shifts in a service's attendance, told from weekly noise.

A series of weeks is cut into segments around their own means.  Each further segment
must lower the squared differences by more than a penalty that grows with the
noise between neighbouring weeks.  The cut with the least total cost is found exactly.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import week_start
from rollcall.plans.reports import present
from rollcall.schemas import SERVICES

# Costs this close, relative to their size, are equal.
TOLERANCE = 1e-9
PENALTY = 3


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments with the least cost start.

    Of equal costs the fewest segments win, then the earliest starts.
    """
    n = len(values)
    noise = (np.diff(values) ** 2).mean() / 2 if n > 1 else 0.0
    penalty = PENALTY * noise * log(n)
    # Sums around the mean lose no digits to large counts.
    centred = values - values.mean()
    sums, squares = (np.r_[0.0, np.cumsum(x)] for x in (centred, centred**2))
    cost, cuts = np.zeros(n + 1), [[]]
    for end in range(1, n + 1):
        start = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = cost[:end] + np.maximum(within, 0) + penalty
        least = total.min()
        near = np.flatnonzero(total <= least + TOLERANCE * max(least, squares[-1] * TOLERANCE))
        best = min(([*cuts[i], int(i)] for i in near), key=lambda c: (len(c), c))
        cost[end] = total[best[-1]]
        cuts.append(best)
    return cuts[n]


def _segments(weeks: pd.DataFrame) -> pd.DataFrame:
    """One row per segment of one service's weeks."""
    weeks = weeks.sort_values("week_start").reset_index(drop=True)
    values = weeks["children"].to_numpy(float)
    starts = segment_starts(values)
    ends = [*starts[1:], len(values)]
    means = [values[a:b].mean() for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "service_name": weeks["service_name"][0],
        "start_week": [weeks["week_start"][a] for a in starts],
        "end_week": [weeks["week_start"][b - 1] for b in ends],
        "weeks": [b - a for a, b in zip(starts, ends)],
        "mean_children": means,
        "change": [None, *np.diff(means)],
    })


def attendance_level_shifts(attendance: DataFrame) -> DataFrame:
    """The segments of each service's weekly number of different children.

    All services share the weeks from the first to the last with any attendance; a
    week without a service's children counts as 0.
    """
    rows = present(attendance).select(week_start("attendance_date").alias("week_start"), "service_name", "child_id")
    counts = rows.where(F.col("service_name").isin(*SERVICES)).groupBy("service_name", "week_start").agg(
        F.count_distinct("child_id").alias("children")
    )
    weeks = F.explode(F.sequence(F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")))
    every = rows.agg(weeks.alias("week_start")).select("week_start", F.explode(F.array(*map(F.lit, SERVICES))).alias("service_name"))
    # One group per service, with one row per week of the calendar.
    return (
        every.join(counts, ["service_name", "week_start"], "left")
        .fillna(0, ["children"])
        .groupBy("service_name")
        .applyInPandas(
            _segments,
            "service_name string, start_week date, end_week date, weeks long, mean_children double, change double",
        )
    )
