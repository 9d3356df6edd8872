"""Level shifts against every possible cut of short series."""

import datetime as dt
import random
from itertools import combinations
from math import log

import numpy as np

from rollcall.plans.level_shifts import attendance_level_shifts, segment_starts


def _cost(values, starts):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * noise * log(n) * len(parts)


def test_cuts_are_the_cheapest_of_all():
    rnd = random.Random(2)
    for _ in range(150):
        n = rnd.randrange(1, 10)
        values = [rnd.choice([0, 1, 5, 40]) if i % 3 else 7 for i in range(n)]
        every = [[0, *cut] for k in range(n) for cut in combinations(range(1, n), k)]
        least = min(_cost(values, c) for c in every)
        best = min((c for c in every if _cost(values, c) <= least * (1 + 1e-9) + 1e-9), key=lambda c: (len(c), c))
        assert segment_starts(np.array(values, float)) == best


def test_a_planted_shift_is_found_and_noise_is_not(spark):
    rnd = random.Random(7)
    sunday = dt.date(2025, 1, 5)
    rows = []
    for week in range(40):
        came = {"First Service": 60 if week < 25 else 90, "Second Service": 50}
        for service, level in came.items():
            rows += [(c, service, sunday + dt.timedelta(days=7 * week), True) for c in range(level + rnd.randrange(-4, 5))]
    schema = "child_id long, service_name string, attendance_date date, was_present boolean"
    found = {}
    for r in attendance_level_shifts(spark.createDataFrame(rows * 2, schema)).collect():
        found.setdefault(r.service_name, []).append(r)
    first = sorted(found["First Service"], key=lambda r: r.start_week)
    assert [r.weeks for r in first] == [25, 15] and 25 < first[1].change < 35 and first[0].change is None
    assert first[1].start_week == sunday + dt.timedelta(days=7 * 25 - 6)
    assert len(found["Second Service"]) == 1 and [r.mean_children for r in found["Third Service"]] == [0.0]
    assert attendance_level_shifts(spark.createDataFrame([], schema)).count() == 0
