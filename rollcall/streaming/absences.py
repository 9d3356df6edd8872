"""Absence alerts from streaming attendance.

A regular child that stays away for four weeks raises an alert, although no row of that
child arrives to raise it: the state holds the dates on which each child came, and an event-time
timer ends with the four weeks.  Children share states and timers in ``GROUPS`` groups, as calling
Python for each child would take most of the time.

The clock of these timers is the latest date with attendance.  Usually a watermark is also
the limit for late rows, but a late row must count here, however old.  So rows carry
their date moved ``PATIENCE`` days ahead, and the watermark waits as many days: it then equals
the latest date, and only a row older than that by all of ``PATIENCE`` would come too late.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollcall.operators.ordering import keep_last
from rollcall.sources.files import read_parquet, write_parquet
from rollcall.streaming.forms_stream import run_available, state_on_disk

AWAY = 28  # Days without attendance that make an absence.
LOOK_BACK = 55  # Days before the last visit in which a regular child came ...
REGULAR = 3  # ... on at least this many dates, the last one included.

GROUPS = 1024

PATIENCE = 36_500
_DAY_MS = 86_400_000
_SEEN = "child_id long, attendance_date date, was_present boolean"
_STATE = "children array<long>, days array<int>, clock int"
_CHANGES = "child_id long, last_day int, earlier_dates long, returned_day int, withdrawn boolean"


def read_attendance_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream landed attendance files, with the columns that absences need."""
    reader = spark.readStream.schema(_SEEN)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def absences(visits: pd.DataFrame, clock: float) -> pd.DataFrame:
    """``(child_id, last_day, earlier_dates, returned_day)`` of all absences up to ``clock``.

    ``visits`` holds each child's different days in ascending order.  ``returned_day`` is 0 for a
    child that has not come back.
    """
    child, day = visits["child_id"].to_numpy(), visits["day"].to_numpy()
    # All days on one ascending scale, where those of different children lie far apart.
    far = 1 << 31
    at = np.cumsum(np.diff(child, prepend=child[:1] - 1) != 0) * 2 * far + day
    away = np.diff(at, append=at[-1:] + 2 * far)
    earlier = np.arange(1, len(at) + 1) - np.searchsorted(at, at - LOOK_BACK)
    back = np.where(away < far, day + away, 0)
    found = (earlier >= REGULAR) & (away > AWAY) & (day + AWAY <= clock)
    columns = {"child_id": child, "last_day": day, "earlier_dates": earlier, "returned_day": back}
    return pd.DataFrame({name: values[found] for name, values in columns.items()})


def _follow(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring the state of a group of children up to date and tell how their absences changed.

    What was told before follows from the stored days and clock, so it isn't stored.
    """
    children, days, clock = state.get if state.exists else ([], [], 0)
    visits = pd.DataFrame({"child_id": np.array(children, np.int64), "day": np.array(days, np.int64)})
    told = absences(visits, clock)
    if not state.hasTimedOut:
        # Visits without a child are a group of their own.
        seen = [frame[["child_id", "day"]].fillna(0).astype("int64") for frame in frames]
        visits = pd.concat([visits, *seen]).drop_duplicates().sort_values(["child_id", "day"])
    clock = state.getCurrentWatermarkMs() // _DAY_MS
    every = absences(visits, np.inf)
    due = every["last_day"] + AWAY
    known, coming = every[due <= clock], due[due > clock]
    state.update((visits["child_id"].tolist(), visits["day"].tolist(), clock))
    if len(coming):
        # A timer fires once the clock has passed its time, so it is set just before the day.
        state.setTimeoutTimestamp(int(coming.min()) * _DAY_MS - 1)
    # Rows that occur once are in one of the lists only; the other list is there twice.
    changed = pd.concat([known, told, told]).drop_duplicates(keep=False)
    withdrawn = pd.concat([told, known, known]).drop_duplicates(["child_id", "last_day"], keep=False)
    out = pd.concat([changed.assign(withdrawn=False), withdrawn.assign(withdrawn=True)])
    if len(out):
        out["returned_day"] = out["returned_day"].astype("Int64").replace(0, pd.NA)
        yield out.assign(child_id=None) if pd.isna(key[0]) else out


def absence_changes(attendance: DataFrame) -> DataFrame:
    """A stream of new, changed and withdrawn absences from a stream of attendance."""
    day = F.unix_date("attendance_date")
    group = F.when(F.col("child_id").isNotNull(), F.pmod(F.xxhash64("child_id"), F.lit(GROUPS)))
    seen = attendance.where(F.col("was_present") & F.col("attendance_date").isNotNull()).select(
        group.alias("group"), "child_id", day.alias("day"), F.timestamp_seconds((day.cast("long") + PATIENCE) * 86_400).alias("patient_time")
    )
    return (
        seen.withWatermark("patient_time", f"{PATIENCE} days")
        .groupBy("group")
        .applyInPandasWithState(_follow, _CHANGES, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    )


def stream_lapsed_children(spark: SparkSession, attendance: DataFrame, work: str) -> DataFrame:
    """Follow an attendance stream and return every absence known at its end.

    Changes are appended to ``<work>/absences`` with the number of their batch, and the latest one
    counts.  A batch that is repeated after a failure appends the same changes again, which
    alters nothing.  Dates lie after 1970.
    """
    sink = f"{work}/absences"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        write_parquet(batch.withColumn("batch", F.lit(epoch).cast("long")), sink, mode="append")

    with state_on_disk(spark):
        run_available(absence_changes(attendance).writeStream.outputMode("update").foreachBatch(write_batch), f"{work}/checkpoint")
    latest = keep_last(read_parquet(spark, sink), ["child_id", "last_day"], ["batch"])
    return latest.where(~F.col("withdrawn")).select(
        "child_id",
        F.date_from_unix_date("last_day").alias("last_date"),
        "earlier_dates",
        F.date_from_unix_date(F.col("last_day") + AWAY).alias("alert_date"),
        F.date_from_unix_date("returned_day").alias("returned_date"),
    )


# The same result as plain SQL over the whole table.
STREAM_LAPSED_CHILDREN_SQL = """
WITH days AS (SELECT DISTINCT child_id, attendance_date AS last_date FROM attendance WHERE was_present),
followed AS (
  SELECT child_id, last_date,
    count(*) OVER (PARTITION BY child_id ORDER BY last_date RANGE BETWEEN INTERVAL 55 DAY PRECEDING AND CURRENT ROW) AS earlier_dates,
    lead(last_date) OVER (PARTITION BY child_id ORDER BY last_date) AS returned_date
  FROM days)
SELECT child_id, last_date, earlier_dates, last_date + 28 AS alert_date, returned_date
FROM followed
WHERE earlier_dates >= 3 AND (returned_date IS NULL OR returned_date > last_date + 28)
  AND last_date + 28 <= (SELECT max(last_date) FROM days)
"""
