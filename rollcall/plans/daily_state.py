"""The attendance dashboard from stored daily state.

For each attendance date the children who came are kept as bitmaps, one per service
and range of ids.  Distinct children of any weeks are then the set bits of united
bitmaps, so a dashboard over years never reads attendance again, and new
attendance costs the dates that it touches.

The state is only ever added to: each refresh writes a numbered part that states
every changed date anew, even one that has no attendance left, and the latest
part that names a date counts.  A refresh that fails leaves the earlier state as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import week_start
from rollcall.sources.files import folder_exists, read_parquet, write_parquet

SERVICES = {"first_service": "First Service", "second_service": "Second Service", "third_service": "Third Service"}
_STATE = "attendance_date date, service string, bucket long, bits binary, refresh long"


def daily_state(attendance: DataFrame) -> DataFrame:
    """``(attendance_date, service, bucket, bits)``: who was present, as bitmaps.

    ``service`` is null for services that the dashboard has no column for.
    """
    service = F.when(F.col("service_name").isin(*SERVICES.values()), F.col("service_name"))
    return (
        attendance.where("was_present")
        .groupBy("attendance_date", service.alias("service"), F.bitmap_bucket_number("child_id").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("child_id")).alias("bits"))
    )


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """The bitmaps of each date's latest refresh."""
    if not folder_exists(spark, state):
        return spark.createDataFrame([], _STATE)
    parts = read_parquet(spark, state)
    latest = parts.groupBy("attendance_date").agg(F.max("refresh").alias("refresh"))
    return parts.join(latest, ["attendance_date", "refresh"]).where(F.col("bits").isNotNull())


def refresh_state(attendance: DataFrame, state: str, changed: Iterable[dt.date]) -> DataFrame:
    """State the ``changed`` dates anew and return the whole state.

    ``attendance`` should be stored by date: only the folders of changed dates are then read.
    """
    spark = attendance.sparkSession
    dates = sorted(set(changed))
    number = 0
    if folder_exists(spark, state):
        number = read_parquet(spark, state).agg(F.max("refresh")).first()[0] + 1
    if dates:
        found = daily_state(attendance.where(F.col("attendance_date").isin(dates)))
        named = spark.createDataFrame([(d, None, None, None) for d in dates], _STATE.rpartition(",")[0])
        write_parquet(found.unionByName(named), f"{state}/refresh={number}")
    return read_state(spark, state)


def dashboard(state: DataFrame) -> DataFrame:
    """One row per week from the first to the last with attendance.

    Counts different children: in the week, in the 4 and 52 weeks that end with it, and
    at each service.
    """
    weekly = state.groupBy(week_start("attendance_date").alias("week_start"), "service", "bucket").agg(
        F.bitmap_or_agg("bits").alias("bits")
    )
    by_service = weekly.groupBy("week_start").agg(
        *[F.sum(F.when(F.col("service") == name, F.bitmap_count("bits"))).alias(c) for c, name in SERVICES.items()]
    )
    whole = weekly.groupBy("week_start", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    weeks = F.sequence(whole.agg(F.min("week_start")).scalar(), whole.agg(F.max("week_start")).scalar(), F.expr("INTERVAL 7 DAYS"))
    every = whole.select("bucket").distinct().select("bucket", F.explode(weeks).alias("week_start"))
    # Each range of ids has a row for every week, so frames count weeks.
    by_week = Window.partitionBy("bucket").orderBy("week_start")
    counts = {
        "children": F.bitmap_count("bits"),
        "children_4_weeks": F.bitmap_count(F.bitmap_or_agg("bits").over(by_week.rowsBetween(-3, 0))),
        "children_52_weeks": F.bitmap_count(F.bitmap_or_agg("bits").over(by_week.rowsBetween(-51, 0))),
    }
    return (
        every.join(whole, ["bucket", "week_start"], "left")
        .select("week_start", *[c.alias(name) for name, c in counts.items()])
        .groupBy("week_start")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .join(by_service, "week_start", "left")
        .fillna(0)
    )


# The same result as plain SQL over the table.
DASHBOARD_SQL = """
WITH present AS (SELECT *, date_trunc('week', attendance_date)::DATE AS week FROM attendance WHERE was_present),
weeks AS (SELECT unnest(generate_series((SELECT min(week) FROM present)::TIMESTAMP, (SELECT max(week) FROM present)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week_start)
SELECT week_start,
  count(DISTINCT child_id) FILTER (week = week_start) AS children,
  count(DISTINCT child_id) FILTER (week > week_start - 28) AS children_4_weeks,
  count(DISTINCT child_id) AS children_52_weeks,
  count(DISTINCT child_id) FILTER (week = week_start AND service_name = 'First Service') AS first_service,
  count(DISTINCT child_id) FILTER (week = week_start AND service_name = 'Second Service') AS second_service,
  count(DISTINCT child_id) FILTER (week = week_start AND service_name = 'Third Service') AS third_service
FROM weeks LEFT JOIN present ON week <= week_start AND week > week_start - 364
GROUP BY week_start
"""
