"""Streaming form ingestion: merges, live counts, quarantine and welcome list.

Landed form exports are read as a file stream with the fixed all-text schema
and processed in micro-batches.  No watermark applies: a late response is
stored under its own date and duplicates are checked against all history,
whose state is the registry tables and sinks themselves.

Every sink is idempotent under replay.  Spark's checkpoint records progress;
after a stop or a lost executor the last uncommitted batch is processed again,
and each batch writer skips what an earlier attempt already wrote (anti-join
against the sink, or re-matching against the appended registry).  Batches are
expected in ascending ``response_seq``, the order exports land in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.ordering import dense_ids, id_high_water_mark, keep_first
from rollcall.plans import loads
from rollcall.plans.forms import AS_OF, quarantine_submissions, staged_responses
from rollcall.plans.weekly import stored_phone_ids
from rollcall.schemas import FORM_RESPONSES
from rollcall.sources.files import read_parquet, write_parquet

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_form_stream(spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream landed form exports with the fixed all-text schema."""
    reader = spark.readStream.schema(FORM_RESPONSES).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on executor disks; the session's own choice returns after."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(query_writer, checkpoint: str):
    """Process all that has landed, from where ``checkpoint`` left off, and stop."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def incremental_load(
    spark: SparkSession,
    stream: DataFrame,
    registry: str,
    work: str,
    as_of=AS_OF,
    base: dict[str, DataFrame] | None = None,
) -> None:
    """Merge each micro-batch into the registry folder as the weekly load does.

    With ``base``, the registry is those read-only tables plus the folder's
    rows (see :func:`rollcall.plans.loads.weekly_load`).  Rejected responses of
    each batch go to ``<work>/quarantine`` (once per response); batch staging
    lives under ``<work>/batches``.
    """

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        staging = f"{work}/batches/{epoch}-{uuid.uuid4().hex[:8]}"
        loads.weekly_load(spark, batch, registry, staging, as_of, base)
        # The load has staged its rejections, so the raw responses are read and cleaned once.
        _append_new_rejections(spark, read_parquet(spark, f"{staging}/quarantine"), f"{work}/quarantine")

    run_available(stream.writeStream.foreachBatch(merge_batch), f"{work}/checkpoint")


def _append_new_rejections(spark: SparkSession, rejected: DataFrame, sink: str) -> None:
    if _exists(spark, sink):
        rejected = rejected.join(read_parquet(spark, sink).select("response_seq"), "response_seq", "left_anti")
    write_parquet(rejected, sink, mode="append")


def stream_quarantine(spark: SparkSession, stream: DataFrame, work: str, as_of=AS_OF) -> DataFrame:
    """Rejected responses appended to ``<work>/quarantine`` exactly once each."""
    sink = f"{work}/quarantine"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        _append_new_rejections(spark, quarantine_submissions(batch, as_of), sink)

    run_available(stream.writeStream.foreachBatch(write_batch), f"{work}/checkpoint")
    return read_parquet(spark, sink)


def service_counts(stream: DataFrame, as_of=AS_OF) -> DataFrame:
    """Running (date, service) counts of distinct accepted responses.

    The de-duplication on ``response_seq`` keeps every seen key in the state
    store (no watermark), which the RocksDB provider holds on executor disk.
    """
    accepted = staged_responses(stream, as_of).where(F.col("reason").isNull())
    return accepted.groupBy("attendance_date", "service_name").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("named_children").cast("bigint").alias("named_children"),
    )


def stream_service_counts(spark: SparkSession, stream: DataFrame, work: str, as_of=AS_OF) -> DataFrame:
    """Maintain the counts table at ``<work>/counts``; each batch rewrites it whole."""
    sink = f"{work}/counts"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        write_parquet(batch, sink, mode="overwrite")

    counts = service_counts(stream, as_of)
    with state_on_disk(spark):
        run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), f"{work}/checkpoint")
    return read_parquet(spark, sink)


def stream_new_families(spark: SparkSession, stream: DataFrame, parents: DataFrame, work: str, as_of=AS_OF) -> DataFrame:
    """Report each phone new to the registry once, on its first accepted response.

    The sink holds every phone reported so far; a batch reports its phones
    found neither among stored parents nor in the sink, numbered after the
    largest id of either.
    """
    sink = f"{work}/new_families"
    stored_phones = stored_phone_ids(parents)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        accepted = staged_responses(batch, as_of).where(F.col("reason").isNull())
        firsts = keep_first(
            accepted.select("parent_phone", "response_seq", "parent_name", "parent_gender"),
            ["parent_phone"],
            ["response_seq"],
        )
        fresh = firsts.join(stored_phones, "parent_phone", "left_anti")
        high = id_high_water_mark(parents, "parent_id")
        if _exists(spark, sink):
            seen = read_parquet(spark, sink)
            fresh = fresh.join(seen.select(F.col("phone_number").alias("parent_phone")), "parent_phone", "left_anti")
            high = high.unionByName(id_high_water_mark(seen, "parent_id")).agg(
                F.max("high_water_mark").alias("high_water_mark")
            )
        numbered = dense_ids(fresh, ["response_seq"], "parent_id", high)
        write_parquet(
            numbered.select(
                "parent_id",
                F.col("parent_name").alias("full_name"),
                F.col("parent_gender").alias("gender"),
                F.col("parent_phone").alias("phone_number"),
                F.col("response_seq").alias("first_seq"),
            ),
            sink,
            mode="append",
        )

    run_available(stream.writeStream.foreachBatch(write_batch), f"{work}/checkpoint")
    return read_parquet(spark, sink)


def attendance_added(spark: SparkSession, registry: str, initial_high_water_mark: int) -> DataFrame:
    """Attendance rows appended after the registry's initial largest id."""
    rows = loads.read_registry(spark, registry)["attendance"]
    return rows.where(F.col("attendance_id") > initial_high_water_mark).select(
        "attendance_id", "child_id", "service_name", "attendance_date", "was_present"
    )



# Plain-SQL statements of the streams' final results (equal to the batch ones).

def _final_sql():
    from rollcall.plans.forms import QUARANTINE_SUBMISSIONS_SQL, staged_sql
    from rollcall.plans.weekly import merge_sql

    counts = f"""
WITH {staged_sql()}
SELECT attendance_date, service_name, count(*) AS responses, CAST(sum(named_children) AS BIGINT) AS named_children
FROM accepted GROUP BY attendance_date, service_name
"""
    families = f"""
WITH {merge_sql()}
SELECT parent_id, parent_name AS full_name, parent_gender AS gender, parent_phone AS phone_number,
       first_seq
FROM newp
"""
    added = f"""
WITH {merge_sql()}
SELECT attendance_id, child_id, service_name, attendance_date, true AS was_present FROM newa
"""
    return QUARANTINE_SUBMISSIONS_SQL, counts, families, added


STREAM_QUARANTINE_SQL, STREAM_SERVICE_COUNTS_SQL, STREAM_NEW_FAMILIES_SQL, INCREMENTAL_LOAD_SQL = _final_sql()
