import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.plans import forms, loads
from rollcall.sources.tables import Tables, table_path
from rollcall.streaming import forms_stream


def _land(table_file: str, landing: str, parts: list[tuple[int, int]], stamp0: int):
    """Write row ranges of the sorted form table as separate landed files, oldest first."""
    table = pq.read_table(table_file).sort_by("response_seq")
    for i, (lo, hi) in enumerate(parts):
        path = os.path.join(landing, f"part-{stamp0 + i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + stamp0 + i, 1_700_000_000 + stamp0 + i))
    return table.num_rows


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


@pytest.fixture
def landing(sf001):
    root = tempfile.mkdtemp(prefix="landing-")
    src = table_path(sf001, "form_responses")
    n = pq.read_metadata(src).num_rows
    third = n // 3
    # First landing: two files; a later landing adds the rest plus a re-delivered slice.
    _land(src, root, [(0, third), (third, 2 * third)], 0)
    return root, src, n, third


def _second_landing(src, root, n, third):
    _land(src, root, [(2 * third, n), (third, third + 50)], 10)


def test_quarantine_stream_equals_batch_across_restart(spark, sf001, landing):
    root, src, n, third = landing
    work = tempfile.mkdtemp(prefix="work-")
    stream = lambda: forms_stream.read_form_stream(spark, root, files_per_batch=1)
    forms_stream.stream_quarantine(spark, stream(), work)
    _second_landing(src, root, n, third)
    got = forms_stream.stream_quarantine(spark, stream(), work)
    want = forms.quarantine_submissions(Tables(spark, sf001).form_responses)
    cols = ["response_seq", "reason", "landed_file"]
    assert _rows(got, cols) == _rows(want, cols)


def test_service_counts_stream_equals_batch_across_restart(spark, sf001, landing):
    root, src, n, third = landing
    work = tempfile.mkdtemp(prefix="work-")
    stream = lambda: forms_stream.read_form_stream(spark, root, files_per_batch=1)
    forms_stream.stream_service_counts(spark, stream(), work)
    _second_landing(src, root, n, third)
    got = forms_stream.stream_service_counts(spark, stream(), work)
    accepted = forms.accepted_responses(Tables(spark, sf001).form_responses)
    want = accepted.groupBy("attendance_date", "service_name").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("named_children").cast("bigint").alias("named_children")
    )
    cols = ["attendance_date", "service_name", "responses", "named_children"]
    assert _rows(got, cols) == _rows(want, cols)
