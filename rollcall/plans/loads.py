"""Jobs that write tables: the migration, weekly loads, snapshot imports,
exports and change-log application.

A registry lives in one folder with a Parquet dataset per table
(``<registry>/parents``, ``/children``, ``/attendance``).  Loads only append:
each run first materializes its deltas in its own staging folder, then appends
parents, children and attendance in that order.  A retry after a failure finds
what an earlier attempt appended and matches it, so nothing is loaded twice.
Jobs that change rows write complete new table versions to a new folder and
never overwrite a folder they read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import changes as change_log
from rollcall.operators import quality
from rollcall.operators.merging import DuplicateMerge
from rollcall.operators.ordering import materialize
from rollcall.operators.scalars import count_of, one_row
from rollcall.plans import migration, reports
from rollcall.plans.forms import AS_OF
from rollcall.plans.weekly import CHILD_COLUMNS, PARENT_COLUMNS, WeeklyMerge, merge_sql
from rollcall.schemas import ATTENDANCE, CHILDREN, EXPORT_COLUMNS, PARENTS, PRIMARY_KEYS
from rollcall.sources.landing import decode_form_exports, numbered_responses
from rollcall.sources.tables import conform_to_schema
from rollcall.sources.files import (
    export_csv,
    folder_exists,
    read_csv_export,
    read_csv_text,
    read_parquet,
    read_partitioned_attendance,
    readable_rows,
    unreadable_files,
    write_parquet,
    write_partitioned_attendance,
)
from rollcall.sources.workbooks import decode_workbooks

REGISTRY_TABLES = ("parents", "children", "attendance")
REGISTRY_SCHEMAS = {"parents": PARENTS, "children": CHILDREN, "attendance": ATTENDANCE}


def read_registry(spark: SparkSession, registry: str) -> dict[str, DataFrame]:
    return {
        t: read_parquet(spark, f"{registry}/{t}", REGISTRY_SCHEMAS[t]).select(*REGISTRY_SCHEMAS[t].fieldNames())
        for t in REGISTRY_TABLES
    }


# The attendance fact is laid out by date so loads and reports prune to the
# dates they touch.
PARTITIONING = {"attendance": ["attendance_date"]}


def _write_registry_table(df: DataFrame, registry: str, table: str, mode: str) -> None:
    rows = df.select(*REGISTRY_SCHEMAS[table].fieldNames())
    keys = PARTITIONING.get(table, [])
    if keys:
        # Range partitioning on (date, id) gives each task a contiguous run of
        # dates, so few files per date, and splits a date that holds many rows.
        rows = rows.repartitionByRange(*keys, REGISTRY_SCHEMAS[table].fieldNames()[0])
    write_parquet(rows, f"{registry}/{table}", mode=mode, partition_by=keys)


def create_registry(spark: SparkSession, registry: str) -> str:
    """Create an empty registry: the three typed tables with no rows."""
    empty = {t: spark.createDataFrame([], REGISTRY_SCHEMAS[t]) for t in REGISTRY_TABLES}
    return seed_registry(empty, registry)


def seed_registry(tables: dict[str, DataFrame], registry: str) -> str:
    """Create a registry folder holding the given table snapshots."""
    for t in REGISTRY_TABLES:
        _write_registry_table(tables[t], registry, t, "errorifexists")
    return registry


# Migration -------------------------------------------------------------------


def migrate_history(spark: SparkSession, sheets: DataFrame, out: str, attendance_date=migration.MIGRATION_DATE) -> DataFrame:
    """Run the whole migration into ``out`` and report rows and orphan keys per table.

    Writes ``<out>/parents|children|attendance`` (Parquet), CSV exports under
    ``<out>/csv`` (attendance only when it has rows) and the sheet rows without
    a usable source id under ``<out>/rejected_rows``.
    """
    tables = migration.migration_tables(sheets, attendance_date)
    for t in REGISTRY_TABLES:
        write_parquet(tables[t], f"{out}/{t}")
    write_parquet(migration.rejected_rows(sheets), f"{out}/rejected_rows")
    written = {t: read_parquet(spark, f"{out}/{t}") for t in REGISTRY_TABLES}
    for t in ("parents", "children"):
        export_csv(written[t], f"{out}/csv/{t}", EXPORT_COLUMNS[t])
    if written["attendance"].limit(1).count() > 0:
        export_csv(written["attendance"], f"{out}/csv/attendance", EXPORT_COLUMNS["attendance"])
    return migration_report(written)


def migration_report(written: dict[str, DataFrame]) -> DataFrame:
    def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str):
        keys = child.select(F.col(fk).alias("k")).where(F.col("k").isNotNull()).distinct()
        return count_of(keys.join(parent.select(F.col(pk).alias("k")), "k", "left_anti"))

    spark = written["parents"].sparkSession
    rows = [
        ("parents", F.lit(0).cast("bigint")),
        ("children", orphans(written["children"], "parent_id", written["parents"], "parent_id")),
        ("attendance", orphans(written["attendance"], "child_id", written["children"], "child_id")),
    ]
    parts = [
        one_row(spark, table_name=F.lit(name), row_count=count_of(written[name]), orphan_keys=orphan)
        for name, orphan in rows
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Weekly load -----------------------------------------------------------------


def stage_weekly_deltas(
    spark: SparkSession, forms: DataFrame, stored: dict[str, DataFrame], staging: str, as_of=AS_OF
) -> dict[str, DataFrame]:
    """Compute and write one load's new rows under ``staging`` before anything is appended.

    Writes ``new_parents``, ``new_children``, ``new_attendance``, the rejected
    responses (``quarantine``) and the run counters (``load_statistics``), and
    returns the new rows of each table as read back from ``staging``, and
    under ``counts`` the written counters.
    """
    merge = WeeklyMerge(forms, stored["parents"], stored["children"], stored["attendance"], as_of)
    write_parquet(merge.new_parents.select(*PARENT_COLUMNS, "first_seq"), f"{staging}/new_parents")
    merge.use_written("new_parents", read_parquet(spark, f"{staging}/new_parents"))
    write_parquet(merge.new_children.select(*CHILD_COLUMNS, "name_key"), f"{staging}/new_children")
    merge.use_written("new_children", read_parquet(spark, f"{staging}/new_children"))
    write_parquet(merge.new_attendance, f"{staging}/new_attendance")
    merge.use_written("new_attendance", read_parquet(spark, f"{staging}/new_attendance"))
    rejected = merge.staged.where(F.col("reason").isNotNull()).select("response_seq", "reason", "landed_file")
    write_parquet(rejected, f"{staging}/quarantine")
    write_parquet(merge.load_statistics, f"{staging}/load_statistics")
    return {
        "counts": read_parquet(spark, f"{staging}/load_statistics"),
        "parents": merge.new_parents.select(*PARENT_COLUMNS),
        "children": merge.new_children.select(*CHILD_COLUMNS),
        "attendance": merge.new_attendance.select(*ATTENDANCE.fieldNames()),
    }


def _added(deltas: dict[str, DataFrame]) -> dict[str, int]:
    """Rows added per table, from the load's written counters (one small read)."""
    c = deltas["counts"].first()
    return {"parents": c["new_parents"], "children": c["new_children"], "attendance": c["attendance_recorded"]}


def _load_report(spark: SparkSession, before: dict[str, int], added: dict[str, int]) -> DataFrame:
    data = [(t, before[t], added[t], before[t] + added[t]) for t in REGISTRY_TABLES]
    return spark.createDataFrame(data, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def weekly_load(
    spark: SparkSession,
    forms: DataFrame,
    registry: str,
    staging: str,
    as_of=AS_OF,
    base: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Merge ``forms`` into the registry folder; report rows before, added and after.

    New rows are staged first, then appended: parents, children, attendance.
    With ``base``, the stored registry is those read-only tables plus the
    folder's rows, so loads can start from a snapshot without copying it.
    """
    stored = read_registry(spark, registry)
    if base is not None:
        stored = {t: base[t].select(*REGISTRY_SCHEMAS[t].fieldNames()).unionByName(stored[t]) for t in REGISTRY_TABLES}
    before = {t: stored[t].count() for t in REGISTRY_TABLES}
    deltas = stage_weekly_deltas(spark, forms, stored, staging, as_of)
    added = _added(deltas)
    for t in REGISTRY_TABLES:
        if added[t]:
            _write_registry_table(deltas[t], registry, t, "append")
    return _load_report(spark, before, added)


# Snapshot import -------------------------------------------------------------


def load_registry_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Load rows that break no table rule into ``<out>/<table>``; the others go to
    ``<out>/quarantine/<table>`` with their rules.  Reports counts per table."""
    typed = {
        t: tables[t].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMAS[t].fields])
        for t in REGISTRY_TABLES
    }
    for t, (valid, rejected) in quality.split_valid(typed).items():
        write_parquet(valid, f"{out}/{t}")
        write_parquet(rejected, f"{out}/quarantine/{t}")
    parts = []
    for t in REGISTRY_TABLES:
        loaded = count_of(read_parquet(spark, f"{out}/{t}"))
        rejected = count_of(read_parquet(spark, f"{out}/quarantine/{t}"))
        parts.append(
            one_row(spark, table_name=F.lit(t), rows_read=count_of(typed[t]), rows_loaded=loaded, rows_rejected=rejected)
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# The key by which a table's rows belong to rows of another table.
BELONGS_TO = {"children": ("parent_id", "parents"), "attendance": ("child_id", "children")}


def _typed_csv(spark: SparkSession, folder: str, table: str, out: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, unreadable)`` rows of a table's CSV export.

    Rows with a cell that its column can't hold are written to ``out`` as text.
    """
    schema, path = REGISTRY_SCHEMAS[table], f"{folder}/{table}"
    text = read_csv_text(spark, path) if folder_exists(spark, path) else spark.createDataFrame([], schema)
    misread = [
        F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in schema if f.name in text.columns
    ]
    unreadable = reduce(or_, misread, F.lit(False))
    write_parquet(text.where(unreadable), out)
    return materialize(conform_to_schema(text.where(~unreadable), schema)), read_parquet(spark, out)


def import_migration_csv(spark: SparkSession, folder: str, registry: str, as_of=AS_OF) -> DataFrame:
    """Load the migration's CSV exports (``<folder>/parents|children|attendance``) into a new registry.

    Children get their derived fields first.  Rows that break a table rule go to
    ``<registry>/rejected/<table>`` with the rules' names, and rows with unreadable
    cells to ``<registry>/unreadable/<table>``.  References count only to loaded
    rows, so a rejected parent takes its children and their attendance along.
    Returns one row per CSV row: its table and id, whether it was loaded, the
    rules it breaks and the derived age group.
    """
    typed, reports = {}, []
    for t, key in PRIMARY_KEYS.items():
        typed[t], unreadable = _typed_csv(spark, folder, t, f"{registry}/unreadable/{t}")
        if t == "children":
            typed[t] = change_log.refresh_child_fields(typed[t], as_of)
        row_id = F.col(key).try_cast("bigint") if key in unreadable.columns else F.lit(None).cast("bigint")
        reports.append(
            unreadable.select(
                F.lit(t).alias("table_name"), row_id.alias("row_id"), F.lit(False).alias("loaded"),
                F.array(F.lit("unreadable")).alias("rules"), F.lit(None).cast("string").alias("age_group"),
            )
        )
    repeated = materialize(quality.unique_key_failures(typed).distinct())
    loaded = {}
    for t, key in PRIMARY_KEYS.items():
        repeats = repeated.where(F.col("table_name") == t).select(F.col("row_id").alias(key), F.lit("unique_key").alias("_repeated"))
        rows, found = typed[t].join(repeats, key, "left"), [F.col("_repeated")]
        if t in BELONGS_TO:
            owner_key, owner = BELONGS_TO[t]
            owners = loaded[owner].select(owner_key, F.lit(True).alias("_owned"))
            rows = rows.join(owners, owner_key, "left")
            found.append(F.when(F.col("_owned").isNull(), F.lit("foreign_key")))
        rules = F.array_sort(F.concat(quality.row_rules(t), F.array_compact(F.array(*found))))
        checked = materialize(rows.select(*typed[t].columns, rules.alias("rules")))
        valid = F.size("rules") == 0
        _write_registry_table(checked.where(valid), registry, t, "errorifexists")
        write_parquet(checked.where(~valid), f"{registry}/rejected/{t}")
        loaded[t] = checked.where(valid)
        group = F.col("age_group") if t == "children" else F.lit(None).cast("string")
        reports.append(
            checked.select(
                F.lit(t).alias("table_name"), F.col(key).alias("row_id"), valid.alias("loaded"), "rules", group.alias("age_group")
            )
        )
    return reduce(DataFrame.unionByName, reports)


# Landed files ----------------------------------------------------------------


def read_landed(spark: SparkSession, decoded: DataFrame, name: str, out: str) -> DataFrame:
    """The rows of decoded files, written to ``<out>/rows``; unreadable files are
    listed with the reason in ``<out>/unreadable``."""
    write_parquet(decoded, f"{out}/rows")
    written = read_parquet(spark, f"{out}/rows")
    write_parquet(unreadable_files(written, name), f"{out}/unreadable")
    return readable_rows(written)


def build_registry_from_files(
    spark: SparkSession, workbooks: DataFrame, exports: DataFrame, out: str,
    attendance_date=migration.MIGRATION_DATE, as_of=AS_OF,
) -> DataFrame:
    """A new registry in ``<out>/registry`` from landed workbooks and form exports.

    ``workbooks`` is ``(workbook, content)`` and ``exports`` ``(landed_file,
    content)``.  The workbooks are migrated, exported as CSV and imported under
    the table rules; then the form exports are merged like a weekly load.
    Reports the rows of each table by where they came from.
    """
    sheets = read_landed(spark, decode_workbooks(workbooks), "workbook", f"{out}/workbooks")
    migrate_history(spark, sheets, f"{out}/migration", attendance_date)
    import_migration_csv(spark, f"{out}/migration/csv", f"{out}/registry", as_of)
    responses = read_landed(spark, decode_form_exports(exports), "landed_file", f"{out}/exports")
    report = weekly_load(spark, numbered_responses(responses), f"{out}/registry", f"{out}/weekly-load", as_of)
    return report.select(
        "table_name", F.col("rows_before").alias("rows_migrated"), "rows_added", F.col("rows_after").alias("row_count")
    )


# Duplicate records -----------------------------------------------------------


def merge_duplicate_records(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the tables without duplicate records to ``<out>``; report each record merged away."""
    merge = DuplicateMerge(tables)
    for t, df in merge.new_tables.items():
        _write_registry_table(df, out, t, "errorifexists")
    return merge.merged


# Exports ---------------------------------------------------------------------


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent sum of row hashes, in one aggregation.

    Two frames with equal fingerprints hold the same multiset of rows (up to
    64-bit hash collisions); comparing them needs no shuffle of the rows.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("hash_sum"))


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the three tables as headered CSV folders and verify them by reading back.

    The read-back must have the source rows' fingerprint (empty text reads
    back as null, the export's only lossy step, so the source side maps empty
    text to null first); otherwise the export raises.
    """
    rows = []
    for t in REGISTRY_TABLES:
        cols = EXPORT_COLUMNS[t]
        source = tables[t].select(*cols)
        path = export_csv(source, f"{out}/{t}", cols)
        back = read_csv_export(spark, path, REGISTRY_SCHEMAS[t]).select(*cols)
        types = dict(source.dtypes)
        expected = source.select(
            *[(F.nullif(F.col(c), F.lit("")) if types[c] == "string" else F.col(c)).alias(c) for c in cols]
        )
        want, got = table_fingerprint(expected).first(), table_fingerprint(back).first()
        if tuple(want) != tuple(got):
            raise AssertionError(f"CSV export of {t} does not read back identically")
        rows.append((t, got["rows"], ",".join(cols)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, header string")


def persist_attendance_partitioned(spark: SparkSession, attendance: DataFrame, out: str) -> DataFrame:
    """Store attendance partitioned by date and return the rows read back."""
    write_partitioned_attendance(attendance, out)
    return read_partitioned_attendance(spark, out, ATTENDANCE)


# Change log ------------------------------------------------------------------


def apply_admin_changes(
    spark: SparkSession, changes: DataFrame, tables: dict[str, DataFrame], out: str, as_of=change_log.AS_OF
) -> DataFrame:
    """Write new table versions after the change log to ``<out>``; set aside
    unusable changes under ``<out>/set_aside``; report the per-table summary.

    The resolved change log is written once and every step reads it.
    """
    p, c, a = tables["parents"], tables["children"], tables["attendance"]
    cs = change_log.ChangeSet(changes, p, c)
    for t, df in change_log.apply_admin_changes(changes, p, c, a, as_of, change_set=cs).items():
        write_parquet(df, f"{out}/{t}")
    write_parquet(cs.set_aside, f"{out}/set_aside")
    return change_log.change_summary(changes, p, c, a, change_set=cs)


# Dashboard -------------------------------------------------------------------


def refresh_dashboard(spark: SparkSession, tables: dict[str, DataFrame], out: str, as_of=reports.AS_OF) -> DataFrame:
    """Write the dashboard's tables under ``<out>`` and return the scorecard."""
    p, c, a = tables["parents"], tables["children"], tables["attendance"]
    write_parquet(reports.refresh_dashboard(p, c, a, as_of), f"{out}/scorecard")
    write_parquet(reports.age_group_distribution(c), f"{out}/age_group_distribution")
    write_parquet(reports.service_comparison(a), f"{out}/service_comparison")
    write_parquet(reports.weekly_trend(a), f"{out}/weekly_trend")
    return read_parquet(spark, f"{out}/scorecard")


# Plain-SQL statements of the jobs' reports.

MIGRATE_HISTORY_SQL = f"""
WITH p AS ({migration.MIGRATE_PARENTS_SQL}), c AS ({migration.MIGRATE_CHILDREN_SQL}), a AS ({migration.MIGRATE_ATTENDANCE_SQL})
SELECT 'parents' AS table_name, (SELECT count(*) FROM p) AS row_count, CAST(0 AS BIGINT) AS orphan_keys
UNION ALL
SELECT 'children', (SELECT count(*) FROM c),
       (SELECT count(DISTINCT parent_id) FROM c WHERE parent_id NOT IN (SELECT parent_id FROM p))
UNION ALL
SELECT 'attendance', (SELECT count(*) FROM a),
       (SELECT count(DISTINCT child_id) FROM a WHERE child_id NOT IN (SELECT child_id FROM c))
"""

WEEKLY_LOAD_SQL = f"""
WITH {merge_sql()}
SELECT 'parents' AS table_name, (SELECT count(*) FROM parents) AS rows_before,
       (SELECT count(*) FROM newp) AS rows_added,
       (SELECT count(*) FROM parents) + (SELECT count(*) FROM newp) AS rows_after
UNION ALL
SELECT 'children', (SELECT count(*) FROM children), (SELECT count(*) FROM newc),
       (SELECT count(*) FROM children) + (SELECT count(*) FROM newc)
UNION ALL
SELECT 'attendance', (SELECT count(*) FROM attendance), (SELECT count(*) FROM newa),
       (SELECT count(*) FROM attendance) + (SELECT count(*) FROM newa)
"""

EXPORT_TABLES_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, '{','.join(EXPORT_COLUMNS[t])}' AS header FROM {t}"
    for t in REGISTRY_TABLES
)

PERSIST_ATTENDANCE_PARTITIONED_SQL = "SELECT " + ", ".join(ATTENDANCE.fieldNames()) + " FROM attendance"

LOAD_REGISTRY_SNAPSHOT_SQL = quality.LOAD_REGISTRY_SNAPSHOT_SQL
APPLY_ADMIN_CHANGES_SQL = change_log.APPLY_ADMIN_CHANGES_SQL
REFRESH_DASHBOARD_SQL = reports.REFRESH_DASHBOARD_SQL
