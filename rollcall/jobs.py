"""One function per registry job, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet`` (``service_sheets``,
``form_responses``, ``parents``, ``children``, ``attendance``,
``admin_changes``, and the landed files in ``workbook_files`` and
``form_export_files``).  Every job reads whole tables and returns a DataFrame;
jobs that write tables put them in a new folder under the session's
``spark.checkpoint.dir`` and return a frame read from what they wrote.
Parameters default to the registry's reporting conventions and can be passed
as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import changes as change_log
from rollcall.operators import growing_clusters, identity, linking, quality
from rollcall.plans import approx, as_of, daily_state, forecast, forms, history, level_shifts, loads, migration, reports, returning, roster_index, table_keys, weekly
from rollcall.session import run_folder
from rollcall.streaming import absences, forms_stream
from rollcall.schemas import ATTENDANCE
from rollcall.sources import buckets
from rollcall.sources.files import (
    export_csv,
    read_parquet,
    read_partitioned_attendance,
    write_parquet,
    write_partitioned_attendance,
)
from rollcall.sources.landing import decode_form_exports
from rollcall.sources.tables import Tables
from rollcall.sources.workbooks import decode_workbooks


def _registry(t: Tables) -> dict[str, DataFrame]:
    return {"parents": t.parents, "children": t.children, "attendance": t.attendance}


# Migration ------------------------------------------------------------------

def migrate_history(spark: SparkSession, folder: str, attendance_date=migration.MIGRATION_DATE) -> DataFrame:
    """Whole one-time migration of the workbook rows, written and checked for orphans."""
    out = run_folder(spark, "migration")
    return loads.migrate_history(spark, Tables(spark, folder).service_sheets, out, attendance_date)


def migrate_parents(spark: SparkSession, folder: str) -> DataFrame:
    """One parent per workbook source id; the first row in arrival order wins; ids follow ascending source id."""
    return migration.migrate_parents(Tables(spark, folder).service_sheets)


def migrate_children(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row's child slots unpivoted; one child per (parent, upper-case name, age), first slot wins."""
    return migration.migrate_children(Tables(spark, folder).service_sheets)


def migrate_attendance(spark: SparkSession, folder: str, attendance_date=migration.MIGRATION_DATE) -> DataFrame:
    """One attendance row per checked-in child slot, on the migration date and the sheet's service."""
    return migration.migrate_attendance(Tables(spark, folder).service_sheets, attendance_date=attendance_date)


def migration_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The migration's counters: parents, child slots, children, attendance and rejected sheet rows."""
    return migration.migration_statistics(Tables(spark, folder).service_sheets)


def sheet_child_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every filled child slot of every sheet row, cleaned, with its check-in flag."""
    return migration.sheet_child_slots(Tables(spark, folder).service_sheets)


def dedupe_parents_by_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative parent dedupe by primary phone; rows without a phone never merge."""
    return migration.dedupe_parents_by_phone(Tables(spark, folder).service_sheets)


# Weekly load ----------------------------------------------------------------

def stage_form_responses(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Stage every distinct response; the staging table is written and read back."""
    out = run_folder(spark, "staging")
    write_parquet(forms.stage_form_responses(Tables(spark, folder).form_responses, as_of), out)
    return read_parquet(spark, out)


def quarantine_submissions(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Rejected responses, written to a quarantine table and read back."""
    out = run_folder(spark, "quarantine")
    write_parquet(forms.quarantine_submissions(Tables(spark, folder).form_responses, as_of), out)
    return read_parquet(spark, out)


def form_child_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every named child slot of every distinct response, cleaned, with the form's gender rule."""
    return forms.form_child_slots(Tables(spark, folder).form_responses)


def repeat_submissions(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Families signing in more than once for the same service and date."""
    return forms.repeat_submissions(Tables(spark, folder).form_responses, as_of)


def late_submissions(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Accepted responses that landed more than a week after the date they record."""
    return forms.late_submissions(Tables(spark, folder).form_responses, as_of)


def match_parent_by_phone(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Each accepted response's stored parent by exact primary phone (smallest id wins)."""
    t = Tables(spark, folder)
    return weekly.match_parent_by_phone(t.form_responses, t.parents, as_of)


def find_or_create_parents(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Parents created for phones the registry does not know, named by their first response."""
    t = Tables(spark, folder)
    return weekly.find_or_create_parents(t.form_responses, t.parents, as_of)


def match_child(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Each named child slot's stored child by parent, upper-case name and age."""
    t = Tables(spark, folder)
    return weekly.match_child(t.form_responses, t.parents, t.children, as_of)


def find_or_create_children(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Children created for (parent, name, age) keys not yet registered, spelled as first seen."""
    t = Tables(spark, folder)
    return weekly.find_or_create_children(t.form_responses, t.parents, t.children, as_of)


def insert_attendance(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """New attendance for every named child, skipping (child, service, date) already stored."""
    t = Tables(spark, folder)
    return weekly.insert_attendance(t.form_responses, t.parents, t.children, t.attendance, as_of)


def upsert_attendance(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Attendance by the insert-or-mark-present rule: stored triples are updated, new ones inserted."""
    t = Tables(spark, folder)
    return weekly.upsert_attendance(t.form_responses, t.parents, t.children, t.attendance, as_of)


def load_statistics(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """The weekly load's seven counters."""
    t = Tables(spark, folder)
    return weekly.load_statistics(t.form_responses, t.parents, t.children, t.attendance, as_of)


def weekly_load(spark: SparkSession, folder: str, as_of=forms.AS_OF, registry: str | None = None) -> DataFrame:
    """Merge all responses into the stored tables by appending parents, children and attendance.

    The given tables are read-only, so rows are appended to ``registry``, which
    is read together with them.  A second run on the same registry adds nothing.
    """
    t = Tables(spark, folder)
    registry = registry or loads.create_registry(spark, run_folder(spark, "registry"))
    staging = run_folder(spark, "weekly-load")
    return loads.weekly_load(spark, t.form_responses, registry, staging, as_of, base=_registry(t))


# Landed files ---------------------------------------------------------------

def read_service_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of every sheet of the landed workbooks as text; unreadable files are set aside."""
    decoded = decode_workbooks(Tables(spark, folder).workbook_files)
    return loads.read_landed(spark, decoded, "workbook", run_folder(spark, "workbooks"))


def read_form_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every response of the landed form exports as text, whatever headers its file has."""
    decoded = decode_form_exports(Tables(spark, folder).form_export_files)
    return loads.read_landed(spark, decoded, "landed_file", run_folder(spark, "form-exports"))


def import_migration_csv(spark: SparkSession, folder: str, attendance_date=migration.MIGRATION_DATE) -> DataFrame:
    """Migrate the sheets, then load the exported CSV files under the table rules; reports every CSV row."""
    out = run_folder(spark, "import")
    loads.migrate_history(spark, Tables(spark, folder).service_sheets, f"{out}/migration", attendance_date)
    return loads.import_migration_csv(spark, f"{out}/migration/csv", f"{out}/registry")


def build_registry_from_files(
    spark: SparkSession, folder: str, attendance_date=migration.MIGRATION_DATE, as_of=forms.AS_OF
) -> DataFrame:
    """A new registry from the landed workbooks, with all landed form exports merged into it."""
    t = Tables(spark, folder)
    out = run_folder(spark, "registry-from-files")
    return loads.build_registry_from_files(spark, t.workbook_files, t.form_export_files, out, attendance_date, as_of)


# Registry snapshots, exports and the change log -----------------------------

def merge_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge parents registered twice under one phone, then their duplicate children and attendance."""
    return loads.merge_duplicate_records(spark, _registry(Tables(spark, folder)), run_folder(spark, "merged"))



def load_registry_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Import the three tables, loading rows that break no rule and quarantining the rest."""
    return loads.load_registry_snapshot(spark, _registry(Tables(spark, folder)), run_folder(spark, "snapshot"))


def export_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Headered CSV exports of the three tables, verified by reading them back."""
    return loads.export_tables_csv(spark, _registry(Tables(spark, folder)), run_folder(spark, "csv-export"))


def persist_attendance_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance stored partitioned by date and read back unchanged."""
    out = run_folder(spark, "attendance-by-date")
    return loads.persist_attendance_partitioned(spark, Tables(spark, folder).attendance, out)


def apply_admin_changes(spark: SparkSession, folder: str, as_of=change_log.AS_OF) -> DataFrame:
    """Apply the staff change log, writing new table versions; reports updated and deleted rows."""
    t = Tables(spark, folder)
    return loads.apply_admin_changes(spark, t.admin_changes, _registry(t), run_folder(spark, "changes"), as_of)


def apply_field_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staff edit per record and field."""
    t = Tables(spark, folder)
    return change_log.apply_field_updates(t.admin_changes, t.parents, t.children)


def soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Records deactivated by staff, stamped with the latest deactivation."""
    t = Tables(spark, folder)
    return change_log.soft_delete(t.admin_changes, t.parents, t.children)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by staff deletions, cascading from parents to children to attendance."""
    t = Tables(spark, folder)
    return change_log.cascade_delete(t.admin_changes, t.parents, t.children, t.attendance)


def derive_child_fields(spark: SparkSession, folder: str, as_of=change_log.AS_OF) -> DataFrame:
    """Each child's age, age group and default relationship as the registry derives them."""
    return change_log.derive_child_fields(Tables(spark, folder).children, as_of)


def stale_age_groups(spark: SparkSession, folder: str, as_of=change_log.AS_OF) -> DataFrame:
    """Children whose stored age or age group disagrees with the derived values."""
    return change_log.stale_age_groups(Tables(spark, folder).children, as_of)


# Table rules ----------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a required column null."""
    return quality.check_not_null(_registry(Tables(spark, folder)))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Gender and service values outside their allowed sets."""
    return quality.check_domains(_registry(Tables(spark, folder)))


def check_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Parents with no email, primary phone or secondary phone."""
    return quality.check_contact(Tables(spark, folder).parents)


def check_age_present(spark: SparkSession, folder: str) -> DataFrame:
    """Children with neither birth date nor age."""
    return quality.check_age_present(Tables(spark, folder).children)


def check_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance rows checked out before they were checked in."""
    return quality.check_time_order(Tables(spark, folder).attendance)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row, including the attendance natural key."""
    return quality.check_unique(_registry(Tables(spark, folder)))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their column's limit."""
    return quality.check_lengths(_registry(Tables(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Children and attendance rows whose parent or child does not exist."""
    return quality.check_foreign_keys(_registry(Tables(spark, folder)))


def audit_missing_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Parents with neither email nor primary phone (the secondary phone is ignored)."""
    return quality.audit_missing_contact(Tables(spark, folder).parents)


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule over the three tables at once: one row per failing (table, row, rule)."""
    return quality.validate_tables(_registry(Tables(spark, folder)))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values with no referenced row, with how many rows carry each."""
    return quality.orphan_keys(_registry(Tables(spark, folder)))


def discover_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest column sets that identify a row of each stored table, and the columns that refer to another."""
    return table_keys.discover_table_keys(spark, _registry(Tables(spark, folder)))


# Views, dashboard and reports -----------------------------------------------

def children_with_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Active children with their active parent's contact details."""
    t = Tables(spark, folder)
    return reports.children_with_parents(t.parents, t.children)


def attendance_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every attendance row with its child and parent."""
    t = Tables(spark, folder)
    return reports.attendance_detail(t.parents, t.children, t.attendance)


def age_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, minimum and maximum age of active children per stored age group."""
    return reports.age_group_stats(Tables(spark, folder).children)


def total_children(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard scorecard: all child rows and active ones."""
    return reports.total_children(Tables(spark, folder).children)


def total_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard scorecard: all parent rows and active ones."""
    return reports.total_parents(Tables(spark, folder).parents)


def weekly_attendance(spark: SparkSession, folder: str, as_of=reports.AS_OF) -> DataFrame:
    """Dashboard scorecard: distinct children present in the reporting week."""
    return reports.weekly_attendance(Tables(spark, folder).attendance, as_of)


def attendance_rate(spark: SparkSession, folder: str, as_of=reports.AS_OF) -> DataFrame:
    """Dashboard scorecard: children present this week as a share of all children."""
    t = Tables(spark, folder)
    return reports.attendance_rate(t.children, t.attendance, as_of)


def refresh_dashboard(spark: SparkSession, folder: str, as_of=reports.AS_OF) -> DataFrame:
    """Write the dashboard's scorecard and chart tables; return the scorecard."""
    return loads.refresh_dashboard(spark, _registry(Tables(spark, folder)), run_folder(spark, "dashboard"), as_of)


def age_group_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: children and share per stored age group."""
    return reports.age_group_distribution(Tables(spark, folder).children)


def service_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard chart: attendance per service with a competition rank."""
    return reports.service_comparison(Tables(spark, folder).attendance)


def relationship_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lowest-id children with gender and relationship, to audit defaults."""
    return reports.relationship_preview(Tables(spark, folder).children)


def roster_search(spark: SparkSession, folder: str, term: str = reports.ROSTER_TERM) -> DataFrame:
    """Matching roster rows, exported as a headered CSV and returned."""
    t = Tables(spark, folder)
    roster = reports.roster_search(t.parents, t.children, term)
    export_csv(roster, run_folder(spark, "roster"), roster.columns)
    return roster


def special_needs_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Active children with special needs, allergies and every parent contact."""
    t = Tables(spark, folder)
    return reports.special_needs_roster(t.parents, t.children)


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct children per week with gaps filled and change against the previous week."""
    return reports.weekly_trend(Tables(spark, folder).attendance)


def service_attendance_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance rows and distinct children per service and date."""
    return reports.service_attendance_by_date(Tables(spark, folder).attendance)


def parents_without_children(spark: SparkSession, folder: str) -> DataFrame:
    """Parents with no child record, for follow-up."""
    t = Tables(spark, folder)
    return reports.parents_without_children(t.parents, t.children)


def child_attendance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per child: services attended, first and last dates, weeks attended."""
    return history.child_attendance_history(Tables(spark, folder).attendance)


def family_attendance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per family: children who came, visits and the last date."""
    t = Tables(spark, folder)
    return history.family_attendance_summary(t.children, t.attendance)


def first_time_attendees_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Children whose first attendance falls in each week."""
    return history.first_time_attendees_by_week(Tables(spark, folder).attendance)


def lapsed_children(spark: SparkSession, folder: str, as_of=history.AS_OF) -> DataFrame:
    """Children regular in the previous two months but absent the last four weeks."""
    return history.lapsed_children(Tables(spark, folder).attendance, as_of)


def attendance_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new children still attend in every later month."""
    return history.attendance_retention(Tables(spark, folder).attendance)


def attendance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each child's longest run of consecutive attended weeks."""
    return history.attendance_streaks(Tables(spark, folder).attendance)


def weekly_service_age_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct children per week, service and age group, for staffing."""
    t = Tables(spark, folder)
    return history.weekly_service_age_matrix(t.children, t.attendance)


# Identity resolution --------------------------------------------------------

def parent_phone_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Primary phones shared by several parents, which make phone matching ambiguous."""
    return identity.parent_phone_conflicts(Tables(spark, folder).parents)


def duplicate_child_records(spark: SparkSession, folder: str) -> DataFrame:
    """Children registered more than once under one parent with the same name."""
    return identity.duplicate_child_records(Tables(spark, folder).children)


def near_duplicate_children(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a parent's children whose names are within two edits."""
    return identity.near_duplicate_children(Tables(spark, folder).children)


def parent_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Parents linked through shared phones or emails, grouped transitively."""
    return identity.parent_identity_clusters(Tables(spark, folder).parents)


def match_sheet_parents_by_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Each workbook row's stored parent by primary phone or email."""
    t = Tables(spark, folder)
    return identity.match_sheet_parents_by_contact(t.service_sheets, t.parents)


def find_returning_families(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Parents a load would create although the registry probably knows them under another phone."""
    t = Tables(spark, folder)
    return returning.find_returning_families(t.form_responses, t.parents, t.children, as_of)


def find_or_create_parents_multikey(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows registered one call at a time by phone or email."""
    t = Tables(spark, folder)
    return identity.find_or_create_parents_multikey(t.service_sheets, t.parents)


# Approximate reports and outlook --------------------------------------------

def approx_weekly_distinct_children(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct children per week."""
    return approx.approx_weekly_distinct_children(Tables(spark, folder).attendance)


def approx_age_quantiles_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile age of attendees per service."""
    t = Tables(spark, folder)
    return approx.approx_age_quantiles_by_service(t.children, t.attendance)


def approx_top_phones(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """The phones with the most accepted responses."""
    return approx.approx_top_phones(Tables(spark, folder).form_responses, as_of)


def predict_next_attendance(spark: SparkSession, folder: str, as_of=forecast.AS_OF) -> DataFrame:
    """Each active child's chance of attending next Sunday from recent weeks."""
    t = Tables(spark, folder)
    return forecast.predict_next_attendance(t.children, t.attendance, as_of)


def backtest_attendance_predictions(spark: SparkSession, folder: str, as_of=forecast.AS_OF) -> DataFrame:
    """Predicted chances of coming in past weeks, per tenth, beside how many came."""
    t = Tables(spark, folder)
    return forecast.backtest_attendance_predictions(t.children, t.attendance, as_of)


def attendance_prediction_error(spark: SparkSession, folder: str, as_of=forecast.AS_OF) -> DataFrame:
    """The overall error of past weeks' predictions beside that of a constant guess."""
    t = Tables(spark, folder)
    return forecast.attendance_prediction_error(t.children, t.attendance, as_of)


def forecast_weekly_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-service forecast of distinct children for the coming weeks."""
    return forecast.forecast_weekly_attendance(Tables(spark, folder).attendance)


# Streaming ingestion --------------------------------------------------------

def _form_stream(spark: SparkSession, folder: str) -> DataFrame:
    # A brace glob names the table file itself as the stream's landing pattern.
    return forms_stream.read_form_stream(spark, f"{folder.rstrip('/')}/{{form_responses.parquet}}")


def incremental_load(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Stream the form responses into the stored tables; return the attendance added.

    The stored tables stay read-only: appended rows go to a new registry folder
    that later batches read together with them.
    """
    t = Tables(spark, folder)
    registry = loads.create_registry(spark, run_folder(spark, "registry"))
    forms_stream.incremental_load(
        spark, _form_stream(spark, folder), registry, run_folder(spark, "stream-load"), as_of, base=_registry(t)
    )
    return forms_stream.attendance_added(spark, registry, 0)


def stream_quarantine(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Stream responses and append each rejected one to a quarantine sink exactly once."""
    return forms_stream.stream_quarantine(spark, _form_stream(spark, folder), run_folder(spark, "stream-quarantine"), as_of)


def stream_service_counts(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Stream responses and keep running counts per service date."""
    return forms_stream.stream_service_counts(spark, _form_stream(spark, folder), run_folder(spark, "stream-counts"), as_of)


def stream_new_families(spark: SparkSession, folder: str, as_of=forms.AS_OF) -> DataFrame:
    """Stream responses and report each phone new to the registry once."""
    t = Tables(spark, folder)
    return forms_stream.stream_new_families(
        spark, _form_stream(spark, folder), t.parents, run_folder(spark, "stream-families"), as_of
    )


def stream_lapsed_children(spark: SparkSession, folder: str) -> DataFrame:
    """Stream attendance and list each time a regular child stayed away for four weeks."""
    attendance = absences.read_attendance_stream(spark, f"{folder.rstrip('/')}/{{attendance.parquet}}")
    return absences.stream_lapsed_children(spark, attendance, run_folder(spark, "stream-absences"))


# Registry health ------------------------------------------------------------

def rule_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violating rows per table and rule, the registry's health at a glance."""
    return quality.rule_violation_summary(_registry(Tables(spark, folder)))


def off_sunday_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance dated off a Sunday, with the Sunday before it as the likely intended date."""
    return quality.off_sunday_attendance(Tables(spark, folder).attendance)


# Stored state and history ---------------------------------------------------

def dashboard_from_daily_state(spark: SparkSession, folder: str, recent_weeks: int = 4) -> DataFrame:
    """Different children per week, per service and over 4 and 52 weeks, from stored daily state.

    Attendance is stored by date.  The state first covers all but the recent weeks, whose dates
    a refresh then adds, as after a load.
    """
    out = run_folder(spark, "daily-state")
    write_partitioned_attendance(Tables(spark, folder).attendance, f"{out}/attendance")
    stored = read_partitioned_attendance(spark, f"{out}/attendance", ATTENDANCE)
    # One row per calendar date.
    dates = sorted(r[0] for r in stored.select("attendance_date").distinct().collect())
    recent = [d for d in dates if (dates[-1] - d).days < 7 * recent_weeks]
    daily_state.refresh_state(stored, f"{out}/state", dates[: len(dates) - len(recent)])
    return daily_state.dashboard(daily_state.refresh_state(stored, f"{out}/state", recent))


def attendance_from_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The attendance detail from tables stored in buckets, which join without a shuffle."""
    t = Tables(spark, folder)
    stored = buckets.write_attendance_buckets(t.parents, t.children, t.attendance, run_folder(spark, "buckets"))
    return buckets.attendance_from_buckets(*map(spark.table, stored))


def roster_lookup(spark: SparkSession, folder: str, terms=roster_index.TERMS) -> DataFrame:
    """Children found by misspelt names of their own or their parents, from a stored index of names."""
    t = Tables(spark, folder)
    index = roster_index.build_roster_index(t.parents, t.children, run_folder(spark, "roster-index"))
    return roster_index.roster_lookup(spark, index, terms)


def registry_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every attendance with the child's details as they stood on that day."""
    t = Tables(spark, folder)
    return as_of.registry_as_of(t.attendance, t.children, t.admin_changes, run_folder(spark, "child-versions"))


def extend_parent_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook row with its family's cluster, the workbooks added to stored clusters in batches."""
    t = Tables(spark, folder)
    return growing_clusters.extend_parent_clusters(t.service_sheets, t.parents, run_folder(spark, "clusters"))


def link_parents_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored parents that are probably one person, with learned match weights."""
    return linking.link_parents_by_weight(Tables(spark, folder).parents)


def parent_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """What equal, nearly equal and different fields say about two parent records."""
    return linking.match_weights(Tables(spark, folder).parents)


def parent_link_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How many planted typing errors the weighted links find, and how well the other links are founded."""
    return linking.link_quality(Tables(spark, folder).parents)


def attendance_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The weeks in which a service's attendance moved to a lasting new level."""
    return level_shifts.attendance_level_shifts(Tables(spark, folder).attendance)
