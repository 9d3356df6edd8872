"""Sign-in form responses: staging, validation and child slots.

A response is one family signing in for one service.  Exports repeat
responses (the same ``response_seq`` delivered twice), use two generations of
headers (``your_*`` and, later, ``parent_*``) and hold free-typed text.  Staging
turns each distinct response into one typed row; validation names the first
rule a response breaks so it can be set aside with its reason while the rest
load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import landed_date, parse_submitted
from rollcall.functions.text import clean, decimal_int_or_zero, form_gender
from rollcall.plans import sqlterms as q
from rollcall.schemas import SERVICES, SLOTS

AS_OF = dt.date(2026, 12, 27)

# Validation rules in the order they are tried; a response gets the first that fails.
REJECTION_REASONS = ("missing_name", "missing_phone", "bad_timestamp", "bad_service")


def distinct_responses(forms: DataFrame) -> DataFrame:
    """One row per ``response_seq``; repeated deliveries are identical copies."""
    return forms.dropDuplicates(["response_seq"])


def _slot_structs():
    return [
        F.struct(
            F.lit(k).cast("int").alias("slot"),
            clean(f"child{k}_name").alias("child_name"),
            decimal_int_or_zero(f"child{k}_age").alias("age"),
            form_gender(f"child{k}_gender").alias("gender"),
        )
        for k in SLOTS
    ]


def staged_responses(forms: DataFrame, as_of=AS_OF, with_slots: bool = False) -> DataFrame:
    """Typed staging rows with the validation verdict (``reason`` null when accepted).

    With ``with_slots`` a ``children`` column carries the cleaned named child
    slots, so one pass over the raw text serves every later step.
    """
    responses = distinct_responses(forms)
    named = sum(
        (F.when(clean(f"child{k}_name").isNotNull(), 1).otherwise(0) for k in SLOTS),
        F.lit(0),
    )
    extra = []
    if with_slots:
        extra.append(F.array(*_slot_structs()).alias("children"))
    staged = responses.select(
        "response_seq",
        "landed_file",
        clean(F.coalesce("your_name", "parent_full_name")).alias("parent_name"),
        clean(F.coalesce("your_phone", "parent_phone_number")).alias("parent_phone"),
        form_gender(F.coalesce("your_gender", "parent_gender")).alias("parent_gender"),
        clean("which_service").alias("service_name"),
        parse_submitted("submitted", as_of).alias("attendance_date"),
        named.cast("int").alias("named_children"),
        clean("submitted").isNotNull().alias("has_timestamp"),
        *extra,
    )
    bad_service = (F.col("named_children") > 0) & (
        F.col("service_name").isNull() | ~F.col("service_name").isin(*SERVICES)
    )
    reason = (
        F.when(F.col("parent_name").isNull(), F.lit(REJECTION_REASONS[0]))
        .when(F.col("parent_phone").isNull(), F.lit(REJECTION_REASONS[1]))
        .when(F.col("has_timestamp") & F.col("attendance_date").isNull(), F.lit(REJECTION_REASONS[2]))
        .when(bad_service, F.lit(REJECTION_REASONS[3]))
    )
    return staged.withColumn("reason", reason)


def slots_of(staged: DataFrame) -> DataFrame:
    """One row per named child slot of staged responses built ``with_slots``."""
    return staged.select("response_seq", F.inline("children")).where(F.col("child_name").isNotNull())


STAGE_COLUMNS = (
    "response_seq",
    "parent_name",
    "parent_phone",
    "parent_gender",
    "service_name",
    "attendance_date",
    "named_children",
)


def stage_form_responses(forms: DataFrame, as_of=AS_OF) -> DataFrame:
    """One cleaned, typed row per distinct response."""
    return staged_responses(forms, as_of).select(*STAGE_COLUMNS)


def quarantine_submissions(forms: DataFrame, as_of=AS_OF) -> DataFrame:
    """Rejected responses with the first rule they break."""
    return (
        staged_responses(forms, as_of)
        .where(F.col("reason").isNotNull())
        .select("response_seq", "reason", "landed_file")
    )


def accepted_responses(forms: DataFrame, as_of=AS_OF) -> DataFrame:
    return staged_responses(forms, as_of).where(F.col("reason").isNull())


def form_child_slots(forms: DataFrame) -> DataFrame:
    """One cleaned row per distinct response and named child slot."""
    responses = distinct_responses(forms).select("response_seq", F.array(*_slot_structs()).alias("children"))
    return slots_of(responses)


def repeat_submissions(forms: DataFrame, as_of=AS_OF) -> DataFrame:
    """Families that signed in more than once for the same service and date."""
    accepted = accepted_responses(forms, as_of)
    return (
        accepted.groupBy("parent_phone", "service_name", "attendance_date")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.min("response_seq").alias("first_seq"),
            F.sum("named_children").cast("bigint").alias("named_children"),
        )
        .where(F.col("responses") >= 2)
    )


def late_submissions(forms: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Accepted responses that landed more than ``days`` after their service date."""
    accepted = accepted_responses(forms, as_of).withColumn("landed_date", landed_date("landed_file"))
    late = F.datediff("landed_date", "attendance_date")
    return accepted.where(late > days).select(
        "response_seq", "attendance_date", "landed_date", late.cast("int").alias("days_late")
    )


# Plain-SQL statements of the same results, over the raw ``form_responses`` table.

def staged_sql(as_of: str = AS_OF.isoformat()) -> str:
    named = " + ".join(
        f"(CASE WHEN {q.clean(f'child{k}_name')} IS NOT NULL THEN 1 ELSE 0 END)" for k in SLOTS
    )
    return f"""
responses AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_seq) AS rn FROM form_responses)
  WHERE rn = 1
),
staged0 AS (
  SELECT response_seq, landed_file,
         {q.clean('coalesce(your_name, parent_full_name)')} AS parent_name,
         {q.clean('coalesce(your_phone, parent_phone_number)')} AS parent_phone,
         {q.form_gender('coalesce(your_gender, parent_gender)')} AS parent_gender,
         {q.clean('which_service')} AS service_name,
         {q.parse_submitted('submitted', as_of)} AS attendance_date,
         CAST({named} AS INTEGER) AS named_children,
         {q.clean('submitted')} IS NOT NULL AS has_timestamp
  FROM responses
),
staged AS (
  SELECT *, CASE
    WHEN parent_name IS NULL THEN 'missing_name'
    WHEN parent_phone IS NULL THEN 'missing_phone'
    WHEN has_timestamp AND attendance_date IS NULL THEN 'bad_timestamp'
    WHEN named_children > 0 AND (service_name IS NULL OR service_name NOT IN
         ('First Service', 'Second Service', 'Third Service')) THEN 'bad_service'
  END AS reason
  FROM staged0
),
accepted AS (SELECT * FROM staged WHERE reason IS NULL),
raw_form_slots AS (
{q.slot_union('responses', 'response_seq', {'name': 'child{k}_name', 'age': 'child{k}_age', 'gender': 'child{k}_gender'})}
),
form_slots AS (
  SELECT response_seq, slot, {q.clean('name')} AS child_name, {q.decimal_int_or_zero('age')} AS age,
         {q.form_gender('gender')} AS gender
  FROM raw_form_slots WHERE {q.clean('name')} IS NOT NULL
)"""


STAGE_FORM_RESPONSES_SQL = f"""
WITH {staged_sql()}
SELECT response_seq, parent_name, parent_phone, parent_gender, service_name, attendance_date,
       named_children
FROM staged
"""

QUARANTINE_SUBMISSIONS_SQL = f"""
WITH {staged_sql()}
SELECT response_seq, reason, landed_file FROM staged WHERE reason IS NOT NULL
"""

FORM_CHILD_SLOTS_SQL = f"""
WITH {staged_sql()}
SELECT response_seq, slot, child_name, age, gender FROM form_slots
"""

REPEAT_SUBMISSIONS_SQL = f"""
WITH {staged_sql()}
SELECT parent_phone, service_name, attendance_date, count(*) AS responses,
       min(response_seq) AS first_seq, CAST(sum(named_children) AS BIGINT) AS named_children
FROM accepted GROUP BY parent_phone, service_name, attendance_date HAVING count(*) >= 2
"""

LATE_SUBMISSIONS_SQL = f"""
WITH {staged_sql()},
landed AS (
  SELECT *, CAST(try_strptime(regexp_extract(landed_file, '(\\d{{8}})', 1), '%Y%m%d') AS DATE) AS landed_date
  FROM accepted
)
SELECT response_seq, attendance_date, landed_date,
       CAST(date_diff('day', attendance_date, landed_date) AS INTEGER) AS days_late
FROM landed WHERE date_diff('day', attendance_date, landed_date) > 7
"""
