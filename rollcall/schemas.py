"""Table schemas and the registry's fixed vocabularies.

Raw inputs (workbook sheets, form exports) are read as text; the registry's
three tables and the change log have explicit, typed schemas that bind by
column name.
"""

from __future__ import annotations

from pyspark.sql import types as T

SLOTS = (1, 2, 3)

# Allowed values of the registry's domain rules.
GENDERS = ("Male", "Female")
SERVICES = ("First Service", "Second Service", "Third Service")

# Age group labels, lowest age first, with the first age of each band.
AGE_GROUPS = (
    (0, "Nursery (0-2 years)"),
    (3, "Kindergarten (3-5 years)"),
    (6, "Primary (6-9 years)"),
    (10, "Juniors (10-12 years)"),
    (13, "Teens (13+ years)"),
)
UNKNOWN_AGE_GROUP = "Unknown"

# Column length limits in characters (the registry's VARCHAR sizes).
LENGTH_LIMITS = {
    "parents": (
        ("full_name", 200),
        ("email", 255),
        ("gender", 10),
        ("phone_number", 20),
        ("secondary_phone_number", 20),
        ("role_in_church", 100),
        ("department_in_church", 100),
        ("means_of_identification", 100),
    ),
    "children": (
        ("full_name", 200),
        ("age_group", 50),
        ("gender", 10),
        ("relationship_to_parent", 50),
    ),
    "attendance": (
        ("service_name", 50),
        ("checked_in_by", 200),
    ),
}

# Primary key of each registry table.
PRIMARY_KEYS = {"parents": "parent_id", "children": "child_id", "attendance": "attendance_id"}


def _fields(spec: str) -> list[T.StructField]:
    kinds = {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "bool": T.BooleanType(),
        "date": T.DateType(),
        "ts": T.TimestampNTZType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, kinds[kind], True))
    return out


PARENTS = T.StructType(
    _fields(
        "parent_id long, full_name string, email string, gender string,"
        " phone_number string, secondary_phone_number string, role_in_church string,"
        " department_in_church string, means_of_identification string, address string,"
        " created_at ts, updated_at ts, is_active bool"
    )
)

CHILDREN = T.StructType(
    _fields(
        "child_id long, parent_id long, full_name string, date_of_birth date, age int,"
        " age_group string, gender string, special_needs string, allergies string,"
        " relationship_to_parent string, created_at ts, updated_at ts, is_active bool"
    )
)

ATTENDANCE = T.StructType(
    _fields(
        "attendance_id long, child_id long, service_name string, attendance_date date,"
        " check_in_time string, check_out_time string, was_present bool,"
        " checked_in_by string, notes string, created_at ts"
    )
)

ADMIN_CHANGES = T.StructType(
    _fields(
        "change_id long, changed_at ts, changed_by string, parent_id long, child_id long,"
        " action string, field_name string, new_value string"
    )
)

_SHEET_PARENT_CELLS = (
    "src_id",
    "full_name",
    "email",
    "gender",
    "role_in_church",
    "department_in_church",
    "phone_number",
    "secondary_phone_number",
    "address",
)
_SHEET_SLOT_CELLS = ("name", "age", "gender", "special_needs", "relationship", "check_in", "check_out")

# Workbook sheet rows: position columns are typed, every cell is text.
SERVICE_SHEETS = T.StructType(
    [
        T.StructField("workbook", T.StringType(), True),
        T.StructField("sheet_idx", T.IntegerType(), True),
        T.StructField("sheet_name", T.StringType(), True),
        T.StructField("row_idx", T.LongType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in _SHEET_PARENT_CELLS]
    + [
        T.StructField(f"child{k}_{c}", T.StringType(), True)
        for k in SLOTS
        for c in _SHEET_SLOT_CELLS
    ]
)

_FORM_CELLS = (
    "submitted",
    "your_name",
    "your_phone",
    "your_gender",
    "parent_full_name",
    "parent_phone_number",
    "parent_gender",
    "which_service",
)

# Sign-in form responses: the response number is typed, every cell is text.
FORM_RESPONSES = T.StructType(
    [
        T.StructField("response_seq", T.LongType(), True),
        T.StructField("landed_file", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in _FORM_CELLS]
    + [
        T.StructField(f"child{k}_{c}", T.StringType(), True)
        for k in SLOTS
        for c in ("name", "age", "gender")
    ]
)

TABLE_SCHEMAS = {
    "parents": PARENTS,
    "children": CHILDREN,
    "attendance": ATTENDANCE,
    "admin_changes": ADMIN_CHANGES,
    "service_sheets": SERVICE_SHEETS,
    "form_responses": FORM_RESPONSES,
}

# Column layout of the migration's CSV exports.
EXPORT_COLUMNS = {
    "parents": (
        "parent_id",
        "full_name",
        "email",
        "gender",
        "role_in_church",
        "department_in_church",
        "phone_number",
        "secondary_phone_number",
        "address",
    ),
    "children": (
        "child_id",
        "parent_id",
        "full_name",
        "age",
        "gender",
        "special_needs",
        "relationship_to_parent",
    ),
    "attendance": (
        "attendance_id",
        "child_id",
        "service_name",
        "attendance_date",
        "check_in_time",
        "check_out_time",
        "was_present",
    ),
}
