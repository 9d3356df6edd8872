"""The registry's derived-field rules as SQL functions, for ``spark.sql`` users.

``register_sql_functions`` defines session-scoped SQL functions with the same
rules as the Column expressions, so dashboards written in SQL can call
``age_group(age)`` or ``age_from_dob(dob, as_of)``.  Spark inlines their bodies
into the plan, so they cost no more than the expressions themselves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollcall.schemas import AGE_GROUPS, UNKNOWN_AGE_GROUP


def _age_group_body() -> str:
    cases = [f"WHEN age IS NULL OR age < 0 THEN '{UNKNOWN_AGE_GROUP}'"]
    for (low, label), (next_low, _) in zip(AGE_GROUPS, AGE_GROUPS[1:]):
        cases.append(f"WHEN age < {next_low} THEN '{label}'")
    return "CASE " + " ".join(cases) + f" ELSE '{AGE_GROUPS[-1][1]}' END"


SQL_FUNCTIONS = {
    "age_group": f"(age INT) RETURNS STRING RETURN {_age_group_body()}",
    "age_from_dob": (
        "(dob DATE, as_of DATE) RETURNS INT RETURN year(as_of) - year(dob) - "
        "CASE WHEN month(as_of) < month(dob) OR (month(as_of) = month(dob) AND day(as_of) < day(dob)) "
        "THEN 1 ELSE 0 END"
    ),
    "default_relationship": (
        "(relationship STRING, gender STRING) RETURNS STRING RETURN CASE "
        "WHEN relationship IS NOT NULL AND relationship <> '' THEN relationship "
        "WHEN gender = 'Male' THEN 'Son' WHEN gender = 'Female' THEN 'Daughter' ELSE 'Child' END"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the registry's SQL functions in this session; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
