"""rollcall: a Spark library for a children's-ministry attendance registry.

It turns wide, duplicate-ridden workbook and sign-in form exports into clean
``parents``, ``children`` and ``attendance`` tables, merges new submissions
idempotently (batch or Structured Streaming), validates the registry against its
table rules, applies the staff change log, and produces rosters and attendance
reports.  Every step is a DataFrame transformation, so Catalyst plans it and the
work spreads over the cluster.

Layout:

* ``functions`` -- Column expressions (cleaning, parsing, age groups, weeks).
* ``operators`` -- reusable DataFrame operators (slot unpivot, keep-first,
  dense ids, matching, table checks, change log, identity resolution).
* ``plans``     -- the registry's jobs and reports built from the operators.
* ``sources``   -- table readers and writers (Parquet, CSV, workbooks, JDBC).
* ``streaming`` -- Structured Streaming versions of the form ingestion.
* ``jobs``      -- one function per named job, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
