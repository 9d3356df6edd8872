"""Identity resolution over the registry: shared phones, duplicate and
near-duplicate children, linked parent records, and contact matching.

Nothing here compares all pairs of a group.  Near-duplicate names are found
by partition-based blocking: a name within edit distance k of another keeps
one of its k + 1 segments intact inside the other, so candidate pairs come
from an equi-join on (parent, segment) and are then verified with an exact
Levenshtein distance.  Linked parents are
connected components of the graph of shared identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import clean, name_key
from rollcall.operators.components import connected_components
from rollcall.operators.ordering import dense_ids, materialize, shuffled
from rollcall.plans import sqlterms as _q

MAX_EDIT_DISTANCE = 2


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` occur twice or more; nulls count as equal.

    Counting combines before the shuffle, so lists are then built for repeated keys only.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).alias("counts")
    same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"counts.{k}")) for k in keys]
    return rows.alias("rows").join(counts, same, "left_semi")


def parent_phone_conflicts(parents: DataFrame) -> DataFrame:
    """Cleaned primary phones held by two or more parent rows."""
    phones = parents.select(clean("phone_number").alias("phone"), "parent_id").where(F.col("phone").isNotNull())
    return (
        _repeated(phones, "phone")
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("parent_count"),
            F.min("parent_id").alias("lowest_parent_id"),
            F.array_sort(F.collect_list("parent_id")).alias("parent_ids"),
        )
    )


def duplicate_child_records(children: DataFrame) -> DataFrame:
    """(parent, upper-case cleaned name) held by two or more child rows, whatever the ages."""
    rows = children.select("parent_id", name_key(clean("full_name")).alias("name_key"), "child_id", "age").where(
        F.col("name_key").isNotNull()
    )
    return (
        _repeated(rows, "parent_id", "name_key")
        .groupBy("parent_id", "name_key")
        .agg(
            F.count(F.lit(1)).alias("child_count"),
            F.array_sort(F.collect_list("child_id")).alias("child_ids"),
            F.array_sort(F.collect_set(F.col("age").cast("bigint"))).alias("ages"),
        )
    )


def _segments(length: str, shifts: str) -> str:
    """SQL for the segments of a pigeonhole partition, as (l, i, len, pos) structs.

    A string of length ``l`` is cut into ``k + 1`` = 3 segments, the last
    ``l % 3`` one character longer.  ``shifts`` lists the start offsets tried
    around each segment's position.
    """
    return f"""
      flatten(transform(sequence(0, 2), i -> transform({shifts}, d -> named_struct(
        'l', {length}, 'i', i,
        'len', CAST(floor({length} / 3) + IF(i >= 3 - {length} % 3, 1, 0) AS INT),
        'pos', CAST(1 + i * floor({length} / 3) + greatest(0, i - (3 - {length} % 3)) + d AS INT)))))"""


def _segment_index(names: DataFrame) -> DataFrame:
    """Each name's own three segments, keyed by its length."""
    parts = F.expr(_segments("n", "array(0)"))
    return names.withColumn("n", F.length("name_key")).select(
        "parent_id", "name_key", F.explode(parts).alias("p")
    ).select(
        "parent_id",
        F.col("name_key").alias("name_a"),
        F.col("p.l").alias("l"),
        F.col("p.i").alias("i"),
        F.substring("name_key", F.col("p.pos"), F.col("p.len")).alias("segment"),
    )


def _segment_probes(names: DataFrame, k: int) -> DataFrame:
    """Substrings of each name that could equal a segment of a name within distance k.

    For every length ``l`` within ``k`` of the name's own and every segment of
    that length's partition, the substrings starting up to ``k`` positions
    either side of the segment's start are probes.
    """
    shifts = f"sequence({-k}, {k})"
    probes = F.expr(
        f"""filter(flatten(transform(sequence(greatest(n - {k}, 0), n + {k}), l -> {_segments('l', shifts)})),
                   x -> x.pos >= 1 AND x.pos + x.len - 1 <= n)"""
    )
    return names.withColumn("n", F.length("name_key")).select(
        "parent_id", "name_key", F.explode(probes).alias("p")
    ).select(
        "parent_id",
        F.col("name_key").alias("name_b"),
        F.col("p.l").alias("l"),
        F.col("p.i").alias("i"),
        F.substring("name_key", F.col("p.pos"), F.col("p.len")).alias("segment"),
    )


def near_duplicate_children(children: DataFrame, k: int = MAX_EDIT_DISTANCE) -> DataFrame:
    """Pairs of children under one parent whose name keys are within edit distance ``k``.

    Candidate name pairs come from partition-based blocking: when two names
    are within ``k`` edits, one of the ``k + 1`` segments of the first appears
    unchanged in the second, shifted by at most ``k`` positions.  Each distinct
    name contributes ``k + 1`` index entries and a fixed number of probes
    whatever its length, candidates come from an equi-join on (parent, length,
    segment number, segment text), and every candidate is verified with the
    exact Levenshtein distance over code points.
    """
    if k != MAX_EDIT_DISTANCE:
        raise ValueError("the segment layout is built for distance 2")
    kids = children.select("parent_id", "child_id", name_key(clean("full_name")).alias("name_key")).where(
        F.col("name_key").isNotNull()
    )
    names = kids.select("parent_id", "name_key").distinct()
    index = _segment_index(names)
    probes = _segment_probes(names, k)
    candidates = (
        index.join(shuffled(probes), ["parent_id", "l", "i", "segment"])
        .select(
            "parent_id",
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
        )
        .distinct()
    )
    close = candidates.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= k)
    # Expand name pairs back to child pairs (a name pair maps to every child carrying each name).
    left = kids.select("parent_id", F.col("name_key").alias("name_a"), F.col("child_id").alias("id_a"))
    right = kids.select("parent_id", F.col("name_key").alias("name_b"), F.col("child_id").alias("id_b"))
    pairs = close.join(shuffled(left), ["parent_id", "name_a"]).join(shuffled(right), ["parent_id", "name_b"]).where(
        F.col("id_a") != F.col("id_b")
    )
    return pairs.select(
        "parent_id",
        F.least("id_a", "id_b").alias("child_id_a"),
        F.greatest("id_a", "id_b").alias("child_id_b"),
        F.col("distance").cast("int").alias("distance"),
    ).distinct()


def parent_identifiers(parents: DataFrame) -> DataFrame:
    """(parent_id, identifier) edges: phones share one namespace, emails another."""
    phone = F.concat(F.lit("phone:"), clean("phone_number"))
    phone2 = F.concat(F.lit("phone:"), clean("secondary_phone_number"))
    email = F.concat(F.lit("email:"), F.lower(clean("email")))
    return (
        parents.select("parent_id", F.explode(F.array(phone, phone2, email)).alias("identifier"))
        .where(F.col("identifier").isNotNull())
        .distinct()
    )


def parent_identity_clusters(parents: DataFrame) -> DataFrame:
    """Each parent with the smallest parent_id linked to it and its cluster size."""
    ids = parents.select("parent_id").distinct()
    identifiers = materialize(parent_identifiers(parents))
    # Linking every holder of a phone or email to the first one joins the same groups as all pairs.
    first = identifiers.groupBy("identifier").agg(F.min("parent_id").alias("first"))
    labels = connected_components(identifiers.join(first, "identifier"), "parent_id", "first")
    clustered = ids.join(labels, ids["parent_id"] == labels["node"], "left").select(
        "parent_id", F.coalesce("component", "parent_id").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    rows = parents.select("parent_id")
    return rows.join(clustered, "parent_id").join(sizes, "cluster_id").select("parent_id", "cluster_id", "cluster_size")


def _contact_maps(parents: DataFrame):
    by_phone = (
        parents.where(F.col("phone_number").isNotNull() & (F.col("phone_number") != ""))
        .groupBy(F.col("phone_number").alias("phone"))
        .agg(F.min("parent_id").alias("by_phone"))
    )
    by_email = (
        parents.where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy(F.col("email").alias("email"))
        .agg(F.min("parent_id").alias("by_email"))
    )
    return by_phone, by_email


def match_sheet_parents_by_contact(sheets: DataFrame, parents: DataFrame) -> DataFrame:
    """Smallest stored parent whose phone or email equals the row's cleaned phone or email."""
    rows = sheets.select("workbook", "sheet_idx", "row_idx", clean("phone_number").alias("phone"), clean("email").alias("email"))
    by_phone, by_email = _contact_maps(parents)
    return (
        rows.join(by_phone, "phone", "left")
        .join(by_email, "email", "left")
        .select("workbook", "sheet_idx", "row_idx", F.least("by_phone", "by_email").alias("parent_id"))
    )


def find_or_create_parents_multikey(sheets: DataFrame, parents: DataFrame) -> DataFrame:
    """Sheet rows as find-or-create calls by phone or email, in arrival order.

    Calls matching a stored parent take the smallest such id.  Among the rest,
    a call creates a parent exactly when no earlier creating call shares its
    phone or email; rounds settle this: calls that come first on every
    identifier they carry create, and calls sharing an identifier with a new
    creator match it.  Creators are numbered after the largest stored id in
    arrival order, and every other call takes the smallest matching creator.
    """
    order = ["workbook", "sheet_idx", "row_idx"]
    calls = sheets.select(*order, clean("phone_number").alias("phone"), clean("email").alias("email"))
    by_phone, by_email = _contact_maps(parents)
    resolved = calls.join(by_phone, "phone", "left").join(by_email, "email", "left").withColumn(
        "stored", F.least("by_phone", "by_email")
    ).drop("by_phone", "by_email")
    resolved = resolved.transform(materialize)
    pending = resolved.where(F.col("stored").isNull()).select(*order, "phone", "email").withColumn(
        "pos", F.struct(*order)
    )
    creators = None
    while not pending.isEmpty():
        first_phone = pending.where(F.col("phone").isNotNull()).groupBy("phone").agg(F.min("pos").alias("phone_first"))
        first_email = pending.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("pos").alias("email_first"))
        ranked = pending.join(first_phone, "phone", "left").join(first_email, "email", "left")
        new = ranked.where(
            (F.col("phone").isNull() | (F.col("phone_first") == F.col("pos")))
            & (F.col("email").isNull() | (F.col("email_first") == F.col("pos")))
        ).select(*order, "phone", "email", "pos").transform(materialize)
        creators = new if creators is None else creators.unionByName(new)
        taken_phones = new.where(F.col("phone").isNotNull()).select("phone").distinct()
        taken_emails = new.where(F.col("email").isNotNull()).select("email").distinct()
        pending = (
            pending.join(new.select("pos"), "pos", "left_anti")
            .join(taken_phones, "phone", "left_anti")
            .join(taken_emails, "email", "left_anti")
            .transform(materialize)
        )
    high = parents.agg(F.coalesce(F.max("parent_id"), F.lit(0)).cast("bigint").alias("m"))
    if creators is None:
        creators = pending.select(*order, "phone", "email", "pos").limit(0)
    numbered = dense_ids(creators.drop("pos"), order, "created_id", high)
    c_phone = numbered.where(F.col("phone").isNotNull()).groupBy("phone").agg(F.min("created_id").alias("c_phone"))
    c_email = numbered.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("created_id").alias("c_email"))
    marks = numbered.select(*order, F.col("created_id"))
    out = (
        resolved.join(marks, order, "left")
        .join(c_phone, "phone", "left")
        .join(c_email, "email", "left")
    )
    return out.select(
        *order,
        F.coalesce("stored", "created_id", F.least("c_phone", "c_email")).alias("parent_id"),
        F.col("created_id").isNotNull().alias("created"),
    )


# Plain-SQL statements of the same results.


PARENT_PHONE_CONFLICTS_SQL = f"""
SELECT phone, count(*) AS parent_count, min(parent_id) AS lowest_parent_id,
       list_sort(list(parent_id)) AS parent_ids
FROM (SELECT {_q.clean('phone_number')} AS phone, parent_id FROM parents) WHERE phone IS NOT NULL
GROUP BY phone HAVING count(*) >= 2
"""

DUPLICATE_CHILD_RECORDS_SQL = f"""
SELECT parent_id, name_key, count(*) AS child_count, list_sort(list(child_id)) AS child_ids,
       list_sort(list(DISTINCT CAST(age AS BIGINT)) FILTER (WHERE age IS NOT NULL)) AS ages
FROM (SELECT parent_id, upper({_q.clean('full_name')}) AS name_key, child_id, age FROM children)
WHERE name_key IS NOT NULL GROUP BY parent_id, name_key HAVING count(*) >= 2
"""

MATCH_SHEET_PARENTS_BY_CONTACT_SQL = f"""
WITH rows AS (
  SELECT workbook, sheet_idx, row_idx, {_q.clean('phone_number')} AS phone, {_q.clean('email')} AS email
  FROM service_sheets
),
bp AS (SELECT phone_number AS phone, min(parent_id) AS by_phone FROM parents WHERE phone_number <> '' GROUP BY 1),
be AS (SELECT email, min(parent_id) AS by_email FROM parents WHERE email <> '' GROUP BY 1)
SELECT workbook, sheet_idx, row_idx, least(by_phone, by_email) AS parent_id
FROM rows LEFT JOIN bp USING (phone) LEFT JOIN be USING (email)
"""

PARENT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE idents AS (
  SELECT DISTINCT parent_id, identifier FROM (
    SELECT parent_id, 'phone:' || {_q.clean('phone_number')} AS identifier FROM parents
    UNION ALL SELECT parent_id, 'phone:' || {_q.clean('secondary_phone_number')} FROM parents
    UNION ALL SELECT parent_id, 'email:' || lower({_q.clean('email')}) FROM parents
  ) WHERE identifier IS NOT NULL
),
edges AS (SELECT DISTINCT a.parent_id AS a, b.parent_id AS b FROM idents a JOIN idents b USING (identifier)),
reach(parent_id, other) AS (
  SELECT parent_id, parent_id FROM parents
  UNION
  SELECT r.parent_id, e.b FROM reach r JOIN edges e ON r.other = e.a
),
clusters AS (SELECT parent_id, min(other) AS cluster_id FROM reach GROUP BY parent_id)
SELECT p.parent_id, c.cluster_id, count(*) OVER (PARTITION BY c.cluster_id) AS cluster_size
FROM parents p JOIN clusters c USING (parent_id)
"""
