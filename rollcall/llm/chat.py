"""Chat formatting: conversations as training text with a loss mask.

A finite-state machine over roles checks the order of the turns, and a
declarative template turns each turn into segments: an opening mark, the text
and a closing mark, each with a flag that says whether the model learns from
it.  Marks that stand inside a text are escaped, so a text can't open or close
a turn, and the formatted conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Opening mark, closing mark and loss flag of each role's text.
TEMPLATE = {
    "system": ("<<SYS>>", "<</SYS>>", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
# Other roles carry their name: [ROLE]name[TEXT]text[/ROLE].
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")

# The roles that may follow each role; "" is the start of a conversation.
TRANSITIONS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

_MARKS = [m for start, end, _ in TEMPLATE.values() for m in (start, end)] + list(OTHER)


def _either(marks: list[str]) -> str:
    return "|".join(rf"\Q{m}\E" for m in marks)


def escape(text: Column) -> Column:
    """Double every backslash and put one inside every mark, after its first character."""
    rest = "|".join(rf"\Q{m[1:]}\E" for m in _MARKS)
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), rf"([<\[])(?={rest})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``(conv_id, position, role, in_order, segments)``, one row per turn.

    ``segments`` is an array of ``(text, loss)``.  ``position`` numbers the turns
    of a conversation from 1; turns with equal numbers follow in order of role
    and text, a null number comes first, and repeated rows are turns of their
    own.  ``in_order`` is false where the role may not follow the one before.  A
    null text or role is empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name, body = F.col("role"), escape(F.col("text"))

    def marked(start: Column, end: Column, loss: bool) -> Column:
        parts = ((start, False), (body, loss), (end, False))
        return F.array(*[F.struct(p.alias("text"), F.lit(flag).alias("loss")) for p, flag in parts])

    segments = marked(F.concat(F.lit(OTHER[0]), escape(name), F.lit(OTHER[1])), F.lit(OTHER[2]), False)
    for known, (start, end, loss) in TEMPLATE.items():
        segments = F.when(name == known, marked(F.lit(start), F.lit(end), loss)).otherwise(segments)
    allowed = [f"{before}>{after}" for before, then in TRANSITIONS.items() for after in then]
    step = F.concat(F.coalesce(F.lag("role").over(order), F.lit("")), F.lit(">"), name)
    return (
        turns.select(
            F.col(conv_id).alias("conv_id"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        )
        .withColumn("position", F.row_number().over(order))
        .withColumn("in_order", step.isin(*allowed))
        .select("conv_id", "position", "role", "in_order", segments.alias("segments"))
    )


def format_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """``(conv_id, formatted, loss_spans, in_order)``, one row per conversation.

    ``loss_spans`` lists the ``(start, length)`` in code points of the formatted
    text under the loss mask.  ``in_order`` says whether every turn may follow
    the one before.
    """
    gathered = (
        format_turns(turns, **columns)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "segments"))).alias("turns"),
            F.bool_and("in_order").alias("in_order"),
        )
        .withColumn("segments", F.flatten("turns.segments"))
    )
    spans = F.array().cast("array<struct<start:int,length:int>>")

    def step(seen: Column, part: Column) -> Column:
        length = F.char_length(part["text"])
        span = F.array(F.struct(seen["at"].alias("start"), length.alias("length")))
        return F.struct(
            (seen["at"] + length).alias("at"),
            F.when(part["loss"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), spans.alias("spans"))
    return gathered.select(
        "conv_id",
        F.array_join("segments.text", "").alias("formatted"),
        F.aggregate("segments", start, step, lambda seen: seen["spans"]).alias("loss_spans"),
        "in_order",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    starts = [start for start, _, _ in TEMPLATE.values()] + [OTHER[0]]
    ends = [end for _, end, _ in TEMPLATE.values()] + [OTHER[2]]
    whole = rf"(?s)(?:{_either(starts)}).*?(?:{_either(ends)})"

    def one(turn: Column) -> Column:
        body = F.regexp_replace(turn, rf"^(?:{_either(starts)})|(?:{_either(ends)})$", "")
        cut = F.instr(body, OTHER[1])
        role = unescape(F.left(body, cut - 1))
        text = F.substr(body, cut + len(OTHER[1]))
        found = F.struct(role.alias("role"), unescape(text).alias("text"))
        for known, (start, _, _) in TEMPLATE.items():
            found = F.when(
                F.startswith(turn, F.lit(start)), F.struct(F.lit(known).alias("role"), unescape(body).alias("text"))
            ).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(formatted, F.lit(whole), F.lit(0)), one)


def conversation_digests(turns: DataFrame, **columns: str) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text.

    The digests prove that formatting loses nothing: ``turns_sha256`` covers all
    roles and texts, ``loss_sha256`` the text under the loss mask.
    """
    formatted = format_conversations(turns, **columns)
    masked = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", F.array_join(masked, ""))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
