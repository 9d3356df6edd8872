"""Unpivot repeated child column groups into one row per slot.

Workbook rows and form responses carry up to three children as column
groups ``child1_*``, ``child2_*``, ``child3_*``.  ``inline`` over an array of
structs expands them in place (a narrow Generate, no shuffle); blank slots
are dropped afterwards, so a blank slot never stops later ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.schemas import SLOTS


def unpivot_slots(
    df: DataFrame,
    keep: Sequence[str],
    fields: Mapping[str, str],
    slots: Sequence[int] = SLOTS,
) -> DataFrame:
    """One row per input row and slot.

    ``fields`` maps an output name to a column pattern such as
    ``"child{k}_name"``; ``slot`` holds k.
    """
    structs = [
        F.struct(
            F.lit(k).cast("int").alias("slot"),
            *[F.col(pattern.format(k=k)).alias(name) for name, pattern in fields.items()],
        )
        for k in slots
    ]
    return df.select(*keep, F.inline(F.array(*structs)))
