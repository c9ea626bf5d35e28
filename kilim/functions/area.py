"""Woven area formulas of a program row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilim.functions.text import col_


def lane_count(path_def: Column | str) -> Column:
    """Parts of the lane layout split on lower-case 'x'; 1 when the layout is missing."""
    p = col_(path_def)
    return F.when(p.isNull(), F.lit(1)).otherwise(F.size(F.split(p, "x", -1)))


def gross_area(loom_width_cm: Column | str, length_cm: Column | str) -> Column:
    """Square metres of loom width times program length."""
    return col_(loom_width_cm) * col_(length_cm) / 10000.0


def fabric_area(path_def, fabric_cm, length_cm, lanes=("lane1_cm", "lane2_cm", "lane3_cm")) -> Column:
    """Fabric area in square metres.

    One lane: fabric_cm * length_cm / 1e4. Two or three lanes: that plus the sum over the lanes
    of (length_cm - lane length) / 1e4; NULL when a needed lane length is missing. More than
    three lanes, or a missing fabric width or length: NULL.
    """
    n = lane_count(path_def)
    length = col_(length_cm)
    base = col_(fabric_cm) * length / 10000.0
    extra2 = (length - col_(lanes[0])) / 10000.0 + (length - col_(lanes[1])) / 10000.0
    extra3 = extra2 + (length - col_(lanes[2])) / 10000.0
    return (
        F.when(n == 1, base)
        .when(n == 2, base + extra2)
        .when(n == 3, base + extra3)
        .otherwise(F.lit(None).cast("double"))
    )
