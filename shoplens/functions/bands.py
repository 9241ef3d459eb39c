"""Labelled, left-closed bands over numeric columns.

A value equal to a cut point goes in the higher band. NaN and null get no
band (null), so a NaN never lands in the top band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(col: Column | str, cuts: Sequence[float], labels: Sequence[str],
              lowest: float | None = None) -> Column:
    """Band ``col`` by ascending ``cuts``; ``labels`` has one more entry than ``cuts``.

    Values under ``lowest`` (when given) get null, as do null and NaN.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cut points")
    c = F.col(col) if isinstance(col, str) else col
    clean = F.when(~F.isnan(c.cast("double")), c)
    expr = None
    for i, cut in enumerate(cuts):
        cond = clean < F.lit(cut)
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    expr = expr.when(clean.isNotNull(), F.lit(labels[-1])) if expr is not None else \
        F.when(clean.isNotNull(), F.lit(labels[-1]))
    if lowest is not None:
        expr = F.when(clean < F.lit(lowest), F.lit(None).cast("string")).otherwise(expr)
    return expr


# Band schemes of the analyses: cut points and labels, left-closed.
VISITOR_AGE = ([15, 25, 35, 45], ["<15", "15-24", "25-34", "35-44", "45+"])
BUYER_AGE = ([25, 35, 45], ["<25", "25-34", "35-44", "45+"])
PURCHASE_DELAY_DAYS = ([30, 60, 90], ["<30", "30-59", "60-89", "90+"])
PURCHASE_VALUE = ([20, 40, 60], ["<20", "20-39", "40-59", "60+"])
SALARY = ([50000, 150000, 250000], ["<50k", "50k-150k", "150k-250k", "250k+"])
TENURE_DAYS = ([365, 730, 1095, 1460, 1825], ["<1y", "1-2y", "2-3y", "3-4y", "4-5y", "5y+"])
SENIORITY = ([5, 10, 20], ["<5", "5-9", "10-19", "20+"])
USER_TENURE_DAYS = ([1, 31, 91, 151, 211], ["0", "1-30", "31-90", "91-150", "151-210", "211+"])
PAST_PURCHASES = ([5, 10, 15], ["<5", "5-9", "10-14", "15+"])
DISTANCE_KM = ([100, 2500], ["<100", "100-2500", "2500+"])
