"""Date expressions for the tracing service's partial dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Notices recorded when the repair had to invent part of a date.
AUTOFILL_MONTH_AND_DAY = "Auto filled month and day"
AUTOFILL_DAY = "Auto filled day"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def repair_partial_date(c: Column) -> Column:
    """Normalise a traced date to ``yyyy-MM-dd`` text.

    Every non-digit is removed; four remaining digits get ``0101`` appended
    and six get ``01``.  The result is characters 1-4, ``-``, 5-6, ``-`` and
    the rest, each part possibly empty, with no validity check: ``UNKNOWN``
    gives ``--`` and ``19801`` gives ``1980-1-``.  NULL stays NULL, and a
    repaired value repairs to itself.
    """
    d = _digits(c)
    n = F.length(d)
    filled = (F.when(n == 4, F.concat(d, F.lit("0101")))
              .when(n == 6, F.concat(d, F.lit("01")))
              .otherwise(d))
    return F.when(c.isNotNull(), F.concat(
        F.substring(filled, 1, 4), F.lit("-"),
        F.substring(filled, 5, 2), F.lit("-"),
        F.substring(filled, 7, 2147483647)))


def partial_date_autofill(c: Column) -> Column:
    """The notice for what :func:`repair_partial_date` filled in, else NULL."""
    n = F.length(_digits(c))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(n == 4, F.lit(AUTOFILL_MONTH_AND_DAY))
            .when(n == 6, F.lit(AUTOFILL_DAY)))


def strict_iso_date(c: Column) -> Column:
    """Text written exactly ``yyyy-MM-dd`` naming a real calendar day, as DATE.

    Anything else, such as ``--``, ``1980-1-``, ``1980-13-45``, ``1980-02-30``
    or longer text, is NULL.
    """
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(c, "yyyy-MM-dd"))
