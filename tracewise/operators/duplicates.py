"""Pairs of patients with one date of birth and nearly the same names.

Two rows may differ by two characters in all, so either one of the names is
equal, or both differ by one character.  A single change leaves the half
before or the half after it as it was.  Rows therefore meet on a date of
birth with an equal name or with equal halves of both names, and never on
the date alone.  Which of the names is the first plays no part in this, so
exchanged names meet too.  Names that many patients share are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.operators.cohort import MANUAL

MAX_DISTANCE = 2


def _halves(name: Column) -> Column:
    """Values of which two names that differ by one character share at least one."""
    def cut(length: Column) -> Column:
        # The longer of both names has this length; all but one character agree.
        before = F.floor((length - 1) / 2).cast("int")
        return F.array(F.xxhash64(F.lit(0), F.substring(name, F.lit(1), before)),
                       F.xxhash64(F.lit(1), F.right(name, length - 1 - before)))
    # Of the four, two are the same.
    return F.array_union(cut(F.length(name)), cut(F.length(name) + 1))


def _keys(name: Column) -> Column:
    """What two rows with a distance of MAX_DISTANCE at most have in common, one value at least."""
    first, last = name["first"], name["last"]
    halves = F.transform(_halves(first), lambda a: F.transform(_halves(last), lambda b: F.xxhash64(F.least(a, b), F.greatest(a, b))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(first), F.xxhash64(last)), F.flatten(halves)))


def _distance(a: Column, b: Column) -> Column:
    return F.least(*(F.levenshtein(a["first"], b[x]) + F.levenshtein(a["last"], b[y]) for x, y in (("first", "last"), ("last", "first"))))


def probable_duplicates(demographics: DataFrame, source_type: str = MANUAL) -> DataFrame:
    """``(patient_id, other_id, distance)``, one row per pair, smaller id first.

    ``distance`` is the least number of characters to change, also with one
    row's first and last name exchanged.
    """
    first, last = (F.trim(F.lower(c)) for c in ("first_name", "last_name"))
    rows = (demographics.where((F.col("source_type") == source_type) & F.col("date_of_birth").isNotNull()
                               & (first != "") & (last != ""))
            .select("patient_id", F.col("date_of_birth").alias("born"),
                    F.struct(first.alias("first"), last.alias("last")).alias("name")).distinct())
    # Both sides of the join are the same rows, which are sent only once.
    entered = rows.select("born", "name").distinct().select("born", "name", F.explode(_keys(F.col("name"))).alias("key"))
    left, right = (entered.withColumnRenamed("name", side) for side in ("a", "b"))
    a, b = F.col("a"), F.col("b")
    close = (left.join(right, ["born", "key"]).where((a < b) & (_distance(a, b) <= MAX_DISTANCE))
             .select("born", "a", "b").distinct().withColumn("distance", _distance(a, b)))
    one = rows.select("born", F.col("name").alias("a"), F.col("patient_id").alias("p"))
    two = rows.select("born", F.col("name").alias("b"), F.col("patient_id").alias("q"))
    same = (one.join(two.withColumnRenamed("b", "a"), ["born", "a"]).where("p < q")
            .select("p", "q", F.lit(0).alias("distance")))
    near = close.join(one, ["born", "a"]).join(two, ["born", "b"]).where("p != q").select("p", "q", "distance")
    return (same.unionByName(near).groupBy(F.least("p", "q").alias("patient_id"), F.greatest("p", "q").alias("other_id"))
            .agg(F.min("distance").alias("distance")))
