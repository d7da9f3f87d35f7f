"""Finding the patient for whom a reply with an unknown id was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions import repair_partial_date, strict_iso_date
from tracewise.operators.audit import last_row_per_key
from tracewise.operators.reconcile import snapshot_ids


def _by_two_traits(number: Column, birth: Column, first: Column, last: Column) -> Column:
    """A join key for every two of number, birth date and names that are present."""
    named = first.isNotNull() & last.isNotNull()
    return F.array(
        F.when(number.isNotNull() & birth.isNotNull(), F.xxhash64(F.lit(0), number, birth)),
        F.when(number.isNotNull() & named, F.xxhash64(F.lit(1), number, first, last)),
        F.when(birth.isNotNull() & named, F.xxhash64(F.lit(2), birth, first, last)))


def recover_unmatched(projection: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Patients who agree with a reply record of unknown id in two of three traits.

    The traits are the national number, the date of birth and both names
    (ignoring case).  ``candidates`` counts a record's possible owners.
    Records and patients meet on hashes of two traits, so neither side is
    compared with all of the other; the traits themselves are compared then.
    """
    ids = snapshot_ids(snapshot)
    birth = repair_partial_date(F.col("traced_birth_date"))
    lost = (projection.join(ids, projection["record_id"] == ids["patient_id"], "left_anti")
            .select("file_name", "line_no", F.col("traced_nhs_no").alias("number"),
                    F.when(strict_iso_date(birth).isNotNull(), birth).alias("birth"),
                    F.upper("traced_first_name").alias("first"), F.upper("traced_last_name").alias("last")))
    lost = lost.withColumn("keys", _by_two_traits(*(lost[c] for c in ("number", "birth", "first", "last"))))
    people = last_row_per_key(snapshot).select(
        "patient_id", "nhs_no", "birth_date", F.upper("first_name").alias("own_first"),
        F.upper("last_name").alias("own_last"))
    people = people.withColumn("own_keys", _by_two_traits(
        *(people[c] for c in ("nhs_no", "birth_date", "own_first", "own_last"))))

    def agrees(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    met = (lost.withColumn("key", F.explode("keys")).where("key is not null")
           .join(people.withColumn("key", F.explode("own_keys")).where("key is not null"), "key")
           # A pair that shares several keys counts at the first of them.
           .where(F.col("key") == F.get(F.filter("keys", lambda k: F.array_contains("own_keys", k)), F.lit(0)))
           .select("file_name", "line_no", "patient_id",
                   agrees(F.col("number") == F.col("nhs_no")).alias("number_agrees"),
                   agrees(F.col("birth") == F.col("birth_date")).alias("birth_agrees"),
                   agrees((F.col("first") == F.col("own_first")) & (F.col("last") == F.col("own_last")))
                   .alias("name_agrees")))
    two = sum((F.col(c).cast("int") for c in ("birth_agrees", "name_agrees")), F.col("number_agrees").cast("int")) >= 2
    return met.where(two).withColumn(
        "candidates", F.count(F.lit(1)).over(Window.partitionBy("file_name", "line_no")))
