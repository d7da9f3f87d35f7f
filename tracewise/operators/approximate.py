"""Approximate counts and quantiles over the whole registry.

Each answer is computed in one pass with a fixed-size summary per task, so
the shuffle carries summaries rather than rows and a hot key costs no more
than any other: HyperLogLog sketches for distinct patients, frequent-items
sketches for postcodes, and quantile sketches for ages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.cohort import HOSPITAL_TYPE


def approx_patients_per_hospital(numbers: DataFrame, care_groups: DataFrame,
                                 lg_config_k: int = 14,
                                 hospital_type: str = HOSPITAL_TYPE) -> DataFrame:
    """Estimated distinct patients holding a number at each hospital group.

    Uses Apache DataSketches HLL sketches of ``2**lg_config_k`` buckets,
    merged across tasks: small groups are counted almost exactly, and at
    ``lg_config_k = 14`` the standard error for large ones is about 0.8%, so
    a 5% miss needs six standard errors.
    """
    hospitals = (care_groups.where(F.col("type") == F.lit(hospital_type))
                 .select(F.col("id").alias("group_id"), "name"))
    rows = numbers.select(F.col("number_group_id").alias("group_id"), "patient_id")
    return (rows.join(hospitals, "group_id")
            .groupBy("group_id", "name")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k))
                 .cast("double").alias("approx_patients")))


def frequent_values(df: DataFrame, column: str, support: float = 0.01,
                    error: float = 0.0025) -> DataFrame:
    """Values of ``column`` held by at least ``support`` of the non-NULL rows.

    One frequent-items sketch summarises all rows.  Its estimates are never
    below the exact count and at most ``error`` of all rows above it, so every
    value at ``support`` is reported and none below ``support - error``.
    """
    # A sketch of m items errs by at most 2.7 / m of the rows.
    tracked = math.ceil(3 / error)
    most = math.ceil(1 / (support - error))
    rows = df.where(F.col(column).isNotNull())
    summary = rows.agg(F.count(F.lit(1)).alias("total"),
                       F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"))
    return (summary.select("total", F.inline("top"))
            .where(F.col("count") >= F.lit(support) * F.col("total"))
            .select(F.col("item").alias(column), F.col("count").cast("double").alias("approx_rows"),
                    (F.col("count") / F.col("total")).alias("share")))


def frequent_postcodes(addresses: DataFrame, support: float = 0.01,
                       error: float = 0.0025) -> DataFrame:
    """Postcodes on a suspicious share of address rows, such as placeholders."""
    return frequent_values(addresses, "postcode", support, error)


def full_years(born: F.Column, on: F.Column) -> F.Column:
    """Completed years of age on a date."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def approx_age_quartiles(extract: DataFrame, as_of, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per hospital on the date ``as_of``.

    The population is the distinct (patient, hospital, birth date) rows with
    a birth date.  ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    on = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    people = (extract.where(F.col("birth_date").isNotNull())
              .select("patient_id", "hospital", "birth_date").distinct()
              .withColumn("age", full_years(F.col("birth_date"), on.cast("date"))))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (people.groupBy("hospital")
            .agg(F.count(F.lit(1)).alias("patients"), q.alias("_q"))
            .select("hospital", "patients",
                    F.col("_q")[0].cast("int").alias("q1"),
                    F.col("_q")[1].cast("int").alias("median"),
                    F.col("_q")[2].cast("int").alias("q3")))
