"""Survival of the traced cohort by age and gender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions import strict_iso_date
from tracewise.operators.audit import last_row_per_key


def completed_years(born: Column, day: Column) -> Column:
    """Age in whole years; who was born on 29 February is older from 1 March in other years."""
    before_birthday = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(born), F.dayofmonth(born))
    return F.year(day) - F.year(born) - before_birthday.cast("int")


def survival_curve(snapshot: DataFrame, run_date: Column, changes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per gender and age at which patients left the cohort.

    A patient leaves by death, as the snapshot or else ``changes`` knows it,
    or at ``run_date``.  Patients without a valid date of birth, or who leave
    before it, do not count.
    """
    people = last_row_per_key(snapshot).select(
        F.col("patient_id").try_cast("bigint").alias("patient_id"), "gender",
        strict_iso_date(F.col("birth_date")).alias("born"), strict_iso_date(F.col("death_date")).alias("died"))
    people = (people.where(F.col("born").isNotNull())
              .join(changes.select("patient_id", "date_of_death"), "patient_id", "left")
              .select("gender", "born", F.coalesce("died", "date_of_death").alias("died"))
              .withColumn("left", F.coalesce("died", run_date)).where(F.col("left") >= F.col("born")))
    ages = people.groupBy("gender", completed_years(F.col("born"), F.col("left")).alias("age")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("died").alias("deaths"))
    by_age = Window.partitionBy("gender").orderBy("age")
    older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ages.withColumn("at_risk", F.sum("leaving").over(older))
            .select("gender", "age", "at_risk", "deaths",
                    F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival")))
