"""Writing newly learned dates of death back to the registry.

The tracing service may know of a death the registry lacks.  Those dates
become a change set (one row per patient), and the change set is applied
to the manual demographics rows in one set-based join that produces the
next version of the table.  Nothing is inserted: a patient without manual
rows gains nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions import strict_iso_date
from tracewise.operators.cohort import MANUAL
from tracewise.operators.reconcile import LATEST_SNAPSHOT_CTE, TRACED_CTE

# Registry user recorded as the editor of tracing corrections.
TRACE_USER_ID = 2518

def death_date_changes(traced: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Dates of death the service knows and the snapshot lacks, one per patient.

    Only traced dates that are valid calendar days count.  A patient with
    several gets the earliest; its ``autofill`` is that of a row giving the
    date, no notice preferred, then the smaller notice.  The choice is one
    ``min`` over a struct, combined map-side before the shuffle.  Columns in
    ``by`` keep several runs apart.
    """
    valid = strict_iso_date(F.col("traced_death_date"))
    candidates = traced.where(F.col("death_date").isNull() & valid.isNotNull()).select(
        *by, "patient_id", F.struct(valid.alias("d"), F.col("death_autofill").isNotNull().alias("k"),
                               F.col("death_autofill").alias("a")).alias("c"))
    return candidates.groupBy(*by, "patient_id").agg(F.min("c").alias("c")).select(
        *by, "patient_id", F.col("c.d").alias("date_of_death"), F.col("c.a").alias("autofill"))


def _timestamp(now) -> F.Column:
    """A wall-clock time without zone.  Built from text, so the session's
    time zone cannot shift it."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def apply_death_dates(demographics: DataFrame, changes: DataFrame,
                      user_id: int = TRACE_USER_ID, now=None,
                      only_if_null: bool = True, source_type: str = MANUAL,
                      stamp_column: str | None = None) -> DataFrame:
    """The demographics table after applying ``changes``.

    A row changes when its source is ``source_type``, its patient is in the
    change set and (with ``only_if_null``) it has no date of death: it gets
    the change date, ``user_id`` and ``now``.  Every row is kept, none is
    added; with ``only_if_null`` a second application changes nothing.
    The change set is one row per patient and usually small, so adaptive
    execution broadcasts it at run time; otherwise it is a shuffle join.
    ``stamp_column`` names a column of ``changes`` holding each change's
    own edit time, used instead of ``now``.
    """
    stamps = [F.col(stamp_column).alias("_stamp")] if stamp_column else []
    ch = changes.select("patient_id", F.col("date_of_death").alias("_new_dod"), *stamps)
    joined = demographics.join(ch, "patient_id", "left")
    hit = (F.col("source_type") == F.lit(source_type)) & F.col("_new_dod").isNotNull()
    if only_if_null:
        hit = hit & F.col("date_of_death").isNull()
    stamp = F.col("_stamp") if stamp_column else _timestamp(now)
    return joined.select(
        "patient_id", "first_name", "last_name", "date_of_birth",
        F.when(hit, F.col("_new_dod")).otherwise(F.col("date_of_death")).alias("date_of_death"),
        "gender", "source_type",
        F.when(hit, F.lit(user_id)).otherwise(F.col("modified_user_id"))
        .cast("int").alias("modified_user_id"),
        F.when(hit, stamp).otherwise(F.col("modified_date")).alias("modified_date"))


def pending_death_updates(changes: DataFrame, demographics: DataFrame,
                          source_type: str = MANUAL) -> DataFrame:
    """Changes whose patient still has manual rows without a date of death."""
    open_rows = (demographics.where((F.col("source_type") == F.lit(source_type))
                                    & F.col("date_of_death").isNull())
                 .groupBy("patient_id").agg(F.count(F.lit(1)).alias("rows_to_update")))
    return changes.join(open_rows, "patient_id").select(
        "patient_id", "date_of_death", "rows_to_update")


def deaths_entered_since_snapshot(snapshot: DataFrame, run_date, demographics: DataFrame,
                                  source_type: str = MANUAL) -> DataFrame:
    """Registry deaths entered after the snapshot for patients it lists without one.

    ``snapshot`` is the run's text rows (empty text as NULL) and
    ``run_date`` its date as a Column or value; entries count from the start
    of the following day.  An unguarded write-back would overwrite these.
    """
    run_date = run_date if isinstance(run_date, F.Column) else F.lit(run_date).cast("date")
    no_death = (snapshot.groupBy("patient_id")
                .agg(F.count("death_date").alias("_dated"))
                .where(F.col("_dated") == 0).select(F.col("patient_id").alias("_sid")))
    cutoff = F.date_add(run_date, 1).cast("timestamp_ntz")
    entered = demographics.where((F.col("source_type") == F.lit(source_type))
                                 & F.col("date_of_death").isNotNull()
                                 & (F.col("modified_date") >= cutoff))
    per_patient = entered.groupBy("patient_id").agg(
        F.min("date_of_death").alias("date_of_death"),
        F.max("modified_date").alias("last_modified"))
    return (per_patient.join(no_death, per_patient["patient_id"].cast("string") == no_death["_sid"])
            .select("patient_id", "date_of_death", "last_modified"))


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the write-back steps return, used to test the plans.

CHANGES_CTE = TRACED_CTE + """,
valid AS (SELECT patient_id, death_autofill,
                 CASE WHEN regexp_full_match(traced_death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN TRY_CAST(traced_death_date AS DATE) END AS d
          FROM traced WHERE death_date IS NULL),
changes AS (SELECT patient_id, d AS date_of_death, death_autofill AS autofill FROM (
              SELECT *, row_number() OVER (PARTITION BY patient_id
                ORDER BY d, death_autofill IS NOT NULL, death_autofill) AS rn
              FROM valid WHERE d IS NOT NULL) WHERE rn = 1)
"""

DEATH_DATE_CHANGE_SET_SQL = f"""
WITH {CHANGES_CTE}
SELECT * FROM changes
"""

CORRECTED_DEMOGRAPHICS_SQL = f"""
WITH {CHANGES_CTE}
SELECT d.patient_id, d.first_name, d.last_name, d.date_of_birth,
       CASE WHEN hit THEN c.date_of_death ELSE d.date_of_death END AS date_of_death,
       d.gender, d.source_type,
       CASE WHEN hit THEN 2518 ELSE d.modified_user_id END AS modified_user_id,
       CASE WHEN hit THEN TIMESTAMP '2026-09-21 00:00:00' ELSE d.modified_date END AS modified_date
FROM (SELECT d.*, c.date_of_death AS new_dod,
             (d.source_type = 'MANUAL' AND c.patient_id IS NOT NULL AND d.date_of_death IS NULL)
               AS hit
      FROM patient_demographics d LEFT JOIN changes c ON c.patient_id = d.patient_id) d
LEFT JOIN changes c ON c.patient_id = d.patient_id
"""

PENDING_DEATH_UPDATES_SQL = f"""
WITH {CHANGES_CTE}
SELECT c.patient_id, c.date_of_death, count(*) AS rows_to_update
FROM changes c JOIN patient_demographics d ON d.patient_id = c.patient_id
WHERE d.source_type = 'MANUAL' AND d.date_of_death IS NULL
GROUP BY c.patient_id, c.date_of_death
"""

DEATHS_ENTERED_SINCE_SNAPSHOT_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE},
undead AS (SELECT patient_id FROM snap GROUP BY patient_id HAVING count(death_date) = 0),
cutoff AS (SELECT CAST(max(run_date) + INTERVAL 1 DAY AS TIMESTAMP) AS t FROM audit_snapshots)
SELECT d.patient_id, min(d.date_of_death) AS date_of_death, max(d.modified_date) AS last_modified
FROM patient_demographics d
WHERE d.source_type = 'MANUAL' AND d.date_of_death IS NOT NULL
  AND d.modified_date >= (SELECT t FROM cutoff)
  AND CAST(d.patient_id AS VARCHAR) IN (SELECT patient_id FROM undead)
GROUP BY d.patient_id
"""
