"""Matching the reply to the snapshot and finding discrepancies.

The snapshot is collapsed to one row per patient and joined once to the
accepted reply records; everything after that join (date repair, the six
rule families, the category reports) is a narrow projection of its rows, so
the whole reconciliation costs a single shuffle join.  All rules are
evaluated in one pass: each yields a finding struct or NULL, and one
``inline`` over the non-NULL ones emits every hit of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions import join_names, partial_date_autofill, repair_partial_date
from tracewise.operators.audit import last_row_per_key
from tracewise.sources import schemas
from tracewise.sources.responses import REPLY_FIELDS_CTE

# Finding categories, one report each.
NHS_NUM_DIFF = "NHS NUM DIFF"
DOB_DIFF = "DOB DIFF"
DOD_DIFF = "DOD DIFF"
SEX_DIFF = "SEX DIFF"
POSTCODE_DIFF = "POSTCODE DIFF"
NAME_DIFF = "NAME DIFF"
CATEGORIES = [NHS_NUM_DIFF, DOB_DIFF, DOD_DIFF, SEX_DIFF, POSTCODE_DIFF, NAME_DIFF]
BOTH_NAMES_DIFFERENT = "Both names different"

# Registry column, traced column, category and message label of each
# field compared as exact text.
FIELD_RULES = {
    "nhs_number": ("nhs_no", "traced_nhs_no", NHS_NUM_DIFF, "NHS number"),
    "birth_date": ("birth_date", "traced_birth_date", DOB_DIFF, "Date of birth"),
    "death_date": ("death_date", "traced_death_date", DOD_DIFF, "Date of death"),
    "gender": ("gender", "traced_gender", SEX_DIFF, "Gender"),
    "postcode": ("postcode", "traced_postcode", POSTCODE_DIFF, "Postcode"),
}

TRACED_COLUMNS = [
    "trace_code", "traced_nhs_no", "traced_first_name", "traced_last_name",
    "traced_alias_first_name", "traced_alias_last_name", "traced_birth_date",
    "traced_death_date", "traced_gender", "traced_postcode", "traced_address_1",
    "traced_address_2", "traced_address_3", "traced_address_4", "traced_address_5"]
RECONCILE_COLUMNS = schemas.SNAPSHOT_COLUMNS + TRACED_COLUMNS + ["birth_autofill", "death_autofill"]
FINDING_COLUMNS = ["patient_id", "category", "message", "registry_value", "traced_value"]


def snapshot_ids(snapshot: DataFrame) -> DataFrame:
    """Distinct patient ids (text) of a snapshot run."""
    return snapshot.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()


def match_response(projection: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Accepted records whose id equals a snapshot id as exact text."""
    ids = snapshot_ids(snapshot)
    return (projection.join(ids, projection["record_id"] == ids["patient_id"])
            .select("file_name", "line_no", F.col("patient_id").try_cast("bigint").alias("patient_id")))


def unmatched_responses(projection: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Accepted records whose id is no snapshot id, kept aside for review."""
    ids = snapshot_ids(snapshot)
    return (projection.join(ids, projection["record_id"] == ids["patient_id"], "left_anti")
            .select("file_name", "line_no", "record_id"))


def repaired_dates(projection: DataFrame) -> DataFrame:
    """Long form of the date repair: one row per record and non-NULL traced date."""
    dates = F.array(*(F.struct(F.lit(field).alias("field"), F.col(column).alias("raw"))
                      for field, column in (("birth", "traced_birth_date"), ("death", "traced_death_date"))))
    raw = F.col("raw")
    return projection.select("file_name", "line_no", F.inline(dates)).where(raw.isNotNull()).select(
        "*", repair_partial_date(raw).alias("repaired"), partial_date_autofill(raw).alias("autofill"))


def traced_data(projection: DataFrame, snapshot: DataFrame, by: tuple[str, ...] = (),
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Each accepted record joined to its patient's collapsed snapshot row.

    ``snapshot`` is one run's text rows (empty text as NULL); repeated ids
    are collapsed by :func:`last_row_per_key` first, so a record matches at
    most one row.  Traced dates are repaired, with the fill noted.  Columns in
    ``by``, which both sides have, keep several runs apart; those in ``keep``
    are carried along from the records.
    """
    collapsed = last_row_per_key(snapshot.where(F.col("patient_id").isNotNull()), ["patient_id", *by])
    joined = projection.withColumn("patient_id", F.col("record_id")).join(collapsed, ["patient_id", *by])
    return joined.select(
        *by, *keep,
        F.col("patient_id").try_cast("bigint").alias("patient_id"),
        *schemas.SNAPSHOT_COLUMNS[1:],
        *[repair_partial_date(F.col(c)).alias(c) if c in ("traced_birth_date", "traced_death_date")
          else F.col(c) for c in TRACED_COLUMNS],
        partial_date_autofill(F.col("traced_birth_date")).alias("birth_autofill"),
        partial_date_autofill(F.col("traced_death_date")).alias("death_autofill"))


def _finding(category: str, message, registry_value, traced_value) -> Column:
    message = F.lit(message) if isinstance(message, str) else message
    return F.struct(F.lit(category).alias("category"), message.alias("message"),
                    registry_value.cast("string").alias("registry_value"),
                    traced_value.cast("string").alias("traced_value"))


def field_rule(registry: str, traced: str, category: str, label: str) -> Column:
    """Missing when only the traced value is present; different when both differ."""
    r, t = F.col(registry), F.col(traced)
    return (F.when(t.isNotNull() & r.isNull(),
                   _finding(category, f"{label} missing in registry", F.lit(None), t))
            .when(t.isNotNull() & r.isNotNull() & (r != t),
                  _finding(category, f"{label} different", r, t)))


def autofill_rule(notice: str, traced: str, category: str) -> Column:
    """A notice for a traced date whose month or day had to be filled in."""
    return F.when(F.col(notice).isNotNull(),
                  _finding(category, F.col(notice), F.lit(None), F.col(traced)))


def name_rule() -> Column:
    """Both traced names present and each differs from the registry's, ignoring case."""
    first, last = F.col("first_name"), F.col("last_name")
    t_first, t_last = F.col("traced_first_name"), F.col("traced_last_name")
    hit = (t_first.isNotNull() & t_last.isNotNull()
           & (F.upper(F.coalesce(first, F.lit(""))) != F.upper(t_first))
           & (F.upper(F.coalesce(last, F.lit(""))) != F.upper(t_last)))
    return F.when(hit, _finding(NAME_DIFF, BOTH_NAMES_DIFFERENT, join_names(first, last),
                                join_names(t_first, t_last)))


def rules(names: list[str] | None = None) -> list[Column]:
    """Rule expressions by name; all of them by default."""
    catalogue = {
        "birth_autofill": autofill_rule("birth_autofill", "traced_birth_date", DOB_DIFF),
        "death_autofill": autofill_rule("death_autofill", "traced_death_date", DOD_DIFF),
        **{name: field_rule(*spec) for name, spec in FIELD_RULES.items()},
        "names": name_rule(),
    }
    return [catalogue[n] for n in (names or list(catalogue))]


def findings_in_context(traced: DataFrame, rule_columns: list[Column] | None = None) -> DataFrame:
    """Every rule hit of every traced row, next to that row's columns.

    Each rule yields a struct or NULL; ``inline`` turns a NULL into a row of
    NULLs, which the filter on ``category`` (never NULL in a hit) drops.
    Generator and filter both run in generated code.
    """
    hits = F.array(*(rule_columns or rules()))
    return traced.select("*", F.inline(hits)).where(F.col("category").isNotNull())


def findings(traced: DataFrame, rule_names: list[str] | None = None) -> DataFrame:
    """Long table of findings: patient, category, message, both values."""
    return findings_in_context(traced, rules(rule_names)).select(*FINDING_COLUMNS)


def all_findings(traced: DataFrame) -> DataFrame:
    """Every discrepancy and autofill notice, repeats kept."""
    return findings(traced)


_CONTEXT = ["patient_id", "first_name", "last_name", "hospital", "nhs_no"]

# Columns of each category report between the patient context and the
# comment, as (source column, report column).
REPORT_LAYOUTS = {
    NHS_NUM_DIFF: [("chi_no", "chi_no"), ("hsc_no", "hsc_no"), ("traced_nhs_no", "traced_nhs_no")],
    DOB_DIFF: [("registry_value", "birth_date"), ("traced_birth_date", "traced_birth_date")],
    DOD_DIFF: [("registry_value", "death_date"), ("traced_death_date", "traced_death_date")],
    SEX_DIFF: [("registry_value", "gender"), ("traced_gender", "traced_gender")],
    POSTCODE_DIFF: [("registry_value", "postcode"), ("traced_postcode", "traced_postcode")],
    NAME_DIFF: [("traced_first_name", "traced_first_name"), ("traced_last_name", "traced_last_name"),
                ("traced_alias_first_name", "traced_alias_first_name"),
                ("traced_alias_last_name", "traced_alias_last_name")],
}

def category_report(in_context: DataFrame, category: str) -> DataFrame:
    """One category's findings laid out with patient context for review."""
    middle = [F.col(src).alias(dst) for src, dst in REPORT_LAYOUTS[category]]
    return (in_context.where(F.col("category") == F.lit(category))
            .select(*_CONTEXT, *middle, F.col("message").alias("comment")))


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what reconciliation returns, used to test the plans.

LATEST_SNAPSHOT_CTE = """
snap AS (SELECT nullif(patient_id, '') AS patient_id, nullif(nhs_no, '') AS nhs_no,
                nullif(chi_no, '') AS chi_no, nullif(hsc_no, '') AS hsc_no,
                nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
                nullif(birth_date, '') AS birth_date, nullif(death_date, '') AS death_date,
                nullif(gender, '') AS gender, nullif(postcode, '') AS postcode,
                nullif(hospital, '') AS hospital
         FROM audit_snapshots WHERE run_date = (SELECT max(run_date) FROM audit_snapshots)),
one_per_patient AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY
      nhs_no DESC NULLS LAST, chi_no DESC NULLS LAST, hsc_no DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, birth_date DESC NULLS LAST,
      death_date DESC NULLS LAST, gender DESC NULLS LAST, postcode DESC NULLS LAST,
      hospital DESC NULLS LAST) AS rn
    FROM snap WHERE patient_id IS NOT NULL) WHERE rn = 1)
"""

TRACED_CTE = REPLY_FIELDS_CTE + "," + LATEST_SNAPSHOT_CTE + """,
digits AS (SELECT p.*, regexp_replace(traced_birth_date, '[^0-9]', '', 'g') AS bd,
                  regexp_replace(traced_death_date, '[^0-9]', '', 'g') AS dd FROM proj p),
filled AS (SELECT *, CASE length(bd) WHEN 4 THEN bd || '0101' WHEN 6 THEN bd || '01' ELSE bd END AS bf,
                     CASE length(dd) WHEN 4 THEN dd || '0101' WHEN 6 THEN dd || '01' ELSE dd END AS df
           FROM digits),
traced AS (
  SELECT CAST(s.patient_id AS BIGINT) AS patient_id, s.nhs_no, s.chi_no, s.hsc_no, s.first_name,
         s.last_name, s.birth_date, s.death_date, s.gender, s.postcode, s.hospital,
         f.trace_code, f.traced_nhs_no, f.traced_first_name, f.traced_last_name,
         f.traced_alias_first_name, f.traced_alias_last_name,
         CASE WHEN f.traced_birth_date IS NOT NULL
              THEN substr(bf, 1, 4) || '-' || substr(bf, 5, 2) || '-' || substr(bf, 7) END
           AS traced_birth_date,
         CASE WHEN f.traced_death_date IS NOT NULL
              THEN substr(df, 1, 4) || '-' || substr(df, 5, 2) || '-' || substr(df, 7) END
           AS traced_death_date,
         f.traced_gender, f.traced_postcode, f.traced_address_1, f.traced_address_2,
         f.traced_address_3, f.traced_address_4, f.traced_address_5,
         CASE WHEN f.traced_birth_date IS NULL THEN NULL
              WHEN length(bd) = 4 THEN 'Auto filled month and day'
              WHEN length(bd) = 6 THEN 'Auto filled day' END AS birth_autofill,
         CASE WHEN f.traced_death_date IS NULL THEN NULL
              WHEN length(dd) = 4 THEN 'Auto filled month and day'
              WHEN length(dd) = 6 THEN 'Auto filled day' END AS death_autofill
  FROM filled f JOIN one_per_patient s ON s.patient_id = f.record_id)
"""

TRACED_DATA_SQL = f"""
WITH {TRACED_CTE}
SELECT * FROM traced
"""

RESPONSE_MATCHES_SQL = f"""
WITH {REPLY_FIELDS_CTE}
SELECT p.file_name, p.line_no, CAST(p.record_id AS BIGINT) AS patient_id FROM proj p
WHERE p.record_id IN (SELECT patient_id FROM audit_snapshots
                      WHERE run_date = (SELECT max(run_date) FROM audit_snapshots))
"""

UNKNOWN_RESPONSE_IDS_SQL = f"""
WITH {REPLY_FIELDS_CTE}
SELECT p.file_name, p.line_no, p.record_id FROM proj p
WHERE NOT EXISTS (SELECT 1 FROM audit_snapshots a
                  WHERE a.run_date = (SELECT max(run_date) FROM audit_snapshots)
                    AND a.patient_id = p.record_id)
"""

REPAIRED_DATES_SQL = f"""
WITH {REPLY_FIELDS_CTE},
raw AS (SELECT file_name, line_no, 'birth' AS field, traced_birth_date AS raw FROM proj
        WHERE traced_birth_date IS NOT NULL
        UNION ALL
        SELECT file_name, line_no, 'death', traced_death_date FROM proj
        WHERE traced_death_date IS NOT NULL),
d AS (SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS dg FROM raw),
f AS (SELECT *, CASE length(dg) WHEN 4 THEN dg || '0101' WHEN 6 THEN dg || '01' ELSE dg END AS fl
      FROM d)
SELECT file_name, line_no, field, raw,
       substr(fl, 1, 4) || '-' || substr(fl, 5, 2) || '-' || substr(fl, 7) AS repaired,
       CASE length(dg) WHEN 4 THEN 'Auto filled month and day' WHEN 6 THEN 'Auto filled day' END
         AS autofill
FROM f
"""

# ``FINDINGS_CTE`` adds ``hits``: every finding with its traced row's columns.
FINDINGS_CTE = TRACED_CTE + """,
hits AS (
  SELECT t.*, 'DOB DIFF' AS category, birth_autofill AS message, NULL AS registry_value,
         traced_birth_date AS traced_value FROM traced t WHERE birth_autofill IS NOT NULL
  UNION ALL
  SELECT t.*, 'DOD DIFF', death_autofill, NULL, traced_death_date
  FROM traced t WHERE death_autofill IS NOT NULL
  UNION ALL
  SELECT t.*, 'NHS NUM DIFF', CASE WHEN nhs_no IS NULL THEN 'NHS number missing in registry'
         ELSE 'NHS number different' END, nhs_no, traced_nhs_no
  FROM traced t WHERE traced_nhs_no IS NOT NULL AND (nhs_no IS NULL OR nhs_no <> traced_nhs_no)
  UNION ALL
  SELECT t.*, 'DOB DIFF', CASE WHEN birth_date IS NULL THEN 'Date of birth missing in registry'
         ELSE 'Date of birth different' END, birth_date, traced_birth_date
  FROM traced t
  WHERE traced_birth_date IS NOT NULL AND (birth_date IS NULL OR birth_date <> traced_birth_date)
  UNION ALL
  SELECT t.*, 'DOD DIFF', CASE WHEN death_date IS NULL THEN 'Date of death missing in registry'
         ELSE 'Date of death different' END, death_date, traced_death_date
  FROM traced t
  WHERE traced_death_date IS NOT NULL AND (death_date IS NULL OR death_date <> traced_death_date)
  UNION ALL
  SELECT t.*, 'SEX DIFF', CASE WHEN gender IS NULL THEN 'Gender missing in registry'
         ELSE 'Gender different' END, gender, traced_gender
  FROM traced t WHERE traced_gender IS NOT NULL AND (gender IS NULL OR gender <> traced_gender)
  UNION ALL
  SELECT t.*, 'POSTCODE DIFF', CASE WHEN postcode IS NULL THEN 'Postcode missing in registry'
         ELSE 'Postcode different' END, postcode, traced_postcode
  FROM traced t
  WHERE traced_postcode IS NOT NULL AND (postcode IS NULL OR postcode <> traced_postcode)
  UNION ALL
  SELECT t.*, 'NAME DIFF', 'Both names different',
         CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
              ELSE concat_ws(' ', first_name, last_name) END,
         concat_ws(' ', traced_first_name, traced_last_name)
  FROM traced t
  WHERE traced_first_name IS NOT NULL AND traced_last_name IS NOT NULL
    AND upper(coalesce(first_name, '')) <> upper(traced_first_name)
    AND upper(coalesce(last_name, '')) <> upper(traced_last_name))
"""

ALL_FINDINGS_SQL = f"""
WITH {FINDINGS_CTE}
SELECT patient_id, category, message, registry_value, traced_value FROM hits
"""


def _findings_where(condition: str) -> str:
    return f"""
WITH {FINDINGS_CTE}
SELECT patient_id, category, message, registry_value, traced_value FROM hits WHERE {condition}
"""


AUTOFILL_NOTICES_SQL = _findings_where("message LIKE 'Auto filled%'")
NHS_NUMBER_FINDINGS_SQL = _findings_where("category = 'NHS NUM DIFF'")
BIRTH_DATE_FINDINGS_SQL = _findings_where(
    "category = 'DOB DIFF' AND message NOT LIKE 'Auto filled%'")
DEATH_DATE_FINDINGS_SQL = _findings_where(
    "category = 'DOD DIFF' AND message NOT LIKE 'Auto filled%'")
GENDER_FINDINGS_SQL = _findings_where("category = 'SEX DIFF'")
POSTCODE_FINDINGS_SQL = _findings_where("category = 'POSTCODE DIFF'")
NAME_FINDINGS_SQL = _findings_where("category = 'NAME DIFF'")

NHS_NUM_DIFF_SHEET_SQL = f"""
WITH {FINDINGS_CTE}
SELECT patient_id, first_name, last_name, hospital, nhs_no, chi_no, hsc_no, traced_nhs_no,
       message AS comment
FROM hits WHERE category = 'NHS NUM DIFF'
"""


def _sheet(category: str, registry_as: str, traced: str) -> str:
    return f"""
WITH {FINDINGS_CTE}
SELECT patient_id, first_name, last_name, hospital, nhs_no, registry_value AS {registry_as},
       {traced}, message AS comment
FROM hits WHERE category = '{category}'
"""


DOB_DIFF_SHEET_SQL = _sheet("DOB DIFF", "birth_date", "traced_birth_date")
DOD_DIFF_SHEET_SQL = _sheet("DOD DIFF", "death_date", "traced_death_date")
SEX_DIFF_SHEET_SQL = _sheet("SEX DIFF", "gender", "traced_gender")
POSTCODE_DIFF_SHEET_SQL = _sheet("POSTCODE DIFF", "postcode", "traced_postcode")

NAME_DIFF_SHEET_SQL = f"""
WITH {FINDINGS_CTE}
SELECT patient_id, first_name, last_name, hospital, nhs_no, traced_first_name, traced_last_name,
       traced_alias_first_name, traced_alias_last_name, message AS comment
FROM hits WHERE category = 'NAME DIFF'
"""
