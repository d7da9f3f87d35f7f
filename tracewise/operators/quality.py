"""Data-quality checks and summaries around the tracing job.

These answer the questions a data team asks before and after a tracing
run: which patients will produce odd extract rows, which registry rows
break references, how the findings spread over categories and hospitals,
and whether each reply file arrived whole.  All are grouped aggregations,
combined map-side, so a hot patient or number adds one partial row per
task to the shuffle rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions import blank_to_null, csv_fields
from tracewise.operators.cohort import (IDENTIFIER_GROUPS, MANUAL,
                                        source_filter)
from tracewise.operators.reconcile import (FIELD_RULES, FINDINGS_CTE, LATEST_SNAPSHOT_CTE, rules,
                                           snapshot_ids)
from tracewise.operators.audit import last_row_per_key
from tracewise.sources.responses import (MIN_FIELDS, REPLY_FIELDS_CTE, REPLY_RECORDS_CTE,
                                         file_edges, is_blank)

NATIONAL_GROUP = IDENTIFIER_GROUPS["nhs_no"]


def cohort_identifier_gaps(extract: DataFrame) -> DataFrame:
    """Per hospital, cohort patients lacking a national number, birth date or postcode.

    A patient lacks a value when none of its extract rows has it.
    """
    per_patient = extract.groupBy("hospital", "patient_id").agg(
        F.max(F.col("nhs_no").isNotNull()).alias("has_nhs"),
        F.max(F.col("birth_date").isNotNull()).alias("has_birth"),
        F.max(F.col("postcode").isNotNull()).alias("has_postcode"))
    return per_patient.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(~F.col("has_nhs")).alias("missing_nhs"),
        F.count_if(~F.col("has_birth")).alias("missing_birth_date"),
        F.count_if(~F.col("has_postcode")).alias("missing_postcode"))


def _distinct_with_nulls(*cols: str) -> Column:
    """Distinct values of the columns, a NULL counting as one more value."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def cohort_duplicate_patients(extract: DataFrame) -> DataFrame:
    """Patients with several extract rows and what multiplies them."""
    return (extract.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("extract_rows"),
        F.count_distinct("nhs_no").alias("nhs_numbers"),
        F.count_distinct("postcode").alias("postcodes"),
        _distinct_with_nulls("first_name", "last_name").alias("name_pairs"))
        .where(F.col("extract_rows") >= 2))


def shared_nhs_numbers(numbers: DataFrame, source_type: str = MANUAL) -> DataFrame:
    """Manual national numbers held by two or more patients, with those patients.

    Pairs are de-duplicated before grouping, so repeated rows add nothing.
    """
    pairs = (source_filter(numbers, source_type)
             .where(F.col("number_group_id") == NATIONAL_GROUP)
             .select("number", "patient_id").distinct())
    return (pairs.groupBy("number").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sort_array(F.collect_list("patient_id")).alias("patient_ids"))
        .where(F.col("patients") >= 2))


_DEMOGRAPHIC_FIELDS = ["first_name", "last_name", "date_of_birth", "date_of_death", "gender"]


def conflicting_manual_demographics(demographics: DataFrame,
                                    source_type: str = MANUAL) -> DataFrame:
    """Patients whose manual rows disagree, with the columns that disagree.

    Values disagree when the least and the greatest differ; inside a struct a
    NULL is a value like any other.
    """
    counts = source_filter(demographics, source_type).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("manual_rows"),
        *[(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"_{c}") for c in _DEMOGRAPHIC_FIELDS])
    differing = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in _DEMOGRAPHIC_FIELDS]))
    return (counts.select("patient_id", "manual_rows", differing.alias("differing"))
            .where(F.size("differing") > 0))


def cross_source_dob_mismatch(demographics: DataFrame, source_type: str = MANUAL) -> DataFrame:
    """Feeds whose date of birth for a patient is none of its manual ones."""
    dated = demographics.where(F.col("date_of_birth").isNotNull())
    manual = (source_filter(dated, source_type)
              .select("patient_id", "date_of_birth").distinct())
    manual_first = manual.groupBy("patient_id").agg(F.min("date_of_birth").alias("manual_dob"))
    other = dated.where(F.col("source_type").isNotNull()
                        & (F.col("source_type") != F.lit(source_type)))
    unmatched = other.join(manual, ["patient_id", "date_of_birth"], "left_anti")
    per_source = unmatched.groupBy("patient_id", "source_type").agg(
        F.min("date_of_birth").alias("other_dob"))
    return per_source.join(manual_first, "patient_id").select(
        "patient_id", "source_type", "manual_dob", "other_dob")


def registry_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the registry's references and row uniqueness, per check.

    Rows are counted per key before the keys are looked up, so a key with very
    many rows is one row in the join.
    """
    patient_ids = tables["patients"].select(F.col("id").alias("_key"))
    group_ids = tables["care_groups"].select(F.col("id").alias("_key"))

    def orphans(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        counted = df.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        return counted.join(keys, "_key", "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))

    def repeats(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))

    checks = {
        "membership_without_patient": orphans(tables["group_patients"], "patient_id", patient_ids),
        "membership_unknown_group": orphans(tables["group_patients"], "group_id", group_ids),
        "number_unknown_group": orphans(tables["patient_numbers"], "number_group_id", group_ids),
        "number_without_patient": orphans(tables["patient_numbers"], "patient_id", patient_ids),
        "demographics_without_patient": orphans(tables["patient_demographics"], "patient_id",
                                                patient_ids),
        "address_without_patient": orphans(tables["patient_addresses"], "patient_id", patient_ids),
        "repeated_membership_rows": repeats(tables["group_patients"]),
        "repeated_number_rows": repeats(tables["patient_numbers"]),
    }
    parts = [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint"))
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def postcode_area(postcode: Column) -> Column:
    """Outward part of a postcode: text before the first space, else all but
    the last three characters, after trimming and upper-casing."""
    norm = F.upper(F.regexp_replace(postcode, r"^\s+|\s+$", ""))
    return (F.when(F.instr(norm, " ") > 0, F.substring_index(norm, " ", 1))
            .when(F.length(norm) <= 3, norm)
            .otherwise(norm.substr(F.lit(1), F.length(norm) - F.lit(3))))


def cohort_by_postcode_area(extract: DataFrame) -> DataFrame:
    """Distinct cohort patients per postcode area of their newest address."""
    return (extract.where(F.col("postcode").isNotNull())
            .select(postcode_area(F.col("postcode")).alias("area"), "patient_id")
            .groupBy("area").agg(F.count_distinct("patient_id").alias("patients")))


def national_number_format_check(numbers: DataFrame) -> DataFrame:
    """National numbers not stored as exactly ten digits: spaced or malformed."""
    ten_digits = r"^[0-9]{10}\z"
    national = numbers.where((F.col("number_group_id") == NATIONAL_GROUP)
                             & ~F.coalesce(F.col("number").rlike(ten_digits), F.lit(False)))
    spaced = F.translate(F.col("number"), " ", "").rlike(ten_digits)
    return national.select(
        "patient_id", "number", "source_type",
        F.when(F.coalesce(spaced, F.lit(False)), F.lit("spaces"))
        .otherwise(F.lit("malformed")).alias("issue"))


def findings_summary(findings: DataFrame) -> DataFrame:
    """Findings and distinct patients per category and message."""
    return findings.groupBy("category", "message").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("patient_id").alias("patients"))


def hospital_finding_rates(traced: DataFrame) -> DataFrame:
    """Per hospital, the share of traced patients with a real discrepancy.

    Autofill notices do not count; a NULL hospital is its own group.
    """
    found = F.coalesce(*rules([*FIELD_RULES, "names"])).isNotNull()
    patients = (traced.where(F.col("patient_id").isNotNull())
                .groupBy("hospital", "patient_id").agg(F.max(found).alias("found")))
    return patients.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("traced_patients"),
        F.count_if("found").alias("patients_with_findings"),
        F.avg(F.col("found").cast("int")).alias("rate"))


def unanswered_patients(snapshot: DataFrame, projection: DataFrame) -> DataFrame:
    """Snapshot patients without an accepted reply record, to chase or resend.

    ``snapshot`` is the run's text rows; each patient appears once, with
    the context of its collapsed snapshot row.  Records too short to be
    accepted do not count as answers.
    """
    answered = projection.select(F.col("record_id").alias("patient_id")).where(
        F.col("patient_id").isNotNull()).distinct()
    patients = last_row_per_key(snapshot.where(F.col("patient_id").isNotNull()))
    return patients.join(answered, "patient_id", "left_anti").select(
        F.col("patient_id").try_cast("bigint").alias("patient_id"), "nhs_no", "first_name",
        "last_name", "hospital")


def trace_code_summary(projection: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Accepted records per reply file and trace code, and how many matched."""
    ids = snapshot.select(F.col("patient_id").alias("record_id")).where(
        F.col("record_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return (projection.join(ids, "record_id", "left")
            .groupBy("file_name", "trace_code").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("_known").isNotNull()).alias("matched")))


def _strict_bigint(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def response_file_stats(lines: DataFrame, snapshot: DataFrame,
                        min_fields: int = MIN_FIELDS) -> DataFrame:
    """Per reply file: lines, blanks, records, rejects, matches, repeats, trailer count.

    ``snapshot`` is the run's text rows.  Each line is parsed once and counted
    by its file and, if it is an accepted record, its id; only these counts
    are matched to the snapshot and compared between files.
    """
    line, inner = F.col("line"), F.col("is_last").isNull()
    parsed = lines.join(file_edges(lines), ["file_name", "line_no"], "left").select(
        "file_name",
        (inner & is_blank(line)).alias("blank"),
        F.when(inner & ~is_blank(line), csv_fields(line)).alias("fields"),
        F.when(F.col("is_last"), _strict_bigint(F.get(F.split(line, ","), 1))).alias("trailer_count"))
    accepted = F.col("fields").isNotNull() & (F.size("fields") >= min_fields)
    per_id = (parsed.select("file_name", "blank", "trailer_count", F.col("fields").isNotNull().alias("record"),
                            accepted.alias("accepted"), F.when(accepted, blank_to_null(F.get("fields", 1))).alias("record_id"))
              .groupBy("file_name", "record_id").agg(
                  F.count(F.lit(1)).alias("lines"), F.count_if("blank").alias("blank_lines"),
                  F.count_if("record").alias("records"), F.count_if("accepted").alias("accepted"),
                  F.max("trailer_count").alias("trailer_count")))
    ids = snapshot_ids(snapshot).select(F.col("patient_id").alias("record_id"), F.lit(True).alias("known"))
    # Lines without an id share one window, which has one row per file.
    in_reply = F.sum("accepted").over(Window.partitionBy("record_id"))
    judged = per_id.join(ids, "record_id", "left").withColumn(
        "repeated", F.col("record_id").isNotNull() & (in_reply > 1))

    def accepted_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("accepted")).otherwise(0))

    return judged.groupBy("file_name").agg(
        F.sum("lines").alias("lines"), F.sum("blank_lines").alias("blank_lines"),
        F.sum("records").alias("records"), (F.sum("records") - F.sum("accepted")).alias("rejected"),
        accepted_where(F.col("known").isNotNull()).alias("matched"),
        accepted_where(F.col("known").isNull()).alias("unmatched"),
        accepted_where(F.col("repeated")).alias("repeated"),
        F.max("trailer_count").alias("trailer_count"))


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what each check returns, used to test the plans.

SHARED_NATIONAL_NUMBERS_SQL = """
SELECT number, count(DISTINCT patient_id) AS patients,
       list_sort(list(DISTINCT patient_id)) AS patient_ids
FROM patient_numbers WHERE number_group_id = 120 AND source_type = 'MANUAL'
GROUP BY number HAVING count(DISTINCT patient_id) >= 2
"""

CONFLICTING_MANUAL_ROWS_SQL = """
WITH c AS (
  SELECT patient_id, count(*) AS manual_rows,
         count(DISTINCT {'v': first_name}) AS f, count(DISTINCT {'v': last_name}) AS l,
         count(DISTINCT {'v': date_of_birth}) AS b, count(DISTINCT {'v': date_of_death}) AS d,
         count(DISTINCT {'v': gender}) AS g
  FROM patient_demographics WHERE source_type = 'MANUAL' GROUP BY patient_id)
SELECT patient_id, manual_rows,
       list_filter(['first_name', 'last_name', 'date_of_birth', 'date_of_death', 'gender'],
                   lambda x, i: [f, l, b, d, g][i] > 1) AS differing
FROM c WHERE greatest(f, l, b, d, g) > 1
"""

FEED_BIRTH_DATE_MISMATCH_SQL = """
WITH m AS (SELECT DISTINCT patient_id, date_of_birth FROM patient_demographics
           WHERE source_type = 'MANUAL' AND date_of_birth IS NOT NULL)
SELECT o.patient_id, o.source_type, (SELECT min(date_of_birth) FROM m WHERE m.patient_id = o.patient_id)
         AS manual_dob, min(o.date_of_birth) AS other_dob
FROM patient_demographics o
WHERE o.source_type <> 'MANUAL' AND o.date_of_birth IS NOT NULL
  AND o.patient_id IN (SELECT patient_id FROM m)
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.patient_id = o.patient_id
                  AND m.date_of_birth = o.date_of_birth)
GROUP BY o.patient_id, o.source_type
"""

REGISTRY_VIOLATIONS_SQL = """
SELECT 'membership_without_patient' AS check_name, count(*) AS violations FROM group_patients g
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = g.patient_id)
UNION ALL SELECT 'membership_unknown_group', count(*) FROM group_patients g
  WHERE NOT EXISTS (SELECT 1 FROM care_groups c WHERE c.id = g.group_id)
UNION ALL SELECT 'number_unknown_group', count(*) FROM patient_numbers n
  WHERE NOT EXISTS (SELECT 1 FROM care_groups c WHERE c.id = n.number_group_id)
UNION ALL SELECT 'number_without_patient', count(*) FROM patient_numbers n
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = n.patient_id)
UNION ALL SELECT 'demographics_without_patient', count(*) FROM patient_demographics d
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = d.patient_id)
UNION ALL SELECT 'address_without_patient', count(*) FROM patient_addresses a
  WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = a.patient_id)
UNION ALL SELECT 'repeated_membership_rows',
  (SELECT count(*) FROM group_patients) - (SELECT count(*) FROM (SELECT DISTINCT * FROM group_patients))
UNION ALL SELECT 'repeated_number_rows',
  (SELECT count(*) FROM patient_numbers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_numbers))
"""

NATIONAL_NUMBER_FORMAT_SQL = """
SELECT patient_id, number, source_type,
       CASE WHEN regexp_full_match(replace(number, ' ', ''), '[0-9]{10}') THEN 'spaces'
            ELSE 'malformed' END AS issue
FROM patient_numbers
WHERE number_group_id = 120 AND NOT coalesce(regexp_full_match(number, '[0-9]{10}'), false)
"""

FINDINGS_PER_MESSAGE_SQL = f"""
WITH {FINDINGS_CTE}
SELECT category, message, count(*) AS findings, count(DISTINCT patient_id) AS patients
FROM hits GROUP BY category, message
"""

HOSPITAL_FINDING_RATES_SQL = f"""
WITH {FINDINGS_CTE},
t AS (SELECT hospital, count(DISTINCT patient_id) AS traced_patients FROM traced GROUP BY hospital),
f AS (SELECT hospital, count(DISTINCT patient_id) AS n FROM hits
      WHERE message NOT IN ('Auto filled month and day', 'Auto filled day') GROUP BY hospital)
SELECT t.hospital, t.traced_patients, coalesce(f.n, 0) AS patients_with_findings,
       coalesce(f.n, 0) / t.traced_patients AS rate
FROM t LEFT JOIN f ON f.hospital IS NOT DISTINCT FROM t.hospital
"""

REPLY_FILE_STATS_SQL = f"""
WITH {REPLY_RECORDS_CTE}, {LATEST_SNAPSHOT_CTE},
acc AS (SELECT file_name, line_no, nullif(fields[2], '') AS record_id FROM records WHERE field_count >= 56),
rep AS (SELECT record_id FROM acc WHERE record_id IS NOT NULL
        GROUP BY record_id HAVING count(*) > 1),
a AS (SELECT file_name,
             count(*) FILTER (WHERE record_id IN (SELECT patient_id FROM snap)) AS matched,
             count(*) FILTER (WHERE record_id IS NULL
                              OR record_id NOT IN (SELECT patient_id FROM snap
                                                   WHERE patient_id IS NOT NULL)) AS unmatched,
             count(*) FILTER (WHERE record_id IN (SELECT record_id FROM rep)) AS repeated
      FROM acc GROUP BY file_name),
r AS (SELECT file_name, count(*) AS records, count(*) FILTER (WHERE field_count < 56) AS rejected
      FROM records GROUP BY file_name),
l AS (SELECT l.file_name, count(*) AS lines,
             count(*) FILTER (WHERE l.line_no > b.lo AND l.line_no < b.hi
                              AND regexp_matches(l.line, '^\\s*$')) AS blank_lines,
             arg_max(CASE WHEN regexp_full_match(split_part(l.line, ',', 2), '[+-]?[0-9]+')
                          THEN TRY_CAST(split_part(l.line, ',', 2) AS BIGINT) END, l.line_no)
               AS trailer_count
      FROM lines l JOIN bounds b USING (file_name) GROUP BY l.file_name)
SELECT l.file_name, l.lines, l.blank_lines, coalesce(r.records, 0) AS records,
       coalesce(r.rejected, 0) AS rejected, coalesce(a.matched, 0) AS matched,
       coalesce(a.unmatched, 0) AS unmatched, coalesce(a.repeated, 0) AS repeated,
       CAST(l.trailer_count AS BIGINT) AS trailer_count
FROM l LEFT JOIN r USING (file_name) LEFT JOIN a USING (file_name)
"""

UNANSWERED_PATIENTS_SQL = f"""
WITH {REPLY_FIELDS_CTE}, {LATEST_SNAPSHOT_CTE}
SELECT CAST(patient_id AS BIGINT) AS patient_id, nhs_no, first_name, last_name, hospital
FROM one_per_patient
WHERE patient_id NOT IN (SELECT record_id FROM proj WHERE record_id IS NOT NULL)
"""

TRACE_CODE_COUNTS_SQL = f"""
WITH {REPLY_FIELDS_CTE}, {LATEST_SNAPSHOT_CTE}
SELECT file_name, trace_code, count(*) AS records,
       count(*) FILTER (WHERE record_id IN (SELECT patient_id FROM snap
                                            WHERE patient_id IS NOT NULL)) AS matched
FROM proj GROUP BY file_name, trace_code
"""
