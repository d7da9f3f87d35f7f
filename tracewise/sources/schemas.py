"""Declared schemas of the registry, the audit snapshots and the raw reply."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
_D, _B, _TS = T.DateType(), T.BooleanType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARE_GROUPS = _struct(("id", _I), ("name", _S), ("type", _S))
PATIENTS = _struct(("id", _L), ("test", _B))
GROUP_PATIENTS = _struct(("patient_id", _L), ("group_id", _I))
PATIENT_NUMBERS = _struct(("patient_id", _L), ("number", _S), ("number_group_id", _I),
                          ("source_type", _S), ("created_date", _TS))
PATIENT_DEMOGRAPHICS = _struct(("patient_id", _L), ("first_name", _S), ("last_name", _S),
                               ("date_of_birth", _D), ("date_of_death", _D), ("gender", _I),
                               ("source_type", _S), ("modified_user_id", _I),
                               ("modified_date", _TS))
PATIENT_ADDRESSES = _struct(("patient_id", _L), ("postcode", _S), ("source_type", _S),
                            ("modified_date", _TS))

# The eleven text columns of an audit snapshot, in export order.
SNAPSHOT_COLUMNS = ["patient_id", "nhs_no", "chi_no", "hsc_no", "first_name", "last_name",
                    "birth_date", "death_date", "gender", "postcode", "hospital"]
SNAPSHOT_TEXT = _struct(*[(c, _S) for c in SNAPSHOT_COLUMNS])
AUDIT_SNAPSHOTS = _struct(*[(c, _S) for c in SNAPSHOT_COLUMNS], ("run_date", _D))

TRACE_RESPONSE_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

TRACE_RESPONSE_FILES = _struct(("file_name", _S), ("content", _S))

REVIEW_OUTCOMES = _struct(("patient_id", _L), ("category", _S), ("message", _S), ("registry_value", _S),
                          ("traced_value", _S), ("run_date", _D), ("decision", _S))

# The six registry tables and the column holding each one's patient key.
REGISTRY = {
    "care_groups": (CARE_GROUPS, "id"),
    "patients": (PATIENTS, "id"),
    "group_patients": (GROUP_PATIENTS, "patient_id"),
    "patient_numbers": (PATIENT_NUMBERS, "patient_id"),
    "patient_demographics": (PATIENT_DEMOGRAPHICS, "patient_id"),
    "patient_addresses": (PATIENT_ADDRESSES, "patient_id"),
}

ALL_TABLES = {
    **{name: schema for name, (schema, _) in REGISTRY.items()},
    "audit_snapshots": AUDIT_SNAPSHOTS,
    "trace_response_lines": TRACE_RESPONSE_LINES,
    "trace_response_files": TRACE_RESPONSE_FILES,
    "review_outcomes": REVIEW_OUTCOMES,
}

# The cohort extract: snapshot columns with their registry types.
COHORT = _struct(("patient_id", _L), ("nhs_no", _S), ("chi_no", _S), ("hsc_no", _S),
                 ("first_name", _S), ("last_name", _S), ("birth_date", _D),
                 ("death_date", _D), ("gender", _I), ("postcode", _S), ("hospital", _S))
