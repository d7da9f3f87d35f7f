"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none calls back into Python.
"""

from tracewise.functions.dates import (
    AUTOFILL_DAY,
    AUTOFILL_MONTH_AND_DAY,
    repair_partial_date,
    partial_date_autofill,
    strict_iso_date,
)
from tracewise.functions.text import (
    blank_to_null,
    csv_fields,
    join_names,
    strip_commas,
    strict_int,
)

__all__ = [
    "AUTOFILL_DAY",
    "AUTOFILL_MONTH_AND_DAY",
    "repair_partial_date",
    "partial_date_autofill",
    "strict_iso_date",
    "blank_to_null",
    "csv_fields",
    "join_names",
    "strip_commas",
    "strict_int",
]
