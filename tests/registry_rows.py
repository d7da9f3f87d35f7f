"""Small hand-built registry tables for unit tests.

All patients, numbers, names and postcodes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tracewise.sources import schemas

D = dt.date
T = dt.datetime

CARE_GROUPS = [
    (120, "NHS number", "OTHER"), (121, "CHI number", "OTHER"), (122, "HSC number", "OTHER"),
    (123, "Cohort A", "SYSTEM"), (141, "Cohort B", "SYSTEM"), (999, "All", "SYSTEM"),
    (200, "Alpha, Hospital", "HOSPITAL"), (201, "Beta Hospital", "HOSPITAL"),
    (202, "Gamma Hospital", "Hospital"), (203, "Delta Unit", "SATELLITE"),
]


def tables(spark, patients=None, group_patients=None, numbers=None, demographics=None,
           addresses=None, care_groups=None):
    """Registry DataFrames from row lists (each defaulting to empty)."""
    def df(rows, schema):
        return spark.createDataFrame(rows or [], schema)
    return {
        "care_groups": df(care_groups or CARE_GROUPS, schemas.CARE_GROUPS),
        "patients": df(patients, schemas.PATIENTS),
        "group_patients": df(group_patients, schemas.GROUP_PATIENTS),
        "patient_numbers": df(numbers, schemas.PATIENT_NUMBERS),
        "patient_demographics": df(demographics, schemas.PATIENT_DEMOGRAPHICS),
        "patient_addresses": df(addresses, schemas.PATIENT_ADDRESSES),
    }


def demo(pid, first, last, dob=None, dod=None, gender=1, source="MANUAL", user=1,
         modified=T(2020, 1, 1)):
    return (pid, first, last, dob, dod, gender, source, user, modified)
