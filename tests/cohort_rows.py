"""The tracing cohort worked out row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from tests.support import duck


def cohort_rows(base_dir: str) -> list[tuple]:
    """Expected extract rows: id, three numbers, names, dates, gender, postcode, hospital."""
    con = duck(base_dir)

    def read(table, columns):
        return con.execute(f"SELECT {columns} FROM {table}").fetchall()
    real = {i for i, test in read("patients", "id, test") if test is False}
    members = {p for p, g in read("group_patients", "patient_id, group_id") if g in (123, 141) and p in real}
    hospitals = {i: name for i, name, kind in read("care_groups", "id, name, type") if kind == "HOSPITAL"}
    numbers = {kind: defaultdict(set) for kind in (120, 121, 122)}
    current: dict = {}
    for patient, number, group, source, created in read(
            "patient_numbers", "patient_id, number, number_group_id, source_type, created_date"):
        if source == "MANUAL" and group in numbers:
            numbers[group][patient].add(number)
        if group in hospitals:
            name = hospitals[group]
            # Undated first, then the newest; ties go to the smaller name, none last.
            rank = (created is not None, -created.timestamp() if created else 0, name is None, name or "")
            current[patient] = min(current.get(patient, (rank, name)), (rank, name), key=lambda x: x[0])
    people, addresses = defaultdict(set), defaultdict(set)
    for patient, source, *values in read("patient_demographics", "patient_id, source_type, first_name, last_name, "
                                         "date_of_birth, date_of_death, gender"):
        if source == "MANUAL":
            people[patient].add(tuple(values))
    for patient, source, when, postcode in read("patient_addresses", "patient_id, source_type, modified_date, postcode"):
        if source == "MANUAL" and when:
            addresses[patient].add((when, postcode))

    def plain(value):
        return value.replace(",", "") if isinstance(value, str) else value
    rows = []
    for p in members:
        newest = max((w for w, _ in addresses[p]), default=None)
        for nhs, chi, hsc, person, postcode in product(
                *(numbers[k][p] or {None} for k in (120, 121, 122)), people[p] or {(None,) * 5},
                {c for w, c in addresses[p] if w == newest} or {None}):
            rows.append(tuple(map(plain, (p, nhs, chi, hsc, *person, postcode, current.get(p, (0, None))[1]))))
    return rows
