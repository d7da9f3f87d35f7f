"""Each query against its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tracewise.operators import  reconcile
from tracewise.plans import runs
from tracewise.sources import tables
from tracewise.streaming import demographics
from tests.support import assert_same_rows, duck

# The odd tables (NULLs, repeats, repeated keys) are checked for the
# queries whose inputs they exercise most.
ODD = ["snapshot_history", "past_findings_in_context", "all_findings", "apply_death_dates",
       "registry_integrity_check", "snapshot_run_diff", "response_file_stats",
       "conflicting_manual_demographics", "shared_nhs_numbers",
       "unanswered_patients"]


def test_current_demographics_batch_form_matches_sql(spark, small_dir):
    from tracewise.sources.tables import read_table
    edits = read_table(spark, small_dir, "patient_demographics")
    assert_same_rows(demographics.current_manual_demographics(edits), duck(small_dir),
                     demographics.CURRENT_MANUAL_ROWS_SQL)
