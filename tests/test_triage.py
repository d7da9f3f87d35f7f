"""The finding triage model: quality on other patients and a complete ranking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracewise.operators import triage
from tracewise.plans import runs
from tracewise.sources.tables import read_table


def test_model_beats_chance_on_other_patients(spark, mid_dir):
    labelled = triage.reviewed_findings(read_table(spark, mid_dir, "review_outcomes"))
    assert triage.held_out_auc(labelled) > 0.6


def test_one_kind_of_decision_is_refused(spark, small_dir):
    labelled = triage.reviewed_findings(read_table(spark, small_dir, "review_outcomes"))
    with pytest.raises(ValueError, match="both kinds"):
        triage.train_triage_models(labelled.where("label = 1"))


def test_every_current_discrepancy_is_ranked_once(spark, small_dir):
    ranked = runs.finding_triage_model(spark, small_dir)
    findings = runs.all_findings(spark, small_dir).where(
        ~F.col("message").startswith("Auto filled"))
    n = findings.count()
    rows = ranked.collect()
    assert len(rows) == n
    assert sorted(r.priority for r in rows) == list(range(1, n + 1))
    by_priority = sorted(rows, key=lambda r: r.priority)
    assert all(a.score >= b.score for a, b in zip(by_priority, by_priority[1:]))
    assert all(0.0 <= r.score <= 1.0 for r in rows)
