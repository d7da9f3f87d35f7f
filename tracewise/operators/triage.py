"""Ranking findings by how likely they are genuine registry errors.

Reviewers decide for each finding of a run whether the registry was wrong
or the finding a false alarm.  A logistic regression learns from all of
these decisions, by what a finding says and how its two values differ, and
scores the findings of the latest run; open findings are never taken for
false alarms.

A patient's findings resemble each other from run to run.  So patients are
split in two halves, each half is scored by the model trained on the other,
and quality is measured the same way.

Autofill notices are not discrepancies and are not scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions import AUTOFILL_DAY, AUTOFILL_MONTH_AND_DAY
from tracewise.operators import reconcile as rec
from tracewise.operators.audit import number_rows

CATEGORICAL = ["category", "message"]
NUMERIC = ["registry_missing", "edit_share", "length_gap", "case_only", "spacing_only", "same_digits"]
GENUINE, FALSE_ALARM = "genuine", "false alarm"
MOST_ITERATIONS = 500


class NotConverged(RuntimeError):
    """The regression did not settle; its scores would mean little."""


def _autofill() -> Column:
    return F.col("message").isin(AUTOFILL_MONTH_AND_DAY, AUTOFILL_DAY)


def discrepancies(findings: DataFrame) -> DataFrame:
    """Findings but for autofill notices."""
    return findings.where(~_autofill()).select(*rec.FINDING_COLUMNS)


def reviewed_findings(outcomes: DataFrame) -> DataFrame:
    """Decided findings of past runs with ``label`` 1 if genuine, 0 if a false alarm.

    A finding reviewed twice counts twice; undecided ones are left out.
    """
    decided = outcomes.where(F.col("decision").isin(GENUINE, FALSE_ALARM) & ~_autofill())
    return decided.select(*rec.FINDING_COLUMNS, (F.col("decision") == GENUINE).cast("double").alias("label"))


def _squash(c: Column) -> Column:
    return F.regexp_replace(c, r"\s", "")


def finding_features(findings: DataFrame) -> DataFrame:
    """What a finding says, how its values differ, and the half its patient is in."""
    r, t = (F.coalesce(F.col(c), F.lit("")) for c in ("registry_value", "traced_value"))
    longer = F.greatest(F.length(r), F.length(t), F.lit(1))
    return findings.select(
        "*",
        F.col("registry_value").isNull().cast("double").alias("registry_missing"),
        (F.levenshtein(r, t) / longer).alias("edit_share"),
        (F.abs(F.length(r) - F.length(t)) / longer).alias("length_gap"),
        ((F.upper(r) == F.upper(t)) & (r != t)).cast("double").alias("case_only"),
        ((_squash(r) == _squash(t)) & (r != t)).cast("double").alias("spacing_only"),
        (F.regexp_replace(r, "[^0-9]", "") == F.regexp_replace(t, "[^0-9]", ""))
        .cast("double").alias("same_digits"),
        F.pmod(F.xxhash64("patient_id"), F.lit(2)).alias("half"))


def triage_pipeline() -> Pipeline:
    """Feature encoding and a regularised logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MOST_ITERATIONS,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_triage_models(labelled: DataFrame) -> list[PipelineModel]:
    """For each half of the patients, a model trained on the other half."""
    features = finding_features(labelled).persist()
    try:
        kinds = {(r.half, r.label) for r in features.select("half", "label").distinct().collect()}
        if len(kinds) < 4:
            raise ValueError("past runs need decided findings of both kinds in both halves of the patients")
        models = [triage_pipeline().fit(features.where(F.col("half") != half)) for half in (0, 1)]
    finally:
        features.unpersist()
    if any(m.stages[-1].summary.totalIterations >= MOST_ITERATIONS for m in models):
        raise NotConverged(f"no stable weights after {MOST_ITERATIONS} iterations")
    return models


def score_findings(models: list[PipelineModel], findings: DataFrame) -> DataFrame:
    """Findings with MLlib's prediction columns, each from the model that did not see the patient."""
    features = finding_features(findings)
    return reduce(DataFrame.unionByName, (
        model.transform(features.where(F.col("half") == half)) for half, model in enumerate(models)))


def held_out_auc(labelled: DataFrame) -> float:
    """Area under the ROC curve, each patient scored by the model trained on others."""
    scored = score_findings(train_triage_models(labelled), labelled)
    return BinaryClassificationEvaluator(labelCol="label",
                                         rawPredictionCol="rawPrediction").evaluate(scored)


def rank_findings(models: list[PipelineModel], findings: DataFrame) -> DataFrame:
    """Findings with ``score`` (probability the registry is wrong) and
    ``priority`` (1 = review first).

    Priorities come from the same range-partitioned numbering as request
    batches, so no single task sorts every finding.
    """
    scored = score_findings(models, findings).select(
        *rec.FINDING_COLUMNS,
        vector_to_array(F.col("probability"))[1].alias("score"))
    order = scored.withColumn("_order", -F.col("score"))
    numbered = number_rows(order, ["_order", *rec.FINDING_COLUMNS])
    return numbered.select(*rec.FINDING_COLUMNS, "score",
                           F.col("position").alias("priority")).drop("_order")
