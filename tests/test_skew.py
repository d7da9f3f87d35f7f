"""Hot keys: joins stay exact and adaptive execution can split them."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tracewise.operators.joins import left_join_splittable
from tracewise.sources import schemas
from tracewise.sources.tables import SchemaMismatch, enforce_schema


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_splittable_left_join_equals_left_join(spark):
    left = spark.createDataFrame([(i,) for i in range(1, 50)], "patient_id bigint")
    # Patient 7 holds a third of the right side; patients above 40 have no rows.
    right = spark.createDataFrame(
        [(7, f"n{i}") for i in range(400)] + [(i % 40, f"m{i}") for i in range(800)],
        "patient_id bigint, number string")
    assert _rows(left_join_splittable(left, right, "patient_id")) == \
        _rows(left.join(right, "patient_id", "left"))


def test_hot_patient_partition_is_split(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        left = spark.range(1, 2000).select(F.col("id").alias("patient_id"))
        right = spark.range(0, 60000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1999 + 1)
            .alias("patient_id"), F.col("id").cast("string").alias("number"))
        joined = left_join_splittable(left, right, "patient_id")
        assert joined.count() == 60000
        joined.collect()
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            joined.explain()
        assert "skew=true" in buffer.getvalue()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_declared_schema_is_enforced(spark):
    good = spark.createDataFrame([(1, True)], schemas.PATIENTS)
    assert enforce_schema(good.withColumn("extra", F.lit(1)), schemas.PATIENTS).columns == \
        ["id", "test"]
    with pytest.raises(SchemaMismatch, match="test is missing"):
        enforce_schema(good.drop("test"), schemas.PATIENTS, "patients")
    with pytest.raises(SchemaMismatch, match="id is int"):
        enforce_schema(good.withColumn("id", F.col("id").cast("int")), schemas.PATIENTS)


def test_latest_run_prunes_store_partitions(spark, small_dir, tmp_path):
    from tracewise.sources import snapshots as snap
    from tracewise.sources.tables import read_table
    store = str(tmp_path / "store")
    snap.import_snapshots(read_table(spark, small_dir, "audit_snapshots"), store)
    latest = snap.snapshot_read(snap.open_store(spark, store))
    latest.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        latest.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(run_date" in buffer.getvalue()
    assert latest.count() == read_table(spark, small_dir, "audit_snapshots").where(
        F.col("run_date") == F.lit("2026-09-07").cast("date")).count()
