"""No-show risk: held-out quality, no leakage of the outcome, a kept model."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from leadlens import reports as R
from leadlens.plans import risk
from leadlens.sources.tables import Lake




def test_scores_are_probabilities_with_quality(spark, scratch_dir):
    folder = data_dir("sf0.1")
    scores = R.no_show_risk(spark, folder, out=scratch_dir)
    lake = Lake(spark, folder)
    labels = risk.labelled_evaluations(lake.appointments).select("appointment_id", "label", "day")
    j = scores.join(labels, "appointment_id")
    s = j.agg(F.min("no_show_probability").alias("lo"), F.max("no_show_probability").alias("hi"),
              F.avg("no_show_probability").alias("p"), F.avg("label").alias("y"),
              F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"),
              F.min("day").alias("first"), F.max("day").alias("last")).first()
    assert scores.count() == s["n"] == scores.select("appointment_id").distinct().count()
    assert 0.0 <= s["lo"] and s["hi"] <= 1.0
    assert s["pos"] >= 100 and s["n"] - s["pos"] >= 100
    assert abs(s["p"] - s["y"]) <= 0.08
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="no_show_probability") \
        .evaluate(j.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.62
    kept = os.listdir(os.path.join(scratch_dir, "models", "no_show"))
    assert len(kept) == 1


def test_outcomes_after_the_booking_are_not_features(spark):
    lake = Lake(spark, data_dir("sf0.01"))
    every = risk.labelled_evaluations(lake.appointments)
    middle = every.select(F.expr("percentile_approx(unix_date(to_date(booked_at)), 0.5)").alias("day")).first()["day"]
    moment = F.date_from_unix_date(F.lit(middle))
    booked = every.where((F.to_date("booked_at") <= moment) & (F.to_date("start_date") >= moment))
    ids = [r["appointment_id"] for r in booked.select("appointment_id").collect()]
    assert len(ids) >= 20
    # Turn around every outcome from that day on, those of the rows themselves, too.
    turned = lake.appointments.withColumn("status_id", F.when(
        (F.to_date("start_date") >= moment) & F.col("status_id").isin(5, 6, 8),
        F.when(F.col("status_id") == 5, 6).otherwise(5)).otherwise(F.col("status_id")))

    def features(appointments, of=F.col("appointment_id").isin(ids)):
        outcomes = risk.labelled_evaluations(appointments)
        found = risk.features(outcomes.where(of), outcomes, appointments, lake.deals).drop("label")
        return sorted(tuple(r) for r in found.collect())

    assert features(lake.appointments) == features(turned)
    later = F.to_date("booked_at") > F.date_add(moment, 5)
    assert features(lake.appointments, later) != features(turned, later)


def test_rates_count_the_days_before_a_booking(spark):
    rows = spark.createDataFrame(
        [("a", "2024-01-01", "2024-01-02", 1.0), ("a", "2024-01-02", "2024-01-05", 0.0), ("b", "2024-01-03", "2024-01-03", 1.0),
         ("a", "2024-01-03", "2024-01-04", 1.0), ("a", "2024-01-06", "2024-01-07", 0.0), ("a", None, "2024-01-01", 0.0)],
        "tenant string, booked_at string, start_date string, label double")
    got = risk.earlier_outcomes(rows, rows, ["tenant"], "t").collect()
    got = {(r["tenant"], str(r["asked"])): (r["t_m"] or 0, r["t_n"] or 0) for r in got}
    assert got["a", "2024-01-01"] == (0, 0) and got["a", "2024-01-02"] == (0, 1)
    assert got["a", "2024-01-03"] == (1, 2) and got["a", "2024-01-06"] == (2, 4)
    assert got["b", "2024-01-03"] == (0, 0)


def test_steps_read_evaluations_that_were_classified_once(spark, monkeypatch):
    lake = Lake(spark, data_dir("sf0.01"))
    features, read = risk.features, []

    def noted(rows, outcomes, appointments, deals):
        read.append({*rows.inputFiles(), *outcomes.inputFiles()})
        return features(rows, outcomes, appointments, deals)

    monkeypatch.setattr(risk, "features", noted)
    assert risk.train_and_score(lake.appointments, lake.deals).scores.count()
    assert read[0] and not read[0] & set(lake.appointments.inputFiles())
