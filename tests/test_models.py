"""Held-out quality of the two models."""

from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sparkcheck import data_dir
from ticketlake.operators import clean, history, models
from ticketlake.plans import models as model_jobs
from ticketlake.plans import pipeline
from ticketlake.sources.tables import INCIDENT_RECORDS, read_table


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_category_classifier_beats_the_bar_on_held_out_incidents(spark, dataset):
    base = data_dir(dataset)
    predicted = model_jobs.incident_category_classifier(spark, base)
    silver = pipeline.silver_rows(spark, base)
    labelled = predicted.join(silver.select("sys_id", models.category_label().alias("y")), "sys_id").where("y is not null")
    accuracy = labelled.agg(F.avg((F.col("y") == F.col("predicted_category")).cast("double"))).first()[0]
    assert accuracy >= 0.70
    held_out = silver.where(models.held_out() & F.col("short_description").isNotNull()).count()
    assert predicted.count() == held_out
    assert {r[0] for r in predicted.select("predicted_category").distinct().collect()} <= set(models.CATEGORIES)


def test_sla_model_ranks_breaches_above_chance(spark, scratch):
    base = data_dir("sf0.01")
    records = read_table(spark, base, INCIDENT_RECORDS)
    silver = clean.bronze_to_silver(records)
    resolved = history.resolution_times(history.dated_versions(records), silver)
    rows = models.sla_training_rows(resolved, pipeline.fact_rows(spark, base))
    train = rows.where(~models.held_out("incident_id"))
    test = rows.where(models.held_out("incident_id"))
    model = models.save_and_reload(models.train_sla_model(train), f"{scratch}/sla")
    auc = BinaryClassificationEvaluator(labelCol="breached", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    assert auc > 0.55


def test_sla_scores_every_open_incident_with_a_target(spark):
    base = data_dir("sf0.001")
    scored = model_jobs.sla_breach_prediction(spark, base)
    stats = scored.agg(
        F.min("breach_probability"), F.max("breach_probability"),
        F.count_if((F.col("open_hours") > F.col("sla_target_hours")) & (F.col("breach_probability") != 1.0)),
    ).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == 0
    assert scored.select("incident_id").distinct().count() == scored.count()


def test_breach_grows_likelier_the_longer_an_incident_is_open(spark, scratch):
    base = data_dir("sf0.01")
    records = read_table(spark, base, INCIDENT_RECORDS)
    resolved = history.resolution_times(history.dated_versions(records), clean.bronze_to_silver(records))
    fact = pipeline.fact_rows(spark, base)
    model = models.save_and_reload(models.train_sla_model(models.sla_training_rows(resolved, fact)), f"{scratch}/open")
    as_of, target = datetime(2024, 7, 1), models.SLA_TARGET_HOURS["Low"]
    one = fact.where("priority_label = 'Low' and state_label = 'New'").first().asDict()
    # One incident as it would stand after different times open, one without a creation time, one without a target.
    made = [one | {"incident_id": str(i), "created_at": as_of - timedelta(hours=s * target) if s else None}
            for i, s in enumerate([0.05, 0.5, 0.95, 1.5, None])]
    made.append(made[0] | {"incident_id": "5", "priority_label": "Unknown"})
    rows = spark.createDataFrame([tuple(r.values()) for r in made], fact.schema)
    found = {r.incident_id: r.breach_probability for r in models.score_open_incidents(model, rows, as_of).collect()}
    assert 0 < found["0"] < found["1"] < found["2"] < found["3"] == 1.0
    assert found["4"] is None and found["5"] is None
