"""Model jobs: category from the description, SLA breach risk of open incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import clean, history, lifecycle, models
from ticketlake.operators.fact import latest_fact_rows
from ticketlake.plans._sql import gold_cte
from ticketlake.plans.pipeline import AS_OF, fact_rows
from ticketlake.session import new_work_dir, prepare
from ticketlake.sources.tables import FACT_INCIDENTS, INCIDENT_RECORDS, read_table


def incident_category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predict the category of held-out incidents; the fitted model is kept."""
    prepare(spark)
    silver = clean.bronze_to_silver(read_table(spark, base, INCIDENT_RECORDS))
    model_path = new_work_dir(spark, "category_model")
    return models.classify_held_out(silver, model_path)


def category_model_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Retrain the category model every month and put it live only if it beats the live one."""
    prepare(spark)
    silver = clean.bronze_to_silver(read_table(spark, base, INCIDENT_RECORDS))
    registry = lifecycle.ModelRegistry(spark, new_work_dir(spark, "category_models"))
    return lifecycle.monthly_versions(silver, registry, lifecycle.months_between("2024-02", "2024-06"))


def sla_breach_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Breach probability of every open incident in the warehouse table.

    Trained on incidents whose first closure is known from the landed
    history, labelled by their resolution time against the priority's target.
    """
    prepare(spark)
    records = read_table(spark, base, INCIDENT_RECORDS)
    silver = clean.bronze_to_silver(records)
    resolved = history.resolution_times(history.dated_versions(records), silver)
    training = models.sla_training_rows(resolved, fact_rows(spark, base))
    model = models.save_and_reload(models.train_sla_model(training), new_work_dir(spark, "sla_model"))
    warehouse = latest_fact_rows(read_table(spark, base, FACT_INCIDENTS))
    return models.score_open_incidents(model, warehouse, AS_OF).where(F.col("incident_id").isNotNull())


def sla_compliance_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """Share of closed incidents whose first closure came after the priority's target."""
    prepare(spark)
    records = read_table(spark, base, INCIDENT_RECORDS)
    silver = clean.bronze_to_silver(records, columns=("sys_created_on", "priority"))
    resolved = history.resolution_times(history.dated_versions(records), silver)
    return models.sla_compliance(resolved, fact_rows(spark, base, columns=("sys_created_on", "priority")))


_TARGETS = " ".join(f"WHEN '{k}' THEN {v}" for k, v in models.SLA_TARGET_HOURS.items())
SLA_COMPLIANCE_BY_PRIORITY_SQL = f"""WITH {gold_cte()}, c AS (SELECT sys_id, min(sys_updated_on) AS first_closed_at
  FROM typed WHERE sys_id IS NOT NULL AND sys_updated_on IS NOT NULL AND state = 7 GROUP BY 1),
t AS (SELECT g.priority_label, CASE g.priority_label {_TARGETS} END AS target,
  (epoch_us(c.first_closed_at) - epoch_us(g.created_at)) / 3600000000.0 AS hours
  FROM c JOIN gold g ON g.incident_id = c.sys_id WHERE g.created_at IS NOT NULL)
SELECT priority_label, CAST(max(target) AS DOUBLE) AS sla_target_hours, CAST(count(*) AS BIGINT) AS closed_incidents,
  CAST(count(*) FILTER (WHERE hours > target) AS BIGINT) AS breached,
  count(*) FILTER (WHERE hours > target) * 100.0 / count(*) AS breach_pct
FROM t WHERE target IS NOT NULL GROUP BY 1"""
