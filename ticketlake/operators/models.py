"""Models on the incident data: category from text, SLA breach risk.

Both are Spark ML pipelines, so features are built and models trained on the
executors (tokenising, hashing and the optimiser's gradient sums are
distributed); model size is fixed by parameters (hash width, classes), not by
the data.  Fitted pipelines are saved so that new incidents can be scored
without retraining.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.derived import as_of_micros

CATEGORIES = ("inquiry", "software", "hardware", "network", "database")
HASH_FEATURES = 1 << 16

# Resolution targets in hours by priority label; a parameter of the SLA model.
SLA_TARGET_HOURS = {"Critical": 4.0, "High": 24.0, "Moderate": 72.0, "Low": 120.0, "Planning": 240.0}


def category_label(category: str = "category"):
    """Trimmed, lower-cased category when it is one of the five known ones."""
    c = F.lower(F.trim(F.col(category)))
    return F.when(c.isin(list(CATEGORIES)), c)


def held_out(key: str = "sys_id"):
    """Incidents kept out of training: keys ending in 0 or 8."""
    return F.substring(F.col(key), -1, 1).isin("0", "8")


def category_pipeline() -> Pipeline:
    """Words of the description -> word presence -> multinomial logistic regression.

    Only letters form words: asset tags and numbers (``PC-606565``) name one
    machine and say nothing about the category.  Presence, not counts, since
    descriptions are short.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="short_description", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=20, regParam=0.001),
        ]
    )


def labelled_descriptions(silver: DataFrame, *keep: str) -> DataFrame:
    """(short_description, label_text) of the incidents that have both, and the columns in ``keep``."""
    rows = silver.select("short_description", category_label().alias("label_text"), *keep)
    return rows.where(F.col("label_text").isNotNull() & F.col("short_description").isNotNull())


def train_category_model(silver: DataFrame) -> PipelineModel:
    """The category model of the incidents that are not held out."""
    return fit_category_model(labelled_descriptions(silver.where(~held_out())))


def fit_category_model(rows: DataFrame) -> PipelineModel:
    """Fitted (label index, text model) pipeline over labelled descriptions."""
    labels = StringIndexer(inputCol="label_text", outputCol="label").fit(rows)
    # The optimiser passes over the training rows many times: keep them cached.
    training = labels.transform(rows).persist()
    text_model = category_pipeline().fit(training)
    training.unpersist()
    return PipelineModel(stages=[labels, *text_model.stages])


def predict_categories(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """(sys_id, predicted_category) for incidents with a description."""
    return with_category(model, incidents.where(F.col("short_description").isNotNull())).select("sys_id", "predicted_category")


def with_category(model: PipelineModel, rows: DataFrame, name: str = "predicted_category") -> DataFrame:
    """``rows`` with the category that the model predicts from their description."""
    labels, text_stages = model.stages[0], model.stages[1:]
    to_text = IndexToString(inputCol="prediction", outputCol=name, labels=labels.labels)
    return PipelineModel(stages=[*text_stages, to_text]).transform(rows).select(*rows.columns, name)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Persist a fitted pipeline and score with the stored copy.

    The stored copy carries no training summary, which keeps the scoring
    closure free of session state.
    """
    model.write().save(path)
    return PipelineModel.load(path)


def classify_held_out(silver: DataFrame, model_path: str) -> DataFrame:
    """Train on the labelled incidents outside the held-out set, predict it."""
    model = save_and_reload(train_category_model(silver), model_path)
    return predict_categories(model, silver.where(held_out()))


def with_target(fact: DataFrame, targets: dict = SLA_TARGET_HOURS) -> DataFrame:
    """Fact rows with their SLA target, null where the priority has none."""
    target = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(v))])
    return fact.withColumns(
        {
            "sla_target_hours": F.try_element_at(target, F.col("priority_label")),
            "category_key": F.coalesce(F.col("category"), F.lit("Unknown")),
        }
    )


def sla_features(fact: DataFrame, targets: dict = SLA_TARGET_HOURS) -> DataFrame:
    """Fact rows with their SLA target (rows without a target are dropped)."""
    return with_target(fact, targets).where(F.col("sla_target_hours").isNotNull())


def sla_compliance(resolved: DataFrame, fact: DataFrame, targets: dict = SLA_TARGET_HOURS) -> DataFrame:
    """Per priority label with a target: closed incidents, breaches, breach share.

    ``resolved`` holds (sys_id, resolution_hours) to first closure; the label
    is the incident's current one in ``fact``.
    """
    rows = sla_features(fact.select("incident_id", "priority_label", "category"), targets).join(
        resolved.select(F.col("sys_id").alias("incident_id"), "resolution_hours"), "incident_id"
    )
    breached = F.col("resolution_hours") > F.col("sla_target_hours")
    return rows.groupBy("priority_label").agg(
        F.max("sla_target_hours").alias("sla_target_hours"),
        F.count(F.lit(1)).alias("closed_incidents"),
        F.count_if(breached).alias("breached"),
    ).withColumn("breach_pct", F.col("breached") * 100.0 / F.col("closed_incidents"))


def sla_pipeline() -> Pipeline:
    """Priority, urgency, impact, category and the time already open -> logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["priority_label", "category_key"], outputCols=["p_idx", "c_idx"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["p_idx", "c_idx"], outputCols=["p_vec", "c_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["p_vec", "c_vec", "urgency_f", "impact_f", "open_share"], outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="breached", maxIter=50, regParam=0.01),
        ]
    )


def _numeric(df: DataFrame) -> DataFrame:
    return df.withColumn("urgency_f", F.coalesce(F.col("urgency").cast("double"), F.lit(0.0))).withColumn(
        "impact_f", F.coalesce(F.col("impact").cast("double"), F.lit(0.0))
    )


#: Moments at which closed incidents are looked back on, as parts of their target.
OPEN_SHARES = (0.0, 0.2, 0.4, 0.6, 0.8)


def sla_training_rows(resolved: DataFrame, fact: DataFrame, targets: dict = SLA_TARGET_HOURS) -> DataFrame:
    """Closed incidents as they stood at several moments while still open.

    Each row tells how much of the target had passed (``open_share``) and
    whether closure came after the target in the end.  An incident closed after
    a third of its target counts at the first moments only, so the model learns
    how likely a breach is given the time already open.
    """
    labelled = sla_features(fact, targets).join(
        resolved.select(F.col("sys_id").alias("incident_id"), "resolution_hours"), "incident_id"
    )
    moments = _numeric(labelled).withColumn("open_share", F.explode(F.array(*map(F.lit, OPEN_SHARES))))
    still_open = F.col("resolution_hours") > F.col("open_share") * F.col("sla_target_hours")
    return moments.where(still_open | (F.col("open_share") == 0)).withColumn(
        "breached", (F.col("resolution_hours") > F.col("sla_target_hours")).cast("double")
    )


def train_sla_model(training: DataFrame) -> PipelineModel:
    return sla_pipeline().fit(training)


def score_open_incidents(model: PipelineModel, fact: DataFrame, as_of: datetime, targets: dict = SLA_TARGET_HOURS) -> DataFrame:
    """Breach probability for every open incident at ``as_of``, given the time it has been open.

    An incident open longer than its target has breached (probability 1).
    Without a creation time, or a target for its priority, nothing can be said
    and the probability is null.
    """
    open_rows = fact.where(~F.col("state_label").eqNullSafe("Closed"))
    open_hours = (F.lit(as_of_micros(as_of)) - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    share = open_hours / F.col("sla_target_hours")
    rows = _numeric(with_target(open_rows, targets)).withColumn("open_share", F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)))
    scored = model.transform(rows.withColumn("priority_label", F.coalesce("priority_label", F.lit("Unknown"))))
    model_p = vector_to_array("probability").getItem(1)
    probability = F.when(share > 1, F.lit(1.0)).when(share.isNotNull(), model_p)
    return scored.select(
        "incident_id",
        "priority_label",
        "sla_target_hours",
        open_hours.alias("open_hours"),
        probability.alias("breach_probability"),
        (probability >= 0.5).alias("predicted_breach"),
    )
