"""Monthly versions of the category model, of which the best stays live.

At the start of a month a new version learns from everything created before it.
When the month is over, the new and the live version are both judged on the
incidents created in it, and the new one goes live only if it gets more right.

``ModelRegistry`` keeps every version with its figures.  A version is registered
by one small file that is written after the model, so a run that stops half-way
leaves no half-saved version, and the next run goes on after the last month.

Layout under the registry's root::

    models/<month>-<attempt>/    fitted pipelines
    versions/<month>.json        figures, folder of the model, version live afterwards
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.models import fit_category_model, labelled_descriptions, save_and_reload, with_category
from ticketlake.sources.files import matches, read_text, write_new_text

REPORT_SCHEMA = (
    "month string, trained_incidents bigint, scored_incidents bigint, new_accuracy double, live_accuracy double, live_version string"
)


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> list[dict]:
        """Every judged month in order; one small file each."""
        return [json.loads(read_text(self.spark, path)) for path in matches(self.spark, f"{self.root}/versions/*.json")]

    def save(self, month: str, model: PipelineModel) -> tuple[str, PipelineModel]:
        """Store a fitted model; returns its folder and the stored copy."""
        folder = f"models/{month}-{uuid.uuid4().hex[:8]}"
        return folder, save_and_reload(model, f"{self.root}/{folder}")

    def register(self, entry: dict) -> None:
        if not write_new_text(self.spark, f"{self.root}/versions/{entry['month']}.json", json.dumps(entry)):
            raise RuntimeError(f"another run has already registered {entry['month']}")

    def load(self, month: str) -> PipelineModel:
        """The version that was trained for ``month``."""
        entry = json.loads(read_text(self.spark, f"{self.root}/versions/{month}.json"))
        if entry["model"] is None:
            raise LookupError(f"no version was trained for {month}")
        return PipelineModel.load(f"{self.root}/{entry['model']}")

    def live_version(self) -> str | None:
        entries = self.entries()
        return entries[-1]["live_version"] if entries else None

    def live(self) -> PipelineModel | None:
        """The live version, for scoring new incidents with ``predict_categories``."""
        month = self.live_version()
        return self.load(month) if month else None


def months_between(first: str, last: str) -> list[str]:
    """Months ``yyyy-MM`` from ``first`` to ``last``."""
    (y, m), (last_y, last_m) = (map(int, month.split("-")) for month in (first, last))
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(y * 12 + m - 1, last_y * 12 + last_m)]


def _start(month: str, later: int = 0):
    year, number = map(int, month.split("-"))
    n = year * 12 + number - 1 + later
    return F.lit(date(n // 12, n % 12 + 1, 1)).cast("timestamp")


def judge_month(rows: DataFrame, registry: ModelRegistry, month: str) -> dict:
    """Train, judge and register the version of one month."""
    training = rows.where(F.col("sys_created_on") < _start(month))
    fresh = rows.where((F.col("sys_created_on") >= _start(month)) & (F.col("sys_created_on") < _start(month, 1)))
    trained = training.count()
    before = registry.live_version()
    folder, new = registry.save(month, fit_category_model(training.select("short_description", "label_text"))) if trained else (None, None)
    live = registry.live()
    judged = fresh
    for name, model in (("_new", new), ("_live", live)):
        judged = with_category(model, judged, name) if model else judged.withColumn(name, F.lit(None).cast("string"))
    scored, new_right, live_right = judged.agg(
        F.count(F.lit(1)), F.count_if(F.col("_new") == F.col("label_text")), F.count_if(F.col("_live") == F.col("label_text"))
    ).first()
    wins = new is not None and (live is None or new_right > live_right)
    entry = {
        "month": month,
        "trained_incidents": trained,
        "scored_incidents": scored,
        "new_accuracy": new_right / scored if new and scored else None,
        "live_accuracy": live_right / scored if live and scored else None,
        "live_version": month if wins else before,
        "model": folder,
    }
    registry.register(entry)
    return entry


def monthly_versions(silver: DataFrame, registry: ModelRegistry, months: list[str]) -> DataFrame:
    """One row per month with the figures of its version; months already judged are not judged again."""
    rows = labelled_descriptions(silver, "sys_created_on").where(F.col("sys_created_on").isNotNull())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    known = {entry["month"]: entry for entry in registry.entries()}
    report = [known.get(month) or judge_month(rows, registry, month) for month in months]
    rows.unpersist()
    columns = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return silver.sparkSession.createDataFrame([tuple(entry[c] for c in columns) for entry in report], REPORT_SCHEMA)
