"""Versions of the category model: which one is live, and that all can be loaded again."""

import pytest

from sparkcheck import data_dir
from ticketlake.operators import clean
from ticketlake.operators.lifecycle import ModelRegistry, monthly_versions, months_between
from ticketlake.operators.models import predict_categories
from ticketlake.sources.tables import INCIDENT_RECORDS, read_table

SILVER = "sys_id string, short_description string, category string, sys_created_on string"


def incidents(spark, rows):
    return spark.createDataFrame(rows, SILVER).selectExpr("* except (sys_created_on)", "cast(sys_created_on as timestamp) as sys_created_on")


def test_a_version_goes_live_only_if_it_is_better(spark, scratch):
    """Made-up tickets: in March the words change their meaning, so the March data mislead the April version."""
    usual = [("wifi down", "network"), ("disk full", "hardware")]
    swapped = [(text, label) for (text, _), (_, label) in zip(usual, reversed(usual))]
    months = {"2024-01": usual * 2, "2024-02": usual, "2024-03": swapped * 9, "2024-04": usual * 2}
    rows = [(f"{m}{i}", t, c, f"{m}-10 00:00:00") for m, texts in months.items() for i, (t, c) in enumerate(texts)]
    rows += [("n1", None, "network", "2024-01-01 00:00:00"), ("n2", "x", " ", "2024-01-01 00:00:00"), ("n3", "x", "network", None)]
    silver, registry = incidents(spark, rows), ModelRegistry(spark, scratch)
    got = [tuple(r) for r in monthly_versions(silver, registry, months_between("2024-01", "2024-05")).collect()]
    assert got == [
        ("2024-01", 0, 4, None, None, None),
        ("2024-02", 4, 2, 1.0, None, "2024-02"),
        ("2024-03", 6, 18, 0.0, 0.0, "2024-02"),
        ("2024-04", 24, 4, 0.0, 1.0, "2024-02"),
        ("2024-05", 28, 0, None, None, "2024-02"),
    ]
    new = incidents(spark, [("q", "wifi", None, None)])
    reopened = ModelRegistry(spark, scratch)
    assert predict_categories(reopened.live(), new).first().predicted_category == "network"
    assert predict_categories(reopened.load("2024-04"), new).first().predicted_category == "hardware"
    with pytest.raises(LookupError):
        reopened.load("2024-01")
    # A later run keeps the judged months and goes on after them.
    again = monthly_versions(silver, reopened, months_between("2024-04", "2024-06")).collect()
    assert [tuple(r) for r in again[:2]] == got[3:] and again[2].month == "2024-06"


def test_accuracy_on_a_whole_table(spark, scratch):
    silver = clean.bronze_to_silver(read_table(spark, data_dir("sf0.01"), INCIDENT_RECORDS))
    report = monthly_versions(silver, ModelRegistry(spark, scratch), ["2024-05"]).first()
    assert report.trained_incidents >= 500 and report.scored_incidents >= 200
    assert report.new_accuracy >= 0.7 and report.live_version == "2024-05"


def test_months():
    assert months_between("2023-11", "2024-02") == ["2023-11", "2023-12", "2024-01", "2024-02"]
