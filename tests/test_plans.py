"""Physical plan checks: pushdown, pruning, partial aggregation, no Python UDFs."""

import contextlib
import io

import pytest

from sparkcheck import data_dir
from ticketlake.plans import batches, history, pipeline, report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_date_filter_reaches_the_scan(spark):
    plan = plan_of(report.filtered_kpis(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(created_at" in pushed[0] and "LessThan(created_at" in pushed[0]


def test_figures_read_only_the_columns_they_use(spark):
    plan = plan_of(report.dashboard_kpis(spark, data_dir("sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "short_description" not in schema and "incident_number" not in schema
    raw = plan_of(pipeline.raw_to_kpis(spark, data_dir("sf0.001")))
    assert "short_description" not in [line for line in raw.splitlines() if "ReadSchema" in line][0]


def test_newest_version_is_reduced_before_the_shuffle(spark):
    plan = plan_of(pipeline.silver_rows(spark, data_dir("sf0.001")))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")  # below the exchange in the tree


@pytest.mark.parametrize(
    "job",
    [
        pipeline.raw_to_kpis,
        pipeline.gold_fact_build,
        history.state_transitions,
        history.daily_open_backlog,
        batches.redelivered_records,
        batches.late_arrivals,
        report.state_distribution,
    ],
)
def test_core_jobs_stay_in_the_jvm(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
