"""Report figures on six hand-made fact rows (clock 2024-01-31 00:00 UTC)."""

from datetime import date, datetime

import pytest

from ticketlake.operators import fact as fact_ops
from ticketlake.operators import report as rep

FACT_SCHEMA = (
    "incident_id string, incident_number string, short_description string, state int, state_label string, "
    "priority int, priority_label string, urgency int, impact int, category string, subcategory string, "
    "created_at timestamp, updated_at timestamp, incident_age_days int"
)


@pytest.fixture()
def fact(spark):
    rows = [
        ("g1", "New", "Critical", "Network", datetime(2024, 1, 30, 23, 59, 59), 0),
        ("g2", "Closed", "Critical", "Network", datetime(2024, 1, 29), 2),
        ("g3", "On Hold", "Low", None, datetime(2024, 1, 28), 3),
        ("g4", None, "Critical", "Software", datetime(2024, 1, 1), 30),
        ("g5", "In Progress", "Unknown", "Software", datetime(2023, 11, 1), 91),
        ("g6", "New", "High", "Hardware", None, None),
    ]
    full = [
        (i, i.upper(), "d", 1, s, 1, p, 1, 1, c, "s", cr, datetime(2024, 1, 30), age)
        for i, s, p, c, cr, age in rows
    ]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_headline_figures(fact):
    r = rep.headline_kpis(fact).first()
    assert (r.total_incidents, r.open_incidents, r.critical_open, r.on_hold) == (5, 4, 2, 1)
    assert r.avg_age_days == pytest.approx(25.2)


def test_trend_skips_empty_months(fact):
    assert sorted(tuple(r) for r in rep.monthly_trend(fact).collect()) == [("2023-11", 1), ("2024-01", 4)]


def test_distributions(fact):
    states = {r.state_label: (r.incidents, r.share_pct) for r in rep.state_distribution(fact).collect()}
    assert states == {k: (1, 25.0) for k in ("New", "Closed", "On Hold", "In Progress")}
    cats = [(r.category, r.incidents, r.sort_order) for r in rep.category_distribution(fact).orderBy("sort_order").collect()]
    assert cats == [("Network", 2, 1), ("Software", 2, 2)]
    prios = [(r.priority_label, r.display_label, r.incidents) for r in rep.priority_distribution(fact).orderBy("sort_order").collect()]
    assert prios == [("Low", "Low", 1), ("Critical", "Critical", 3), ("Unknown", None, 1)]


def test_age_buckets_keep_empty_and_skip_zero(fact):
    got = [r.incidents for r in rep.aging_distribution(fact).orderBy("sort_order").collect()]
    assert got == [1, 1, 0, 1, 1]
    with_zero = [r.incidents for r in rep.aging_distribution(fact, include_zero=True).orderBy("sort_order").collect()]
    assert with_zero == [2, 1, 0, 1, 1]


def test_selection_semantics(fact):
    none_selected = rep.ReportFilters(states=())
    assert rep.apply_filters(fact, none_selected).count() == 0
    with_null = rep.ReportFilters(states=("New", None))
    assert {r.incident_id for r in rep.apply_filters(fact, with_null).collect()} == {"g1", "g4"}
    ranged = rep.ReportFilters(start=date(2024, 1, 28), end=date(2024, 1, 29))
    assert {r.incident_id for r in rep.apply_filters(fact, ranged).collect()} == {"g2", "g3"}
    everything = rep.ReportFilters(require_created=False)
    assert rep.apply_filters(fact, everything).count() == 6


def test_filter_options_cascade(fact):
    got = {tuple(r) for r in rep.filter_options(fact, states=("New", "Closed"), priorities=("Critical",)).collect()}
    assert ("state", None) in got and ("priority", "Critical") in got
    assert {v for f, v in got if f == "category"} == {"Network"}


def test_age_refresh_marks_stale_rows(fact):
    rows = {r.incident_id: r for r in fact_ops.age_refresh_report(fact, datetime(2024, 1, 31)).collect()}
    assert rows["g1"].incident_age_days == 0 and not rows["g1"].age_changed
    assert rows["g6"].incident_age_days is None and not rows["g6"].age_changed
