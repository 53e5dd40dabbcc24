"""Validity periods and hours by state of many ordinary incidents and one that holds a large share of all versions."""

from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest

from ticketlake.operators import history

START = datetime(2024, 3, 1)
SCHEMA = (
    "sys_id string, sys_updated_on timestamp, batch_key string, record_index int, "
    "state int, priority int, urgency int, impact int, category string"
)


def version(key, minutes, state, category=None, batch="b1", index=0):
    return key, START + timedelta(minutes=minutes), batch, index, state, 3, None, 2, category


def ordinary(count=2500):
    return [version(f"i{n}", minute, state) for n in range(count) for minute, state in ((n, 1), (n + 90, 1 + n % 2))]


def crowded():
    """An incident that goes on for days, at times unchanged for hours, with copies and blank fields."""
    rows = [version("busy", 25 * n, None if n % 11 == 0 else 1 + n // 7 % 3, " Network " if n % 2 else "network") for n in range(300)]
    return rows + rows[::50] + [version("busy", 25 * n, 7, batch="b2") for n in range(0, 300, 40)]


def table(spark, rows):
    return spark.createDataFrame([(r[0], r[1].replace(tzinfo=timezone.utc), *r[2:]) for r in rows], SCHEMA)


def micros_of(at):
    return at and int(at.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000


def walked(rows):
    """The periods, found by a walk over each incident's versions."""
    found = []
    for key, versions in groupby(sorted(rows, key=lambda r: r[:4]), key=lambda r: r[0]):
        times = {r[1]: (*r[4:8], r[8] and r[8].strip().lower()) for r in versions}
        starts = []
        for at, fields in times.items():
            if not starts or starts[-1][1] != fields:
                starts.append((at, fields))
        ends = [at for at, _ in starts[1:]] + [None]
        found += [(key, at, end, *fields, end is None) for (at, fields), end in zip(starts, ends, strict=True)]
    return sorted(found, key=lambda r: r[:2])


def walked_hours(rows, as_of):
    """Hours by incident and state, found the same way."""
    hours = {}
    known = sorted((r for r in rows if r[4] is not None and r[1] < as_of), key=lambda r: r[:4])
    for key, versions in groupby(known, key=lambda r: r[0]):
        times = list({r[1]: r[4] for r in versions}.items())
        for (at, state), end in zip(times, [at for at, _ in times[1:]] + [None], strict=True):
            end = end or (at if state == history.CLOSED_CODE else as_of)
            hours[key, state] = hours.get((key, state), timedelta()) + (end - at)
    return {key: round(time / timedelta(hours=1), 6) for key, time in hours.items()}


SETS = pytest.mark.parametrize("rows", [ordinary(), ordinary() + crowded(), crowded(), []], ids=["ordinary", "both", "crowded", "none"])


@SETS
def test_periods_equal_a_walk_over_the_versions(spark, rows):
    found = history.validity_periods(table(spark, rows))
    micros = found.selectExpr("sys_id", "unix_micros(valid_from)", "unix_micros(valid_to)", "state", "priority", "urgency", "impact", "category", "is_current")
    assert sorted(map(tuple, micros.collect()), key=lambda r: r[:2]) == [(k, micros_of(a), micros_of(b), *rest) for k, a, b, *rest in walked(rows)]


def test_versions_of_ordinary_incidents_move_twice(spark):
    """Once to find the last row of each update time, once to bring an incident's versions together."""
    periods = history.validity_periods(table(spark, ordinary()))
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


@SETS
def test_hours_equal_a_walk_over_the_versions(spark, rows):
    as_of = START + timedelta(days=5)  # the crowded incident goes on for some hours after it
    found = history.hours_by_state(table(spark, rows), as_of.replace(tzinfo=timezone.utc))
    assert {(r.sys_id, r.state): round(r.hours, 6) for r in found.collect()} == walked_hours(rows, as_of)


def test_hours_take_one_pass_over_the_versions(spark):
    hours = history.hours_by_state(table(spark, ordinary()), datetime(2024, 7, 1))
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Union" not in plan and "Join" not in plan
