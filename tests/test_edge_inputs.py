"""Inputs that are nearly valid, missing or replayed (all values are made up for the tests)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from ticketlake.functions.parsing import RAW_FIELDS, parse_code, parse_time
from ticketlake.operators import api, fact
from ticketlake.plans import pipeline

AS_OF = datetime(2024, 7, 1)


def test_a_trailing_line_break_is_neither_code_nor_time(spark):
    row = spark.range(1).select(parse_code(F.lit("3\n")), parse_time(F.lit("2024-01-01 10:00:00\n"))).first()
    assert tuple(row) == (None, None)


def test_only_whole_json_objects_with_a_result_array_are_good(spark):
    bodies = {
        '{"result": []}': 0, ' {"a": 1, "result": [{"sys_id": "x"}]} ': 1, '{"result": [{"sys_id": "x"}, 5]}': 2,
        '{"result": "[]"}': None, '{"result": []} <html>': None, '{"result": [1': None, '{"result": []},{}': None,
        "[]": None, "": None,
    }
    rows = [(i, 1, 0, 1, 200, 5, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(
        rows, "request_id long, scan_id long, sysparm_offset int, attempt int, status_code int, elapsed_ms int, body string"
    )
    got = {r["request_id"]: (r["outcome"], r["elements"]) for r in api.response_validation(pages).collect()}
    assert got == {i: ("bad_body" if n is None else "good", n) for i, n in enumerate(bodies.values())}
    flat = api.flatten_page_results(pages).groupBy("request_id").count().collect()
    assert {r[0]: r[1] for r in flat} == {i: n for i, n in enumerate(bodies.values()) if n}


def _records(spark, rows):
    """Raw versions from (sys_id, update time, batch key)."""
    fields = {f: None for f in RAW_FIELDS}
    full = [(*(fields | {"sys_id": k, "sys_updated_on": t}).values(), b, i) for i, (k, t, b) in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in fields) + ", batch_key string, record_index int")


@pytest.mark.parametrize("rows", [[("a", None, "k")], [(None, None, "k")]])
def test_silver_keeps_its_types_without_times_or_keys(spark, scratch, rows):
    _records(spark, rows).write.parquet(f"{scratch}/incident_records.parquet")
    table = pipeline.bronze_to_silver(spark, scratch)
    types = dict(table.dtypes)
    assert {types[c] for c in ("year", "month", "day", "state")} == {"int"}
    assert table.count() == sum(k is not None for k, _, _ in rows)


def fact_labels(spark):
    return spark.createDataFrame([("state", 1, None)], "code_set string, code int, label string")


def test_a_missing_label_is_unknown_for_small_and_large_lists(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 1)], "state int, priority int")
    small = fact.add_labels(rows, fact_labels(spark)).collect()
    monkeypatch.setattr(fact, "label_maps", lambda *_: None)
    assert small == fact.add_labels(rows, fact_labels(spark)).collect()
    assert small[0]["state_label"] == "Unknown"
