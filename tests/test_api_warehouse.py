"""The warehouse that follows the ticket API, over made-up requests and a made-up API."""

import json
import sys
from datetime import datetime, timedelta

from pyspark import cloudpickle

from ticketlake.operators import api
from ticketlake.sources import bronze, rest
from ticketlake.streaming.api import ApiWarehouse, follow_api, follow_requests

cloudpickle.register_pickle_by_value(sys.modules[__name__])

AS_OF = datetime(2024, 7, 1)
SCHEMA = (
    "request_id long, scan_id long, pipeline_name string, requested_at timestamp, sysparm_query string, "
    "sysparm_offset int, sysparm_limit int, attempt int, status_code int, body string"
)


def record(key, minute, text="t"):
    return {"sys_id": key, "short_description": text, "sys_updated_on": f"2024-06-30 10:{minute:02d}:00", "state": " 1 "}


def request(number, scan, offset, records=None, attempt=1, status=200, query="sys_updated_on>=2024-06-30 09:00:00^ORDERBYsys_updated_on", days=0):
    """One made-up request of a scan with two records a page."""
    at = datetime(2024, 6, 30, 12) + timedelta(seconds=number, days=days)
    body = json.dumps({"result": records} if records is not None else {"error": "made up"})
    return number, scan, "desk01_incidents", at, query, offset, 2, attempt, status, body


def deliver(spark, scratch, warehouse, *requests):
    """The requests arrive as one file, and the stream is started anew for it."""
    spark.createDataFrame(list(requests), SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/requests")
    follow_requests(warehouse, spark.readStream.schema(SCHEMA).parquet(f"{scratch}/requests"), f"{scratch}/stream")


def texts(warehouse):
    return {r.incident_id: r.short_description for r in warehouse.read().collect()}


def landed(spark, warehouse):
    rows = bronze.flatten_envelopes(bronze.read_envelopes(spark, warehouse.landing)).collect()
    return sorted((r.batch_key.split("-")[-2], r.record_index, r.sys_id, r.state) for r in rows)


def test_scans_count_once_they_are_complete(spark, scratch):
    warehouse = ApiWarehouse(spark, f"{scratch}/wh", AS_OF, compact_every=3)
    first = request(1, 7, 0, [record("a", 1, "old"), record("b", 2)])
    deliver(spark, scratch, warehouse, first, request(2, 7, 2, status=503), request(3, 8, 0, [record("full", 1)], query=None))
    assert texts(warehouse) == {} and warehouse.checkpoints().count() == 0
    # The retry completes the scan in a later micro-batch and after a restart; another scan fails.
    warehouse = ApiWarehouse(spark, f"{scratch}/wh", AS_OF, compact_every=3)
    last = request(4, 7, 2, [record("a", 1, "new")], attempt=2)
    deliver(spark, scratch, warehouse, last, request(5, 9, 0, [record("x", 9), record("y", 9)]), request(6, 9, 2, status=404))
    assert texts(warehouse) == {"a": "new", "b": "t"}
    files = [("7", 0, "a", " 1 "), ("7", 1, "b", " 1 "), ("7", 2, "a", " 1 ")]
    assert landed(spark, warehouse) == files
    assert [(r[0], r[1].strftime("%M")) for r in warehouse.checkpoints().collect()] == [("desk01_incidents", "02")]
    # Pages that come again change nothing, not even the last one alone; a tie goes to the later scan.
    deliver(spark, scratch, warehouse, last, first)
    deliver(spark, scratch, warehouse, last)
    deliver(spark, scratch, warehouse, request(7, 10, 0, [record("b", 2, "later scan")]), request(8, 6, 0, [record("b", 2, "earlier")]))
    assert texts(warehouse) == {"a": "new", "b": "later scan"}
    assert [f for f in landed(spark, warehouse) if f[0] == "7"] == files
    # A day later the scans that never finished are given up.
    deliver(spark, scratch, warehouse, request(9, 11, 0, [], days=2))
    waiting = spark.read.parquet(f"{scratch}/wh/waiting").where("epoch = 5")
    assert waiting.count() == 0


def test_a_scan_of_two_pipelines_lands_for_both(spark, scratch):
    warehouse = ApiWarehouse(spark, f"{scratch}/wh", AS_OF)
    other = request(2, 7, 2, [record("b", 2)])
    deliver(spark, scratch, warehouse, request(1, 7, 0, [record("a", 1), record("a", 3, "new")]), other[:2] + ("desk02_incidents",) + other[3:])
    assert texts(warehouse) == {"a": "new", "b": "t"}
    once = [("7", 0, "a", " 1 "), ("7", 1, "a", " 1 "), ("7", 2, "b", " 1 ")]
    assert landed(spark, warehouse) == sorted(once * 2)
    assert {r.pipeline_name for r in warehouse.checkpoints().collect()} == {"desk01_incidents", "desk02_incidents"}


def test_known_stops_spare_a_second_pass_over_the_bodies(spark):
    made_up = [request(1, 7, 0, [record("a", 1), record("b", 2)]), request(2, 7, 2, [record("c", 3)]), request(3, 7, 4, [record("after the stop", 4)])]
    pages = spark.createDataFrame(made_up, SCHEMA).persist()
    stops = spark.createDataFrame([(7, 2, "complete")], "scan_id long, stop_offset int, status string")
    found = api.completed_scan_elements(pages, incremental=True, stops=stops)
    asked = api.completed_scan_elements(pages, incremental=True)
    assert sorted(found.collect()) == sorted(asked.collect()) and found.count() == 3

    def passes(rows):  # over the cached pages; one of them reads the bounds in the queries only
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("InMemoryRelation")

    assert (passes(found), passes(asked)) == (2, 3)
    pages.unpersist()


class Desk:
    """Made-up ticket API that serves the records in a file, within the asked times."""

    def __init__(self, path):
        self.path = path

    def __call__(self, params):
        query = params["sysparm_query"]
        with open(self.path) as f:
            rows = sorted(json.load(f), key=lambda r: r["sys_updated_on"], reverse="DESC" in query)
        for part in query.split("^"):
            for sign, keep in ((">=", lambda t, b: t >= b), ("<=", lambda t, b: t <= b)):
                if sign in part:
                    rows = [r for r in rows if keep(r["sys_updated_on"], part.split(sign)[1])]
        start = params["sysparm_offset"]
        return 200, json.dumps({"result": rows[start:start + params["sysparm_limit"]]})


def test_live_changes_go_on_from_the_saved_checkpoint(spark, scratch):
    desk = f"{scratch}/desk.json"
    rest.register(spark, Desk(desk))

    def run(stream, *records):
        with open(desk, "w") as f:
            json.dump(records, f)
        warehouse = ApiWarehouse(spark, f"{scratch}/wh", AS_OF)
        follow_api(warehouse, "desk01_incidents", f"{scratch}/{stream}")
        return warehouse

    many = [record(f"i{n}", n) for n in range(25)]
    assert len(texts(run("one", *many))) == 25
    # The stream's own checkpoint is lost: the warehouse's goes five minutes back and finds what came late.
    warehouse = run("two", record("too early", 18), record("late", 19), record("i24", 30, "changed"))
    assert set(texts(warehouse)) == {f"i{n}" for n in range(25)} | {"late"} and texts(warehouse)["i24"] == "changed"
    assert warehouse.checkpoints().first()["checkpoint"].strftime("%M") == "30"
