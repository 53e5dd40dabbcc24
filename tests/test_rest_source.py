"""The ticket API source against canned responses (no server, no network).

The transports below are made-up API stand-ins for the test: they answer from
fixed pages and record every request.
"""

import json
import re
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle

from ticketlake.sources import rest

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Pages:
    """Serves ``total`` rows (numbers INC001...) in pages; logs requests to a file."""

    def __init__(self, total, log_path, updated=None, script=None):
        self.total = total
        self.log_path = log_path
        self.updated = updated or {}
        self.script = list(script or [])

    def __call__(self, params):
        with open(self.log_path, "a") as log:
            log.write(json.dumps(params) + "\n")
        if self.script:
            status = self.script.pop(0)
            if status != 200:
                return status, json.dumps({"error": {"message": "made-up failure"}})
        start, limit = params["sysparm_offset"], params["sysparm_limit"]
        rows = [
            {"sys_id": f"id{(i % 7)}", "number": f"INC{i + 1:03d}", "sys_updated_on": self.updated.get(i)}
            for i in range(start, min(start + limit, self.total))
        ]
        return 200, json.dumps({"result": rows})


def requests(path):
    with open(path) as f:
        return [json.loads(line) for line in f]


def test_one_page(spark, scratch):
    log = f"{scratch}/log"
    rest.register(spark, Pages(2, log))
    rows = sorted(rest.read_incidents(spark).collect(), key=lambda r: r.element_index)
    assert [r.number for r in rows] == ["INC001", "INC002"]
    assert len(requests(log)) == 1


@pytest.mark.parametrize("partitions", [1, 3])
def test_pagination_until_short_page(spark, scratch, partitions):
    log = f"{scratch}/log"
    rest.register(spark, Pages(23, log))
    rows = rest.read_incidents(spark, partitions=partitions).collect()
    assert sorted(r.number for r in rows) == [f"INC{i:03d}" for i in range(1, 24)]
    assert len({r.sys_id for r in rows}) == 7  # repeated keys are kept
    offsets = sorted(p["sysparm_offset"] for p in requests(log))
    assert offsets[:3] == [0, 10, 20]
    assert all(p["sysparm_fields"].split(",")[0] == "sys_id" for p in requests(log))


def test_overlap_bound_is_pushed_to_the_api(spark, scratch):
    log = f"{scratch}/log"
    rest.register(spark, Pages(2, log, updated={0: "2026-04-29 19:56:12", 1: "2026-04-29 20:01:00"}))
    checkpoint = datetime(2026, 4, 29, 19, 56, 12)
    rows = rest.changes_since_checkpoint(spark, checkpoint, as_of=datetime(2026, 4, 30)).collect()
    assert len(rows) == 2
    assert requests(log)[0]["sysparm_query"] == "sys_updated_on>=2026-04-29 19:51:12^ORDERBYsys_updated_on"


def test_retry_waits_then_succeeds(scratch):
    log = f"{scratch}/log"
    waits = []
    rows = rest.fetch_page(Pages(1, log, script=[500, 500, 200]), rest.page_params(0, 10, None), waits.append)
    assert len(rows) == 1 and len(requests(log)) == 3 and waits == [1.0, 2.0]


def test_non_retryable_status_and_bad_body_fail_at_once(scratch):
    log = f"{scratch}/log"
    with pytest.raises(rest.ApiError):
        rest.fetch_page(Pages(1, log, script=[404]), rest.page_params(0, 10, None), lambda s: None)
    assert len(requests(log)) == 1
    with pytest.raises(rest.ApiError):
        rest.fetch_page(lambda p: (200, "<html>made-up error page</html>"), rest.page_params(0, 10, None), lambda s: None)
    with pytest.raises(rest.ApiError):
        rest.fetch_page(lambda p: (200, json.dumps({"rows": []})), rest.page_params(0, 10, None), lambda s: None)


def test_gives_up_after_four_attempts(scratch):
    waits = []
    with pytest.raises(rest.ApiError):
        rest.fetch_page(lambda p: (503, ""), rest.page_params(0, 10, None), waits.append)
    assert waits == [1.0, 2.0, 4.0]


@pytest.mark.parametrize("partitions", [1, 3])
def test_exact_multiple_ends_with_an_empty_page(spark, scratch, partitions):
    log = f"{scratch}/log"
    rest.register(spark, Pages(20, log))
    rows = rest.read_incidents(spark, partitions=partitions).collect()
    assert sorted(r.number for r in rows) == [f"INC{i:03d}" for i in range(1, 21)]
    offsets = sorted(p["sysparm_offset"] for p in requests(log))
    assert offsets[:3] == [0, 10, 20]
    if partitions == 1:
        assert offsets == [0, 10, 20]


class Desk:
    """A made-up API over the rows in a JSON file; understands bounds and both orders of update time."""

    def __init__(self, rows_path, log_path):
        self.rows_path, self.log_path = rows_path, log_path

    def __call__(self, params):
        with open(self.log_path, "a") as log:
            log.write(json.dumps(params) + "\n")
        with open(self.rows_path) as f:
            rows = json.load(f)
        query = params["sysparm_query"]
        for sign, bound in re.findall(r"sys_updated_on([<>])=([^^]*)", query):
            rows = [r for r in rows if (r["sys_updated_on"] >= bound if sign == ">" else r["sys_updated_on"] <= bound)]
        rows.sort(key=lambda r: (r["sys_updated_on"], r["sys_id"]), reverse="ORDERBYDESC" in query)
        start = params["sysparm_offset"]
        return 200, json.dumps({"result": rows[start : start + params["sysparm_limit"]]})


@pytest.mark.parametrize("partitions", [1, 3])
def test_stream_of_changes_goes_on_from_its_checkpoint(spark, scratch, partitions):
    desk, log = f"{scratch}/rows.json", f"{scratch}/log"
    batches = []

    def serve(*rows):
        with open(desk, "w") as f:
            json.dump([{"sys_id": key, "sys_updated_on": f"2024-06-01 {time}" if time != "bad" else time} for key, time in rows], f)

    def run(fail=False):
        def keep(batch, _):
            if fail:
                raise RuntimeError("made to fail")
            batches.append(sorted((r.sys_id, r.sys_updated_on[11:16]) for r in batch.collect()))

        changes = rest.follow_changes(spark, datetime(2024, 6, 1, 10), partitions)
        writer = changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{scratch}/ckpt")
        query = writer.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    rest.register(spark, Desk(desk, log))
    old = [(f"old{i:02d}", f"10:{i:02d}:00") for i in range(25)]
    serve(("before", "09:54:59"), ("edge", "09:55:00"), *old, ("junk", "bad"))
    run()
    assert batches == [sorted([("edge", "09:55"), *((key, time[:5]) for key, time in old)])]
    # A row surfaces late, inside the overlap, and a new one arrives; the first try is lost.
    serve(*old, ("late", "10:20:00"), ("new", "11:00:00"))
    with pytest.raises(Exception):
        run(fail=True)
    run()
    seen = [*((key, time[:5]) for key, time in old if time >= "10:19:00"), ("late", "10:20"), ("new", "11:00")]
    assert batches[1:] == [sorted(seen)]
    run()
    assert len(batches) == 2  # nothing new, nothing read again
