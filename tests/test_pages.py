"""Deep pages of a change feed (rows are made up)."""

import random

from ticketlake.functions.parsing import RAW_FIELDS
from ticketlake.operators import ordering, profiles


def test_deep_pages_equal_a_full_sort(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", "", None, "ü"]), f"2024-0{rng.randint(1, 3)}-01 0{rng.randint(0, 2)}:00:0{rng.randint(0, 1)}", f"k{i}", i)
            for i in range(400)]
    rows += [("hot", "2024-02-01 01:00:00", "k", i) for i in range(300)]  # one second holds much of the feed
    table = spark.createDataFrame(rows, "sys_id string, sys_updated_on string, batch_key string, record_index int")
    table = table.withColumns({c: table["batch_key"] for c in RAW_FIELDS if c not in table.columns})
    order = sorted(rows, key=lambda r: (r[1], r[0] is not None, (r[0] or "").encode(), r[2], r[3]))
    monkeypatch.setattr(ordering, "SORTED_OFFSET", 5)
    for offset, limit in ((0, 3), (6, 10), (349, 7), (350, 250), (690, 20), (700, 5)):
        found = profiles.change_page(table, "2024-01-01 00:00:00", offset, limit).orderBy("position").collect()
        assert [r["position"] for r in found] == list(range(offset + 1, min(offset + limit, 700) + 1))
        assert [(r["sys_id"], r["sys_updated_on"], r["batch_key"], r["record_index"]) for r in found] == order[offset : offset + limit]


def test_only_the_stretch_that_holds_the_page_is_sorted(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SORTED_OFFSET", 100)
    numbers = spark.range(1_000_000)
    found = ordering.page(numbers, [numbers["id"]], 500_000, 10, seek=[(numbers["id"] / 1000).cast("long")])
    assert [r["position"] - 1 for r in found.collect()] == list(range(500_000, 500_010))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Limit 10\n" in plan.replace("GlobalLimit", "Limit").replace("LocalLimit", "Limit") and "500" in plan
