"""Warehouse upkeep: layout by creation month, expiry, repair tables, repeated runs."""

import json
from datetime import datetime

from ticketlake.operators import upkeep
from ticketlake.operators.fact import FACT_COLUMNS, build_fact
from ticketlake.operators.clean import bronze_to_silver


def test_digest_tells_null_from_text_and_microseconds_apart(spark):
    schema = ", ".join(f"{c} {'timestamp' if c.endswith('_at') else 'string'}" for c in FACT_COLUMNS)
    empty = dict.fromkeys(FACT_COLUMNS)
    rows = [
        empty, empty, empty | {"category": "null"}, empty | {"category": ""},
        empty | {"created_at": datetime(2024, 1, 1, 0, 0, 0, 1)}, empty | {"created_at": datetime(2024, 1, 1, 0, 0, 0, 2)},
    ]
    fact = spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS) for r in rows], schema)
    assert fact.select(upkeep.row_digest(fact)).distinct().count() == 5
