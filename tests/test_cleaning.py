"""Cleaning rules on small hand-made versions, odd values included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ticketlake.functions import parse_code, parse_time
from ticketlake.operators import clean

RAW_SCHEMA = (
    "sys_id string, number string, short_description string, state string, priority string, "
    "urgency string, impact string, category string, subcategory string, sys_created_on string, "
    "sys_updated_on string, batch_key string, record_index int"
)


def raw(rows):
    """Rows of (sys_id, state, category, updated, batch_key, index); other fields fixed."""
    out = []
    for sys_id, state, category, updated, key, idx in rows:
        out.append((sys_id, "INC1", " text ", state, "2", "1", "1", category, "sub", "2024-01-01 00:00:00", updated, key, idx))
    return out


def test_parse_code_rules(spark):
    df = spark.createDataFrame(
        [(" 3 ",), ("1.5",), ("-2.7",), (".5",), ("n/a",), ("",), ("\t1",), ("99999999999",), ("+4",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_code("s")).collect()]
    assert got == [3, 1, -2, 0, None, None, None, None, 4, None]


def test_parse_time_is_strict(spark):
    df = spark.createDataFrame(
        [("2024-01-02 10:00:00",), ("2024-02-30 00:00:00",), ("2024-01-02T10:00:00Z",), ("2024-01-02 10:00:00.000",),
         (" 2024-01-02 10:00:00",), ("bad",), ("",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got[0] == datetime(2024, 1, 2, 10, 0, 0)
    assert got[1:] == [None] * 7


def test_silver_keeps_latest_version_per_key(spark):
    rows = raw([
        ("a", "1", "x", "2024-01-01 10:00:00", "k1", 0),
        ("a", "2", "x", "2024-01-02 10:00:00", "k1", 1),
        ("a", " 3 ", "  ", "2024-01-02 10:00:00", "k2", 0),  # wins the tie on the later batch
        ("a", "7", "x", "", "k3", 0),  # no update time: lowest
        ("b", "n/a", " x ", "bad", "k1", 2),
        ("c", "1.5", "\t", "2024-02-30 00:00:00", "k1", 3),
        (" ", "1", "x", "2024-01-01 10:00:00", "k1", 4),
        (None, "1", "x", "2024-01-01 10:00:00", "k1", 5),
    ])
    silver = clean.bronze_to_silver(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {r["sys_id"]: r for r in silver.collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"]["state"] == 3 and got["a"]["category"] is None and got["a"]["batch_key"] == "k2"
    assert (got["a"]["year"], got["a"]["month"], got["a"]["day"]) == (2024, 1, 2)
    assert got["b"]["state"] is None and got["b"]["category"] == " x " and got["b"]["year"] is None
    assert got["c"]["state"] == 1 and got["c"]["category"] == "\t" and got["c"]["sys_updated_on"] is None
    assert silver.columns == list(clean.SILVER_COLUMNS)


def test_silver_ignores_input_order(spark):
    rows = raw([("a", str(i % 4), "x", f"2024-01-0{1 + i % 3} 10:00:00", f"k{i % 5}", i) for i in range(40)])
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    one = sorted(clean.bronze_to_silver(df).collect())
    two = sorted(clean.bronze_to_silver(df.orderBy(F.rand(7))).collect())
    again = sorted(clean.bronze_to_silver(clean.bronze_to_silver(df).drop("year", "month", "day")).collect())
    assert one == two == again


def test_missing_key_column_fails(spark):
    df = spark.createDataFrame([("x",)], "number string")
    with pytest.raises(ValueError):
        clean.bronze_to_silver(df)


def test_silver_write_counts_rows_and_uses_default_partition(spark, scratch):
    rows = raw([("a", "1", "x", "2024-01-01 10:00:00", "k1", 0), ("b", "1", "x", "", "k1", 1)])
    silver = clean.bronze_to_silver(spark.createDataFrame(rows, RAW_SCHEMA))
    written = clean.write_silver(silver, f"{scratch}/silver")
    assert written == 2
    import os

    assert os.path.isdir(f"{scratch}/silver/year=__HIVE_DEFAULT_PARTITION__")
    assert os.path.isdir(f"{scratch}/silver/year=2024/month=1/day=1")


def test_union_batches_keeps_duplicates_and_missing_columns(spark):
    a = spark.createDataFrame([("x", "1")], "sys_id string, state string")
    b = spark.createDataFrame([("x",), ("y",)], "sys_id string")
    rows = sorted((tuple(r) for r in clean.union_batches(a, a, b).collect()), key=lambda r: (r[0], r[1] or ""))
    assert rows == [("x", None), ("x", "1"), ("x", "1"), ("y", None)]


def test_fact_table_from_the_catalog(spark):
    from ticketlake.sources.tables import read_fact_table

    rows = [("i1", "INC1", "d", 1, "New", 1, "Critical", 1, 1, "Network", "s", None, None, None)]
    schema = (
        "incident_id string, incident_number string, short_description string, state int, state_label string, "
        "priority int, priority_label string, urgency int, impact int, category string, subcategory string, "
        "created_at timestamp, updated_at timestamp, incident_age_days int"
    )
    spark.createDataFrame(rows, schema).withColumn("extra", F.lit(1)).createOrReplaceTempView("fact_view")
    df = read_fact_table(spark, table="fact_view")
    assert df.columns[0] == "incident_id" and "extra" not in df.columns and df.count() == 1
