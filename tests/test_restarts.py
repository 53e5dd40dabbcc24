"""Failure and restart behaviour: snapshots, backfill, streams, raw files."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from sparkcheck import data_dir
from ticketlake.operators import clean, fact
from ticketlake.plans import pipeline
from ticketlake.sources import bronze
from ticketlake.sources.tables import  read_table


def test_merge_is_idempotent(spark):
    base = data_dir("sf0.001")
    current = read_table(spark, base, "fact_incidents")
    changes = pipeline.fact_rows(spark, base)
    once = fact.merge_facts(current, changes, pipeline.AS_OF)
    twice = fact.merge_facts(once, changes, pipeline.AS_OF)
    assert sorted(once.collect()) == sorted(twice.collect())


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_envelope_without_array_is_rejected(spark, scratch):
    key = "bronze/x/incidents/year=2024/month=01/day=01/batch_1.json"
    _write(f"{scratch}/{key}", '{"_metadata": {"source": "x"}}')
    with pytest.raises(Exception):
        bronze.flatten_envelopes(bronze.read_envelopes(spark, scratch)).collect()


def test_malformed_file_fails_the_read(spark, scratch):
    key = "bronze/x/incidents/year=2024/month=01/day=01/batch_2.json"
    _write(f"{scratch}/{key}", '{"records": [ {"sys_id": "a"} ')  # made-up truncated file
    with pytest.raises(Exception):
        bronze.flatten_envelopes(bronze.read_envelopes(spark, scratch)).collect()


def test_envelopes_keep_nulls_non_ascii_and_both_array_names(spark, scratch):
    rows = [
        ("a", None, "café 会議 \U0001f9fe\nline two", "1", None, None, None, None, None, None, "2024-01-01 00:00:00", "k/1", 0),
        ("b", "INC2", "  ", "n/a", None, None, None, "\t", None, None, None, "k/2", 0),
    ]
    schema = ", ".join(f"{f} string" for f in clean.RAW_FIELDS) + ", batch_key string, record_index int"
    records = spark.createDataFrame(rows, schema).withColumn(
        "batch_key", F.concat(F.lit("bronze/x/incidents/year=2024/month=01/day=01/batch_"), F.col("batch_key"), F.lit(".json"))
    )
    batches = spark.createDataFrame(
        [("bronze/x/incidents/year=2024/month=01/day=01/batch_k/1.json", "x", "incidents", None, "id1", 1, "records"),
         ("bronze/x/incidents/year=2024/month=01/day=01/batch_k/2.json", None, None, None, None, None, "result"),
         ("bronze/x/incidents/year=2024/month=01/day=01/batch_k/3.json", None, None, None, None, None, "result")],
        "batch_key string, source string, entity string, ingestion_timestamp string, batch_id string, record_count bigint, array_name string",
    )
    bronze.write_files(bronze.envelopes_from_tables(batches, records), scratch)
    back = bronze.flatten_envelopes(bronze.read_envelopes(spark, scratch))
    got = {r.sys_id: r for r in back.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].short_description == rows[0][2] and got["a"].number is None and got["a"].source == "x"
    assert got["b"].category == "\t" and got["b"].source is None and got["b"].short_description == "  "


def _land_two_runs(spark, root):
    """Two files of a few incidents each, the later one half an hour behind; returns their batch rows."""
    keys = []
    for number, time in ((1, "2024-03-01 10:00:00"), (2, "2024-03-01 09:30:00")):
        rows = [{**dict.fromkeys(clean.RAW_FIELDS, "1"), "sys_id": f"i{i}", "sys_created_on": time, "sys_updated_on": time} for i in range(9)]
        keys.append((f"bronze/desk00/incidents/year=2024/month=03/day=04/batch_{number}.json", json.dumps({"records": rows})))
    files = spark.createDataFrame(keys, "batch_key string, body string")
    bronze.write_files(files, root)
    return files.select("batch_key")


def _inputs_read(df):
    """How many tables, files or cached results a query reads."""
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().length()
