"""Landing raw batch files: all of a run's files or none, and keys that survive any folder name (rows are made up)."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ticketlake.functions.parsing import RAW_FIELDS
from ticketlake.sources import bronze

FOLDER = "bronze/desk 1+%41é/incidents/year=2024/month=01/day=01"


def envelopes(spark, *numbers, text="x"):
    row = F.struct(*[F.lit(text).alias(c) for c in RAW_FIELDS])
    keys = spark.createDataFrame([(f"{FOLDER}/batch_{n}.json",) for n in numbers], "batch_key string")
    body = bronze.envelope_json(F.array(row), F.lit(None).cast(bronze.METADATA_STRUCT), F.lit("records"))
    return keys.select("batch_key", body.alias("body"), F.lit(1).alias("rows")).repartition(len(numbers), "batch_key")


def landed(root):
    return [path for path in glob.glob(f"{glob.escape(root)}/**", recursive=True) if os.path.isfile(path) and "_landed" not in path]


def test_folder_names_with_spaces_and_signs_round_trip(spark, scratch):
    root = f"{scratch}/raw files+%20é"
    manifest = bronze.write_files(envelopes(spark, 1, 2), root, keep=("rows",))
    keys = {f"{FOLDER}/batch_{n}.json" for n in (1, 2)}
    assert {(r.batch_key, r.rows) for r in manifest.collect()} == {(key, 1) for key in keys}
    assert {os.path.relpath(path, root) for path in landed(root)} == keys
    assert {r.batch_key for r in bronze.flatten_envelopes(bronze.read_envelopes(spark, root)).collect()} == keys
    assert bronze.read_envelopes_at(spark, root, sorted(keys)[:1]).count() == 1


def test_run_that_fails_half_way_leaves_no_file(spark, scratch):
    root = f"{scratch}/half"
    bronze.write_files(envelopes(spark, 1, text="first"), root)
    files = envelopes(spark, 1, 2, 3, 4, text="second")
    broken = F.when(F.col("batch_key").endswith("_4.json"), F.raise_error(F.lit("made to fail"))).otherwise(F.col("body"))
    with pytest.raises(Exception, match="made to fail"):
        bronze.write_files(files.coalesce(1).orderBy("batch_key").withColumn("body", broken), root)
    assert [os.path.basename(path) for path in landed(root)] == ["batch_1.json"]
    assert {r.number for r in bronze.flatten_envelopes(bronze.read_envelopes(spark, root)).collect()} == {"first"}
    bronze.write_files(files, root)
    assert len(landed(root)) == 4
    assert {r.number for r in bronze.flatten_envelopes(bronze.read_envelopes(spark, root)).collect()} == {"second"}


def test_failed_commit_puts_earlier_files_back(spark, scratch):
    root = bronze.qualified(spark, f"{scratch}/restored")
    bronze.write_files(envelopes(spark, 1, text="first"), root)
    rows = envelopes(spark, 1, 2, text="second")
    writer = bronze.RawBatchWriter(root, "run", rows.schema)
    message = writer.write(iter(rows.toArrow().to_batches()))
    message.files.append((f"{FOLDER}/batch_3.json", "missing file", ()))
    with pytest.raises(OSError):
        writer.commit([message])
    writer.abort([message, None])
    assert {r.number for r in bronze.flatten_envelopes(bronze.read_envelopes(spark, root)).collect()} == {"first"}
    assert len(landed(f"{scratch}/restored")) == 1


def test_empty_run_lands_nothing(spark, scratch):
    assert bronze.write_files(envelopes(spark, 1).limit(0), f"{scratch}/none", keep=("rows",)).count() == 0
