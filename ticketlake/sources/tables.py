"""Reading the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one base folder.
Readers select columns by name so that the scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_RECORDS = "incident_records"
BRONZE_BATCHES = "bronze_batches"
CHECKPOINT_WRITES = "checkpoint_writes"
API_PAGES = "api_pages"
FACT_INCIDENTS = "fact_incidents"
CODE_LABELS = "code_labels"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``base``; ``columns`` limits the scan."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_fact_table(spark: SparkSession, table: str | None = None, jdbc: dict | None = None) -> DataFrame:
    """The warehouse fact table from the catalog or over JDBC, 14 columns.

    ``table`` names a catalog table (``schema.fact_incidents``).  ``jdbc`` holds
    reader options (``url``, ``dbtable``, ``user``, ``password``, and for a
    parallel read ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions``) for a warehouse outside the cluster.
    """
    from ticketlake.operators.fact import FACT_COLUMNS

    if jdbc is not None:
        df = spark.read.format("jdbc").options(**jdbc).load()
    elif table is not None:
        df = spark.table(table)
    else:
        raise ValueError("name a catalog table or give JDBC options")
    return df.select(*FACT_COLUMNS)
