"""Keep the warehouse current from the ticket API itself.

Two streams feed the same ``ApiWarehouse``:

* ``follow_api`` asks the API for changes; every micro-batch is one whole scan;
* ``follow_requests`` takes recorded requests, page by page.  A scan counts once
  every page up to its first short one is there, in however many micro-batches
  the pages came.  Until then its pages wait beside the warehouse; a scan
  without a request for a day (``PATIENCE``) is given up.

For each scan the records are first landed untouched as raw batch files.  Only
then is the pipeline's checkpoint saved, and the fact table takes the changes.
All output of a micro-batch lies under its epoch number, so a repeated one
replaces what its first try left and nothing is lost or applied twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions.parsing import RAW_FIELDS, parse_time
from ticketlake.operators import api
from ticketlake.operators import fact as fact_ops
from ticketlake.operators.checkpoints import FIRST_RUN_LOOKBACK, pipeline_source
from ticketlake.operators.ingest import ENTITY, MAX_RECORDS_PER_FILE
from ticketlake.sources import bronze, rest
from ticketlake.streaming.gold import changes_of, open_table
from ticketlake.streaming.landing import EPOCHS_PER_STREAM, is_covered, read_epochs, run_available, write_epoch, written_epochs

PATIENCE = timedelta(days=1)
PAGE_COLUMNS = (
    "request_id", "scan_id", "pipeline_name", "requested_at", "sysparm_query", "sysparm_offset", "sysparm_limit",
    "attempt", "status_code", "body",
)
#: Where a record stood: scans in order, then pages, then places on the page.
PLACE = ("scan_id", "page_offset", "element_index")


def scan_files(rows: DataFrame) -> DataFrame:
    """(batch_key, body, pipeline_name, rows, newest_update): the records of each scan as raw files.

    ``rows`` holds ``pipeline_name``, ``landed_at``, PLACE and the raw fields.
    Long scans are cut into files of about MAX_RECORDS_PER_FILE records.
    """
    part = F.floor(F.col("page_offset") / MAX_RECORDS_PER_FILE).alias("_part")
    files = rows.groupBy("pipeline_name", "landed_at", "scan_id", part).agg(
        F.array_sort(F.collect_list(F.struct("page_offset", "element_index", *RAW_FIELDS))).alias("_rows"),
        F.max(parse_time("sys_updated_on")).alias("newest_update"),
    )
    source, suffix = pipeline_source(), F.concat(F.lit("-"), F.col("scan_id"), F.format_string("-%06d", F.col("_part")))
    stamp = bronze.batch_stamp(F.col("landed_at"), source, F.lit(ENTITY), suffix)
    count = F.size("_rows").cast("bigint")
    metadata = F.struct(
        source.alias("source"), F.lit(ENTITY).alias("entity"), stamp["ingestion_timestamp"].alias("ingestion_timestamp"),
        stamp["batch_id"].alias("batch_id"), count.alias("record_count"),
    )
    records = F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in RAW_FIELDS]))
    body = bronze.envelope_json(records, metadata, F.lit("records"))
    return files.select(stamp["batch_key"].alias("batch_key"), body.alias("body"), "pipeline_name", count.alias("rows"), "newest_update")


def finished_scans(finals: DataFrame) -> DataFrame:
    """(scan_id, stop_offset, status) of the scans that completed and of whose final pages none is missing."""
    complete = api.scan_stops(finals).where("status = 'complete'")
    read = finals.join(complete, "scan_id").where("sysparm_offset <= stop_offset").groupBy("scan_id", "stop_offset", "status").agg(
        F.count(F.lit(1)).alias("_pages"), F.max("sysparm_limit").alias("_limit")
    )
    whole = F.col("_pages") * F.col("_limit") == F.col("stop_offset") + F.col("_limit")
    return read.where(whole).select("scan_id", "stop_offset", "status")


class ApiWarehouse:
    """Raw files, checkpoints and fact table that follow the ticket API, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: datetime, code_labels: DataFrame | None = None, compact_every: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.labels = None if code_labels is None else fact_ops.label_maps(code_labels) or code_labels
        self.compact_every = compact_every
        self.table = open_table(spark, f"{self.root}/gold", as_of)

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def read(self) -> DataFrame:
        return self.table.read()

    def checkpoints(self) -> DataFrame:
        """(pipeline_name, checkpoint): the greatest update time that each pipeline has landed."""
        path = f"{self.root}/checkpoints"
        saves = read_epochs(self.spark, path, written_epochs(self.spark, path))
        if saves is None:
            return self.spark.createDataFrame([], "pipeline_name string, checkpoint timestamp")
        return saves.groupBy("pipeline_name").agg(F.max("checkpoint").alias("checkpoint"))

    def take_scans(self, rows: DataFrame, epoch: int) -> None:
        """Land the records of whole scans, save the checkpoints, then merge the changes."""
        rows = rows.persist()
        if not rows.isEmpty():
            landed = bronze.write_files(scan_files(rows), self.landing, keep=("pipeline_name", "rows", "newest_update"))
            saves = landed.groupBy("pipeline_name").agg(F.max("newest_update").alias("checkpoint"))
            write_epoch(saves.where("checkpoint is not null").coalesce(1), f"{self.root}/checkpoints", epoch)
            if not is_covered(epoch, self.table.covered()):
                place = F.format_string("%019d/%010d", F.col("scan_id").cast("bigint"), F.col("page_offset").cast("bigint"))
                placed = rows.withColumns({"batch_key": place, "record_index": F.col("element_index")})
                self.table.append(changes_of(placed, self.as_of, self.labels), epoch)
                if len(self.table.pending()) >= self.compact_every:
                    self.table.compact()
        rows.unpersist()

    def take_requests(self, requests: DataFrame, epoch: int) -> None:
        """Take recorded requests; scans that they complete reach the warehouse, other pages wait."""
        path = f"{self.root}/waiting"
        pages = requests.where("sysparm_query is not null").select(*PAGE_COLUMNS)
        stream = epoch // EPOCHS_PER_STREAM
        earlier = [e for e in written_epochs(self.spark, path) if e // EPOCHS_PER_STREAM == stream and e < epoch]
        if earlier:
            pages = pages.unionByName(read_epochs(self.spark, path, [max(earlier)]).select(*PAGE_COLUMNS))
        pages = pages.dropDuplicates(["request_id"]).persist()
        scans = self._note_scans(pages, epoch)
        finished = scans.where("status is not null")
        stops = finished.select("scan_id", "stop_offset", "status").distinct()
        rows = api.completed_scan_elements(pages.join(finished, "scan_id", "left_semi"), incremental=True, stops=stops)
        about = finished.select("scan_id", "pipeline_name", "landed_at")
        self.take_scans(rows.join(about, "scan_id").select("pipeline_name", "landed_at", *PLACE, *RAW_FIELDS), epoch)
        newest = scans.agg(F.max("landed_at")).first()[0]
        alive = scans.where(F.col("status").isNull() & (F.col("landed_at") >= F.lit(newest) - F.lit(PATIENCE)))
        write_epoch(pages.join(alive, "scan_id", "left_semi"), path, epoch)
        pages.unpersist()

    def _note_scans(self, pages: DataFrame, epoch: int) -> DataFrame:
        """(scan_id, pipeline_name, landed_at, stop_offset, status) of every scan in ``pages``.

        ``landed_at`` is the time of its last request; the last two are null
        until the scan is finished.  A scan has a row for each of its pipelines.
        The table is stored, as all later steps of a micro-batch ask it which
        scans are finished; so the page bodies are parsed once to find out.
        """
        finals = api.final_pages(api.classify_responses(pages)).persist()
        requests = pages.groupBy("scan_id", "pipeline_name").agg(F.max("requested_at").alias("_last"))
        landed_at = F.max("_last").over(Window.partitionBy("scan_id")).alias("landed_at")
        scans = requests.select("scan_id", "pipeline_name", landed_at).join(finished_scans(finals), "scan_id", "left")
        path = f"{self.root}/scans"
        write_epoch(scans, path, epoch)
        finals.unpersist()
        return read_epochs(self.spark, path, [epoch], scans.schema)


def follow_requests(warehouse: ApiWarehouse, requests: DataFrame, checkpoint_location: str) -> None:
    """Take all recorded requests of a stream that have not been taken yet."""
    run_available(requests, warehouse.take_requests, checkpoint_location, "api_requests", warehouse.root)


def follow_api(warehouse: ApiWarehouse, pipeline: str, checkpoint_location: str, partitions: int = 1, **options) -> None:
    """Take all changes that the API has now, from five minutes before the pipeline's checkpoint.

    Without a checkpoint the last day before the warehouse's clock is read.
    ``rest.register`` names the API to ask.
    """
    saved = warehouse.checkpoints().where(F.col("pipeline_name") == pipeline).select(F.date_format("checkpoint", "yyyy-MM-dd HH:mm:ss")).first()
    since = datetime.strptime(saved[0], rest.TIME_FORMAT) if saved else warehouse.as_of - FIRST_RUN_LOOKBACK

    def take(changes: DataFrame, epoch: int) -> None:
        scan = {"pipeline_name": F.lit(pipeline), "scan_id": F.lit(epoch).cast("bigint"), "landed_at": F.current_timestamp()}
        warehouse.take_scans(changes.withColumns(scan), epoch)

    changes = rest.follow_changes(warehouse.spark, since, partitions, **options)
    run_available(changes, take, checkpoint_location, "api_changes", warehouse.root)
