"""Recorded ticket-API traffic: response checks and paged-scan replay.

Every HTTP attempt of a paged scan is one recorded row.  The rules follow the
API client:

* a response is good when the status is 200 and the body is a JSON object
  whose ``result`` member is an array;
* 429, 500, 502, 503, 504, a timeout or a connection error (no status) may be
  retried; any other status, or a 200 with an unusable body, fails the page;
* a page's outcome is that of its last attempt; a scan completes at the first
  good page shorter than the page size and fails at the first page that ends
  not good.

Bodies are parsed once, JVM-side (``get_json_object`` / ``from_json``).  Scan
status is a grouped aggregate per scan over the per-page outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.parsing import RAW_FIELDS, parse_time
from ticketlake.operators.clean import latest_per_key
from ticketlake.sources.bronze import RAW_STRUCT

RETRYABLE_STATUS = (429, 500, 502, 503, 504)
ELEMENTS_SCHEMA = f"array<{RAW_STRUCT}>"


def classify_responses(pages: DataFrame) -> DataFrame:
    """Add ``outcome`` (good / retryable / bad_body / rejected_status),
    ``elements`` (array size for good rows) and the parsed ``_items``."""
    # Inside brackets, text after the object makes the whole body invalid.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    result = F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(), F.try_variant_get(whole, "$[0].result", "array<variant>"))
    is_array = result.isNotNull()
    result_text = F.get_json_object("body", "$.result")
    status = F.col("status_code")
    good = (status == 200) & is_array
    outcome = (
        F.when(good, F.lit("good"))
        .when(status.isNull() | status.isin(list(RETRYABLE_STATUS)), F.lit("retryable"))
        .when(status == 200, F.lit("bad_body"))
        .otherwise(F.lit("rejected_status"))
    )
    # An element that is no object becomes a record of nulls, not a lost page.
    each = F.transform(F.from_json(result_text, "array<string>"), lambda x: F.from_json(x, RAW_STRUCT))
    items = F.when(good, F.coalesce(F.from_json(result_text, ELEMENTS_SCHEMA), each))
    return pages.withColumn("_items", items).withColumn("outcome", outcome).withColumn(
        "elements", F.when(good, F.size(result)).cast("int")
    )


def response_validation(pages: DataFrame) -> DataFrame:
    return classify_responses(pages).select(
        "request_id", "scan_id", "sysparm_offset", "attempt", "outcome", "elements"
    )


def retry_summary(pages: DataFrame) -> DataFrame:
    return pages.groupBy("status_code", "attempt").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("elapsed_ms").cast("double").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def page_elements(classified: DataFrame, id_columns) -> DataFrame:
    """One row per element of a good response, with its 0-based index."""
    rows = classified.where(F.col("outcome") == "good").select(
        *id_columns, F.posexplode("_items").alias("element_index", "_r")
    )
    return rows.select(
        *id_columns,
        F.col("element_index").cast("int").alias("element_index"),
        *[F.col(f"_r.{f}").alias(f) for f in RAW_FIELDS],
    )


def flatten_page_results(pages: DataFrame) -> DataFrame:
    return page_elements(classify_responses(pages), ["request_id"])


def final_pages(classified: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each (scan, offset) page with the outcome of its highest attempt.

    ``carry`` names further columns to keep; parsed bodies are large, so only
    jobs that return them should carry them through the shuffle.
    """
    pages = classified.select(
        "scan_id", "sysparm_offset", "attempt", "request_id", "sysparm_limit", "outcome", "elements", *carry
    )
    return latest_per_key(pages, ["scan_id", "sysparm_offset"], ("attempt", "request_id"))


def scan_stops(finals: DataFrame) -> DataFrame:
    """Per scan: the offset where it stopped and whether it completed or failed."""
    short = (F.col("outcome") == "good") & (F.col("elements") < F.col("sysparm_limit"))
    failed = F.col("outcome") != "good"
    stop = F.min(F.when(short | failed, F.struct("sysparm_offset", failed.alias("failed"))))
    return finals.groupBy("scan_id").agg(stop.alias("_stop")).select(
        "scan_id",
        F.col("_stop.sysparm_offset").alias("stop_offset"),
        F.when(F.col("_stop").isNull(), F.lit("incomplete"))
        .when(F.col("_stop.failed"), F.lit("failed"))
        .otherwise(F.lit("complete"))
        .alias("status"),
    )


def _kept_pages(finals: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Good pages read before (or at) each scan's stop, with the scan status."""
    stops = scan_stops(finals) if stops is None else stops
    kept = finals.join(stops, "scan_id").where(
        (F.col("outcome") == "good")
        & (F.col("stop_offset").isNull() | (F.col("sysparm_offset") <= F.col("stop_offset")))
    )
    return kept


def completed_scan_elements(pages: DataFrame, incremental: bool, stops: DataFrame | None = None) -> DataFrame:
    """Elements of the good pages of completed scans of one kind.

    A caller that knows the ``scan_stops`` of these pages already hands them
    over, so that the bodies are not parsed once more to find them.
    """
    kind = F.col("sysparm_query").isNotNull() if incremental else F.col("sysparm_query").isNull()
    scoped = pages.where(kind)
    classified = classify_responses(scoped)
    kept = _kept_pages(final_pages(classified, carry=("_items",)), stops).where(F.col("status") == "complete")
    rows = page_elements(
        kept.withColumn("page_offset", F.col("sysparm_offset")), ["scan_id", "page_offset"]
    )
    if not incremental:
        return rows
    bounds = scoped.groupBy("scan_id").agg(
        parse_time(F.regexp_extract(F.max("sysparm_query"), r"sys_updated_on>=([^^]*)", 1)).alias("lower_bound")
    )
    return rows.join(bounds, "scan_id").select(
        "scan_id", "page_offset", "element_index", "lower_bound", *RAW_FIELDS
    )


def scan_completeness(pages: DataFrame) -> DataFrame:
    """Per scan: requests, pages, retries, rows kept, status and failing offset."""
    classified = classify_responses(pages)
    per_scan = pages.groupBy("scan_id").agg(
        F.max("pipeline_name").alias("pipeline_name"),
        F.when(F.max(F.col("sysparm_query").isNotNull().cast("int")) == 1, F.lit("incremental"))
        .otherwise(F.lit("full"))
        .alias("kind"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
    finals = final_pages(classified)  # one row per (scan, offset)
    page_counts = finals.groupBy("scan_id").agg(F.count(F.lit(1)).alias("pages"))
    kept = _kept_pages(finals).groupBy("scan_id").agg(F.sum("elements").alias("_rows"))
    stops = scan_stops(finals)
    return (
        per_scan.join(page_counts, "scan_id", "left")
        .join(stops, "scan_id", "left")
        .join(kept, "scan_id", "left")
        .select(
            "scan_id", "pipeline_name", "kind", "requests", "pages", "retries",
            F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
            "status",
            F.when(F.col("status") == "failed", F.col("stop_offset")).cast("int").alias("failed_offset"),
        )
    )


def scan_checkpoint_values(pages: DataFrame) -> DataFrame:
    """Text maximum against parsed maximum of update times per completed scan."""
    rows = completed_scan_elements(pages, incremental=True)
    text = F.col("sys_updated_on")
    per_scan = rows.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("elements"),
        F.max(F.when(text != "", text)).alias("text_max"),
        F.max(parse_time(text)).alias("parsed_max"),
    )
    return per_scan.select(
        "scan_id", "elements", "text_max", "parsed_max",
        F.coalesce(F.col("text_max") == F.date_format("parsed_max", "yyyy-MM-dd HH:mm:ss"), F.lit(False)).alias(
            "text_is_time"
        ),
    )
