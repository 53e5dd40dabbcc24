"""Jobs over the recorded ticket-API traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import api
from ticketlake.session import prepare
from ticketlake.sources.tables import API_PAGES, read_table


def _pages(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, API_PAGES)


def api_response_validation(spark: SparkSession, base: str) -> DataFrame:
    return api.response_validation(_pages(spark, base))


def api_retry_summary(spark: SparkSession, base: str) -> DataFrame:
    return api.retry_summary(_pages(spark, base))


def flatten_page_results(spark: SparkSession, base: str) -> DataFrame:
    return api.flatten_page_results(_pages(spark, base))


def rest_full_scan(spark: SparkSession, base: str) -> DataFrame:
    return api.completed_scan_elements(_pages(spark, base), incremental=False)


def rest_incremental_scan(spark: SparkSession, base: str) -> DataFrame:
    return api.completed_scan_elements(_pages(spark, base), incremental=True)


def scan_completeness(spark: SparkSession, base: str) -> DataFrame:
    return api.scan_completeness(_pages(spark, base))


def scan_checkpoint_values(spark: SparkSession, base: str) -> DataFrame:
    return api.scan_checkpoint_values(_pages(spark, base))


# Reference SQL (DuckDB) for the jobs above.

_CLASSIFIED = """c AS (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.result') AS res,
  CASE WHEN status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
        AND json_type(json_extract(TRY_CAST(body AS JSON), '$.result')) = 'ARRAY' THEN 'good'
       WHEN status_code IS NULL OR status_code IN (429, 500, 502, 503, 504) THEN 'retryable'
       WHEN status_code = 200 THEN 'bad_body' ELSE 'rejected_status' END AS outcome FROM api_pages
  WHERE {where})"""
API_RESPONSE_VALIDATION_SQL = f"""WITH {_CLASSIFIED.format(where='true')}
SELECT request_id, scan_id, sysparm_offset, attempt, outcome,
  CASE WHEN outcome = 'good' THEN CAST(json_array_length(res) AS INTEGER) END AS elements FROM c"""
API_RETRY_SUMMARY_SQL = """SELECT status_code, attempt, CAST(count(*) AS BIGINT) AS requests,
  CAST(avg(elapsed_ms) AS DOUBLE) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_pages GROUP BY 1, 2"""
_FIELDS = ", ".join(
    f"json_extract_string(e.value, '$.{f}') AS {f}"
    for f in ("sys_id", "number", "short_description", "state", "priority", "urgency", "impact",
              "category", "subcategory", "sys_created_on", "sys_updated_on")
)
FLATTEN_PAGE_RESULTS_SQL = f"""WITH {_CLASSIFIED.format(where='true')}
SELECT request_id, CAST(e.key AS INTEGER) AS element_index, {_FIELDS}
FROM c, json_each(c.res) e WHERE outcome = 'good'"""
_SCANS = """{classified},
f AS (SELECT * FROM (SELECT *, CASE WHEN outcome = 'good' THEN json_array_length(res) END AS n,
  row_number() OVER (PARTITION BY scan_id, sysparm_offset ORDER BY attempt DESC, request_id DESC) AS rn FROM c) x
  WHERE rn = 1),
s AS (SELECT scan_id, min(sysparm_offset) FILTER (WHERE outcome <> 'good' OR n < sysparm_limit) AS stop FROM f GROUP BY 1),
st AS (SELECT s.scan_id, s.stop, CASE WHEN s.stop IS NULL THEN 'incomplete'
  WHEN (SELECT outcome FROM f WHERE f.scan_id = s.scan_id AND f.sysparm_offset = s.stop) = 'good' THEN 'complete'
  ELSE 'failed' END AS status FROM s),
k AS (SELECT f.*, st.status FROM f JOIN st USING (scan_id)
  WHERE f.outcome = 'good' AND (st.stop IS NULL OR f.sysparm_offset <= st.stop))"""


def _scans(where: str) -> str:
    return _SCANS.format(classified=_CLASSIFIED.format(where=where))


REST_FULL_SCAN_SQL = f"""WITH {_scans('sysparm_query IS NULL')}
SELECT scan_id, sysparm_offset AS page_offset, CAST(e.key AS INTEGER) AS element_index, {_FIELDS}
FROM k, json_each(k.res) e WHERE status = 'complete' AND sysparm_query IS NULL"""
REST_INCREMENTAL_SCAN_SQL = f"""WITH {_scans('sysparm_query IS NOT NULL')}
SELECT scan_id, sysparm_offset AS page_offset, CAST(e.key AS INTEGER) AS element_index,
  try_strptime(regexp_extract(sysparm_query, 'sys_updated_on>=([^^]*)', 1), '%Y-%m-%d %H:%M:%S') AS lower_bound,
  {_FIELDS}
FROM k, json_each(k.res) e WHERE status = 'complete' AND sysparm_query IS NOT NULL"""
SCAN_COMPLETENESS_SQL = f"""WITH {_scans('true')},
r AS (SELECT scan_id, sum(n) AS rows FROM k GROUP BY 1),
a AS (SELECT scan_id, any_value(pipeline_name) AS pipeline_name,
  CASE WHEN bool_or(sysparm_query IS NOT NULL) THEN 'incremental' ELSE 'full' END AS kind,
  CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT sysparm_offset) AS BIGINT) AS pages,
  CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS retries FROM api_pages GROUP BY 1)
SELECT a.*, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows, st.status,
  CAST(CASE WHEN st.status = 'failed' THEN st.stop END AS INTEGER) AS failed_offset
FROM a JOIN st USING (scan_id) LEFT JOIN r USING (scan_id)"""
SCAN_CHECKPOINT_VALUES_SQL = f"""WITH e AS ({REST_INCREMENTAL_SCAN_SQL})
SELECT scan_id, CAST(count(*) AS BIGINT) AS elements,
  max(sys_updated_on) FILTER (WHERE sys_updated_on <> '') AS text_max,
  max(try_strptime(CASE WHEN regexp_full_match(sys_updated_on,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN sys_updated_on END,
    '%Y-%m-%d %H:%M:%S')) AS parsed_max,
  coalesce(max(sys_updated_on) FILTER (WHERE sys_updated_on <> '') = strftime(max(try_strptime(
    CASE WHEN regexp_full_match(sys_updated_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN sys_updated_on END, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d %H:%M:%S'), false) AS text_is_time
FROM e GROUP BY 1"""
