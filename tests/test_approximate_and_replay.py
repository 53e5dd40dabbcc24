"""Queries without exact SQL: tolerance checks and a brute-force replay."""

from datetime import timedelta

import pandas as pd
import pytest

from sparkcheck import data_dir, duck
from ticketlake.plans import batches
from ticketlake.plans._sql import ts


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_distinct_incidents_within_three_percent(spark, dataset):
    base = data_dir(dataset)
    got = batches.approx_distinct_incidents_by_month(spark, base).toPandas().set_index("month")["approx_incidents"]
    exact = duck(
        base,
        f"""SELECT strftime({ts('sys_updated_on')}, '%Y-%m') AS month, count(DISTINCT sys_id) AS n
        FROM incident_records WHERE sys_id IS NOT NULL AND trim(sys_id, ' ') <> ''
          AND {ts('sys_updated_on')} IS NOT NULL GROUP BY 1""",
    ).set_index("month")["n"]
    assert set(got.index) == set(exact.index)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.03 * n


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_age_quantiles_within_rank_error(spark, dataset):
    base = data_dir(dataset)
    got = batches.approx_age_quantiles_by_priority(spark, base).toPandas()
    ages = duck(
        base,
        """SELECT priority_label, incident_age_days AS age FROM fact_incidents
        WHERE created_at IS NOT NULL AND incident_age_days IS NOT NULL AND priority_label IS NOT NULL""",
    )
    for row in got.itertuples():
        values = sorted(ages[ages.priority_label == row.priority_label]["age"])
        n = len(values)
        assert row.ages == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert values[0] <= v <= values[-1]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


def _replay_by_hand(base: str) -> pd.DataFrame:
    """Walk every source's runs one by one, exactly as the scheduler would."""
    runs = duck(
        base,
        """SELECT batch_key, split_part(batch_key, '/', 2) AS src,
          CAST(ingestion_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS run_time
        FROM bronze_batches WHERE ingestion_timestamp IS NOT NULL""",
    )
    rows = duck(
        base,
        f"""SELECT split_part(batch_key, '/', 2) AS src, {ts('sys_updated_on')} AS u FROM incident_records
        WHERE {ts('sys_updated_on')} IS NOT NULL""",
    )
    out = []
    for src, group in runs.groupby("src"):
        times = rows[rows.src == src]["u"].sort_values().tolist()
        checkpoint = None
        for run in group.sort_values(["run_time", "batch_key"]).itertuples():
            start = run.run_time - timedelta(days=1) if checkpoint is None else checkpoint - timedelta(minutes=5)
            picked = [u for u in times if start <= u <= run.run_time]
            if picked:
                checkpoint = max([checkpoint, max(picked)] if checkpoint is not None else picked)
            out.append((run.batch_key, run.run_time, start, len(picked), checkpoint))
    return pd.DataFrame(out, columns=["batch_key", "run_time", "start_bound", "picked_rows", "checkpoint"])
