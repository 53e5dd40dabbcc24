"""Every job that has reference SQL beside it must return the same rows.

A job ``name`` in a ``ticketlake.plans`` module is paired with the module's
``NAME_SQL`` constant.  Both run over the same tables: the smallest scale and
the small set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from sparkcheck import assert_same, data_dir, duck

MODULES = [
    "ticketlake.plans.report",
    "ticketlake.plans.pipeline",
    "ticketlake.plans.history",
    "ticketlake.plans.batches",
    "ticketlake.plans.ingest",
    "ticketlake.plans.api",
    "ticketlake.plans.models",
    "ticketlake.plans.upkeep",
    "ticketlake.plans.scheduled",
]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, job, sql, dataset):
    base = data_dir(dataset)
    got = job(spark, base)
    want = duck(base, sql)
    if job.__name__ in TIED_POSITIONS:
        got, want = _first_position_of_ties(got.toPandas(), want, TIED_POSITIONS[job.__name__])
        got = spark.createDataFrame(got)
    if job.__name__ in HIDDEN_TIES:
        positions = sorted(r[0] for r in got.select("position").collect())
        assert positions == list(range(1, len(positions) + 1))
        got, want = got.drop("position"), want.drop(columns=["position"])
    assert_same(got, want)


# Jobs whose position may order rows tied on these columns either way.
TIED_POSITIONS = {"gold_recent_first": ["updated_at", "incident_id"]}
# Jobs whose order columns are not in the output: positions checked as 1..n.
HIDDEN_TIES = {"incident_details"}


def _first_position_of_ties(got, want, keys):
    out = []
    for pdf in (got, want):
        pdf = pdf.copy()
        tie = pdf[keys].astype(str).agg("|".join, axis=1)
        pdf["position"] = pdf.groupby(tie)["position"].transform("min")
        out.append(pdf)
    return out
