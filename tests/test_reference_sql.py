"""Every query with a SQL statement of its result agrees with DuckDB on the same files."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same, duck
from shelfmark import jobs
from shelfmark.plans import reference_sql, reference_sql_names

JOB_NAMES = {"load_catalog": "load_catalog_report"}


def _job(name):
    return getattr(jobs, JOB_NAMES.get(name, name))


@pytest.fixture(scope="module")
def connections(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, connections, name, folder, tmp_path):
    location, con = connections[folder]
    job = _job(name)
    kwargs = {"out_dir": str(tmp_path)} if "out_dir" in job.__code__.co_varnames else {}
    df = job(spark, location, **kwargs)
    assert_same(df, con, reference_sql(name))
