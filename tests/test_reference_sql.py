"""Every job with reference SQL returns exactly what the SQL returns.

Run on the smallest scale, a larger one and the odd tables (NULLs, repeats,
repeated keys).  The SQL is written independently of the Spark plan.
"""

from __future__ import annotations

import importlib
import os

import pytest

from seatcast.plans.sql import available, reference_sql
from tests.oracle import assert_same_rows, duckdb_frame

JOB_MODULES = ("seatcast.plans.taps", "seatcast.plans.roster", "seatcast.plans.reports",
               "seatcast.plans.serving", "seatcast.plans.build",
               "seatcast.plans.modelling", "seatcast.plans.monitoring")


def job(name):
    for mod in JOB_MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, root, name, scale):
    data_dir = os.path.join(root, scale)
    expected = duckdb_frame(reference_sql(name), data_dir)
    assert_same_rows(job(name)(spark, data_dir), expected)
