"""Every query that has DuckDB SQL stating its result returns exactly what the SQL returns.

Run on the smallest table folder and on the folder of odd rows (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same, duckdb_over
from tidings.plans import sql

JOB_MODULES = [
    "tidings.plans.landing",
    "tidings.plans.explore",
    "tidings.plans.series",
    "tidings.plans.serving",
    "tidings.plans.labelling",
    "tidings.plans.feeds",
    "tidings.plans.history",
    "tidings.plans.evaluation",
    "tidings.plans.learning",
    "tidings.plans.trends",
    "tidings.streaming.appender",
    "tidings.streaming.daily",
    "tidings.streaming.responses",
]


def job_named(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


_CONNECTIONS = {}


def connection(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_over(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_query_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    assert_same(job_named(name)(spark, folder), connection(folder), sql.statement(name))
