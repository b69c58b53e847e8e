"""Every job that has a SQL statement returns what the statement returns.

The statements are the ``<JOB>_SQL`` constants next to each job; they run
in DuckDB over the same Parquet files. The data folder is the small copy of
the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import lendpulse.plans as plans
from tests.conftest import data_folder
from tests.duck_compare import assert_same, duck_connection


def _jobs_with_sql() -> list[tuple[str, object, str]]:
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"lendpulse.plans.{info.name}")
        for name in dir(module):
            if not name.endswith("_SQL"):
                continue
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            if callable(job):
                found.append((f"{info.name}.{job.__name__}", job, getattr(module, name)))
    return sorted(found, key=lambda item: item[0])


JOBS = _jobs_with_sql()


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return data_folder("odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_connection(odd_dir)


def test_every_plan_module_has_statements():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("label,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_statement(spark, odd_dir, duck, label, job, sql):
    assert_same(job(spark, odd_dir), duck, sql)
