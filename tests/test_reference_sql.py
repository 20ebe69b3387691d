"""Every job that has a reference SQL statement returns what the statement returns.

The tables with nulls, repeated lines and repeated keys are used, so the edge
handling of each job is compared too.
"""

import importlib
import pkgutil

import pytest

import tidewire.plans as plans
from tidewire.plans.sql import all_sql
from tests.oracle import assert_same


def _jobs():
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        if not mod.ispkg:
            continue
        m = importlib.import_module(f"tidewire.plans.{mod.name}")
        for name in all_sql():
            fn = getattr(m, name, None)
            if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
                found[name] = fn
    return found


JOBS = _jobs()
SQL = all_sql()


def test_every_statement_has_its_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, SQL[name])
