"""Every job with reference SQL returns the same rows as DuckDB does."""

import importlib
import pkgutil

import pytest

import driftline.plans as plans
from tests.compare import assert_same, duck


def _cases():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        if not info.name.endswith("_sql"):
            continue
        sql_mod = importlib.import_module(f"driftline.plans.{info.name}")
        job_mod = importlib.import_module(f"driftline.plans.{info.name[:-4]}")
        for attr in dir(sql_mod):
            if attr.isupper() and not attr.startswith("_"):
                found.append(pytest.param(getattr(job_mod, attr.lower()), getattr(sql_mod, attr),
                                          id=attr.lower()))
    return found


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job,sql", _cases())
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    expected = duck(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected)


@pytest.mark.parametrize("job,sql", _cases())
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    expected = duck(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected)
