"""Every query that has reference SQL returns the same rows as that SQL."""

import importlib

import pytest

from marshlens.plans import oracle
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

PLAN_MODULES = ["ground", "cores", "imagery", "raster", "spatial", "storms", "patterns", "reports", "models", "streams",
                "coast"]


def plan_function(name):
    for mod in PLAN_MODULES:
        try:
            m = importlib.import_module(f"marshlens.plans.{mod}")
        except ModuleNotFoundError:
            continue
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", oracle.available())
def test_query_matches_sql(spark, query, folder):
    root = data_dir(folder)
    df = plan_function(query)(spark, root)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(root), oracle.sql_for(query), cols)
    assert_same_rows(got, want)
