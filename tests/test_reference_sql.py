"""Every job that has reference SQL returns what that SQL computes.

Each job runs over the scale-0.01 tables and over the small odd tables, which
hold nulls, repeated rows and repeated keys.
"""

import os

import pytest

from smogwatch.plans import gaps, index, messages, model, publish, readings, scoring
from smogwatch.plans import sql as reference
from smogwatch.streaming import alerts, archive, monitor, watch
from tests.conftest import data_root
from tests.compare import duck, norm, same_multiset, spark_rows

MODULES = [readings, index, publish, messages, model, scoring, archive, monitor, alerts, gaps, watch]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    got_cols, got = spark_rows(job(name)(spark, root))
    cols, rows = duck(root, reference.reference_sql(name))
    assert got_cols == cols
    ok, why = same_multiset(got, [tuple(norm(x) for x in r) for r in rows])
    assert ok, why
