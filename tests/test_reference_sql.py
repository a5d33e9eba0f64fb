"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from ctrcraft.plans import click_history, encode_jobs, features, model, recall, sample_build, samples
from ctrcraft.plans.reference_sql import all_sql
from tests.compare import assert_same_rows

MODULES = (features, encode_jobs, samples, model, recall, sample_build, click_history)


def _query(name: str):
    for m in MODULES:
        f = getattr(m, f"{name}_query", None)
        if f is not None:
            return f
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(all_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    import os

    tables = os.path.join(data_root, scale)
    assert_same_rows(_query(name)(spark, tables), tables, all_sql()[name])
