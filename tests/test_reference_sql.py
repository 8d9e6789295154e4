"""Each report equals its reference SQL on the sample tables and the odd tables."""

from __future__ import annotations

import pytest

from cablescope import jobs, sql
from tests.compare import diff, duck

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, tables_dir)
    problem = diff(result, duck(tables_dir), sql.load(name))
    assert problem is None, problem
