"""Every query with reference SQL returns the rows DuckDB computes from the same tables.

The SQL restates each rule independently (plain joins, windows and a crossing count
for the polygon test). It runs on the smallest scale and on the odd tables, which
carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from tidemark.plans import queries as Q
from tidemark.plans.oracles import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    con = duck(folder)
    d = diff(getattr(Q, name)(spark, folder), con, SQL[name])
    assert d is None, d
