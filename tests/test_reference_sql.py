"""Every query that has reference SQL returns exactly the rows that SQL returns on DuckDB.

Run on the smallest scale factor and on the table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from reelmerge.plans import jobs
from reelmerge.plans.reference_sql import reference_sql

from compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, SQL[name], name)
