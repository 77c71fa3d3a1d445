"""Every job with a SQL statement of its result (a ``<NAME>_SQL`` constant beside it) returns
exactly the rows DuckDB computes from the same tables, as multisets, on the regular and the odd
tables."""

from __future__ import annotations

import pytest

from tablesync.plans import activity, cdc, messages, replication, users
from tablesync.streaming import cdc_sync, consumer, daily_totals
from tests.conftest import bag, duck_over

CASES = [
    (module, name.lower()[: -len("_SQL")])
    for module in (users, cdc, messages, replication, activity, consumer, cdc_sync, daily_totals)
    for name in dir(module)
    if name.endswith("_SQL") and hasattr(module, name.lower()[: -len("_SQL")])
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_its_sql(spark, data_root, folder, module, job):
    path = f"{data_root}/{folder}"
    got = bag(getattr(module, job)(spark, path).collect())
    expected = bag(duck_over(path).sql(getattr(module, f"{job.upper()}_SQL")).fetchall())
    assert got == expected
