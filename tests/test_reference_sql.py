"""Each job equals its reference SQL (DuckDB) on the smallest tables and on the odd tables."""

import pytest
from data_dirs import ODD, SMALL
from oracle import check_job

from ledgerline.operators import reference_sql
from ledgerline.plans import jobs, lookbacks, report
from ledgerline.streaming import monthly_totals

NAMES = sorted(n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL"))


def _job(name):
    for module in (jobs, report, lookbacks, monthly_totals):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    problems = check_job(spark, _job(name), getattr(reference_sql, name.upper() + "_SQL"), folder)
    assert not problems, "\n".join(problems)
