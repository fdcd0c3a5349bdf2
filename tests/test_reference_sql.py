"""Every job with reference SQL returns the rows that SQL states (DuckDB over the same tables)."""

import pytest

from cardwatch import jobs, jobs_sql
from cardwatch.plans import rules_sql

from tests.oracle import assert_same


def _pairs():
    out = []
    for module in (rules_sql, jobs_sql):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(jobs, job):
                    out.append((job, getattr(module, name)))
    return sorted(out)


@pytest.mark.parametrize("job,sql", _pairs(), ids=[p[0] for p in _pairs()])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(getattr(jobs, job)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job", ["fraud_passport", "fraud_invalid_contract", "band_self_join"])
def test_rules_match_reference_sql_at_larger_scale(spark, sf01, job):
    module = rules_sql
    assert_same(getattr(jobs, job)(spark, sf01), sf01, getattr(module, job.upper() + "_SQL"))
