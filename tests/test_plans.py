"""Plan shape: no pairwise products, no Python in the rules, filters pushed to the scans."""

import pytest

from cardwatch import jobs

RULES = ["fraud_passport", "fraud_invalid_contract", "fraud_different_cities", "fraud_amount_guessing",
         "band_self_join", "chain_counters", "row_number_per_card"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RULES)
def test_rules_have_no_cartesian_product_or_python(spark, sf001, job):
    plan = plan_text(getattr(jobs, job)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{job} plans {bad}"


def test_latest_extract_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.fraud_invalid_contract(spark, sf001))
    assert "EqualTo(snapshot_date,ScalarSubquery" in plan


def test_sequence_windows_are_split_by_time_slice(spark, sf001):
    plan = plan_text(jobs.fraud_amount_guessing(spark, sf001))
    assert "_slice" in plan and "Window" in plan


def test_names_are_not_sorted_with_every_transaction(spark, sf001):
    plan = jobs.fraud_different_cities(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    windows = [k for k, line in enumerate(plan) if line.lstrip(" :+-").startswith("Window")]
    assert windows
    for k in windows:
        below = next((j for j in range(k + 1, len(plan)) if depth[j] <= depth[k]), len(plan))
        assert "fio" not in "\n".join(plan[k:below])
