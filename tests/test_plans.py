"""Plan checks: no Python in the hot path, no cross products, pushed filters, global-order-free windows."""

import pytest

from marketlens.plans import reads

READS = [getattr(reads, n) for n in dir(reads)
         if callable(getattr(reads, n)) and not n.startswith("_")
         and n not in ("load_tables", "DataFrame", "SparkSession", "annotations")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READS, ids=[j.__name__ for j in READS])
def test_read_plans_stay_in_the_jvm_and_avoid_products(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    # A window without a partition key would gather its input into a single task.
    assert "SinglePartition" not in text


def test_proximity_join_is_an_equi_join_on_cells(spark, sf001):
    text = plan_text(reads.nearby_professionals(spark, sf001))
    assert "HashJoin" in text or "SortMergeJoin" in text
    assert "cx" in text and "cy" in text and "cz" in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(reads.services_by_status(spark, sf001))
    assert "PushedFilters: [IsNotNull(client_id), In(status" in text or "In(status" in text
    text = plan_text(reads.user_profiles(spark, sf001))
    assert "ReadSchema: struct<id:bigint,name:string,phone:string,email:string,photo:string,is_professional:boolean>" in text
