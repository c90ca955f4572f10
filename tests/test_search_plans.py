"""The n-gram index of the medicine searches is much larger than the catalog, so no task may need to hold it whole."""

import pytest

from dispensary.plans import sales


@pytest.mark.parametrize("job", [sales.inventory_search, sales.search_medicines])
def test_gram_index_is_not_broadcast(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [gram" in plan and "BroadcastHashJoin [gram" not in plan
    assert "BroadcastHashJoin [medicine_id" not in plan
