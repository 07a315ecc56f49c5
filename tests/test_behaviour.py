"""Retention, purchase funnel and credited orders against reference SQL."""

import pytest

from clickflow.plans import behaviour_queries
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["user_retention", "category_purchase_funnel", "ad_order_attribution"])
def test_behaviour_query(spark, sf001, name):
    assert_same(getattr(behaviour_queries, name)(spark, sf001), sf001, getattr(behaviour_queries, name.upper() + "_SQL"))
