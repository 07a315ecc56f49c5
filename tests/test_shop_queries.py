"""Searches, baskets, unpaid orders and profiles against reference SQL; recommendations by what users clicked next,
segments by the spread that plain k-means reaches."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.operators import segments
from clickflow.plans import shop_queries
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["search_outcomes", "unpaid_orders", "products_bought_together", "user_profiles"])
def test_shop_query(spark, sf001, name):
    assert assert_same(getattr(shop_queries, name)(spark, sf001), sf001, getattr(shop_queries, name.upper() + "_SQL"))


def test_recommendations_are_new_personal_and_clicked_later(spark, sf001):
    clicks = shop_queries.catalogue_clicks(spark, sf001)
    early = F.col("date") < F.lit(shop_queries.SPLIT_DATE).cast("date")
    known = defaultdict(set)
    for row in clicks.where(early).select("user_id", "product_id").distinct().collect():
        known[row.user_id].add(row.product_id)
    everything = set().union(*known.values())
    lists = defaultdict(list)
    for row in shop_queries.product_recommendations(spark, sf001).orderBy("user_id", "rank").collect():
        lists[row.user_id].append((row["rank"], row.product_id))
    assert lists.keys() == known.keys()
    for user, ranked in lists.items():
        products = {p for _, p in ranked}
        assert [r for r, _ in ranked] == list(range(1, 1 + min(10, len(everything - known[user]))))
        assert len(products) == len(ranked) and products <= everything - known[user]
    assert max(Counter(frozenset(p for _, p in ranked) for ranked in lists.values()).values()) <= len(lists) / 10
    later = [r for r in clicks.where(~early).collect() if r.user_id in known and r.product_id in everything - known[r.user_id]]
    hits = sum(r.product_id in {p for _, p in lists[r.user_id]} for r in later)
    by_chance = sum(10 / len(everything - known[r.user_id]) for r in later)
    assert len(later) >= 1000 and hits >= 2 * by_chance


def _spread(points, labels):
    return sum(((points[labels == k] - points[labels == k].mean(0)) ** 2).sum() for k in np.unique(labels))


def _plain_k_means(points, draw):
    centres = points[draw.choice(len(points), 5, replace=False)]
    for _ in range(100):
        labels = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[labels == k].mean(0) if (labels == k).any() else centres[k] for k in range(5)])
    return _spread(points, labels)


def test_segments_are_as_tight_as_those_of_plain_k_means(spark, sf001):
    rows = shop_queries.user_profiles(spark, sf001).select("user_id", *segments.COUNTS).collect()
    found = {r.user_id: r.segment for r in shop_queries.user_segments(spark, sf001).collect()}
    assert found.keys() == {r.user_id for r in rows} and set(found.values()) <= set(range(1, 6))
    same = defaultdict(set)
    for row in rows:
        same[row[1:]].add(found[row.user_id])
    assert all(len(own) == 1 for own in same.values())
    points = np.log1p(np.array([row[1:] for row in rows], float))
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    draw = np.random.default_rng(3)
    assert _spread(points, np.array([found[r.user_id] for r in rows])) <= 1.1 * min(_plain_k_means(points, draw) for _ in range(25))


def test_few_kinds_of_users_are_segments_of_their_own(spark):
    schema = "user_id long, " + ", ".join(f"{name} long" for name in segments.COUNTS)
    frame = spark.createDataFrame([(user, user % 3, 0, 0, 0, 7) for user in range(9)], schema)
    found = {r.user_id: r.segment for r in segments.user_segments(frame).collect()}
    assert found == {user: user % 3 + 1 for user in range(9)}
    assert segments.user_segments(frame.limit(0)).collect() == []
