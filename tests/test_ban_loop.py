"""The closed-form ban loop equals a literal batch-by-batch loop over the same clicks."""

from collections import defaultdict

import pytest

from clickflow.operators import ads
from clickflow.plans import ad_queries


def loop_bans(rows, threshold):
    """Brute force: process batches in order, keep or drop each click, ban after each batch."""
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch_id"]].append(r)
    banned, counts, kept = {}, defaultdict(int), []
    for b in sorted(by_batch):
        for r in by_batch[b]:
            if r["user_id"] in banned:
                continue
            kept.append((r["topic"], r["kafka_partition"], r["kafka_offset"]))
            counts[(r["date"], r["user_id"], r["ad_id"])] += 1
        for (d, u, a), n in counts.items():
            if n > threshold and u not in banned:
                banned[u] = b
    return banned, set(kept)


@pytest.mark.parametrize("threshold", [3, 100])
def test_closed_form_matches_loop(spark, sf001, threshold):
    clicks = ad_queries.parse_ad_clicks(spark, sf001)
    rows = [r.asDict() for r in clicks.select("topic", "kafka_partition", "kafka_offset", "batch_id",
                                               "date", "user_id", "ad_id").collect()]
    banned, kept = loop_bans(rows, threshold)
    bans = {r["user_id"]: r["ban_batch"] for r in ads.ban_batches(clicks, threshold).collect()}
    assert bans == banned
    got = {(r[0], r[1], r[2]) for r in ads.kept_clicks(clicks, ads.ban_batches(clicks, threshold))
           .select("topic", "kafka_partition", "kafka_offset").collect()}
    assert got == kept
    if threshold == 3:
        assert len(bans) > 0
