"""The stream's tables depend on the records received, not on their order or cut.  All clicks are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import ads
from clickflow.schemas import AD_CLICK_LOG
from clickflow.sources.ad_clicks import parse_ad_clicks
from clickflow.streaming.ad_click_job import AdClickJob
from clickflow.streaming.last_hour import REFRESH_SECONDS, LastHourTrendJob
from clickflow.streaming.sources import arrival_parts

START = dt.datetime(2026, 3, 2, 23, 0, 0)


def _records(seed, n=400, minutes=130):
    """Clicks of a few users around midnight, some of them late, repeated or unreadable."""
    draw, rows = random.Random(seed), []
    for offset in range(n):
        arrival = START + dt.timedelta(seconds=60 * minutes * offset / n)
        late = draw.choice([0, 0, 0, 1, 20, 50, 90])
        clicked = arrival - dt.timedelta(minutes=late)
        ms = int(clicked.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        place = draw.choice(["P,A", "P,B", "Q,C"])
        line = draw.choice([f"{ms},{place},{draw.choice([1, 1, 1, 2, 3])},{draw.choice([7, 7, 8])}"] * 30 + ["?", None])
        rows.append(("t", offset % 2, offset, arrival, line))
        if draw.random() < 0.05:
            rows.append(rows[-1])
    return rows


def _cuts(rows, kind):
    if kind == "ordered":
        return [rows[:150], rows[150:280], rows[280:]]
    # One partition is delivered long after the other.
    first = [r for r in rows if r[1] == 0]
    second = [r for r in rows if r[1] == 1]
    return [first[:100], first[100:], second[:60], second[60:]]


@pytest.mark.parametrize("kind", ["ordered", "lagging"])
def test_bans_and_totals_equal_the_closed_form(spark, tmp_path, kind):
    rows = _records(1)
    job = AdClickJob(spark, str(tmp_path / "tables"), threshold=20, fold_after=2)
    for epoch, part in enumerate(_cuts(rows, kind)):
        job.process_batch(spark.createDataFrame(part, AD_CLICK_LOG), epoch)
    job.process_batch(spark.createDataFrame(part, AD_CLICK_LOG), epoch)
    clicks = parse_ad_clicks(spark.createDataFrame(rows, AD_CLICK_LOG)).persist()
    bans = ads.ban_batches(clicks, 20)
    kept = ads.kept_clicks(clicks, bans)
    expected = {
        "ad_blacklist": bans,
        "ad_user_click_count": ads.daily_user_ad_clicks(kept),
        "ad_stat": ads.running_ad_stats(kept),
        "ad_province_top3": ads.province_top_ads(ads.province_ad_clicks(ads.running_ad_stats(kept))),
        "ad_click_trend": ads.ad_click_trend(clicks),
    }
    assert bans.count() > 1
    for table, rows_of in expected.items():
        found = getattr(job, table)()
        assert sorted(found.select(*rows_of.columns).collect()) == sorted(rows_of.collect()), table


@pytest.mark.parametrize("kind", ["ordered", "lagging"])
def test_every_refresh_equals_the_trend_at_that_moment(spark, tmp_path, kind):
    rows = _records(2)
    root = str(tmp_path / "tables")
    for epoch, part in enumerate(_cuts(rows, kind)):
        # A new job for every micro-batch, as after a restart; each micro-batch is applied twice.
        for _ in range(2):
            LastHourTrendJob(spark, root).process_batch(spark.createDataFrame(part, AD_CLICK_LOG), epoch)
    clicks = parse_ad_clicks(spark.createDataFrame(rows, AD_CLICK_LOG))
    seen = [(r.arrival_time, r.minute, r.ad_id) for r in clicks.collect()]
    moment, last, expected = START + dt.timedelta(seconds=REFRESH_SECONDS), max(r[3] for r in rows), {}
    while moment <= last + dt.timedelta(seconds=REFRESH_SECONDS):
        for arrival, minute, ad in seen:
            if arrival < moment and moment - dt.timedelta(hours=1) <= minute < moment:
                expected[moment, minute, ad] = expected.get((moment, minute, ad), 0) + 1
        moment += dt.timedelta(seconds=REFRESH_SECONDS)
    series = LastHourTrendJob(spark, root).series()
    minute = F.to_timestamp(F.concat_ws(" ", "date", F.concat_ws(":", "hour", "minute")), "yyyy-MM-dd HH:mm")
    found = {(r[0], r[1], r[2]): r[3] for r in series.select("refresh_time", minute, "ad_id", "click_count").collect()}
    assert found == expected
    assert series.count() == len(expected)
    at = START + dt.timedelta(minutes=70)
    assert sorted(series.where(F.col("refresh_time") == F.lit(at)).drop("refresh_time").collect()) == sorted(
        ads.ad_click_trend(ads.last_hour_clicks(clicks, at)).collect())


def test_a_row_that_stays_the_same_is_stored_once(spark, tmp_path):
    rows = _records(3)
    whole, cut = LastHourTrendJob(spark, str(tmp_path / "whole")), LastHourTrendJob(spark, str(tmp_path / "cut"))
    whole.process_batch(spark.createDataFrame(rows, AD_CLICK_LOG), 0)
    cut.tables.fold_after = 2
    for epoch, part in enumerate(_cuts(rows, "lagging")):
        cut.process_batch(spark.createDataFrame(part, AD_CLICK_LOG), epoch)
    assert sorted(cut.series().collect()) == sorted(whole.series().collect())
    clicks = parse_ad_clicks(spark.createDataFrame(rows, AD_CLICK_LOG)).count()
    files = str(tmp_path / "whole" / "last_hour_trend" / "epoch-0")
    assert spark.read.parquet(files).count() <= clicks < whole.series().count()


def test_only_busy_days_are_followed_batch_by_batch(spark, tmp_path, monkeypatch):
    followed, plain = [], ads.first_batch_over
    monkeypatch.setattr(ads, "first_batch_over", lambda counts, threshold: followed.append(counts.collect()) or plain(counts, threshold))
    job = AdClickJob(spark, str(tmp_path / "tables"), threshold=3)
    # Made-up clicks: user 1 clicks five times, 50 others once.
    at = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    users = [1] * 5 + list(range(2, 52))
    rows = [("t", 0, k, START + dt.timedelta(seconds=5 * k), f"{(at + 5 * k) * 1000},P,A,{user},7") for k, user in enumerate(users)]
    job.process_batch(spark.createDataFrame(rows, AD_CLICK_LOG), 0)
    assert [{row.user_id for row in counts} for counts in followed] == [{1}]
    assert [row.user_id for row in job.ad_blacklist().collect()] == [1]


def test_spans_of_a_stored_log_skip_other_times(spark, tmp_path, capsys):
    log = str(tmp_path / "log")
    spark.createDataFrame(_records(4), AD_CLICK_LOG).write.parquet(log)
    parts = arrival_parts(spark.read.parquet(log), 3)
    assert sum(part.count() for part in parts) == spark.read.parquet(log).count()
    for part in parts:
        part.explain("formatted")
        plan = capsys.readouterr().out.partition("PushedFilters")[2]
        assert "GreaterThanOrEqual(arrival_time" in plan and "LessThan(arrival_time" in plan
