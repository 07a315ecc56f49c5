"""Hand-written inputs for bucket bounds, parsing rules, filters, sampling and the ban loop.

All rows here (users, sessions, click lines, malformed values) are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from clickflow.operators import ads, categories, sampling, stats
from clickflow.operators.details import details_of_sessions, session_detail
from clickflow.operators.filters import TaskSpec, apply_rules, filter_sessions
from clickflow.operators.sessions import enrich_sessions, session_rollup
from clickflow.schemas import AD_CLICK_LOG, ANALYSIS_TASK, USER_INFO, USER_VISIT_ACTION
from clickflow.sources.actions import action_rejects, normalize_actions
from clickflow.sources.ad_clicks import ad_click_rejects, parse_ad_clicks
from clickflow.sources.tasks import task_specs
from clickflow.streaming.ad_click_job import AdClickJob


def action(session, time, user=1, date="2026-03-02", keyword=None, click=None, orders=None,
           pays=None, page=1):
    return (date, user, session, page, time, keyword, click, None if click is None else 500,
            orders, None, pays, None, 7)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, USER_VISIT_ACTION)


def cohort_of(spark, visit_lengths=(), step_lengths=()):
    rows = [(f"s{i}", v, s) for i, (v, s) in enumerate(zip(visit_lengths, step_lengths))]
    return spark.createDataFrame(rows, "session_id string, visit_length bigint, step_length bigint")


def test_visit_bucket_bounds(spark):
    bounds = [0, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    hist = {r.bucket: r.session_count for r in
            stats.visit_length_histogram(cohort_of(spark, bounds, [1] * len(bounds))).collect()}
    assert list(hist.values()) == [2, 2, 2, 2, 2, 2, 2, 2, 1]


def test_step_bucket_bounds(spark):
    bounds = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    hist = [r.session_count for r in
            stats.step_length_histogram(cohort_of(spark, [0] * len(bounds), bounds)).collect()]
    assert hist == [2, 2, 2, 2, 2, 1]


def test_half_up_rounding_and_empty_cohort(spark):
    visits = [5] * 3 + [8] * 29 + [100] * 168
    row = stats.session_aggr_stat(cohort_of(spark, visits, [1] * 200), 7).first()
    assert row.session_count == 200
    assert row.visit_4s_6s == 0.02 and row.visit_7s_9s == 0.15
    empty = stats.session_aggr_stat(cohort_of(spark), 7).collect()
    assert len(empty) == 1 and empty[0].session_count == 0
    assert all(v == 0.0 for k, v in empty[0].asDict().items() if k not in ("task_id", "session_count"))


def test_raw_text_rules(spark):
    raw = actions_df(spark, [
        action("a", "2026-03-02 1:05:09", orders="1,2,"),
        action("b", "2026-03-02 01:05:09", orders=" 3, 3 ", keyword=""),
        action("c", "1772409701735"),
        action("d", "2026-02-30 10:00:00"),
        action("e", "2026-03-02 10:00:00", pays="x12,4"),
        action("f", "2026-03-02 10:00:00", date=None),
        action("g", "2026-03-02 10:00:00", user=None),
    ])
    typed = {r.session_id: r for r in normalize_actions(raw).collect()}
    assert set(typed) == {"a", "b"}
    assert typed["a"].action_time == dt.datetime(2026, 3, 2, 1, 5, 9)
    assert typed["a"].order_category_ids == [1, 2]
    assert typed["b"].order_category_ids == [3, 3] and typed["b"].search_keyword is None
    reasons = {r.session_id: r.reason for r in action_rejects(raw).collect()}
    assert reasons == {"c": "action_time", "d": "action_time", "e": "list", "f": "date", "g": "user_id"}


def test_id_lists_of_any_length_and_odd_parts(spark):
    many = ",".join(map(str, range(100_000)))
    lists = {"long": many, "long_bad": many + ",x" + many, "signs": "+5,-6", "spaced": "\t7 , 8 ,,", "blank": " , ", "split": "1 2", "sign": "-",
             "signed_twice": "+-1", "far_sign": "- 1", "huge": "9" * 20, "decimal": "1.5", "empty": ""}
    raw = actions_df(spark, [action(name, "2026-03-02 10:00:00", orders=text) for name, text in lists.items()])
    typed = {r.session_id: r.order_category_ids for r in normalize_actions(raw).collect()}
    assert typed.pop("long") == list(range(100_000))
    assert typed == {"signs": [5, -6], "spaced": [7, 8], "blank": [], "empty": []}
    assert {r.reason for r in action_rejects(raw).collect()} == {"list"}


def test_rollup_sets_are_true_sorted_sets(spark):
    raw = actions_df(spark, [
        action("s", "2026-03-02 10:00:00", click=12, user=5),
        action("s", "2026-03-02 10:00:30", click=1, user=5, keyword="b"),
        action("s", "2026-03-02 10:01:00", keyword="a"),
        action("s", "2026-03-02 10:01:00", keyword="a"),
    ])
    row = session_rollup(normalize_actions(raw)).first()
    assert row.click_category_ids == [1, 12]
    assert row.search_keywords == ["a", "b"]
    assert row.user_id == 1 and row.visit_length == 60 and row.step_length == 4


def _users(spark):
    return spark.createDataFrame([(1, "u1", "N", 30, "cook", "Oslo", "male"),
                                  (2, "u2", "M", None, None, None, None)], USER_INFO)


def test_unknown_users_are_dropped_and_rules(spark):
    raw = actions_df(spark, [
        action("known", "2026-03-02 10:00:00", user=1, click=5),
        action("nulls", "2026-03-02 10:00:00", user=2),
        action("ghost", "2026-03-02 10:00:00", user=99, click=5),
    ])
    sessions = enrich_sessions(session_rollup(normalize_actions(raw)), _users(spark))
    assert {r.session_id for r in sessions.collect()} == {"known", "nulls"}
    one_bound = TaskSpec(task_id=1, start_age=50)
    assert apply_rules(sessions, one_bound, ("age",)).count() == 2
    both = TaskSpec(task_id=1, start_age=20, end_age=40)
    assert [r.session_id for r in apply_rules(sessions, both, ("age",)).collect()] == ["known"]
    cats = TaskSpec(task_id=1, category_ids=(1, 5))
    assert [r.session_id for r in apply_rules(sessions, cats, ("categories",)).collect()] == ["known"]
    assert filter_sessions(sessions, TaskSpec(task_id=1, valid=False)).count() == 0
    assert filter_sessions(sessions, None).count() == 0
    city = TaskSpec(task_id=1, cities=("oslo",))
    assert apply_rules(sessions, city, ("cities",)).count() == 0


def test_quota_keeps_double_arithmetic(spark):
    per_hour = spark.createDataFrame([(dt.date(2026, 3, 2), 10, 29), (dt.date(2026, 3, 2), 11, 21)],
                                     "date date, hour int, session_count bigint")
    quotas = {r.hour: r.quota for r in sampling.hourly_sample_quotas(per_hour, 50).collect()}
    assert quotas == {10: 28, 11: 21}


def test_sample_meets_quotas_and_is_seeded(spark):
    rows = [(f"s{i:03d}", dt.datetime(2026, 3, 2, 10 + i % 3, 0, 0), [], []) for i in range(90)]
    cohort = spark.createDataFrame(rows, "session_id string, start_time timestamp, "
                                         "search_keywords array<string>, click_category_ids array<bigint>")
    quotas = sampling.hourly_sample_quotas(sampling.sessions_per_hour(cohort), 30)
    one = sampling.stratified_session_sample(cohort, quotas, 1, 30, "x").collect()
    two = sampling.stratified_session_sample(cohort, quotas, 1, 30, "x").collect()
    other = sampling.stratified_session_sample(cohort, quotas, 1, 30, "y").collect()
    assert len(one) == 30 and {r.session_id for r in one} == {r.session_id for r in two}
    assert {r.session_id for r in one} != {r.session_id for r in other}
    by_hour = {}
    for r in one:
        by_hour[r.start_time.hour] = by_hour.get(r.start_time.hour, 0) + 1
    assert by_hour == {10: 10, 11: 10, 12: 10}


def test_pay_only_category_and_shared_top_session(spark):
    raw = actions_df(spark, [
        action("s1", "2026-03-02 10:00:00", click=1),
        action("s1", "2026-03-02 10:00:01", click=2),
        action("s1", "2026-03-02 10:00:02", orders="1,1"),
        action("s2", "2026-03-02 10:00:00", pays="9"),
    ])
    acts = normalize_actions(raw)
    events = categories.category_events(acts)
    metrics = {r.category_id: (r.click_count, r.order_count, r.pay_count)
               for r in categories.category_metrics(events).collect()}
    assert metrics == {1: (1, 2, 0), 2: (1, 0, 0), 9: (0, 0, 1)}
    top = categories.top_categories(categories.category_metrics(events), 1)
    assert [r.category_id for r in top.orderBy("rank").collect()] == [1, 2, 9]
    ranked = categories.top_sessions_per_category(
        categories.top_category_session_clicks(categories.session_category_clicks(events), top), 1)
    assert sorted((r.category_id, r.session_id) for r in ranked.collect()) == [(1, "s1"), (2, "s1")]
    details = details_of_sessions(session_detail(acts, 1), ranked)
    assert details.count() == 3
    assert {r.order_category_ids for r in details.collect()} == {None, "1,1"}


def test_task_params(spark):
    raw = spark.createDataFrame([
        (1, "t", "x", None, None, "session", "created", "{startDate:['2026-03-02'],cities:['A,B,','C']}"),
        (2, "t", "x", None, None, "session", "created", '{"startDate":["2026-03-0'),
        (3, "t", "x", None, None, "session", "created", None),
        (4, "t", "x", None, None, "session", "created", '{"startAge":["abc"]}'),
        (5, "t", "x", None, None, "session", "created", '{"sex":[],"categoryIds":["1, 2"]}'),
    ], ANALYSIS_TASK)
    specs = {r.task_id: r for r in task_specs(raw).collect()}
    assert specs[1].valid and specs[1].start_date == dt.date(2026, 3, 2) and specs[1].cities == ["A", "B"]
    assert not specs[2].valid and not specs[3].valid and not specs[4].valid
    assert specs[2].start_date is None
    assert specs[5].valid and specs[5].sex is None and specs[5].category_ids == [1, 2]


T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def record(offset, arrival, line, topic="web", partition=0):
    return (topic, partition, offset, arrival, line)


def clicks_at(spark, rows):
    return spark.createDataFrame(rows, AD_CLICK_LOG)


def _line(click_time, user=7, ad=1, province="P", city="C"):
    ms = int(click_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return f"{ms},{province},{city},{user},{ad}"


def _ban_edge_records():
    rows, off = [], 0
    for batch, n in enumerate([100, 1, 5]):
        arrival = T0 + dt.timedelta(seconds=5 * batch)
        for _ in range(n):
            rows.append(record(off, arrival, _line(T0)))
            off += 1
    return rows


def test_click_line_rules(spark):
    rows = [record(0, T0, None), record(1, T0, ""), record(2, T0, "1,P,C,1"),
            record(3, T0, "1,P,C,1,2,3"), record(4, T0, "1, P, C, 1, 2"), record(5, T0, "2026-03-02,P,C,1,2"),
            record(6, T0, "1,,C,1,2"), record(7, T0, "1,P,C,1,2"), record(7, T0, "1,P,C,1,2")]
    reasons = {r.kafka_offset: r.reason for r in ad_click_rejects(clicks_at(spark, rows)).collect()}
    assert reasons == {0: "null", 1: "fields", 2: "fields", 3: "fields", 4: "number", 5: "number", 6: "text"}
    parsed = parse_ad_clicks(clicks_at(spark, rows)).collect()
    assert len(parsed) == 1 and parsed[0].click_time == dt.datetime(1970, 1, 1, 0, 0, 0, 1000)


def test_ban_edge_closed_form(spark):
    clicks = parse_ad_clicks(clicks_at(spark, _ban_edge_records()))
    bans = ads.ban_batches(clicks, 100).collect()
    first_batch = clicks.agg(F.min("batch_id")).first()[0]
    assert [(b.user_id, b.ban_batch - first_batch) for b in bans] == [(7, 1)]
    kept = ads.kept_clicks(clicks, ads.ban_batches(clicks, 100))
    assert ads.running_ad_stats(kept).first().click_count == 101
    assert ads.ad_click_trend(clicks).first().click_count == 106


def test_ban_edge_streamed_one_batch_per_epoch_and_replay(spark, tmp_path):
    job = AdClickJob(spark, str(tmp_path / "tables"), threshold=100)
    records = clicks_at(spark, _ban_edge_records())
    batches = parse_ad_clicks(records).select("batch_id").distinct().orderBy("batch_id").collect()
    for epoch, b in enumerate(r.batch_id for r in batches):
        part = records.where(F.floor(F.unix_seconds("arrival_time") / 5) == b)
        job.process_batch(part, epoch)
        if epoch == 1:
            snapshot = sorted(job.ad_stat().collect())
            job.process_batch(part, epoch)
            assert sorted(job.ad_stat().collect()) == snapshot
    assert job.ad_stat().first().click_count == 101
    assert job.ad_click_trend().first().click_count == 106
    assert job.ad_user_click_count().first().click_count == 101
    assert [r.user_id for r in job.ad_blacklist().collect()] == [7]


def test_midnight_does_not_ban(spark):
    rows = []
    for i in range(120):
        when = dt.datetime(2026, 3, 2, 23, 59, 0) + dt.timedelta(seconds=i)
        rows.append(record(i, when, _line(when)))
    clicks = parse_ad_clicks(clicks_at(spark, rows))
    assert ads.ban_batches(clicks, 100).count() == 0


def test_rank_change_replaces_only_touched_group(spark, tmp_path):
    job = AdClickJob(spark, str(tmp_path / "tables"), threshold=1000)
    first, off = [], 0
    for ad, n in [(1, 5), (2, 4), (3, 3), (4, 1)]:
        for _ in range(n):
            first.append(record(off, T0, _line(T0, user=off, ad=ad)))
            off += 1
    first.append(record(off, T0, _line(T0, user=off, ad=9, province="Q")))
    off += 1
    job.process_batch(clicks_at(spark, first), 0)
    later = T0 + dt.timedelta(seconds=5)
    second = [record(off + i, later, _line(T0, user=500 + i, ad=4)) for i in range(5)]
    job.process_batch(clicks_at(spark, second), 1)
    rows = {(r.province, r.ad_id): (r.click_count, r.rank) for r in job.ad_province_top3().collect()}
    assert rows == {("P", 4): (6, 1), ("P", 1): (5, 2), ("P", 2): (4, 3), ("Q", 9): (1, 1)}


def test_folding_keeps_every_table(spark, sf0001, tmp_path):
    from clickflow.sources.tables import read_table
    records = read_table(spark, sf0001, "ad_click_log")
    secs = F.unix_seconds("arrival_time")
    bounds = records.agg(F.min(secs), F.max(secs)).first()
    step = (bounds[1] - bounds[0]) // 15 * 5 or 5
    edges = [bounds[0] // 5 * 5 + i * step for i in range(3)] + [bounds[1] + 5]
    parts = [records.where((secs >= a) & (secs < b)) for a, b in zip(edges, edges[1:])]
    plain = AdClickJob(spark, str(tmp_path / "plain"))
    folded = AdClickJob(spark, str(tmp_path / "folded"), fold_after=2)
    for epoch, part in enumerate(parts):
        plain.process_batch(part, epoch)
        folded.process_batch(part, epoch)
    reopened = AdClickJob(spark, str(tmp_path / "folded"))
    folders = [len(live) for days in reopened.tables.live.values() for live in days.values()]
    assert max(folders) == 2 < max(len(live) for days in plain.tables.live.values() for live in days.values())
    for table in ["ad_stat", "ad_user_click_count", "ad_blacklist", "ad_province_top3",
                  "ad_click_trend", "ad_click_trend_watermarked"]:
        assert sorted(getattr(plain, table)().collect()) == sorted(getattr(reopened, table)().collect()), table


def test_page_flow_against_brute_force(spark):
    from clickflow.operators.pages import page_flow_conversion
    visits = {"s1": [1, 2, 3, 2, 3], "s2": [2, 3, 1], "s3": [1, 1, 2]}
    rows = []
    for sid, pages in visits.items():
        for i, p in enumerate(pages):
            rows.append(action(sid, f"2026-03-02 10:00:{i:02d}", page=p))
    acts = normalize_actions(actions_df(spark, rows))
    flow = [1, 2, 3]
    got = {r.step: (r.pair_count, r.base_count) for r in page_flow_conversion(acts, flow).collect()}
    expected = {}
    for step, (a, b) in enumerate(zip(flow, flow[1:]), start=1):
        pairs = sum(1 for ps in visits.values() for x, y in zip(ps, ps[1:]) if (x, y) == (a, b))
        base = sum(ps.count(a) for ps in visits.values())
        expected[step] = (pairs, base)
    assert got == expected


def test_area_top_products_against_brute_force(spark):
    from clickflow.operators.products import area_top_products, product_catalogue
    from clickflow.schemas import CITY_INFO, PRODUCT_INFO
    rows = []
    clicks = [(7, 11), (9, 11), (7, 12), (7, 13), (7, 14), (8, 11), (None, 11), (5, 12), (5, 11)]
    for i, (city, product) in enumerate(clicks):
        r = list(action(f"s{i}", "2026-03-02 10:00:00", click=1))
        r[7], r[12] = product, city
        rows.append(tuple(r))
    acts = normalize_actions(actions_df(spark, rows))
    catalogue = product_catalogue(spark.createDataFrame(
        [(11, "a", '{"product_status": 1}'), (12, "b", "{'product_status': 0}"), (13, "c", '{"product_st')],
        PRODUCT_INFO))
    cities = spark.createDataFrame([(7, "x", "North"), (9, "y", "North"), (8, "z", "South"), (5, "w", None)], CITY_INFO)
    got = [(r.area, r.product_id, r.click_count, r.rank, r.product_status)
           for r in area_top_products(acts, cities, catalogue, 1).orderBy("area", "rank").collect()]
    assert got == [("North", 11, 2, 1, "third_party"), ("North", 12, 1, 2, "self"), ("North", 13, 1, 3, None),
                   ("South", 11, 1, 1, "third_party"), ("unknown", 11, 2, 1, "third_party"), ("unknown", 12, 1, 2, "self")]


def test_page_and_product_tasks_of_both_tables_have_rows(spark, sf001):
    from clickflow.plans import products
    assert products.area_top_products(spark, sf001).where("area <> 'unknown'").count() > 0
    assert products.page_flow_conversion(spark, sf001).where("base_count > 0").count() > 0
