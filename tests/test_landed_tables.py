"""Tables as they land: folders of part files, far-off click times, empty reruns, several ingests."""

import os
import shutil

from clickflow.config import new_run_dir
from clickflow.operators.sessions import enrich_sessions
from clickflow.plans import session_analysis, stream_queries
from clickflow.plans.ingest import QUARANTINE_TABLE, ingest_actions
from clickflow.sinks.task_tables import read_task_table, write_task_rows
from clickflow.sources.tables import table_path


def test_streams_read_a_folder_like_a_file(spark, sf0001, tmp_path):
    log = spark.read.parquet(table_path(sf0001, "ad_click_log")).orderBy("arrival_time", "kafka_partition", "kafka_offset").limit(600)
    log.coalesce(1).write.parquet(str(tmp_path / "one"))
    (tmp_path / "file").mkdir()
    part = next((tmp_path / "one").glob("part-*.parquet"))
    shutil.copy(part, tmp_path / "file" / "ad_click_log.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "folder" / "ad_click_log.parquet"))
    found = [sorted(stream_queries.ad_click_analysis(spark, str(tmp_path / kind)).collect()) for kind in ("file", "folder")]
    assert found[0] and found[0] == found[1]


def test_a_click_far_in_the_future_does_not_stop_the_job(spark, tmp_path):
    # Made-up lines: the second time is in microseconds by mistake, so its year is beyond 50,000.
    lines = ["1772409600000,North,Mill,1,2", "1772409600000000,North,Mill,1,2", "1772409660000,North,Mill,3,2"]
    log = spark.createDataFrame([("t", 0, i, line, i) for i, line in enumerate(lines)], "topic string, kafka_partition int, kafka_offset long, line string, s int")
    log = log.selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp_seconds(1772409600 + 60 * s) as arrival_time", "line")
    log.write.parquet(str(tmp_path / "ad_click_log.parquet"))
    job = stream_queries.streamed_job(spark, str(tmp_path))
    assert job.ad_stat().count() == 2
    assert job.ad_click_trend().count() == 3


def test_replaced_groups_have_four_columns(spark, sf0001):
    assert stream_queries.replace_groups(spark, sf0001).columns == ["date", "province", "ad_id", "click_count"]


def test_an_empty_rerun_replaces_only_its_task(spark):
    root = new_run_dir(spark, "task-tables")
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "task_id long, x string")
    write_task_rows(rows, root, "t", 1)
    write_task_rows(rows, root, "t", 2)
    write_task_rows(rows.limit(0), root, "t", 1)
    table = read_task_table(spark, root, "t")
    assert [r.task_id for r in table.collect()] == [2, 2] and dict(table.dtypes)["task_id"] == "bigint"
    assert dict(session_analysis.read_task_table(spark, root, "t").dtypes)["x"] == "string"


def test_a_second_ingest_keeps_the_first_rejects(spark, sf001, tmp_path):
    actions = spark.read.parquet(table_path(sf001, "user_visit_action"))
    root = str(tmp_path / "out")
    counts = []
    for day in ("2026-03-02", "2026-03-03"):
        actions.where(f"date = '{day}'").write.parquet(str(tmp_path / day))
        ingest_actions(spark, str(tmp_path / day), root)
        counts.append(spark.read.parquet(os.path.join(root, QUARANTINE_TABLE)).count())
    assert 0 < counts[0] < counts[1]


def test_a_hot_user_is_split_in_the_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        sessions = spark.range(0, 120_000, 1, 8).selectExpr(
            "sha2(cast(id as string), 256) session_id", "if(id % 3 > 0, 1, id) user_id", "array('k') search_keywords", "array(id) click_category_ids",
            "timestamp_seconds(id) start_time", "id visit_length", "id step_length",
        )
        users = spark.range(120_000).selectExpr("id user_id", "30 age", "'p' professional", "'c' city", "'f' sex")
        enriched = enrich_sessions(sessions, users.union(users.where("user_id < 5")))
        rows = enriched.collect()
        assert len(rows) == 120_000
        assert "skew=true" in enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
