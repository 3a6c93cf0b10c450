"""Stored-table merges and streaming jobs on rows built here."""

from __future__ import annotations

import datetime as dt
import json
import pathlib
import shutil

from pyspark.sql import functions as F

from wordsnap.operators.merge import create_count_table, merge_counts, read_count_table, upsert_latest
from wordsnap.plans.store_jobs import SNAPSHOT_SCHEMA, day_partition, merge_metric_batch, read_snapshot_table
from wordsnap.streaming.jobs import (
    METRIC_LINES_SCHEMA,
    TEXT_LINES_SCHEMA,
    compact_counts,
    file_stream,
    publish_by_batch,
    published_comparison,
    published_counts,
    published_window_counts,
    start_snapshot_compare,
    start_windowed_word_count,
    start_word_count,
)


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "word string, cnt bigint")


def test_merge_counts_adds_inserts_and_is_idempotent(spark, scratch):
    path = scratch + "/counts"
    create_count_table(counts(spark, [("a", 2), ("b", 1)]), path, "first")
    assert merge_counts(path, counts(spark, [("a", 3), ("c", 4)]), "second")
    assert not merge_counts(path, counts(spark, [("a", 3), ("c", 4)]), "second")
    assert dict(read_count_table(spark, path).collect()) == {"a": 5, "b": 1, "c": 4}


def test_a_merge_stopped_half_way_leaves_the_counts(spark, scratch):
    path = scratch + "/counts"
    create_count_table(counts(spark, [("a", 2)]), path, "first")
    merge_counts(path, counts(spark, [("a", 3)]), "second")
    # What a third merge leaves when it is stopped between removing the older slot and filling it.
    shutil.rmtree(path + "/slot=0")
    assert dict(read_count_table(spark, path).collect()) == {"a": 5}
    assert merge_counts(path, counts(spark, [("a", 1)]), "third")
    assert not merge_counts(path, counts(spark, [("a", 3)]), "second")
    assert dict(read_count_table(spark, path).collect()) == {"a": 6}


def test_an_older_record_never_replaces_a_newer_one_of_an_odd_day(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    args = dict(key=["dt", "app_id"], order=["loaded_at", "rec_id"], values=["order_num", "dau", "deal_user_cnt"],
                partition=day_partition(F.col("dt")))
    for rec_id in (2, 1):
        rows = [(day, "001", "1", "1", "1", rec_id, t + dt.timedelta(hours=rec_id)) for day in ("", "March/1", "0301", "0301\n")]
        upsert_latest(scratch + "/table", spark.createDataFrame(rows, SNAPSHOT_SCHEMA), **args)
    got = {(r.dt, r.rec_id) for r in read_snapshot_table(spark, scratch + "/table").collect()}
    assert got == {("", 2), ("March/1", 2), ("0301", 2), ("0301\n", 2)}


def test_upsert_any_batch_split_gives_the_same_table(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    rows = [("0301", "001", "1", "1", "1", 1, t), ("0301", "001", "2", "2", "2", 2, t + dt.timedelta(hours=1)),
            ("0301", "002", "3", "3", "3", 3, t), ("0302", "001", "4", "4", "4", 4, t),
            ("0302", "001", "5", "5", "5", 5, t)]
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    args = dict(key=["dt", "app_id"], order=["loaded_at", "rec_id"], values=["order_num", "dau", "deal_user_cnt"],
                partition=day_partition(F.col("dt")))
    upsert_latest(scratch + "/one", df, **args)
    upsert_latest(scratch + "/split", df.where(F.col("rec_id") >= 3), **args)
    upsert_latest(scratch + "/split", df.where(F.col("rec_id") < 3), **args)
    upsert_latest(scratch + "/split", df.where(F.col("rec_id") < 3), **args)
    one = sorted(read_snapshot_table(spark, scratch + "/one").collect())
    assert one == sorted(read_snapshot_table(spark, scratch + "/split").collect())
    assert sorted((r.dt, r.app_id, r.rec_id) for r in one) == [("0301", "001", 2), ("0301", "002", 3),
                                                               ("0302", "001", 5)]


def test_an_upsert_stopped_half_way_keeps_every_row(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    args = dict(key=["dt", "app_id"], order=["loaded_at", "rec_id"], values=["order_num", "dau", "deal_user_cnt"],
                partition=day_partition(F.col("dt")))
    batches = [spark.createDataFrame([(day, app, "1", "1", "1", i, t) for day in ("0301", "0302")], SNAPSHOT_SCHEMA)
               for i, app in enumerate(["001", "002", "003"])]
    for batch in batches:
        upsert_latest(scratch + "/table", batch, **args)
    # One day's new version is in place; of the other day, the older slot was removed and not filled again.
    shutil.rmtree(scratch + "/table/part=day-0302/slot=0")
    apps = {(r.dt, r.app_id) for r in read_snapshot_table(spark, scratch + "/table").collect()}
    assert apps == {("0301", "001"), ("0301", "002"), ("0301", "003"), ("0302", "001"), ("0302", "002")}
    upsert_latest(scratch + "/table", batches[2], **args)
    assert read_snapshot_table(spark, scratch + "/table").count() == 6


def test_merge_metric_batch_quarantines(spark, scratch):
    # Metric lines made up for the test: one good record, one with a number, one truncated.
    t = dt.datetime(2026, 3, 2)
    rows = [(1, "0301", '{"app_id":"001","order_num":"1","dau":"2","deal_user_cnt":"1","dt":"0301"}', t),
            (2, "0301", '{"app_id":"002","order_num":1,"dau":"2","deal_user_cnt":"1","dt":"0301"}', t),
            (3, "0301", '{"app_id":"003"', t)]
    batch = spark.createDataFrame(rows, "rec_id bigint, dt string, json string, loaded_at timestamp_ntz")
    merge_metric_batch(spark, scratch + "/snap", batch)
    merge_metric_batch(spark, scratch + "/snap", batch)
    assert [r.app_id for r in read_snapshot_table(spark, scratch + "/snap").collect()] == ["001"]
    rejected = spark.read.parquet(scratch + "/snap_rejected").collect()
    assert sorted((r.rec_id, r.reason) for r in rejected) == [(2, "not_string"), (3, "malformed")]


def land(spark, rows, folder):
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).write.mode("append").parquet(folder)


def test_streaming_word_count_survives_a_restart(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10, 30)
    first = [(1, "f", 1, "a b a", t, t), (2, "f", 2, "", t, t), (3, "f", 3, None, t, t)]
    second = [(4, "g", 1, " b c", t + dt.timedelta(hours=2), t), (5, "f", 4, "a", t, t + dt.timedelta(days=3))]
    inbox, table, ckpt = scratch + "/in", scratch + "/table", scratch + "/ckpt"
    land(spark, first, inbox)
    start_word_count(file_stream(spark, inbox, TEXT_LINES_SCHEMA, 1), table, ckpt).awaitTermination()
    assert dict(published_counts(spark, table).collect()) == {"a": 2, "b": 1, "": 1}
    land(spark, second, inbox)
    start_word_count(file_stream(spark, inbox, TEXT_LINES_SCHEMA, 1), table, ckpt).awaitTermination()
    start_word_count(file_stream(spark, inbox, TEXT_LINES_SCHEMA, 1), table, ckpt).awaitTermination()
    assert dict(published_counts(spark, table).collect()) == {"a": 3, "b": 2, "": 2, "c": 1}


def test_compacted_updates_are_not_read_again(spark, scratch):
    table = scratch + "/table"
    publish = publish_by_batch(table)
    for i, pairs in enumerate([[("a", 1), ("b", 1)], [("a", 3)], [("c", 1), ("b", 2)]]):
        publish(counts(spark, pairs), i)
        if i < 2:
            compact_counts(spark, table)
            # The updates so far are in the stored counts, so their files may go.
            shutil.rmtree(f"{table}/batch_id={i}") if i == 0 else None
    assert dict(published_counts(spark, table).collect()) == {"a": 3, "b": 2, "c": 1}
    publish(counts(spark, [("c", 1), ("b", 2)]), 2)
    assert dict(published_counts(spark, table).collect()) == {"a": 3, "b": 2, "c": 1}
    compact_counts(spark, table)
    publish(counts(spark, [("a", 4)]), 3)
    assert dict(published_counts(spark, table).collect()) == {"a": 4, "b": 2, "c": 1}


def test_windowed_word_count_counts_late_lines(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10, 30)
    inbox, table, ckpt = scratch + "/in", scratch + "/table", scratch + "/ckpt"
    land(spark, [(1, "f", 1, "x y", t, t), (2, "f", 2, "x", t + dt.timedelta(hours=1), t)], inbox)
    start_windowed_word_count(file_stream(spark, inbox, TEXT_LINES_SCHEMA, 1), table, ckpt).awaitTermination()
    land(spark, [(3, "f", 3, "x", t, t + dt.timedelta(days=5))], inbox)
    start_windowed_word_count(file_stream(spark, inbox, TEXT_LINES_SCHEMA, 1), table, ckpt).awaitTermination()
    got = {(r.window_start.hour, r.word): r.cnt for r in published_window_counts(spark, table).collect()}
    assert got == {(10, "x"): 2, (10, "y"): 1, (11, "x"): 1}


def test_a_stream_has_no_more_state_partitions_than_keep_the_cluster_busy(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10, 30)
    land(spark, [(1, "f", 1, "x y", t, t)], scratch + "/in")
    key, most = "spark.sql.shuffle.partitions", max(24, 2 * spark.sparkContext.defaultParallelism)
    before = spark.conf.get(key)
    spark.conf.set(key, str(most + 50))
    try:
        query = start_windowed_word_count(file_stream(spark, scratch + "/in", TEXT_LINES_SCHEMA), scratch + "/table", scratch + "/ckpt")
        query.awaitTermination()
        assert spark.conf.get(key) == str(most + 50)
    finally:
        spark.conf.set(key, before)
    assert [s.numShufflePartitions for s in query.recentProgress[0].stateOperators] == [most]


def test_window_counts_save_only_their_changes(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10, 30)
    land(spark, [(1, "f", 1, "x y", t, t)], scratch + "/in")
    start_windowed_word_count(file_stream(spark, scratch + "/in", TEXT_LINES_SCHEMA), scratch + "/table", scratch + "/ckpt").awaitTermination()
    assert list(pathlib.Path(scratch, "ckpt/state/0").glob("*/1*.changelog"))


def test_streaming_comparison_pairs_late_records(spark, scratch):
    # Metric records made up for the test; the base day's second one arrives after a restart.
    t = dt.datetime(2026, 3, 16)

    def line(rec_id, day, app, dau):
        fields = {"app_id": app, "order_num": "1", "dau": dau, "deal_user_cnt": "1", "dt": day}
        return rec_id, "f", day, rec_id, json.dumps(fields), t

    def run(rows):
        spark.createDataFrame(rows, METRIC_LINES_SCHEMA).write.mode("append").parquet(scratch + "/in")
        stream = file_stream(spark, scratch + "/in", METRIC_LINES_SCHEMA)
        start_snapshot_compare(stream, scratch + "/table", scratch + "/ckpt", "0315", "0308").awaitTermination()
        return sorted((r.app_id, r.dau, r.base_dau) for r in published_comparison(spark, scratch + "/table").collect())

    assert run([line(1, "0315", "001", "5"), line(2, "0315", "001", "5"), line(3, "0315", "002", "6")]) == []
    assert run([line(4, "0308", "001", "7"), line(5, "0308", "003", "7")]) == [("001", "5", "7")] * 2
    assert run([line(6, "0308", "001", "8")]) == [("001", "5", "7")] * 2 + [("001", "5", "8")] * 2
