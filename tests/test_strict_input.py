"""Damaged lines, made up for these tests, must reach the quarantine; whole ones must not."""

import json
import os
import time

from pyspark.sql import functions as F

from cardsieve.functions import parse_event_time
from cardsieve.sources.json_lines import parse_records
from cardsieve.sources.lines import numbered_lines
from cardsieve.streaming.ingest import loaded_records, start_feed_stream


def test_text_after_the_object_is_rejected(spark):
    good = ['{"txnId":1}', ' {"txnId": 2} ', '{"txnId":3,"merchantName":"a ] } b"}\r']
    bad = ['{"txnId":1} xx', '{"txnId":1}{"txnId":2}', '{"txnId":1}]', '{"txnId":1}}', '{"txnId":1},{"txnId":2}', '[{"txnId":1}]']
    found = parse_records(spark.createDataFrame([(x,) for x in good + bad], "line string"), [])
    assert sorted(r.txnId for r in found.records.collect()) == [1, 2, 3]
    assert sorted(r.text for r in found.quarantine.collect()) == sorted(bad)


def test_event_time_with_a_line_break_is_malformed(spark):
    t = spark.createDataFrame([("2025-01-02T03:04:05",), ("2025-01-02T03:04:05\n",)], "t string")
    assert [r.x is None for r in t.select(parse_event_time("t").alias("x")).collect()] == [False, True]


def test_file_names_and_carriage_returns(spark, tmp_path):
    (tmp_path / "a b+%c.csv").write_bytes(b"one\r\ntwo\rstill two\nthree")
    got = numbered_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("a b+%c.csv", 1, "one"), ("a b+%c.csv", 2, "two\rstill two"), ("a b+%c.csv", 3, "three")]


def test_old_files_and_a_second_stream_are_loaded(spark, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()

    def land(name, txn, age_days):
        (feed / name).write_text(json.dumps({"txnId": txn}) + "\n")
        then = time.time() - age_days * 86400
        os.utime(feed / name, (then, then))

    land("1.jsonl", 1, 0)
    start_feed_stream(spark, str(feed), out, str(tmp_path / "first")).awaitTermination()
    land("2.jsonl", 2, 30)
    start_feed_stream(spark, str(feed), out, str(tmp_path / "first")).awaitTermination()
    assert sorted(r.txnId for r in loaded_records(spark, out).collect()) == [1, 2]
    start_feed_stream(spark, str(feed), out, str(tmp_path / "second")).awaitTermination()
    assert loaded_records(spark, out).where(F.col("txnId") == 2).count() == 2


def test_waiting_files_are_loaded_in_one_batch(spark, tmp_path):
    feed, out = tmp_path / "feed", tmp_path / "out"
    feed.mkdir()
    for i in range(12):
        (feed / f"{i}.jsonl").write_text(json.dumps({"txnId": i}) + "\nnot a record\n")
    start_feed_stream(spark, str(feed), str(out), str(tmp_path / "progress")).awaitTermination()
    assert sorted(r.txnId for r in loaded_records(spark, str(out)).collect()) == list(range(12))
    assert spark.read.parquet(str(out / "quarantine")).count() == 12
    assert len([p for p in (out / "_done").iterdir() if not p.name.endswith(".crc")]) == 1


def test_a_line_is_parsed_once_for_all_its_fields(spark, capsys):
    lines = spark.createDataFrame([('{"txnId": "07", "isFraud": true}',), ('{"txnId": "7x"}',), ('{"txnId": 1}] 2',), ("{} {}",)], "line string")
    scan = parse_records(lines.repartition(2), [])
    assert [(r.txnId, r.isFraud) for r in scan.records.collect()] == [(7, True)]
    assert scan.quarantine.count() == 3
    capsys.readouterr()
    scan.records.explain("extended")
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert plan.count("parseJson(line") == 1
