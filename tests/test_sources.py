import json
import os
import zipfile

from pyspark.sql import functions as F

from cardsieve.plans.ingest import csv_round_trip_job, ingest_feed
from cardsieve.schema import RAW_COLUMNS
from cardsieve.sources import csv_sql
from cardsieve.sources.csv_cache import read_csv_cache, scan_csv_lines, write_csv
from cardsieve.sources.json_lines import scan_json_lines
from cardsieve.sources.lines import numbered_lines
from cardsieve.sources.zipped import scan_zipped_json
from tests.compare import assert_same
from tests.rows import records


def _record(txn_id, **over):
    # A made-up card record with every declared field.
    rec = {c: "" for c in RAW_COLUMNS}
    rec.update(
        txnId=txn_id, accountNumber="100000001", customerId="100000001", creditLimit=500.0, availableMoney=5.5,
        transactionDateTime="2025-01-01T00:00:00", transactionAmount=12.5, merchantName="Café \"Mé\", Ltd",
        cardCVV="012", enteredCVV="012", cardLast4Digits="0042", currentExpDate="06/2027", transactionType="PURCHASE",
        currentBalance=1.0, cardPresent=True, expirationDateKeyInFrame=False, isFraud=False,
        accountOpenDate="2015-01-31", dateOfLastAddressChange="2015-01-31", posEntryMode="NA",
    )
    rec.update(over)
    return json.dumps(rec, ensure_ascii=over.pop("_ascii", True) if "_ascii" in over else True)


def _feed(tmp_path):
    root = tmp_path / "feed" / "2025" / "01" / "01"
    root.mkdir(parents=True)
    lines = [
        _record(1),
        "",
        _record(2, transactionAmount="12.50"),
        '{"txnId": 3, "transactionAmount": ',  # made-up truncated line
        "  " + _record(4) + "  ",
        _record(5, isFraud="yes"),  # a flag sent as text does not fit
        _record(6, promoNote="x" * 50),
    ]
    (root / "batch-000.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (root / "batch-001.jsonl").write_text(_record(7, merchantName="Ünïcode") + "\n", encoding="utf-8")
    return str(tmp_path / "feed")


def test_json_lines_scan_and_quarantine(spark, tmp_path):
    root = _feed(tmp_path)
    scan = scan_json_lines(spark, root)
    got = {r["txnId"]: r for r in scan.records.collect()}
    assert sorted(got) == [1, 2, 4, 6, 7]
    assert got[2]["transactionAmount"] == 12.5 and got[1]["accountNumber"] == 100000001
    assert got[1]["merchantName"] == 'Café "Mé", Ltd' and got[1]["posEntryMode"] == "NA"
    assert got[4]["line_no"] == 5 and got[7]["file_name"] == "2025/01/01/batch-001.jsonl"
    bad = {(r["file_name"], r["line_no"]) for r in scan.quarantine.collect()}
    assert bad == {("2025/01/01/batch-000.jsonl", 4), ("2025/01/01/batch-000.jsonl", 6)}


def test_zipped_scan_equals_plain_scan(spark, tmp_path):
    root = _feed(tmp_path)
    zroot = tmp_path / "zipped" / "2025" / "01"
    zroot.mkdir(parents=True)
    with zipfile.ZipFile(zroot / "01.zip", "w") as zf:
        for name in sorted(os.listdir(os.path.join(root, "2025/01/01"))):
            zf.write(os.path.join(root, "2025/01/01", name), arcname=name)
    plain = scan_json_lines(spark, root).records
    zipped = scan_zipped_json(spark, str(tmp_path / "zipped")).records
    assert plain.exceptAll(zipped).count() == 0 and zipped.exceptAll(plain).count() == 0


def test_line_numbers_across_file_splits(spark, tmp_path):
    root = tmp_path / "big"
    root.mkdir()
    (root / "a.txt").write_text("".join(f"line {i}\n" for i in range(1, 5001)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = numbered_lines(spark, str(root)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r["line"] == f"line {r['line_no']}" for r in rows) and len(rows) == 5000


def test_csv_scan(spark, tmp_path):
    root = tmp_path / "csv"
    root.mkdir()
    header = ",".join(RAW_COLUMNS)
    good = '1,2,2,10.0,5.0,2025-01-01T00:00:00,1.5,"A, ""B""  ",US,US,05,01,fuel,06/2027,2015-01-01,2015-01-01,012,#N/A,0042,PURCHASE,,1.0,,,,True,,,False,False'
    short = "2,2,2"
    badnum = good.replace("1,2,2,10.0", "3,2,2,ten", 1)
    (root / "t.csv").write_text("\n".join([header, good, short, badnum]) + "\n", encoding="utf-8")
    scan = scan_csv_lines(spark, str(root))
    rec = scan.records.first()
    assert rec["merchantName"] == 'A, "B"  ' and rec["cardCVV"] == 12 and rec["enteredCVV"] is None
    assert rec["cardPresent"] is True and rec["posEntryMode"] == 5
    assert sorted(r["line_no"] for r in scan.quarantine.collect()) == [3, 4]


def test_csv_round_trip_matches_reference_sql(spark, odd_dir):
    assert_same(csv_round_trip_job(spark, odd_dir), csv_sql.CSV_ROUND_TRIP_SQL, odd_dir, ["card_txns"])


def test_ingest_writes_cache_once(spark, tmp_path):
    root = _feed(tmp_path)
    out = str(tmp_path / "ingest")
    first = ingest_feed(spark, root, out)
    assert first.schema["cardCVV"].dataType.simpleString() == "int"
    assert {r["cardCVV"] for r in first.collect()} == {12}
    assert first.where(F.col("posEntryMode").isNotNull()).count() == 0
    # Made-up change to the feed after the first load: the cache is reused, not refreshed.
    with open(os.path.join(root, "2025/01/01/batch-002.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(_record(8) + "\n")
    again = ingest_feed(spark, root, out)
    assert sorted(r["txnId"] for r in again.collect()) == sorted(r["txnId"] for r in first.collect())


def test_csv_files_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cardsieve.sources.csv_cache.RECORDS_PER_FILE", 10)
    path = str(tmp_path / "cache")
    write_csv(records(spark, [{"txnId": i, "merchantName": "two\nlines"} for i in range(25)]).coalesce(1), path)
    found = read_csv_cache(spark, path).select("txnId", F.input_file_name().alias("file")).collect()
    assert sorted(r.txnId for r in found) == list(range(25))
    assert len({r.file for r in found}) == 3
