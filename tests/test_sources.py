"""CSV readers: headers by name, RFC 4180 quoting, strict field counts and typed loads."""

import csv
import datetime as dt
import io
import os
import random
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brewledger.functions.headers import normalize_column_names, require_columns
from brewledger.operators.ingest import require_keys
from brewledger.plans.ingest_jobs import ingest_csv
from brewledger.schema import FEED_FILES_SCHEMA, SALES_COLUMNS
from brewledger.sources import feed_csv
from brewledger.sources.feed_csv import read_feed_csv, read_sales_csv
from brewledger.sources.typed_csv import read_corrections_csv

ARRIVED = dt.datetime(2024, 3, 1)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def listing(spark, *files):
    return spark.createDataFrame([(b, name, header, ARRIVED) for b, name, header in files], FEED_FILES_SCHEMA)


def test_headers_matched_by_normalised_name(spark, scratch):
    h1 = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    h2 = "Location, transaction_id ,Till,ITEM,Quantity,Price Per Unit,Total Spent,Payment Method,Transaction Date"
    h3 = "Transaction ID,Item,Quantity,Price  Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    write(scratch, "a.csv", h1 + "\nTXN_1,\"Tea, large\",1,2.50,2.50,Cash,In-store,2024-02-01\n"
                           "TXN_2, Flat White\t,NA,,2.50,\"Say \"\"hi\"\"\",N/A,2024-02-02\n")
    write(scratch, "b.csv", h2 + "\nTakeaway,TXN_3,7,Crème brûlée,2,3.00,6.00,Cash,2024-02-03\n")
    write(scratch, "c.csv", h3 + "\nTXN_4,Tea,1,2.50,2.50,Cash,In-store,2024-02-04\n")
    write(scratch, "d.csv", h1 + "\n")
    ff = listing(spark, (10, "a.csv", h1), (11, "b.csv", h2), (12, "c.csv", h3), (13, "d.csv", h1))
    got = {(r.batch_id, r.line_no): r for r in read_feed_csv(spark, scratch, ff).collect()}
    assert set(got) == {(10, 2), (10, 3), (11, 2), (12, 2)}
    assert got[(10, 2)].item == "Tea, large"
    a3 = got[(10, 3)]
    assert (a3.item, a3.quantity, a3.price_per_unit, a3.payment_method, a3.location) == (
        " Flat White\t", None, None, 'Say "hi"', None)
    b = got[(11, 2)]
    assert (b.transaction_id, b.item, b.location, b.transaction_date) == ("TXN_3", "Crème brûlée", "Takeaway", "2024-02-03")
    assert got[(12, 2)].price_per_unit is None


def test_missing_file_is_an_error(spark, scratch):
    h = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    write(scratch, "a.csv", h + "\n")
    with pytest.raises(FileNotFoundError):
        read_feed_csv(spark, scratch, listing(spark, (1, "a.csv", h), (2, "gone.csv", h)))


def test_overlong_line_is_an_error(spark, scratch):
    h = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    write(scratch, "a.csv", h + "\nTXN_1,Tea,1,2.50,2.50,Cash,In-store,2024-02-01,surplus\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_feed_csv(spark, scratch, listing(spark, (1, "a.csv", h))).collect()


def test_typed_corrections_load(spark, scratch):
    # Made-up corrections for the test, with a quoted comma, a blank author and NULLs.
    header = "transaction_id,item,quantity,price_per_unit,total_spent,payment_method,location,transaction_date,corrected_by,corrected_at,reason"
    write(scratch, "c.csv", header + '\n"TXN_1","Tea",2,2.5000,,,"Patio",2024-01-02,"",2024-01-03 04:05:06.123456,"fixed, see ""note"""\n'
                                     '"TXN_2",,,,,,,,"ops",2024-01-03 00:00:00.000000,\n')
    got = {r.transaction_id: r for r in read_corrections_csv(spark, os.path.join(scratch, "c.csv")).collect()}
    a = got["TXN_1"]
    assert (a.quantity, a.price_per_unit, a.total_spent, a.corrected_by, a.reason) == (
        2, Decimal("2.5000"), None, "", 'fixed, see "note"')
    assert a.corrected_at == dt.datetime(2024, 1, 3, 4, 5, 6, 123456)
    assert a.transaction_date == dt.date(2024, 1, 2)
    assert got["TXN_2"].item is None and got["TXN_2"].reason is None


def test_typed_load_rejects_unparsable_values(spark, scratch):
    header = "transaction_id,item,quantity,price_per_unit,total_spent,payment_method,location,transaction_date,corrected_by,corrected_at,reason"
    write(scratch, "c.csv", header + '\n"TXN_1","Tea",two,,,,,,"ops",2024-01-03 00:00:00.000000,\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_corrections_csv(spark, os.path.join(scratch, "c.csv")).collect()


def test_line_numbers_survive_files_split_across_tasks(spark, scratch):
    h = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    body = "".join(f"TXN_{i},Item {i % 7},{i % 5},1.00,1.00,Cash,In-store,2024-02-01\n" for i in range(2, 3000))
    write(scratch, "big.csv", h + "\n" + body)
    write(scratch, "small.csv", h + "\nTXN_S,Tea,1,1.00,1.00,Cash,In-store,2024-02-01\n")
    ff = listing(spark, (1, "big.csv", h), (2, "small.csv", h))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_feed_csv(spark, scratch, ff)
        got = {(r.batch_id, r.line_no): r.transaction_id for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 2998 + 1
    assert all(got[(1, n)] == f"TXN_{n}" for n in range(2, 3000))
    assert got[(2, 2)] == "TXN_S"


def test_read_without_a_listing(spark, scratch):
    h1 = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    h2 = "Item,Transaction ID,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date,Till"
    write(scratch, "x.csv", h1 + "\nTXN_1,Tea,1,2.50,2.50,Cash,In-store,2024-02-01\n")
    write(scratch, "y.csv", h2 + "\nScone,TXN_2,null,2.50,2.50,Cash,In-store,2024-02-01,4\n")
    got = {r.transaction_id: (r.file_name, r.line_no, r.item, r.quantity) for r in read_sales_csv(spark, scratch).collect()}
    assert got == {"TXN_1": ("x.csv", 2, "Tea", "1"), "TXN_2": ("y.csv", 2, "Scone", None)}


def test_required_columns_and_key_guard(spark):
    df = spark.createDataFrame([("A", "Tea", "1", "2", "2", "Cash", "In-store", "2024-01-01", "x")],
                               "`Transaction ID` string, ` Item ` string, Quantity string, `Price Per Unit` string, "
                               "`Total Spent` string, `Payment Method` string, Location string, "
                               "`Transaction Date` string, Till string")
    normalised = normalize_column_names(df)
    assert require_columns(normalised).columns == list(SALES_COLUMNS)
    with pytest.raises(ValueError, match="item, location"):
        require_columns(normalised.drop("item", "location"))
    assert require_keys(normalised).count() == 1
    with pytest.raises(ValueError):
        require_keys(normalised.withColumn("transaction_id", F.lit(" ")))


def test_ingest_csv_job(spark, scratch):
    h = "Transaction ID , Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date,Till"
    write(os.path.join(scratch, "in"), "a.csv", h + "\nTXN_1,Tea,1,2.50,2.50,Cash,In-store,2024-02-01,7\n"
                                              "TXN_2,Scone,NA,2.50,2.50,Cash,In-store,2024-02-01,7\n"
                                              "TXN_1,Cake,2,3.00,6.00,Cash,In-store,2024-02-02,7\n")
    out = os.path.join(scratch, "out1")
    assert ingest_csv(spark, os.path.join(scratch, "in"), None, out) == 3
    first = {r.transaction_id: r for r in spark.read.parquet(out).collect()}
    assert set(first) == {"TXN_1", "TXN_2"} and first["TXN_1"].item == "Cake" and first["TXN_2"].quantity is None
    # Replaying the same file onto its result changes nothing.
    again = os.path.join(scratch, "out2")
    assert ingest_csv(spark, os.path.join(scratch, "in"), spark.read.parquet(out), again) == 3
    assert sorted(spark.read.parquet(again).collect()) == sorted(spark.read.parquet(out).collect())


def test_ingest_csv_rejections(spark, scratch):
    h = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    write(os.path.join(scratch, "bad_key"), "a.csv", h + "\nTXN_1,Tea,1,2.50,2.50,Cash,In-store,2024-02-01\n"
                                                      "\t,Tea,1,2.50,2.50,Cash,In-store,2024-02-01\n")
    with pytest.raises(ValueError, match="blank"):
        ingest_csv(spark, os.path.join(scratch, "bad_key"), None, os.path.join(scratch, "o1"))
    write(os.path.join(scratch, "cols"), "a.csv", h.replace(",Item", "").replace(",Location", "") + "\n")
    with pytest.raises(ValueError, match="item, location"):
        ingest_csv(spark, os.path.join(scratch, "cols"), None, os.path.join(scratch, "o2"))
    write(os.path.join(scratch, "empty"), "a.csv", h + "\n")
    assert ingest_csv(spark, os.path.join(scratch, "empty"), None, os.path.join(scratch, "o3")) == 0
    assert not os.path.exists(os.path.join(scratch, "o3"))


def test_quoted_line_breaks_stay_inside_their_field(spark, scratch):
    h = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    write(scratch, "a.csv", h + '\nTXN_1,"Iced\n\nTea ""big""",1,2.50,2.50,Cash,In-store,2024-02-01\n'
                                "TXN_2,Tea,1,2.50,2.50,Cash,In-store,2024-02-01\n")
    write(scratch, "b.csv", h + "\nTXN_3,Tea,1,2.50,2.50,Cash,In-store,2024-02-01\n")
    ff = listing(spark, (1, "a.csv", h), (2, "b.csv", h))
    got = sorted((r.batch_id, r.line_no, r.transaction_id, r.item) for r in read_feed_csv(spark, scratch, ff).collect())
    assert got == [(1, 2, "TXN_1", 'Iced\n\nTea "big"'), (1, 5, "TXN_2", "Tea"), (2, 2, "TXN_3", "Tea")]


def test_carriage_returns_end_lines_but_stay_inside_quotes(spark, scratch):
    header = ",".join(SALES_COLUMNS)
    write(scratch, "w.csv", header + '\r\nTXN_1," Iced\r\nTea ",1,2.50,2.50,Cash,In\tstore,2024-02-01\r\nTXN_2,Pie,1,1,1,Cash,Patio,2024-02-02\r\n')
    got = read_sales_csv(spark, scratch).select("transaction_id", "line_no", "item", "transaction_date").collect()
    assert sorted(map(tuple, got)) == [("TXN_1", 2, " Iced\r\nTea ", "2024-02-01"), ("TXN_2", 4, "Pie", "2024-02-02")]


def test_stray_quotes_are_text_beside_quoted_line_breaks(spark, scratch):
    """Made-up fields full of quotes, commas and line breaks, read in splits of a few lines, against Python's reader."""
    random.seed(3)
    text = ",".join(SALES_COLUMNS) + "\n"
    for n in range(600):
        fields = [f"K{n}"]
        for _ in SALES_COLUMNS[1:]:
            inner = "".join(random.choice(['Cup 5"', "x", " ", '"', '""', ",", "\n", "é", "a"]) for _ in range(random.randint(0, 4)))
            quoted = random.random() < 0.2 or any(c in inner for c in ",\n") or inner.startswith('"')
            fields.append('"' + inner.replace('"', '""') + '"' if quoted else inner)
        text += ",".join(fields) + "\n"
    write(scratch, "odd.csv", text)
    write(scratch, "plain.csv", ",".join(SALES_COLUMNS) + '\nP1,Cup 5",1,2,2,Cash,Bar,2024-01-01\nP2,"Pie",1,2,2,Cash,a"b"c,2024-01-01\n')
    files = listing(spark, *[(i, name, ",".join(SALES_COLUMNS)) for i, name in enumerate(("odd.csv", "plain.csv"))])
    want = []
    for batch, name in enumerate(("odd.csv", "plain.csv")):
        with open(os.path.join(scratch, name), encoding="utf-8", newline="") as f:
            records = list(csv.reader(io.StringIO(f.read(), newline="")))[1:]
        want += [(batch, number, *[v or None for v in fields]) for number, fields in enumerate(records, 2)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = read_feed_csv(spark, scratch, files, number="record_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == want


def test_records_of_small_files_are_cut_without_an_exchange(spark, scratch, monkeypatch):
    header = ",".join(SALES_COLUMNS)
    write(scratch, "a.csv", "\ufeff" + header + '\r\nA1,"Flat\nWhite, ""big""",1,2,2,Cash,Bar,2024-01-01\r\n\nA2,5" Pie,1,2,2,Cash,"Bar",2024-01-02')
    write(scratch, "b.csv", "Till," + header + '\n7,B1,Tea,1,2,2,Cash,Bar,2024-01-01\n8,B2,"Tea\n\nTwo",1,2,2,NA,,2024-01-01\n')
    write(scratch, "empty.csv", header + "\n")
    files = listing(spark, (0, "a.csv", header), (1, "b.csv", "Till," + header), (2, "empty.csv", header))
    whole = read_feed_csv(spark, scratch, files, number="record_no")
    assert "Exchange hashpartitioning" not in whole._jdf.queryExecution().executedPlan().toString()
    rows = sorted(map(tuple, whole.collect()))
    assert [r[:4] for r in rows] == [
        (0, 2, "A1", 'Flat\nWhite, "big"'), (0, 4, "A2", '5" Pie'), (1, 2, "B1", "Tea"), (1, 3, "B2", "Tea\n\nTwo")
    ]
    for limit in (0, 150):  # all files, and then only some, are read line by line
        monkeypatch.setattr(feed_csv, "WHOLE_FILE_BYTES", limit)
        assert sorted(map(tuple, read_feed_csv(spark, scratch, files, number="record_no").collect())) == rows
