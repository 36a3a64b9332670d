"""Reading tables: CSV with file-order row_seq, JSON arrays, absent tables, dataset report."""

import json

import pytest
from pyspark.sql import functions as F

from tallyloom.sources.dataset import MissingTable, open_dataset, read_csv_table
from tallyloom.sources.profile import open_shop_dataset
from tallyloom.sources.conversations import import_conversations
from tallyloom.sources.json_files import read_json_rows
from tests.oracle import data_dir


def test_csv_gets_row_seq_in_file_order(spark, tmp_path):
    # Made-up refunds export with a comma inside a quoted field and junk money text.
    text = ("refund_id,order_id,created_at,amount,reason,refund_line_items\n"
            '10,1,2025-01-02T10:00:00,"1,000.50",damaged_in_transit,"[""5""]"\n'
            "11,1,2025-01-03T10:00:00, 12.50 ,,oops\n"
            "12,2,2025-01-04T10:00:00,N/A,size_too_small,[7]\n")
    (tmp_path / "refunds.csv").write_text(text)
    ds = open_dataset(spark, str(tmp_path))
    rows = ds.table("refunds").orderBy("row_seq").collect()
    assert [r["refund_id"] for r in rows] == [10, 11, 12]
    assert rows[0]["amount"] == "1,000.50" and rows[1]["reason"] is None
    assert not ds.has("shop_orders")
    try:
        ds.table("shop_orders")
        raise AssertionError("expected MissingTable")
    except MissingTable:
        pass


def test_csv_row_seq_follows_files_and_splits(spark, tmp_path):
    # Made-up stock movements in two files, read in small splits so each file spans several tasks.
    header = "movement_id,location_id,variant_id,date,type,quantity_delta\n"
    expected = []
    for f in (0, 1):
        body = ""
        for i in range(40):
            mid = f * 1000 + i
            body += f"{mid},1,7,2025-01-01,sale,-1\n"
            expected.append(mid)
        (tmp_path / f"part-{f}.csv").write_text(header + body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        df = read_csv_table(spark, str(tmp_path), "stock_movements", multi_line=False)
        assert df.rdd.getNumPartitions() > 2
        rows = df.select("row_seq", "movement_id").orderBy("row_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r["movement_id"] for r in rows] == expected
    assert [r["row_seq"] for r in rows] == list(range(len(expected)))


def test_json_array_of_tickets(spark, tmp_path):
    # Made-up support conversation for the test.
    tickets = [{"ticket_id": 1, "category": "sizing", "channel": "chat", "created_at": "2025-01-01T00:00:00Z",
                "messages": [{"sender": "customer", "body": "Too small", "timestamp": "2025-01-01T00:00:00Z"},
                             {"sender": "bot", "body": "Sorry", "timestamp": "2025-01-01T00:01:00Z"}]}]
    path = tmp_path / "support_tickets.json"
    path.write_text(json.dumps(tickets))
    df = open_dataset(spark, str(tmp_path)).table("support_tickets")
    r = df.first()
    assert r["ticket_id"] == 1 and len(r["messages"]) == 2 and r["messages"][1]["sender"] == "bot"


def test_open_shop_dataset_report(spark):
    ds = open_dataset(spark, data_dir("odd"))
    rep = {r["table_name"]: r for r in open_shop_dataset(ds).collect()}
    assert len(rep) == 12 and all(r["present"] for r in rep.values())
    raw = ds.table("shop_orders")
    assert rep["shop_orders"]["rows"] == raw.count()
    assert rep["shop_orders"]["distinct_rows"] == raw.distinct().count()
    dup = raw.groupBy("order_id").count().where("count > 1").count()
    assert rep["shop_orders"]["repeated_keys"] == dup
    assert rep["order_lines"]["null_keys"] == raw.sparkSession.createDataFrame([], "x int").count()


# Made-up ticket texts with everything that could be taken for the end of an object or string.
BODIES = ['}', '{"a": [1, 2}', 'say \\"hi\\" }, {', "line\nbreak\t}", '\\\\', '\\\\"', "é 🙂 }{", "", None, '"', "]", "[{", "," * 40 + "}" * 30]


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("split_bytes", ["64", "300", "1m"])
def test_arrays_and_lines_in_one_folder(spark, tmp_path, indent, split_bytes):
    tickets = [{"ticket_id": i, "category": BODIES[i % 13], "messages": None if i % 7 == 3 else [
        {"sender": "customer", "body": body, "timestamp": None} for body in BODIES[i % 5:i % 13]]} for i in range(60)]
    folder = tmp_path / "support_tickets.json"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps(tickets[:25], indent=indent, ensure_ascii=False))
    (folder / "b.json").write_text("".join(json.dumps(t) + "\n" for t in tickets[25:40]))
    (folder / "c d.json").write_text(json.dumps(tickets[40:], indent=indent) + "\n")
    (folder / "e.json").write_text("[ ]")
    (folder / "f.json").write_text("\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = open_dataset(spark, str(tmp_path)).table("support_tickets").orderBy("ticket_id").collect()
        messages = import_conversations(spark, str(folder)).orderBy("ticket_id", "position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [(r["ticket_id"], r["category"], None if r["messages"] is None else [m["body"] for m in r["messages"]]) for r in rows] == [
        (t["ticket_id"], t["category"], None if t["messages"] is None else [m["body"] for m in t["messages"]]) for t in tickets]
    assert [(m["ticket_id"], m["position"], m["body"]) for m in messages] == [
        (t["ticket_id"], place, m["body"]) for t in tickets for place, m in enumerate(t["messages"] or [], 1)]


@pytest.mark.parametrize("text", ["ticket_id,body\n1,x\n", '[{"ticket_id": 1}, {"ticket_id": 2}', '[{"ticket_id": 1} {"ticket_id": 2}]', '{"ticket_id": 1,\n"x": 2}', "[1, 2]"])
def test_other_files_are_an_error(spark, tmp_path, text):
    (tmp_path / "x.json").write_text(text)
    with pytest.raises(Exception):
        read_json_rows(spark, str(tmp_path), open_dataset(spark, data_dir("odd")).table("support_tickets").schema).collect()
