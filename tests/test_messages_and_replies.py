"""Routing, attachment choice, conversation memory and reply parsing on built rows."""

import pandas as pd
from pyspark.sql import functions as F

from tabprobe.operators import messages as M

FILES = "array<struct<name:string,filetype:string,url_private_download:string>>"


def test_routing_rules(spark):
    # Made-up chat events for the test.
    df = spark.createDataFrame(
        [
            (1, "Analyze Dataset", None, None),
            (2, "please analyze dataset", "file_share", None),
            (3, "  analyze dataset  ", None, None),
            (4, None, None, None),
            (5, "hello", None, "B1"),
            (6, "hi", "file_share", None),
        ],
        "message_id bigint, text string, subtype string, bot_id string",
    )
    got = {r.message_id: r.route for r in M.route_messages(df).collect()}
    assert got == {1: "ignored", 2: "ask_upload", 3: "ask_upload", 4: "chat", 5: "ignored", 6: "analyze"}


def test_attachment_choice(spark):
    files = [("a.csv", "csv", "u1"), ("s.txt", "text", "u2"), ("b.CSV", "binary", "u3")]
    df = spark.createDataFrame([(1, files), (2, []), (3, None)], f"message_id bigint, files {FILES}")
    got = {r.message_id: r for r in M.select_attachments(df).collect()}
    assert got[1].dataset.name == "b.CSV" and got[1].dictionary.name == "s.txt" and got[1].error is None
    assert got[2].error == "missing_files" and got[3].dataset is None


def test_first_delivery_wins(spark):
    df = spark.createDataFrame(
        [(1, "2025-01-01 00:00:05", "late"), (1, "2025-01-01 00:00:01", "first"), (1, "2025-01-01 00:00:05", "late")],
        "message_id bigint, delivered_at string, text string",
    ).withColumn("delivered_at", F.to_timestamp("delivered_at"))
    r = M.first_deliveries(df).collect()[0]
    assert r.text == "first" and r.deliveries == 3


def test_conversation_context_keeps_nulls_and_order(spark):
    rows = [(i, "c", 1, i, None if i == 2 else f"t{i}") for i in range(1, 14)]
    df = spark.createDataFrame(rows, "message_id bigint, channel string, user_id bigint, ts bigint, text string")
    got = {r.message_id: r.context for r in M.conversation_context(df, ["channel", "user_id"], ["ts", "message_id"]).collect()}
    assert got[1] == [] and got[3] == ["t1", None]
    assert got[13] == [None if i == 2 else f"t{i}" for i in range(3, 13)]


def _body(content):
    import json

    return json.dumps({"choices": [{"message": {"content": content}}]})
