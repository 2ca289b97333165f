"""Folders of delimited files. All file contents are made up for the test."""

import datetime
from urllib.parse import unquote

import pytest

from tabprobe.sources.folders import read_folder

SCHEMA = "id bigint, at timestamp, share double, note string"


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "files").mkdir()

    def write(**contents):
        for name, text in contents.items():
            (tmp_path / "files" / f"{name}.csv").write_bytes(text.encode())
        return str(tmp_path / "files")

    return write


def test_each_file_has_its_own_delimiter_order_and_lines(spark, folder):
    path = folder(
        comma='id,at,share,note\n1,2024-01-02 03:04:05.000006,0.5," a ""b"", c\r\nd\n\ne "\n2,,NaN,\n',
        semicolon="﻿note;id;other\n x,y ;3;?\nNA;4;?\n",
        tab="id\tnote\n5\té🙂\n",
        pipe='share|id|note\n1e3|6|"|"\nmuch|7|n\n',
    )
    found = read_folder(spark, path, SCHEMA)
    assert found.problems.collect() == []
    assert {row["id"]: tuple(row)[2:] for row in found.rows.collect()} == {
        1: (datetime.datetime(2024, 1, 2, 3, 4, 5, 6), 0.5, ' a "b", c\r\nd\n\ne '),
        2: (None, None, None), 3: (None, None, " x,y "), 4: (None, None, None), 5: (None, None, "é🙂"), 6: (None, 1000.0, "|"), 7: (None, None, "n"),
    }
    assert {row["path"].rsplit("/", 1)[1] for row in found.rows.collect()} == {"comma.csv", "semicolon.csv", "tab.csv", "pipe.csv"}


def test_unreadable_files_and_lines_are_reported(spark, folder):
    path = folder(**{"empty": "", "other names": "a,b\n1,2\n", "twice": "id,id\n1,2\n", "one bad line": "id,note\n1,a\n2,b,c\n3,d\n"})
    found = read_folder(spark, path, SCHEMA)
    problems = {(unquote(row["path"]).rsplit("/", 1)[1], row["reason"], row["line"]) for row in found.problems.collect()}
    assert problems == {
        ("empty.csv", "it is empty", None), ("other names.csv", "its first line names none of the columns", None),
        ("twice.csv", "its first line names a column twice", None), ("one bad line.csv", "the line doesn't fit the header", "2,b,c"),
    }
    assert sorted(row["id"] for row in found.rows.collect()) == [1, 3]


def test_a_large_file_is_read_by_several_tasks(spark, folder):
    path = folder(large="id,note\n" + "".join(f"{i},text {i}\n" for i in range(20_000)), notes='id,note\n-1,"two\nlines"\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_folder(spark, path, SCHEMA).rows
        assert rows.rdd.getNumPartitions() > 4
        assert rows.selectExpr("count(*)", "sum(id)", "count(distinct note)").first() == (20_001, sum(range(20_000)) - 1, 20_001)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
