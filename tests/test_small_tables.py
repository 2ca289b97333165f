"""Operators on tables small enough to check by hand."""

import pytest
from pyspark.sql import functions as F

from tabprobe.operators import charts, insights, profile
from tabprobe.sources import dictionaries

FILES = "file_id bigint, name string, filetype string, content string"


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, 10.0, "a", True), (2, 20.0, "b", None), (3, None, "b", False), (4, 60.0, None, True), (None, 30.0, "é", True)]
    return spark.createDataFrame(rows, "id int, size double, `the.kind` string, ok boolean")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_numeric_columns_leave_out_booleans_and_unknown_names(people):
    assert profile.numeric_columns(people) == ["id", "size"]
    assert profile.numeric_columns(people, ["size", "ok", "none"]) == ["size"]


def test_column_info_and_size(people):
    assert _rows(profile.column_info(people)) == [("id", "int", 4, 5), ("ok", "boolean", 4, 5), ("size", "double", 4, 5), ("the.kind", "string", 4, 5)]
    assert _rows(profile.data_size(people)) == [("id", 16, 57), ("ok", 4, 57), ("size", 32, 57), ("the.kind", 5, 57)]


def test_most_frequent_text(people, spark):
    assert _rows(profile.describe_categorical(people)) == [("the.kind", 4, 3, "b", 2)]
    tied = spark.createDataFrame([("z", None), ("B", None), ("a", None)], "x string, y string")
    assert _rows(profile.describe_categorical(tied)) == [("x", 3, 3, "B", 1), ("y", 0, 0, None, 0)]


def test_z_scores_and_preview(people):
    scores = {row["id"]: row["size_z"] for row in profile.z_scores(people, ["size"], keep=["id"]).collect()}
    deviation = (1400 / 3) ** 0.5  # of 10, 20, 60 and 30, whose mean is 30
    assert scores[3] is None and scores[None] == 0
    assert [scores[i] for i in (1, 2, 4)] == pytest.approx([-20 / deviation, -10 / deviation, 30 / deviation])
    assert [row["id"] for row in profile.preview_rows(people, ["id"], 5).collect()] == [1, 2, 3, 4, None]
    assert [row["id"] for row in profile.preview_rows(people, ["size"], 2).collect()] == [1, 2]


def test_scatter_points_need_both_values(people):
    assert _rows(charts.scatter_points(people, "id", "size")) == [(1.0, 10.0), (2.0, 20.0), (4.0, 60.0)]


def test_rates_by_quartile(spark):
    df = spark.createDataFrame([(v, y) for v, y in zip([1, 2, 3, 4, 5], [1, 0, 1, None, 0])] + [(None, 1)], "v int, y int")
    assert _rows(insights.target_rate_by_quartile(df, ["v"], F.col("y"))) == [("v", "above_q3", 1, 0.0), ("v", "below_q1", 1, 1.0), ("v", "q1_to_q3", 2, 0.5)]


def test_extreme_segments_break_ties_by_value(spark):
    rates = spark.createDataFrame([("c", "x", 4, 0.5), ("c", "a", 4, 0.5), ("c", "m", 1, 0.9), ("c", "none", 0, None)], "column_name string, value string, n bigint, rate double")
    assert _rows(insights.extreme_segments(rates, 2)) == [
        ("c", "high", 1, "m", 1, 0.9), ("c", "high", 2, "a", 4, 0.5), ("c", "low", 1, "a", 4, 0.5), ("c", "low", 2, "x", 4, 0.5),
    ]


def test_quality_issues(spark):
    df = spark.createDataFrame([(float(v), 1) for v in (1, 2, 3, 4, 100)] + [(None, 1)], "v double, same int")
    issues = insights.quality_issues(profile.null_percentages(df), profile.outlier_summary(df), profile.skewness(df))
    found = {(row["column_name"], row["issue"]): row["measure"] for row in issues.collect()}
    assert found == {("v", "nulls"): pytest.approx(100 / 6), ("v", "outliers"): 1, ("v", "skew"): pytest.approx(2.23, abs=0.01)}


def test_dictionaries_of_each_form_give_labels(spark):
    files = spark.createDataFrame([
        (1, "a.txt", "text", "Field\tDescription\nage\tAge in years\nnote\t a\tb \nno tab\n"),
        (2, "b.json", "json", '{"age": "Years", "y": "Outcome"}'),
        (3, "c.json", "json", '[{"field": "age", "description": "First"}, {"field": "age", "description": "Second"}]'),
        (4, "d.csv", "csv", "age\tx\n"),
    ], FILES)
    entries = dictionaries.read_dictionaries(files)
    assert _rows(entries) == [
        (1, 1, "age", "Age in years"), (1, 2, "note", "a\tb"), (2, 1, "age", "Years"), (2, 2, "y", "Outcome"), (3, 1, "age", "First"), (3, 2, "age", "Second"),
    ]
    pairs = spark.createDataFrame([(7, 4, 3), (8, 4, 1)], "message_id bigint, dataset_file_id bigint, dictionary_file_id bigint")
    columns = spark.createDataFrame([(4, 1, "age"), (4, 2, "Age")], "file_id bigint, column_pos int, column_name string")
    assert _rows(dictionaries.label_columns(pairs, columns, entries)) == [
        (7, 4, 1, "age", "First", True), (7, 4, 2, "Age", "Age", False), (8, 4, 1, "age", "Age in years", True), (8, 4, 2, "Age", "Age", False),
    ]
