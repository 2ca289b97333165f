"""Odd delimited files come through whole. All file contents are made up for the test."""

import datetime

from tabprobe.operators import profile
from tabprobe.sources.report import profile_report

FILES = "file_id bigint, name string, filetype string, content string"


def test_a_table_without_numeric_columns_has_a_report(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    assert profile.describe_numeric(df).collect() == []
    assert profile.outlier_summary(df).collect() == []
    assert '"descriptive_statistics":{}' in profile_report(df, ["x"]).first()["report"]


FILES = "file_id long, name string, filetype string, content string"
