"""Odds ratios against a direct minimisation, and questions matched to analyses, on made-up rows."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprobe.operators.drivers import outcome_drivers
from tabprobe.operators.messages import ground_questions


def test_odds_ratios_are_those_of_the_least_penalised_loss(spark):
    rng = np.random.default_rng(5)
    size = rng.normal(50, 9, 400)
    kind = rng.choice(["a", "b", "", None], 400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(size - 50) / 9 - (kind == "a")))).astype(int)
    rows = [(int(t), None if i % 9 == 0 else float(s), 3.0, k, None) for i, (t, s, k) in enumerate(zip(y, size, kind))]
    df = spark.createDataFrame(rows + [(None, 1e9, 4.0, "never", None)], "y int, size double, same double, kind string, blank string")
    got = {(r.column_name, r.value): r.odds_ratio for r in outcome_drivers(df, F.col("y"), ["size", "same"], ["kind", "blank"]).collect()}

    held = np.array([np.nan if r[1] is None else r[1] for r in rows])
    held = np.where(np.isnan(held), np.nanmean(held), held)
    x = np.column_stack([np.ones(400), (held - held.mean()) / held.std(ddof=1), np.zeros(400), *[kind == k for k in ("a", "b", "")]]).astype(float)
    b, ridge = np.zeros(6), np.diag([0, *[0.01] * 5])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / 400 + ridge, x.T @ (p - y) / 400 + ridge @ b)
    names = [("size", ""), ("same", ""), ("kind", "a"), ("kind", "b"), ("kind", "")]
    assert got == {name: pytest.approx(v, rel=1e-3) for name, v in zip(names, np.exp(b[1:]))}


def test_one_outcome_alone_has_no_drivers(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (1, 3.0, "b")], "y int, size double, kind string")
    assert outcome_drivers(df, F.col("y"), ["size"], ["kind"]).collect() == []


def test_question_takes_last_analysis_before_it_in_its_channel(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    events = [
        (1, "x", at(1, 8), "chat"), (2, "x", at(1, 9), "analyze"), (3, "x", at(1, 9), "chat"), (4, "y", at(1, 10), "chat"),
        (5, "x", at(2, 9), "analyze"), (6, "x", at(4, 1), "chat"), (7, "x", at(4, 2), "analyze"), (8, "x", at(4, 2), "chat"),
        (9, "x", at(4, 3), "analyze"), (10, None, at(4, 4), "chat"), (11, "x", at(4, 5), "chat"),
    ]
    messages = spark.createDataFrame(events, "message_id long, channel string, ts timestamp, route string")
    analyses = spark.createDataFrame([(2, "two"), (5, "five"), (7, "seven")], "message_id long, summary string")
    got = {r.message_id: (r.analysis_id, r.summary) for r in ground_questions(messages, analyses).collect()}
    none = (None, None)
    assert got == {1: none, 3: (2, "two"), 4: none, 6: (5, "five"), 8: (7, "seven"), 10: none, 11: (7, "seven")}
