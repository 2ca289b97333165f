"""Intermediate tables."""

from tabprobe.session import materialize


def test_checkpointed_tables_are_never_broadcast(spark):
    kept = materialize(spark.range(10))
    assert kept.count() == 10
    joined = kept.join(kept.groupBy("id").count(), "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
