from pyspark.sql import functions as F
from tabprobe.jobs import calls
from tabprobe.plans.pipeline import analyze_dataset, current_analysis
from tabprobe.sources import kept_tables


def _load(spark, path, rows):
    df = spark.createDataFrame(rows, "call_id long, upload_id long, loaded_at string, y string")
    df.select("call_id", "upload_id", F.col("loaded_at").cast("timestamp"), "y").write.mode("overwrite").parquet(f"{path}/bank_calls.parquet")


def test_new_uploads_are_merged_into_the_kept_calls(spark, tmp_path):
    now = lambda: {r.call_id: (r.y, r.versions) for r in calls.current_call_versions(spark, str(tmp_path)).collect()}
    _load(spark, tmp_path, [(1, 1, "2024-01-01", "no"), (2, 1, "2024-01-01", "no"), (2, 1, "2024-01-01", "no")])
    assert now() == now() == {1: ("no", 1), 2: ("no", 1)}
    _load(spark, tmp_path, [(1, 2, "2024-02-01", "yes"), (3, 2, "2024-02-01", None)])
    assert now() == {1: ("yes", 2), 2: ("no", 1), 3: (None, 1)}


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    assert kept_tables.read_newest(spark, path) is None
    kept_tables.replace(spark.range(2), path)
    kept_tables.replace(spark.range(3), path)
    (tmp_path / "t" / "99999999999999999999-x").mkdir()
    assert kept_tables.read_newest(spark, path).count() == 3


def test_a_second_analysis_replaces_the_first(spark, tmp_path):
    df = spark.range(300).select("id", (F.col("id") % 7).alias("a"), (F.col("id") % 3 * 1.5).alias("b"), F.when(F.col("id") % 2 == 0, "yes").otherwise("no").alias("y"))
    target = F.when(F.col("y") == "yes", 1).otherwise(0)
    folders = []
    for _ in range(2):
        manifest = analyze_dataset(df, "y", target, str(tmp_path), ["id"])
        folders.append(current_analysis(spark, str(tmp_path)))
        assert sorted(manifest.collect()) == sorted(spark.read.parquet(f"{folders[-1]}/manifest").collect())
    assert folders[0] < folders[1]
