"""The whole analysis of a dataset with a target: clean, profile, screen and rank the
features, compute every chart's statistics, and publish report, charts and manifest.

Outputs go to a new folder under the dataset's own. The manifest is written last, and readers
take the newest folder that has one (:func:`current_analysis`), so a new analysis replaces the
one before it and a failed run is never current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.functions.nulls import normalize_nulls, quote
from tabprobe.operators import charts as C
from tabprobe.operators import insights as I
from tabprobe.sources import kept_tables
from tabprobe.sources.report import profile_report

CHART_SCHEMA = (
    "chart_id string, kind string, feature string, series string, label string, "
    "x double, x_hi double, y double, n bigint"
)


def _c(n):
    return F.col(quote(n))


def current_analysis(spark: SparkSession, out_root: str) -> str | None:
    """The folder of a dataset's newest finished analysis, with its report, charts and manifest."""
    return kept_tables.newest_version(spark, out_root, "manifest")


def chart_statistics(
    df: DataFrame, numerical: Sequence[str], categorical: Sequence[str], target: str, target_num: Column
) -> DataFrame:
    """All chart statistics of an analysis as one long table (CHART_SCHEMA).

    Numerical features get a histogram and a box per target class; categorical ones value
    counts and the target rate per category; the heatmap correlates the numerical
    features and the encoded target. Each kind is one computation over all its features.
    """
    parts = []
    if numerical:
        h = C.histogram(df, numerical, 30)
        parts.append(h.select(
            F.concat(F.lit("univariate_"), "column_name").alias("chart_id"), F.lit("histogram").alias("kind"),
            F.col("column_name").alias("feature"), F.lit(None).cast("string").alias("series"),
            F.col("bin").cast("string").alias("label"), F.col("lo").alias("x"), F.col("hi").alias("x_hi"),
            F.col("n").cast("double").alias("y"), "n",
        ))
        b = C.box_stats(df, numerical, target)
        stats = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("v")) for s in
                          ("q1", "median", "q3", "whisker_lo", "whisker_hi")])
        parts.append(b.select(
            F.concat(F.lit("bivariate_"), "column_name", F.lit("_vs_" + target)).alias("chart_id"),
            F.lit("box").alias("kind"), F.col("column_name").alias("feature"),
            F.col("target_value").cast("string").alias("series"), "n", F.inline(stats),
        ).select("chart_id", "kind", "feature", "series", F.col("stat").alias("label"), F.col("v").alias("x"),
                 F.lit(None).cast("double").alias("x_hi"), F.col("v").alias("y"), "n"))
    if categorical:
        v = C.value_counts(df, categorical)
        parts.append(v.select(
            F.concat(F.lit("univariate_"), "column_name").alias("chart_id"), F.lit("counts").alias("kind"),
            F.col("column_name").alias("feature"), F.lit(None).cast("string").alias("series"),
            F.col("value").alias("label"), F.col("rank").cast("double").alias("x"),
            F.lit(None).cast("double").alias("x_hi"), F.col("n").cast("double").alias("y"), "n",
        ))
        r = C.target_rate_by_category(df, categorical, target_num)
        parts.append(r.select(
            F.concat(F.lit("bivariate_"), "column_name", F.lit("_vs_" + target)).alias("chart_id"),
            F.lit("rate").alias("kind"), F.col("column_name").alias("feature"),
            F.lit(None).cast("string").alias("series"), F.col("value").alias("label"),
            F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("x_hi"),
            F.col("rate").alias("y"), "n",
        ))
    hm = C.target_correlation_matrix(df, list(numerical), target, target_num)
    parts.append(hm.select(
        F.lit("heatmap_correlation").alias("chart_id"), F.lit("heatmap").alias("kind"),
        F.lit(None).cast("string").alias("feature"), F.col("x").alias("series"), F.col("y").alias("label"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("x_hi"), F.col("r").alias("y"),
        F.lit(None).cast("bigint").alias("n"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_manifest(spark, numerical: Sequence[str], categorical: Sequence[str], target: str, order: Sequence[str]) -> DataFrame:
    """chart_id, kind, feature: the charts of an analysis (13 for six features)."""
    rows = []
    for f in order:
        if f in numerical:
            rows += [(f"univariate_{f}", "histogram", f), (f"bivariate_{f}_vs_{target}", "box", f)]
        elif f in categorical:
            rows += [(f"univariate_{f}", "counts", f), (f"bivariate_{f}_vs_{target}", "rate", f)]
    rows.append(("heatmap_correlation", "heatmap", None))
    return spark.createDataFrame(rows, "chart_id string, kind string, feature string")


def analyze_dataset(
    raw: DataFrame, target: str, target_num: Column, out_root: str, order_by: Sequence[str], k: int = 6
) -> DataFrame:
    """Run the analysis; write report, charts and manifest; return the manifest.

    The six features come from :func:`tabprobe.operators.insights.rank_features`; their
    names and roles (six rows) are the only values brought to the driver, to choose the
    charts.
    """
    spark = raw.sparkSession
    df = normalize_nulls(raw)
    run = kept_tables.new_version(out_root)
    profile_report(df, order_by).write.text(f"{run}/report")
    ranked = I.rank_features(df, target, target_num, k).collect()
    order = [r["column_name"] for r in sorted(ranked, key=lambda r: r["rank"])]
    numerical = [r["column_name"] for r in ranked if r["role"] == "numerical"]
    categorical = [r["column_name"] for r in ranked if r["role"] == "categorical"]
    charts = chart_statistics(df, numerical, categorical, target, target_num)
    charts.write.partitionBy("chart_id").parquet(f"{run}/charts")
    manifest = chart_manifest(spark, numerical, categorical, target, order)
    manifest.write.parquet(f"{run}/manifest")
    return spark.read.parquet(f"{run}/manifest")
