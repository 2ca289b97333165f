"""Profile and chart jobs over the call records (``bank_calls``), target ``y``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.functions.nulls import normalize_nulls
from tabprobe.functions.target import encode_target
from tabprobe.jobs.tables import clean_table, read_table
from tabprobe.operators import charts as C
from tabprobe.operators import insights as I
from tabprobe.operators import profile as P
from tabprobe.operators import versions as V
from tabprobe.operators.drivers import outcome_drivers
from tabprobe.sources import kept_tables

TABLE = "bank_calls"
TARGET = "y"
# Numeric measures of a call (identifiers excluded).
MEASURES = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
# Text attributes of a call, the target included.
ATTRIBUTES = [
    "job", "marital", "education", "credit_default", "housing", "loan", "contact", "month",
    "poutcome", "y",
]
ORDER = ["call_id", "loaded_at", "upload_id"]


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All call records, placeholders and NaN as nulls, repeated rows kept."""
    return clean_table(spark, data_dir, TABLE)


def normalize_call_nulls(spark, data_dir):
    return calls(spark, data_dir)


def encode_call_outcome(spark, data_dir):
    df = read_table(spark, data_dir, TABLE)
    return df.select("call_id", "upload_id", "y", encode_target(F.col("y")).alias("y_num"))


def column_info_calls(spark, data_dir):
    return P.column_info(calls(spark, data_dir))


def data_size_calls(spark, data_dir):
    return P.data_size(calls(spark, data_dir))


def null_percentages_calls(spark, data_dir):
    return P.null_percentages(calls(spark, data_dir)).select("column_name", "null_pct")


def describe_numeric_calls(spark, data_dir):
    return P.describe_numeric(calls(spark, data_dir))


def describe_categorical_calls(spark, data_dir):
    return P.describe_categorical(calls(spark, data_dir))


def correlation_matrix_calls(spark, data_dir):
    return P.correlation_matrix(calls(spark, data_dir))


def skewness_calls(spark, data_dir):
    return P.skewness(calls(spark, data_dir))


def outlier_summary_calls(spark, data_dir):
    return P.outlier_summary(calls(spark, data_dir))


def cardinality_flags_calls(spark, data_dir):
    return P.cardinality_flags(calls(spark, data_dir))


def approx_cardinality_calls(spark, data_dir):
    return P.approx_distinct_counts(calls(spark, data_dir))


def approx_quartiles_calls(spark, data_dir):
    df = calls(spark, data_dir)
    cols = P.numeric_columns(df)
    mom = P.moments(df, cols).select("column_name", "n")
    qs = P.quantiles(P.long_numeric(df, cols), ["column_name"], P.QUARTILES, exact=False, accuracy=10000)
    return mom.join(F.broadcast(qs.drop("n")), "column_name", "left").select(
        "column_name",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def call_numeric_z_scores(spark, data_dir):
    return P.z_scores(calls(spark, data_dir), MEASURES, keep=["call_id", "upload_id"])


def balance_outlier_calls(spark, data_dir):
    return P.iqr_outlier_rows(calls(spark, data_dir), "balance")


def preview_calls(spark, data_dir):
    return P.preview_rows(calls(spark, data_dir), ORDER, 5)


# ---------------------------------------------------------------------------- charts

BOX_MEASURES = ["age", "balance", "duration", "campaign", "pdays", "previous"]
DENSITY_MEASURES = ["age", "balance", "duration", "campaign"]
RATE_ATTRIBUTES = ATTRIBUTES[:-1]
SEGMENT_ATTRIBUTES = ["job", "marital", "education", "contact", "month", "poutcome"]
# Thresholds (upper ends of ranges) that the analysis quotes for each measure.
THRESHOLDS = {
    "duration": [100, 400],
    "balance": [3000],
    "campaign": [3],
    "pdays": [30],
    "previous": [5],
}


def y_num():
    return encode_target(F.col(TARGET))


def histogram_calls(spark, data_dir):
    return C.histogram(calls(spark, data_dir), MEASURES, 30)


def density_curve_calls(spark, data_dir):
    return C.density_curve(calls(spark, data_dir), DENSITY_MEASURES)


def density_curve_binned(spark, data_dir):
    return C.density_curve_binned(calls(spark, data_dir), DENSITY_MEASURES)


def value_counts_calls(spark, data_dir):
    return C.value_counts(calls(spark, data_dir), ATTRIBUTES)


def box_stats_calls(spark, data_dir):
    return C.box_stats(calls(spark, data_dir), BOX_MEASURES, TARGET)


def box_fliers_calls(spark, data_dir):
    return C.box_fliers(calls(spark, data_dir), "duration", TARGET, keep=["call_id", "upload_id"])


def outcome_rate_by_category_calls(spark, data_dir):
    return C.target_rate_by_category(calls(spark, data_dir), RATE_ATTRIBUTES, y_num())


def scatter_points_calls(spark, data_dir):
    return C.scatter_points(calls(spark, data_dir), "duration", "campaign", keep=["call_id", "upload_id"])


def sampled_scatter_points(spark, data_dir):
    return C.sampled_scatter_points(
        calls(spark, data_dir), "duration", "balance", key="call_id", max_points=5000,
        keep=["call_id", "upload_id"], tiebreak=["upload_id"],
    )


def target_correlation_calls(spark, data_dir):
    return C.target_correlation_matrix(calls(spark, data_dir), BOX_MEASURES, TARGET, y_num())


# ---------------------------------------------------------------------------- target analysis


def screen_features_calls(spark, data_dir):
    return I.screen_features(calls(spark, data_dir), TARGET)


def rank_features_calls(spark, data_dir):
    return I.rank_features(calls(spark, data_dir), TARGET, y_num())


def outcome_rate_by_quartile_calls(spark, data_dir):
    return I.target_rate_by_quartile(calls(spark, data_dir), DENSITY_MEASURES, y_num())


def outcome_rate_by_threshold_calls(spark, data_dir):
    return I.target_rate_by_threshold(calls(spark, data_dir), THRESHOLDS, y_num())


def extreme_segments_calls(spark, data_dir):
    rates = C.target_rate_by_category(calls(spark, data_dir), SEGMENT_ATTRIBUTES, y_num())
    return I.extreme_segments(rates, 3)


def quality_issues_calls(spark, data_dir):
    df = calls(spark, data_dir)
    return I.quality_issues(P.null_percentages(df), P.outlier_summary(df), P.skewness(df))


def outcome_rate_by_month_contact(spark, data_dir):
    return I.rate_rollup(calls(spark, data_dir), "month", "contact", y_num(), levels=("pair", "month", "all"))


# ---------------------------------------------------------------------------- uploads and versions

UPLOAD_NUMERIC = ["call_id", "age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def profile_calls_by_upload(spark, data_dir):
    return P.describe_numeric(calls(spark, data_dir), UPLOAD_NUMERIC, by=["upload_id"])


def null_percentages_by_upload(spark, data_dir):
    return P.null_percentages(calls(spark, data_dir), by=["upload_id"])


def outlier_summary_by_upload(spark, data_dir):
    return P.outlier_summary(calls(spark, data_dir), BOX_MEASURES, by=["upload_id"]).select(
        "upload_id", "column_name", "q1", "q3", "iqr", "outlier_count", "outlier_ratio", "max_z_score"
    )


def late_call_arrivals(spark, data_dir):
    return V.late_arrivals(read_table(spark, data_dir, TABLE), "upload_id", "loaded_at", "call_ts", 30)


def duplicate_call_rows(spark, data_dir):
    return V.duplicate_rows_by_upload(read_table(spark, data_dir, TABLE), "call_id", "upload_id")


def current_call_versions(spark, data_dir):
    """The current version of every call. The loaded rows are merged into the table kept from
    earlier runs over the same folder, which stays as it is if they were merged before."""
    path = kept_tables.folder(spark, "current_calls", data_dir)
    merged = V.merge_versions(kept_tables.read_newest(spark, path), read_table(spark, data_dir, TABLE), "call_id", "loaded_at", "upload_id")
    return V.with_version_count(kept_tables.replace(merged, path))


def profile_current_calls(spark, data_dir):
    current = normalize_nulls(current_call_versions(spark, data_dir).drop("versions"))
    return P.describe_numeric(current, MEASURES)


def monthly_trends_calls(spark, data_dir):
    """Monthly subscription rate and averages of the current calls, with the change from the month before."""
    current = normalize_nulls(current_call_versions(spark, data_dir)).withColumn("outcome_rate", y_num())
    return V.monthly_trends(current, "call_ts", ["outcome_rate", "age", "balance", "duration", "campaign", "previous"])


def outcome_drivers_calls(spark, data_dir):
    """How each attribute of the current calls moves the odds of subscription, all others held fixed."""
    current = normalize_nulls(current_call_versions(spark, data_dir))
    outcome = F.when(F.col("y") == "yes", 1).when(F.col("y") == "no", 0)
    attributes = ["job", "marital", "education", "housing", "loan", "contact", "month", "poutcome"]
    return outcome_drivers(current, outcome, ["age", "balance", "duration", "campaign", "previous"], attributes)


def analyze_calls_dataset(spark, data_dir):
    from tabprobe.plans.pipeline import analyze_dataset

    return analyze_dataset(read_table(spark, data_dir, TABLE), TARGET, y_num(), kept_tables.folder(spark, "analysis_bank_calls", data_dir), ORDER)


def profile_report_json(spark, data_dir):
    from tabprobe.sources.report import profile_report

    return profile_report(calls(spark, data_dir), ORDER)


def caption_charts(spark, data_dir):
    """Captions for the charts of both analyses: the call records and the churn table."""
    from tabprobe.jobs import churn
    from tabprobe.plans.narrative import captions

    a = captions(calls(spark, data_dir), TARGET, y_num(), TABLE)
    b = captions(churn.accounts(spark, data_dir), churn.TARGET, churn.exited(), churn.TABLE)
    return a.unionByName(b)


def write_insight_narrative(spark, data_dir):
    """The narrative of the call records; the dictionary shared for them (the shared
    dictionary whose fields match most of the table's columns) adds its coverage."""
    from tabprobe.plans.narrative import narrative
    from tabprobe.sources.dictionaries import read_dictionaries

    df = calls(spark, data_dir)
    entries = read_dictionaries(read_table(spark, data_dir, "shared_files"))
    cols = spark.createDataFrame([(c,) for c in df.columns], "field string")
    matched = entries.join(F.broadcast(cols), "field").groupBy("file_id").agg(F.countDistinct("field").alias("_m"))
    best = matched.orderBy(F.col("_m").desc(), "file_id").limit(1)
    labels = entries.join(best.select("file_id"), "file_id").join(F.broadcast(cols), "field").select("field").distinct()
    return narrative(df, TARGET, y_num(), THRESHOLDS, SEGMENT_ATTRIBUTES, labels)
