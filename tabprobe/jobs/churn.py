"""Profile and chart jobs over the churn table (``churn_accounts``), target ``Exited``."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabprobe.jobs.tables import clean_table
from tabprobe.operators import charts as C
from tabprobe.operators import insights as I
from tabprobe.operators import profile as P

TABLE = "churn_accounts"
TARGET = "Exited"
# Numeric measures of an account (identifier and flags excluded).
MEASURES = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts", "EstimatedSalary"]
# Attributes charted as categories: text columns and small integer codes.
CATEGORIES = ["Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember", "Tenure"]


def accounts(spark, data_dir):
    """All accounts, placeholders and NaN as nulls."""
    return clean_table(spark, data_dir, TABLE)


def column_info_churn(spark, data_dir):
    return P.column_info(accounts(spark, data_dir))


def null_percentages_churn(spark, data_dir):
    return P.null_percentages(accounts(spark, data_dir)).select("column_name", "null_pct")


def describe_numeric_churn(spark, data_dir):
    return P.describe_numeric(accounts(spark, data_dir))


def describe_categorical_churn(spark, data_dir):
    return P.describe_categorical(accounts(spark, data_dir))


def correlation_matrix_churn(spark, data_dir):
    return P.correlation_matrix(accounts(spark, data_dir))


def skewness_churn(spark, data_dir):
    return P.skewness(accounts(spark, data_dir))


def outlier_summary_churn(spark, data_dir):
    return P.outlier_summary(accounts(spark, data_dir))


def cardinality_flags_churn(spark, data_dir):
    return P.cardinality_flags(accounts(spark, data_dir))


def exited():
    return F.col(TARGET)


def histogram_churn(spark, data_dir):
    return C.histogram(accounts(spark, data_dir), MEASURES, 30)


def value_counts_churn(spark, data_dir):
    return C.value_counts(accounts(spark, data_dir), CATEGORIES)


def box_stats_churn(spark, data_dir):
    return C.box_stats(accounts(spark, data_dir), MEASURES, TARGET)


def churn_rate_by_category(spark, data_dir):
    return C.target_rate_by_category(accounts(spark, data_dir), CATEGORIES, exited())


def target_correlation_churn(spark, data_dir):
    return C.target_correlation_matrix(accounts(spark, data_dir), MEASURES, TARGET)


def strongest_correlates_churn(spark, data_dir):
    return I.strongest_correlates(target_correlation_churn(spark, data_dir), TARGET).select(
        "column_name", "r", "direction", "rank"
    )


def screen_features_churn(spark, data_dir):
    return I.screen_features(accounts(spark, data_dir), TARGET)


def rank_features_churn(spark, data_dir):
    return I.rank_features(accounts(spark, data_dir), TARGET, exited())


def quality_issues_churn(spark, data_dir):
    df = accounts(spark, data_dir)
    return I.quality_issues(P.null_percentages(df), P.outlier_summary(df), P.skewness(df))


GEO_MEASURES = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary", "Exited"]


def churn_profile_by_geography(spark, data_dir):
    df = accounts(spark, data_dir).withColumnRenamed("Geography", "geography")
    return P.describe_numeric(df, GEO_MEASURES, by=["geography"]).select(
        "geography", "column_name", "n", "mean", "std", "min", "median", "max"
    )


def churn_rate_by_segment(spark, data_dir):
    df = accounts(spark, data_dir).where(F.col(TARGET).isNotNull())
    return df.groupBy(
        F.col("Geography").alias("geography"), F.col("Gender").alias("gender"), F.col("NumOfProducts").alias("num_products")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(TARGET) == 1).alias("churned"),
    ).withColumn("rate", F.col("churned") / F.col("n"))


def analyze_churn_dataset(spark, data_dir):
    from tabprobe.jobs.tables import read_table
    from tabprobe.plans.pipeline import analyze_dataset
    from tabprobe.sources import kept_tables

    return analyze_dataset(read_table(spark, data_dir, TABLE), TARGET, exited(), kept_tables.folder(spark, "analysis_churn_accounts", data_dir), ["CustomerId"])
