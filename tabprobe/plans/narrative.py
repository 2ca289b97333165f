"""Written findings: chart captions, the narrative of an analyzed dataset, and a guess of
each upload's outcome column.

The analysis service asks a language model for these texts. Here they are composed from
the statistics the operators compute, so every number quoted comes from the data. Text
is assembled with Spark's string functions from small per-column results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprobe.operators import charts as C
from tabprobe.operators import insights as I
from tabprobe.operators import profile as P

# Words in a field description or name that mark an outcome column (our heuristic).
OUTCOME_WORDS = r"(?i)(target|outcome|subscri|churn|exited|left the bank|label|converted|response)"
OUTCOME_NAMES = r"(?i)^(y|target|label|exited|churn|outcome|converted)$"


def _pct(x: Column) -> Column:
    """A rate as a percentage with one decimal, or 'no data'."""
    return F.coalesce(F.concat(F.format_number(x * 100, 1), F.lit("%")), F.lit("no data"))


def captions(df: DataFrame, target: str, target_num: Column, dataset: str, k: int = 6) -> DataFrame:
    """dataset, chart_id, caption for the charts of an analysis (its k ranked features).

    Numerical features quote the outcome rate below Q1 and above Q3 with the quartile
    values; categorical ones the best and worst category; the heatmap the strongest
    correlate. The ranked features (k rows) are the only values brought to the driver.
    """
    ranked = I.rank_features(df, target, target_num, k).collect()
    numerical = [r["column_name"] for r in ranked if r["role"] == "numerical"]
    categorical = [r["column_name"] for r in ranked if r["role"] == "categorical"]
    parts = []
    if numerical:
        bands = I.target_rate_by_quartile(df, numerical, target_num)
        qs = P.quantiles(P.long_numeric(df, numerical), ["column_name"], (0.25, 0.75)).select(
            "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
        )
        wide = bands.groupBy("column_name").agg(
            F.max(F.when(F.col("band") == "below_q1", F.col("rate"))).alias("lo_rate"),
            F.max(F.when(F.col("band") == "above_q3", F.col("rate"))).alias("hi_rate"),
            F.max(F.when(F.col("band") == "q1_to_q3", F.col("rate"))).alias("mid_rate"),
        ).join(F.broadcast(qs), "column_name")
        text = F.format_string(
            "%s above %s: %s positive; below %s: %s; in between: %s.",
            F.col("column_name"), F.format_number("q3", 2), _pct(F.col("hi_rate")),
            F.format_number("q1", 2), _pct(F.col("lo_rate")), _pct(F.col("mid_rate")),
        )
        parts += [
            wide.select(F.concat(F.lit("univariate_"), "column_name").alias("chart_id"), text.alias("caption")),
            wide.select(F.concat(F.lit("bivariate_"), "column_name", F.lit("_vs_" + target)).alias("chart_id"), text.alias("caption")),
        ]
    if categorical:
        ext = I.extreme_segments(C.target_rate_by_category(df, categorical, target_num), 1)
        wide = ext.groupBy("column_name").agg(
            F.max(F.when(F.col("side") == "high", F.struct("value", "rate", "n"))).alias("hi"),
            F.max(F.when(F.col("side") == "low", F.struct("value", "rate", "n"))).alias("lo"),
        )
        text = F.format_string(
            "Highest rate: %s at %s (n=%s); lowest: %s at %s (n=%s).",
            F.col("hi.value"), _pct(F.col("hi.rate")), F.col("hi.n"),
            F.col("lo.value"), _pct(F.col("lo.rate")), F.col("lo.n"),
        )
        parts += [
            wide.select(F.concat(F.lit("univariate_"), "column_name").alias("chart_id"), text.alias("caption")),
            wide.select(F.concat(F.lit("bivariate_"), "column_name", F.lit("_vs_" + target)).alias("chart_id"), text.alias("caption")),
        ]
    corr = C.target_correlation_matrix(df, numerical, target, target_num)
    top = I.strongest_correlates(corr, target).where(F.col("rank") == 1)
    heat = top.agg(
        F.concat_ws(" ", F.collect_list(F.format_string("Strongest %s correlate of %s: %s (r=%s).",
                                                         F.col("direction"), F.lit(target), F.col("column_name"),
                                                         F.format_number("r", 2)))).alias("caption")
    ).select(F.lit("heatmap_correlation").alias("chart_id"), "caption")
    parts.append(heat)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(dataset).alias("dataset"), "chart_id", "caption")


def narrative(df: DataFrame, target: str, target_num: Column, thresholds: dict, segment_columns, labels: DataFrame | None = None, min_segment: int = 1) -> DataFrame:
    """section, text: what the data is, who converts, thresholds, data issues and
    opportunities, each one sentence group quoting computed figures. Segments of fewer than
    ``min_segment`` rows with a known outcome aren't named as likely to convert."""
    base = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(target_num.cast("double")).alias("rate"),
        F.count(target_num).alias("n_target"),
    )
    text = F.format_string(
        "%s records with %s columns; the outcome %s is known for %s of them, %s positive.",
        F.col("n"), F.lit(len(df.columns)), F.lit(target), F.col("n_target"), _pct(F.col("rate")),
    )
    if labels is not None:
        base = P.attach_row(base, labels.agg(F.count(F.lit(1)).alias("_d")))
        text = F.concat(text, F.format_string(" The data dictionary describes %s of its columns.", F.col("_d")))
    what = base.select(F.lit(1).alias("o"), F.lit("dataset").alias("section"), text.alias("text"))
    seg = I.extreme_segments(C.target_rate_by_category(df, segment_columns, target_num).where(F.col("n") >= min_segment), 1)
    who = seg.where(F.col("side") == "high").orderBy(F.col("rate").desc(), "column_name").limit(3).agg(
        F.concat(F.lit("Most likely to convert: "), F.concat_ws("; ", F.collect_list(F.format_string(
            "%s=%s (%s, n=%s)", F.col("column_name"), F.col("value"), _pct(F.col("rate")), F.col("n"))))).alias("text")
    ).select(F.lit(2).alias("o"), F.lit("who_converts").alias("section"), "text")
    thr = I.target_rate_by_threshold(df, thresholds, target_num).where(F.col("n") > 0)
    rng = F.concat(
        F.when(F.col("lo").isNull(), F.lit("<= ")).otherwise(F.concat(F.lit("> "), F.col("lo").cast("bigint").cast("string"))),
        F.when(F.col("lo").isNull(), F.col("hi").cast("bigint").cast("string"))
        .when(F.col("hi").isNotNull(), F.concat(F.lit(" and <= "), F.col("hi").cast("bigint").cast("string"))).otherwise(F.lit("")),
    )
    thresholds_txt = thr.agg(F.concat(F.lit("Rates by range: "), F.concat_ws("; ", F.sort_array(F.collect_list(F.struct(
        "column_name", "range_pos", F.format_string("%s %s: %s", F.col("column_name"), rng, _pct(F.col("rate"))).alias("t"))))["t"])).alias("text")
    ).select(F.lit(3).alias("o"), F.lit("thresholds").alias("section"), "text")
    q = I.quality_issues(P.null_percentages(df), P.outlier_summary(df), P.skewness(df))
    issues = q.agg(F.concat(F.lit("Data issues: "), F.concat_ws("; ", F.sort_array(F.collect_list(F.struct(
        "issue", "column_name", F.format_string("%s in %s (%s)", F.col("issue"), F.col("column_name"), F.format_number("measure", 2)).alias("t"))))["t"])).alias("text")
    ).select(F.lit(4).alias("o"), F.lit("data_issues").alias("section"), "text")
    ranked = I.rank_features(df, target, target_num)
    opp = ranked.agg(F.concat(F.lit("Focus on the strongest drivers: "), F.concat_ws(", ", F.sort_array(F.collect_list(F.struct(
        "rank", F.format_string("%s (%s, score %s)", F.col("column_name"), F.col("role"), F.format_number("score", 3)).alias("t"))))["t"]),
        F.lit(".")).alias("text")
    ).select(F.lit(5).alias("o"), F.lit("opportunities").alias("section"), "text")
    return what.unionByName(who).unionByName(thresholds_txt).unionByName(issues).unionByName(opp).orderBy("o").drop("o")


def guess_targets(columns: DataFrame, entries: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """message_id, dataset_file_id, target_col, score, evidence per paired upload.

    A column scores 3 when its dictionary description reads like an outcome, 1 when its
    name does, and 1 when it holds exactly two distinct values; the best score wins, ties
    going to the later column (outcomes usually come last). No positive score, no guess.
    """
    desc = entries.groupBy("file_id", "field").agg(F.min_by("description", "entry_pos").alias("description"))
    c = pairs.join(columns.withColumnRenamed("file_id", "dataset_file_id"), "dataset_file_id")
    c = c.join(desc.select(F.col("file_id").alias("dictionary_file_id"), F.col("field").alias("column_name"), "description"),
               ["dictionary_file_id", "column_name"], "left")
    c = c.join(profiles.select(F.col("file_id").alias("dataset_file_id"), "column_pos", "n_unique"), ["dataset_file_id", "column_pos"], "left")
    by_desc = F.coalesce(F.col("description").rlike(OUTCOME_WORDS), F.lit(False))
    by_name = F.col("column_name").rlike(OUTCOME_NAMES)
    binary = F.coalesce(F.col("n_unique") == 2, F.lit(False))
    score = F.when(by_desc, 3).otherwise(0) + F.when(by_name, 1).otherwise(0) + F.when(binary, 1).otherwise(0)
    evidence = F.concat_ws(", ", F.when(by_desc, F.lit("description")), F.when(by_name, F.lit("name")), F.when(binary, F.lit("two values")))
    scored = c.select("message_id", "dataset_file_id", "column_name", "column_pos", score.alias("score"), evidence.alias("evidence"))
    w = Window.partitionBy("message_id").orderBy(F.col("score").desc(), F.col("column_pos").desc())
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        "message_id", "dataset_file_id",
        F.when(F.col("score") > 0, F.col("column_name")).alias("target_col"), "score",
        F.when(F.col("score") > 0, F.col("evidence")).alias("evidence"),
    )
