"""The charts that analysis plans ask for, with their titles, labels and captions, and what they show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprobe.operators.charts import density_of_groups
from tabprobe.plans.uploads import heatmap_charts, plan_charts, planned_features
from tabprobe.session import materialize, stored
from tabprobe.sources import kept_tables


def chart_list(plans: DataFrame, uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """message_id, chart_id, kind, title, x_label, y_label, caption of every planned chart.

    ``plans`` has a request_id, its columns by role and the plan's texts; ``uploads`` message_id and
    dataset_file_id; ``headers`` file_id and header. Charts of columns that the file lacks are left
    out. A plan whose pairs are null charts each feature against the target. Of charts with one id
    the last counts: numbers go first, then categories, pairs and the heatmap.
    """
    label = lambda c: F.coalesce(F.try_element_at("labels", c), c)
    present = lambda c: F.array_contains("header", c)
    target = F.col("target_col")

    def chart(chart_id: Column, kind: Column, title: Column, x: Column, y: Column, caption: Column) -> Column:
        fields = {"chart_id": chart_id, "kind": kind, "title": title, "x_label": x, "y_label": y, "caption": F.coalesce(caption, F.lit(""))}
        return F.struct(*[value.cast("string").alias(name) for name, value in fields.items()])

    def single(features: str, kind: str, title: str) -> Column:
        return F.transform(F.filter(features, present), lambda c: chart(
            F.concat(F.lit("univariate_"), c), F.lit(kind), F.concat(F.lit(title), label(c)), label(c), F.lit("Count"), F.try_element_at("column_captions", c)
        ))

    def pair_kind(x: Column, y: Column) -> Column:
        number = lambda c: F.array_contains("numerical_features", c)
        return (
            F.when(number(x) & (y == target), "box").when(F.array_contains("categorical_features", x) & (y == target), "rate")
            .when(number(x) & number(y), "scatter")
        )

    def double(p: Column) -> Column:
        x, y = p[0], p[1]
        return chart(
            F.concat(F.lit("bivariate_"), x, F.lit("_vs_"), y), pair_kind(x, y), F.concat(label(x), F.lit(" vs "), label(y)), label(x), label(y),
            F.try_element_at("pair_captions", F.concat(x, F.lit("|"), y)),
        )

    with_target = F.transform(F.concat("numerical_features", "categorical_features"), lambda c: F.array(c, target))
    pairs = F.filter(F.coalesce("pairs", with_target), lambda p: present(p[0]) & present(p[1]) & pair_kind(p[0], p[1]).isNotNull())
    none = F.lit(None)
    heatmap = chart(F.lit("heatmap_correlation"), F.lit("heatmap"), F.lit("Correlation Heatmap"), none, none, F.col("heatmap_caption"))
    charts = F.concat(
        single("numerical_features", "histogram", "Distribution of "), single("categorical_features", "counts", "Count of "),
        F.transform(pairs, double), F.filter(F.array(heatmap), lambda _: present(target)),
    )
    planned = plans.withColumnRenamed("request_id", "message_id").join(uploads.withColumnRenamed("dataset_file_id", "file_id"), "message_id").join(headers, "file_id")
    every = planned.select("message_id", F.posexplode(charts).alias("at", "chart"))
    last = every.groupBy("message_id", "chart.chart_id").agg(F.max_by("chart", "at").alias("chart"))
    return last.select("message_id", "chart.*")


def _density_curves(numbers: DataFrame) -> DataFrame:
    """The curve over each histogram, scaled to its counts, as a series of the same chart."""
    keys = ["message_id", "file_id", "column_name"]
    return density_of_groups(numbers.select(*keys, F.col("num").alias("value")), keys).select(
        "message_id", "file_id", F.concat(F.lit("univariate_"), "column_name").alias("chart_id"), F.lit("histogram").alias("kind"),
        F.col("column_name").alias("feature"), F.lit("density").alias("series"), F.col("i").cast("string").alias("label"),
        "x", F.lit(None).cast("double").alias("x_hi"), F.col("scaled_count").alias("y"), F.lit(None).cast("bigint").alias("n"),
    )


def _scatter_points(cells: DataFrame, features: DataFrame, listed: DataFrame) -> DataFrame:
    """One point for every row that has both numbers of a listed scatter chart."""
    numbers = features.where("role = 'numerical'").select("message_id", "file_id", "feature").distinct()
    both = numbers.withColumnRenamed("feature", "x_name").join(numbers.withColumnRenamed("feature", "y_name"), ["message_id", "file_id"])
    both = both.withColumn("chart_id", F.concat(F.lit("bivariate_"), "x_name", F.lit("_vs_"), "y_name"))
    wanted = both.join(listed.where("kind = 'scatter'").select("message_id", "chart_id"), ["message_id", "chart_id"])
    side = lambda axis: cells.where("num is not null").select("file_id", "row_num", F.col("column_name").alias(f"{axis}_name"), F.col("num").alias(axis))
    return wanted.join(side("x"), ["file_id", "x_name"]).join(side("y"), ["file_id", "row_num", "y_name"]).select(
        "message_id", "file_id", "chart_id", F.lit("scatter").alias("kind"), F.col("x_name").alias("feature"), F.col("y_name").alias("series"),
        F.col("row_num").cast("string").alias("label"), "x", F.lit(None).cast("double").alias("x_hi"), "y", F.lit(1).cast("bigint").alias("n"),
    )


def chart_values(listed: DataFrame, cells: DataFrame, plans: DataFrame, uploads: DataFrame, heatmaps: DataFrame) -> DataFrame:
    """What every listed chart shows, in the form of ``plan_charts``; histograms come with a density curve.

    Curves are computed and stored by themselves, as ``plan_charts`` does with each kind of chart.
    """
    features = materialize(planned_features(plans, uploads))
    numbers = cells.where("num is not null").join(features.where("role = 'numerical'").withColumnRenamed("feature", "column_name").distinct(), ["file_id", "column_name"])
    curves = stored(_density_curves(materialize(numbers)), "upload-charts")
    values = plan_charts(cells, features).unionByName(heatmap_charts(heatmaps, uploads)).unionByName(curves)
    values = values.join(listed.select("message_id", "chart_id", "kind"), ["message_id", "chart_id", "kind"], "left_semi")
    return values.unionByName(_scatter_points(cells, features, listed))


def publish(listed: DataFrame, values: DataFrame, path: str) -> DataFrame:
    """Write the charts' values and then their list as the new version under ``path``; return the list.

    Readers take the newest version whose list is finished, so earlier charts are replaced all at once.
    """
    version = kept_tables.new_version(path)
    values.write.parquet(f"{version}/values")
    listed.write.parquet(f"{version}/list")
    return listed.sparkSession.read.schema(listed.schema).parquet(f"{version}/list")
