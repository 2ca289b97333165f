"""What moves an outcome while everything else is held fixed: odds ratios of a logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "column_name string, value string, odds_ratio double"


def outcome_drivers(df: DataFrame, outcome: Column, numbers: Sequence[str], attributes: Sequence[str], penalty: float = 0.005) -> DataFrame:
    """column_name, value, odds_ratio of every input of a regression on ``outcome`` (1, 0; null rows are left out).

    A number's ratio is per standard deviation, with missing cells at the mean and ``value`` empty.
    An attribute has a ratio for each of its values, against rows without that value. ``penalty``
    times the sum of squared coefficients is added to the mean loss, which keeps the solution unique
    although an attribute's values add up to one. Without both outcomes there are no rows.

    Attributes should be categories: their distinct values become the model's columns.
    """
    spark = df.sparkSession
    # the indexer takes no empty text, so every value gets a sign before it
    rows = df.select(outcome.cast("double").alias("label"), *[F.col(c).cast("double").alias(f"n_{c}") for c in numbers], *[F.concat(F.lit("="), c).alias(f"a_{c}") for c in attributes])
    rows = rows.where("label is not null")
    facts = rows.agg(
        F.count_distinct("label").alias("classes"), F.count("*").alias("rows"),
        *[f(f"n_{c}").alias(f"{name}_{c}") for c in numbers for name, f in (("mean", F.avg), ("var", F.var_pop), ("held", F.count), ("lo", F.min), ("hi", F.max))],
        *[F.count(f"a_{c}").alias(f"held_{c}") for c in attributes],
    ).first()
    if facts["classes"] < 2:
        return spark.createDataFrame([], SCHEMA)

    def scaled(c: str) -> Column:
        if not facts[f"held_{c}"] or facts[f"lo_{c}"] == facts[f"hi_{c}"]:
            return F.lit(0.0)
        # cells at the mean add nothing to the sum of squares, but count as rows
        deviation = (facts[f"var_{c}"] * facts[f"held_{c}"] / (facts["rows"] - 1)) ** 0.5
        return F.coalesce((F.col(f"n_{c}") - facts[f"mean_{c}"]) / deviation, F.lit(0.0))

    used = [c for c in attributes if facts[f"held_{c}"]]
    inputs = rows.select("label", *[scaled(c).alias(f"n_{c}") for c in numbers], *[f"a_{c}" for c in used])
    # a missing attribute gets the last index, which the encoder drops: all of its inputs are 0
    index = StringIndexer(inputCols=[f"a_{c}" for c in used], outputCols=[f"i_{c}" for c in used], handleInvalid="keep", stringOrderType="alphabetAsc")
    encode = OneHotEncoder(inputCols=[f"i_{c}" for c in used], outputCols=[f"v_{c}" for c in used], dropLast=True)
    join = VectorAssembler(inputCols=[f"n_{c}" for c in numbers] + [f"v_{c}" for c in used], outputCol="features")
    # the regression halves its penalty on the squares
    fit = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-9)
    model = Pipeline(stages=[*([index, encode] if used else []), join, fit]).fit(inputs)
    labels = model.stages[0].labelsArray if used else []
    names = [(c, "") for c in numbers] + [(c, value[1:]) for c, values in zip(used, labels) for value in values]
    found = [(*name, float(b)) for name, b in zip(names, model.stages[-1].coefficients.toArray(), strict=True)]
    return spark.createDataFrame(found, "column_name string, value string, b double").select("column_name", "value", F.exp("b").alias("odds_ratio"))
