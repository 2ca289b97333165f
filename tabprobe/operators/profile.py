"""The table profile: column info, size, missing values, descriptive statistics,
correlations, skewness, outliers, cardinality, z-scores and a preview.

Statistics that Spark can merge (counts, moments, co-moments, extremes) are computed for all
columns in one aggregation over the wide table, so the scan happens once and partial
aggregates are combined on the executors. Quantiles and distinct values need long-form data
(one row per cell) and are computed by :mod:`tabprobe.operators.quantiles` and
:func:`value_table`. Every result is long-form with one row per column (and group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions.nulls import quote
from tabprobe.operators.comoments import correlations
from tabprobe.operators.quantiles import _maybe_broadcast, join_on, quantiles

QUARTILES = (0.25, 0.5, 0.75)


# ---------------------------------------------------------------------------- helpers


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Numeric (integral, floating or decimal) columns of ``df``, in schema order.

    Requested names that are absent or not numeric are ignored; booleans are not numeric.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    names = [f.name for f in fields]
    if columns is None:
        return names
    return [c for c in columns if c in names]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _c(name: str) -> Column:
    return F.col(quote(name))


def _keys(by: Sequence[str]) -> list[Column]:
    return [_c(b) for b in by]


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (global statistics) to every row of ``df``.

    An equi-join on a constant key; the one-row side is broadcast, its size being one row.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def column_list(spark, columns: Sequence[str]) -> DataFrame:
    """A one-column table of names, the left side that keeps empty columns in results."""
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")


def long_numeric(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """by..., column_name, value: one row per non-null numeric cell, as double."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), _c(c).cast("double").alias("value"))
            for c in columns
        ]
    )
    return df.select(*_keys(by), F.inline(cells)).where(F.col("value").isNotNull())


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """by..., column_name, n, mean, std, min, max, skew: one aggregation for all columns.

    ``skew`` is the bias-corrected (adjusted Fisher-Pearson) sample skewness: null for n < 3
    and 0 for a constant column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = _c(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
            F.skewness(x).alias(f"_sk{i}"),
        ]
    wide = df.groupBy(*_keys(by)).agg(*aggs) if by else df.agg(*aggs)

    def row(i, c):
        n = F.col(f"_n{i}")
        nd = n.cast("double")
        skew = (
            F.when(n < 3, F.lit(None).cast("double"))
            .when(F.col(f"_min{i}") == F.col(f"_max{i}"), F.lit(0.0))
            .otherwise(F.col(f"_sk{i}") * F.sqrt(nd * (nd - 1)) / (nd - 2))
        )
        return F.struct(
            F.lit(c).alias("column_name"),
            n.alias("n"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_std{i}").alias("std"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
            skew.alias("skew"),
        )

    return wide.select(*_keys(by), F.inline(F.array(*[row(i, c) for i, c in enumerate(columns)])))


# ---------------------------------------------------------------------------- sections


def _cell_counts(df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None):
    columns = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(_c(c)).alias(f"_nn{i}") for i, c in enumerate(columns)
    ]
    wide = df.groupBy(*_keys(by)).agg(*aggs) if by else df.agg(*aggs)
    dtypes = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(dtypes[c]).alias("dtype"),
                F.col(f"_nn{i}").alias("non_null_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(*_keys(by), F.col("_rows").alias("total_rows"), F.inline(rows))


def column_info(df: DataFrame) -> DataFrame:
    """column_name, dtype (Spark type name), non_null_count, total_rows."""
    return _cell_counts(df).select("column_name", "dtype", "non_null_count", "total_rows")


def null_percentages(df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """by..., column_name, n_rows, null_pct = null cells / rows * 100 (unrounded)."""
    if columns is None:
        columns = [c for c in df.columns if c not in by]
    counts = _cell_counts(df, by, columns)
    pct = F.try_divide(
        (F.col("total_rows") - F.col("non_null_count")).cast("double"), F.col("total_rows")
    ) * 100
    return counts.select(
        *_keys(by), "column_name", F.col("total_rows").alias("n_rows"), pct.alias("null_pct")
    )


def _width(dtype: T.DataType) -> int:
    """Bytes of one value of a fixed-width type, as Spark stores it."""
    widths = {
        T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
        T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DateType: 4,
        T.BooleanType: 1,
    }
    for t, w in widths.items():
        if isinstance(dtype, t):
            return w
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return 8


def data_size(df: DataFrame) -> DataFrame:
    """column_name, size_bytes, total_bytes: logical bytes of the non-null cells.

    Strings count their UTF-8 bytes; fixed-width types their width per non-null cell.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = _c(f.name)
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("bigint").alias(f"_s{i}"))
        else:
            aggs.append((F.count(c) * F.lit(_width(f.dataType))).cast("bigint").alias(f"_s{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"_s{i}").alias("size_bytes"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    total = sum((F.col(f"_s{i}") for i in range(len(df.schema.fields))), F.lit(0).cast("bigint"))
    return wide.select(total.alias("total_bytes"), F.inline(rows)).select(
        "column_name", "size_bytes", "total_bytes"
    )


def _no_rows(operator, df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The empty result, with its usual columns, of a table without numeric columns."""
    return operator(df.withColumn("_none", F.lit(None).cast("double")), ["_none"], by).where(F.lit(False))


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """by..., column_name, n, mean, std, min, q1, median, q3, max over non-null values."""
    columns = numeric_columns(df, columns)
    if not columns:
        return _no_rows(describe_numeric, df, by)
    mom = moments(df, columns, by)
    keys = list(by) + ["column_name"]
    qs = quantiles(long_numeric(df, columns, by), keys, QUARTILES, exact=exact)
    out = join_on(mom, _maybe_broadcast(qs.drop("n"), keys), keys, "left")
    return out.select(
        *_keys(by),
        "column_name",
        "n",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "max",
    )


def skewness(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """by..., column_name, skew (adjusted Fisher-Pearson, unrounded)."""
    columns = numeric_columns(df, columns)
    if not columns:
        return _no_rows(skewness, df, by)
    return moments(df, columns, by).select(*_keys(by), "column_name", "skew")


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """x, y, r: Pearson correlation of every ordered pair, diagonal included.

    Each pair uses the rows where both are present. r is null with fewer than two such rows
    or when either side is constant over them. r(x, y) = r(y, x), and r(x, x) is 1.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    names = list(names) if names is not None else columns
    schema = "x string, y string, r double"
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    found = correlations(df.select(*[_c(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)])).tolist()
    rows = [(x, y, r if r == r else None) for x, row in zip(names, found) for y, r in zip(names, row)]
    return df.sparkSession.createDataFrame(rows, schema)


def outlier_summary(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    k: float = 1.5,
    exact: bool = True,
) -> DataFrame:
    """by..., column_name, q1, q3, iqr, outlier_count, outlier_ratio, mean_val, std_val,
    max_val, max_z_score.

    Values strictly outside [q1 - k*iqr, q3 + k*iqr] are outliers; the ratio divides by the
    non-null count; max_z_score is the largest signed score, (max - mean) / std.
    """
    columns = numeric_columns(df, columns)
    if not columns:
        return _no_rows(outlier_summary, df, by)
    keys = list(by) + ["column_name"]
    long = long_numeric(df, columns, by)
    mom = moments(df, columns, by)
    qs = quantiles(long, keys, (0.25, 0.75), exact=exact).select(
        *keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    )
    fences = qs.select(
        *keys,
        "q1",
        "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col("value")
    counts = (
        join_on(long, _maybe_broadcast(fences, keys), keys)
        .groupBy(*keys)
        .agg(F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("_out"))
    )
    out = join_on(
        join_on(mom, _maybe_broadcast(qs, keys), keys, "left"),
        _maybe_broadcast(counts, keys),
        keys,
        "left",
    )
    n = F.col("n")
    cnt = F.when(n > 0, F.coalesce(F.col("_out"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return out.select(
        *_keys(by),
        "column_name",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        cnt.alias("outlier_count"),
        F.when(n > 0, cnt / n).alias("outlier_ratio"),
        F.col("mean").alias("mean_val"),
        F.col("std").alias("std_val"),
        F.col("max").alias("max_val"),
        F.when(F.col("std") != 0, (F.col("max") - F.col("mean")) / F.col("std")).alias("max_z_score"),
    )


def value_table(df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """by..., column_name, value (as text), n: the distinct non-null values of each column.

    Shared by distinct counts, most frequent values and value counts. Doubles are
    normalised so that 0.0 and -0.0 are one value. Map-side partial aggregation collapses
    hot values before the shuffle.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    types = {f.name: f.dataType for f in df.schema.fields}

    def as_text(c):
        x = _c(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)
        return x.cast("string")

    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns]
    )
    return (
        df.select(*_keys(by), F.inline(cells))
        .where(F.col("value").isNotNull())
        .groupBy(*_keys(by), "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, n, n_unique, top, freq for each text column.

    top is the most frequent value, ties going to the smallest in code-point order.
    """
    columns = list(columns) if columns is not None else string_columns(df)
    vt = value_table(df, columns)
    per = vt.groupBy("column_name").agg(
        F.sum("n").alias("_n"),
        F.count(F.lit(1)).alias("_u"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("_f"),
    )
    names = column_list(df.sparkSession, columns)
    return (
        names.join(F.broadcast(per), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("_u", F.lit(0)).cast("bigint").alias("n_unique"),
            "top",
            F.coalesce("_f", F.lit(0)).cast("bigint").alias("freq"),
        )
    )


def cardinality_flag(n_unique: Column, n_rows: Column, low: int = 5, high: int = 50) -> Column:
    """The first class that applies to a column with ``n_unique`` distinct non-null values."""
    return (
        F.when(n_unique <= 1, F.lit("CONSTANT_OR_NULL"))
        .when(n_unique == n_rows, F.lit("UNIQUE_ID"))
        .when(n_unique < low, F.lit("LOW_CARDINALITY"))
        .when(n_unique > high, F.lit("HIGH_CARDINALITY"))
        .otherwise(F.lit("CATEGORICAL"))
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, n_unique, n_rows: exact distinct non-null values per column."""
    columns = list(columns) if columns is not None else df.columns
    per = value_table(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("_u"))
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    names = column_list(df.sparkSession, columns)
    return (
        names.join(F.broadcast(per), "column_name", "left")
        .transform(lambda t: attach_row(t, rows))
        .select("column_name", F.coalesce("_u", F.lit(0)).cast("bigint").alias("n_unique"), "n_rows", "_pos")
    )


def cardinality_flags(df: DataFrame, columns: Sequence[str] | None = None, low: int = 5, high: int = 50) -> DataFrame:
    """column_name, n_unique, flag (CONSTANT_OR_NULL, UNIQUE_ID, LOW_CARDINALITY,
    HIGH_CARDINALITY or CATEGORICAL)."""
    d = distinct_counts(df, columns)
    return d.select(
        "column_name", "n_unique", cardinality_flag(F.col("n_unique"), F.col("n_rows"), low, high).alias("flag")
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """column_name, n_unique_approx: HyperLogLog++ estimates, one aggregation for all columns."""
    columns = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def norm(c):
        x = _c(c)
        return x + F.lit(0.0) if isinstance(types[c], (T.DoubleType, T.FloatType)) else x

    wide = df.agg(*[F.approx_count_distinct(norm(c), rsd).alias(f"_a{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("bigint").alias("n_unique_approx"))
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def z_scores(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), suffix: str = "_z") -> DataFrame:
    """keep..., and <col>_z = (x - mean) / sample std per column, over the whole column.

    The statistics are one aggregation of a single row, attached to every row with a
    broadcast join (its size is one row). Output names never overwrite input columns:
    only ``keep`` columns and the new scores are returned.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = _c(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}")]
    stats = df.agg(*aggs)
    joined = df.select(
        *[_c(k).alias(f"_k{i}") for i, k in enumerate(keep)],
        *[_c(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)],
    ).transform(lambda t: attach_row(t, stats))
    outs = [F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)]
    for i, c in enumerate(columns):
        s = F.col(f"_s{i}")
        outs.append(F.when(s != 0, (F.col(f"_v{i}") - F.col(f"_m{i}")) / s).alias(c + suffix))
    return joined.select(*outs)


def iqr_fences(df: DataFrame, column: str, k: float = 1.5, exact: bool = True) -> DataFrame:
    """One row: q1, q3, lo, hi fences of a numeric column."""
    qs = quantiles(long_numeric(df, [column]), ["column_name"], (0.25, 0.75), exact=exact)
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return qs.select(
        q1.alias("q1"), q3.alias("q3"), (q1 - k * (q3 - q1)).alias("_lo"), (q3 + k * (q3 - q1)).alias("_hi")
    )


def iqr_outlier_rows(df: DataFrame, column: str, k: float = 1.5, exact: bool = True) -> DataFrame:
    """Rows whose ``column`` lies strictly outside the k * IQR fences; all columns kept."""
    fences = iqr_fences(df, column, k, exact).select("_lo", "_hi")
    x = _c(column)
    return (
        attach_row(df, fences)
        .where((x < F.col("_lo")) | (x > F.col("_hi")))
        .drop("_lo", "_hi")
    )


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of ``order_by`` (a top-n; no global sort)."""
    return df.orderBy(*[_c(c).asc_nulls_last() for c in order_by]).limit(n)


def ranked_value_counts(vt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds rank: 1 for the most frequent value of a column, ties by value, without gaps."""
    w = Window.partitionBy(*_keys(by), "column_name").orderBy(F.col("n").desc(), F.col("value"))
    return vt.withColumn("rank", F.row_number().over(w))
