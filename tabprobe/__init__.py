"""tabprobe: exploratory data analysis of large tables on Apache Spark.

The package profiles tables (missing values, descriptive statistics, correlations,
skewness, outliers, cardinality), computes the statistics behind distribution and
comparison charts, ranks features against a target, and processes the chat and
model-reply logs of an analysis service, in batch or with Structured Streaming.

Every operator is a plain function from DataFrames to DataFrames. Results are
long-form, so their schema does not depend on the columns of the input.
"""

__version__ = "0.1.0"
