"""Jobs over the chat events, shared files and model replies of the analysis service."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabprobe.jobs.tables import read_table
from tabprobe.operators import messages as M
from tabprobe.plans import defaults
from tabprobe.plans import replies as R
from tabprobe.session import materialize
from tabprobe.sources import delimited as D
from tabprobe.sources import dictionaries as DD
from tabprobe.sources import kept_tables
from tabprobe.sources import upload_reports as UR


def messages(spark, data_dir):
    """One row per message, from its earliest delivery."""
    return M.first_deliveries(read_table(spark, data_dir, "chat_messages"))


def files(spark, data_dir):
    return read_table(spark, data_dir, "shared_files")


def dedupe_message_deliveries(spark, data_dir):
    """One row per message, kept as a table that each run replaces."""
    return kept_tables.replace(messages(spark, data_dir), kept_tables.folder(spark, "messages", data_dir))


def route_chat_messages(spark, data_dir):
    return M.route_messages(messages(spark, data_dir)).select("message_id", "route")


def select_message_attachments(spark, data_dir):
    routed = M.route_messages(messages(spark, data_dir)).where(F.col("route") == "analyze")
    sel = M.select_attachments(routed)
    return sel.select(
        "message_id",
        F.col("dataset.name").alias("dataset_name"),
        F.col("dataset.url_private_download").alias("dataset_url"),
        F.col("dictionary.name").alias("dictionary_name"),
        F.col("dictionary.url_private_download").alias("dictionary_url"),
        "error",
    )


def resolved_events(spark, data_dir):
    return M.resolve_uploads(M.route_messages(messages(spark, data_dir)), files(spark, data_dir))


def handle_chat_events(spark, data_dir):
    return resolved_events(spark, data_dir).drop("paired_at")


def pair_dataset_dictionary(spark, data_dir):
    return M.pair_uploads(resolved_events(spark, data_dir))


def chat_turns(spark, data_dir):
    routed = M.route_messages(messages(spark, data_dir))
    return routed.where((F.col("route") == "chat") & F.col("user_id").isNotNull())


def chat_memory(spark, data_dir):
    turns = chat_turns(spark, data_dir)
    ctx = M.conversation_context(turns, ["channel", "user_id"], ["ts", "message_id"], "text", 10)
    return ctx.select("message_id", "channel", "user_id", "context")


# ---------------------------------------------------------------------------- model replies


def parsed_replies(spark, data_dir):
    return R.parse_plan_replies(read_table(spark, data_dir, "model_replies"))


def parse_model_replies(spark, data_dir):
    return parsed_replies(spark, data_dir).select(
        "request_id", "attempt", "status", "has_content", "parse_stage", "target_col"
    )


def resolve_analysis_plans(spark, data_dir):
    """One plan per request. The whole plans, texts included, are kept as a table that each run replaces."""
    return kept_tables.replace(R.resolve_plans(parsed_replies(spark, data_dir)), kept_tables.folder(spark, "analysis_plans", data_dir)).drop(*R.TEXTS)


def reply_failure_rates(spark, data_dir):
    parsed = parsed_replies(spark, data_dir)
    return R.failure_rates(parsed, R.resolve_plans(parsed))


def ground_chat_questions(spark, data_dir):
    """For each question in chat the newest analysis it can be answered from, with its files and summary."""
    said = R.resolve_plans(parsed_replies(spark, data_dir)).select(F.col("request_id").alias("message_id"), "insights")
    analyses = pair_dataset_dictionary(spark, data_dir).join(said, "message_id", "left").select(
        "message_id", "dataset_file_id", "dictionary_file_id", F.coalesce("insights", F.lit("No summary provided.")).alias("summary")
    )
    return M.ground_questions(M.route_messages(messages(spark, data_dir)), analyses)


# ---------------------------------------------------------------------------- shared files


def detect_upload_delimiters(spark, data_dir):
    return D.detect_delimiters(files(spark, data_dir))


def profile_report_by_upload(spark, data_dir):
    """What the profile report of each shared data file holds. The reports themselves, a JSON
    document per file, are kept as a table that each run replaces."""
    shared = files(spark, data_dir)
    lines = D.parsed_lines(shared)
    entries = materialize(UR.report_entries(shared, lines))
    documents = UR.report_documents(entries, D.header_columns(shared, lines))
    kept_tables.replace(documents, kept_tables.folder(spark, "upload_reports", data_dir))
    return entries


def read_upload_cells(spark, data_dir):
    return D.read_cells(files(spark, data_dir))


def infer_upload_column_types(spark, data_dir):
    return D.infer_column_types(files(spark, data_dir))


def load_data_dictionaries(spark, data_dir):
    return DD.read_dictionaries(files(spark, data_dir))


def ingest_shared_csv_uploads(spark, data_dir):
    """Ingest every shared dataset file into a fresh run folder; return the summary."""
    from tabprobe.jobs.streams import run_dir

    return D.ingest(files(spark, data_dir), run_dir(spark, "ingest/shared_files"))


def upload_profiles_from_files(spark, data_dir):
    return D.upload_profiles(files(spark, data_dir))


def label_chart_columns(spark, data_dir):
    f = files(spark, data_dir)
    pairs = pair_dataset_dictionary(spark, data_dir)
    return DD.label_columns(pairs, D.header_columns(f), DD.read_dictionaries(f))


def match_lone_datasets(spark, data_dir):
    """For each dataset that came without a dictionary, the shared one that describes it best."""
    f = files(spark, data_dir)
    lone = handle_chat_events(spark, data_dir).where(F.col("dataset_file_id").isNotNull() & F.col("dictionary_file_id").isNull())
    return DD.match_dictionaries(lone.select("message_id", "dataset_file_id"), D.header_columns(f), DD.read_dictionaries(f))


# ---------------------------------------------------------------------------- planned charts of uploads


def upload_plans(spark, data_dir, uploads, lines):
    """The plan of each upload: the model's, else the default one.

    Both are computed by themselves, so that the driver never plans all their steps at once.
    """
    resolved = materialize(R.resolve_plans(parsed_replies(spark, data_dir)))
    return defaults.with_defaults(resolved, materialize(defaults.default_plans(uploads, files(spark, data_dir), lines)))


def paired_uploads(spark, data_dir):
    return materialize(pair_dataset_dictionary(spark, data_dir).select("message_id", "dataset_file_id"))


def default_plans_for_uploads(spark, data_dir):
    """The plan that each paired upload falls back on: its six most telling columns."""
    f = files(spark, data_dir)
    return defaults.default_plans(paired_uploads(spark, data_dir), f, D.parsed_lines(f))


def heatmap_for_uploads(spark, data_dir):
    """Correlations among each paired upload's planned numerical features and its target."""
    f, uploads = files(spark, data_dir), paired_uploads(spark, data_dir)
    lines = D.parsed_lines(f)
    return defaults.heatmaps(uploads, materialize(upload_plans(spark, data_dir, uploads, lines)), f, lines)


def planned_charts(spark, data_dir, uploads, lines):
    """The statistics of every planned chart of ``uploads``, heatmaps included."""
    from tabprobe.plans import uploads as U

    f = files(spark, data_dir)
    plans = materialize(upload_plans(spark, data_dir, uploads, lines))
    cells = materialize(U.upload_cells(D.typed_cells(f, lines)))
    charts = U.plan_charts(cells, U.planned_features(plans, uploads))
    return charts.unionByName(U.heatmap_charts(defaults.heatmaps(uploads, plans, f, lines), uploads))


def chart_data_for_plan(spark, data_dir):
    return planned_charts(spark, data_dir, paired_uploads(spark, data_dir), D.parsed_lines(files(spark, data_dir)))


def publish_upload_charts(spark, data_dir):
    """Publish the charts that each upload's plan asks for, in place of its earlier ones; return their list."""
    from tabprobe.plans import published
    from tabprobe.plans.uploads import upload_cells

    f, uploads = files(spark, data_dir), paired_uploads(spark, data_dir)
    lines = D.parsed_lines(f)
    plans = materialize(upload_plans(spark, data_dir, uploads, lines))
    headers = lines.where("kind = 'header'").select("file_id", F.col("cells").alias("header"))
    listed = materialize(published.chart_list(plans, uploads, headers))
    cells = materialize(upload_cells(D.typed_cells(f, lines)))
    values = published.chart_values(listed, cells, plans, uploads, defaults.heatmaps(uploads, plans, f, lines))
    return published.publish(listed, values, kept_tables.folder(spark, "upload_charts", data_dir))


def analyze_shared_uploads(spark, data_dir):
    """Per paired upload: its shape, its plan's origin and target, and how many charts
    and chart rows the plan produced; the chart statistics are written under the
    session's checkpoint folder."""
    from tabprobe.jobs.streams import run_dir

    f = files(spark, data_dir)
    pairs = pair_dataset_dictionary(spark, data_dir)
    plans = R.resolve_plans(parsed_replies(spark, data_dir))
    lines = D.parsed_lines(f)
    summary = D.ingest_summary(f, lines)
    charts = planned_charts(spark, data_dir, paired_uploads(spark, data_dir), lines)
    run = run_dir(spark, "analysis/shared_uploads")
    charts.write.parquet(f"{run}/charts")
    per = spark.read.parquet(f"{run}/charts").groupBy("message_id").agg(
        F.countDistinct("chart_id").alias("n_charts"), F.count(F.lit(1)).alias("n_chart_rows")
    )
    return (
        pairs.join(summary.withColumnRenamed("file_id", "dataset_file_id"), "dataset_file_id", "left")
        .join(plans.withColumnRenamed("request_id", "message_id"), "message_id", "left")
        .join(per, "message_id", "left")
        .select(
            "message_id", "dataset_file_id", "dictionary_file_id", "delimiter", "n_columns", "n_rows", "n_bad_rows",
            F.coalesce("origin", F.lit("fallback")).alias("origin"), F.coalesce("target_col", F.lit("y")).alias("target_col"),
            F.coalesce("n_charts", F.lit(0)).alias("n_charts"), F.coalesce("n_chart_rows", F.lit(0)).alias("n_chart_rows"),
        )
    )


def guess_target_column(spark, data_dir):
    from tabprobe.plans.narrative import guess_targets

    f = files(spark, data_dir)
    pairs = pair_dataset_dictionary(spark, data_dir).select("message_id", "dataset_file_id", "dictionary_file_id")
    lines = D.parsed_lines(f)
    cols = D.header_columns(f, lines)
    return guess_targets(cols, DD.read_dictionaries(f), D.upload_profiles(f, lines), pairs)
