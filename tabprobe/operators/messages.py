"""Chat events of the analysis service: redeliveries, routing, attachments, pairing and
conversation memory.

A chat event is delivered at least once; redeliveries carry the same message_id. Each
message is then routed: a request for the upload prompt, a file share to analyze, a
question for the chat assistant, or nothing. A file share names its dataset and its data
dictionary among its attachments; once both files are fetched they form one upload.
All operators work on batch or streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_PHRASE = "analyze dataset"
MESSAGE_COLUMNS = ["message_id", "ts", "channel", "user_id", "text", "subtype", "bot_id", "files"]


def first_deliveries(events: DataFrame, key: str = "message_id", delivered: str = "delivered_at") -> DataFrame:
    """One row per message: its columns from the earliest delivery, first_delivered_at and
    deliveries (rows, verbatim copies included). One shuffle by message id; a message's
    deliveries are few, so no group is large."""
    cols = [c for c in events.columns if c != delivered]
    return events.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != key]), F.col(delivered)).alias("_m"),
        F.min(delivered).alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(key, *[F.col("_m")[c].alias(c) for c in cols if c != key], "first_delivered_at", "deliveries")


def route(text: Column, subtype: Column, bot_id: Column, phrase: str = KEY_PHRASE) -> Column:
    """ask_upload, analyze, chat or ignored; the first rule that applies wins.

    ask_upload: the text holds the phrase exactly. analyze: the subtype holds file_share.
    chat: the lower-cased text lacks the phrase (null text qualifies), the subtype is not
    file_share (null qualifies) and no bot posted it. Anything else is ignored.
    """
    lacks = F.coalesce(~F.lower(text).contains(phrase), F.lit(True))
    not_share = F.coalesce(subtype != F.lit("file_share"), F.lit(True))
    return (
        F.when(F.coalesce(text.contains(phrase), F.lit(False)), F.lit("ask_upload"))
        .when(F.coalesce(subtype.contains("file_share"), F.lit(False)), F.lit("analyze"))
        .when(lacks & not_share & bot_id.isNull(), F.lit("chat"))
        .otherwise(F.lit("ignored"))
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Adds ``route`` to each message."""
    return messages.withColumn("route", route(F.col("text"), F.col("subtype"), F.col("bot_id")))


def _is_kind(f: Column, kinds) -> Column:
    name = F.lower(f["name"])
    by_type = f["filetype"].isin(*kinds)
    by_name = None
    for k in kinds:
        t = F.coalesce(name.endswith("." + k), F.lit(False))
        by_name = t if by_name is None else by_name | t
    return F.coalesce(by_type, F.lit(False)) | by_name


def is_dataset_file(f: Column) -> Column:
    return _is_kind(f, ["csv"])


def is_dictionary_file(f: Column) -> Column:
    return ~is_dataset_file(f) & _is_kind(f, ["json", "txt"])


def select_attachments(messages: DataFrame) -> DataFrame:
    """Adds dataset and dictionary (the last attached file of each kind) and error.

    A file is a dataset when typed csv or named *.csv (any case); otherwise a dictionary
    when typed or named json or txt. error is 'missing_files' when either is missing.
    """
    files = F.coalesce(F.col("files"), F.array())
    ds = F.try_element_at(F.filter(files, is_dataset_file), F.lit(-1))
    dc = F.try_element_at(F.filter(files, is_dictionary_file), F.lit(-1))
    return (
        messages.withColumn("dataset", ds)
        .withColumn("dictionary", dc)
        .withColumn(
            "error",
            F.when(F.col("dataset").isNull() | F.col("dictionary").isNull(), F.lit("missing_files")),
        )
    )


def fetched_file_ids(files: DataFrame) -> DataFrame:
    """url, file_id, fetched_at of the fetched files (content present), one per url."""
    return (
        files.where(F.col("content").isNotNull())
        .groupBy("url")
        .agg(F.min_by(F.struct("file_id", "fetched_at"), F.col("file_id")).alias("_f"))
        .select("url", F.col("_f.file_id").alias("file_id"), F.col("_f.fetched_at").alias("fetched_at"))
    )


def resolve_uploads(routed: DataFrame, files: DataFrame) -> DataFrame:
    """message_id, route, dataset_url, dictionary_url, dataset_file_id, dictionary_file_id,
    error for routed messages; the chosen urls are matched to fetched files.

    Columns after route are null unless the route is 'analyze'. The fetched-file table is
    joined twice on url; adaptive execution broadcasts it when it is small.
    """
    sel = select_attachments(routed)
    analyze = F.col("route") == "analyze"
    base = sel.select(
        "message_id",
        "route",
        F.when(analyze, F.col("dataset.url_private_download")).alias("dataset_url"),
        F.when(analyze, F.col("dictionary.url_private_download")).alias("dictionary_url"),
    )
    fetched = fetched_file_ids(files)
    ds = fetched.select(F.col("url").alias("dataset_url"), F.col("file_id").alias("dataset_file_id"),
                        F.col("fetched_at").alias("_dsf"))
    dc = fetched.select(F.col("url").alias("dictionary_url"), F.col("file_id").alias("dictionary_file_id"),
                        F.col("fetched_at").alias("_dcf"))
    out = base.join(ds, "dataset_url", "left").join(dc, "dictionary_url", "left")
    error = (
        F.when(~analyze, F.lit(None).cast("string"))
        .when(F.col("dataset_url").isNull() | F.col("dictionary_url").isNull(), F.lit("missing_files"))
        .when(F.col("dataset_file_id").isNull() | F.col("dictionary_file_id").isNull(), F.lit("fetch_failed"))
    )
    return out.select(
        "message_id", "route", "dataset_url", "dictionary_url", "dataset_file_id", "dictionary_file_id",
        error.alias("error"), F.greatest("_dsf", "_dcf").alias("paired_at"),
    )


def pair_uploads(resolved: DataFrame) -> DataFrame:
    """message_id, dataset_file_id, dictionary_file_id, paired_at (the later fetch)."""
    return resolved.where(F.col("dataset_file_id").isNotNull() & F.col("dictionary_file_id").isNotNull()).select(
        "message_id", "dataset_file_id", "dictionary_file_id", "paired_at"
    )


def conversation_context(turns: DataFrame, session, order_by, text: str = "text", size: int = 10) -> DataFrame:
    """Adds ``context``: the texts of up to ``size`` turns before each turn in its session,
    oldest first, a null text kept as a null element.

    A window partitioned by session with a frame of ``size`` rows: each row carries at most
    ``size`` texts, and a session's turns are sorted in one task (spilling if needed).
    """
    w = Window.partitionBy(*session).orderBy(*order_by).rowsBetween(-size, -1)
    ctx = F.collect_list(F.struct(F.col(text).alias("t"))).over(w)
    return turns.withColumn("context", F.transform(ctx, lambda s: s["t"]))


def ground_questions(messages: DataFrame, analyses: DataFrame) -> DataFrame:
    """For each question the last analysis before it in its channel: message_id and ``analyses``' columns.

    ``messages`` are routed messages; ``analyses`` has the message_id of each finished upload and
    what to say about it, which comes back with that id as analysis_id. Order is by ts, then
    message_id. A question without an earlier analysis has nulls.

    A busy channel isn't sorted as a whole: each of its days is searched by itself, and a day
    starts out with the last analysis of the days before.
    """
    known = analyses.select("message_id", F.struct(F.col("message_id").alias("analysis_id"), *[c for c in analyses.columns if c != "message_id"]).alias("found"))
    events = messages.where("channel is not null").select("message_id", "channel", "ts", "route", F.to_date("ts").alias("day")).join(known, "message_id", "left")
    events = events.where((F.col("route") == "chat") | F.col("found").isNotNull())
    so_far = Window.partitionBy("channel", "day").orderBy("ts", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("channel", "day").agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.struct("ts", "message_id"))).alias("newest"))
    earlier = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("channel", "day", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    same_day = events.withColumn("latest", F.last("found", ignorenulls=True).over(so_far)).where(F.col("route") == "chat")
    grounded = same_day.join(carried, ["channel", "day"]).select("message_id", F.coalesce("latest", "carried").alias("latest"))
    homeless = messages.where("channel is null and route = 'chat'").select("message_id", F.lit(None).cast(grounded.schema["latest"].dataType).alias("latest"))
    return grounded.unionByName(homeless).select("message_id", "latest.*")
