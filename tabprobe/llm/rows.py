"""Add results to a table whatever its other columns are called, and send its rows to Python.

The table's row is packed into one column while an operator works beside it, so the operator's
own helper columns can't clash with the table's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting what a Python function gets of it at once to 4 MB.

    Texts differ in length by a factor of thousands, so a number of rows bounds no memory. A
    session that has set a limit of its own keeps it.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES) == "67108864b":
        conf.set(_BATCH_BYTES, str(4 << 20))
    return df


def packed(df: DataFrame) -> DataFrame:
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(rows: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The packed ``columns`` with ``results``: each replaces the column of its name, in whatever
    case, or comes last."""
    left = dict(results)
    out = []
    for name in columns:
        match = next((k for k in results if k.lower() == name.lower()), None)
        if match is None:
            out.append(F.col("row").getField(name).alias(name))
        elif match in left:
            out.append(left.pop(match).alias(match))
    return rows.select(*out, *[column.alias(name) for name, column in left.items()])


#: Bits per wanted id, and the most bits of all (128 MB), of the bitmaps that ``having_ids`` broadcasts.
BITS_PER_ID = 16
MOST_BITS = 1 << 30


def having_ids(docs: DataFrame, ids: DataFrame, id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the stored table ``ids``.

    Bitmaps of the hashed ids drop nearly all other rows before a shuffle, with their texts. The
    join that follows is exact, so where a table has too many ids for the bitmaps, only time is lost.
    """
    bits = min(MOST_BITS, max(1, BITS_PER_ID * ids.count()))
    slot = F.pmod(F.xxhash64(id), F.lit(bits)) + 1
    place = lambda df: df.select(*df.columns, F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
    bitmaps = place(ids.select(id)).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    held = F.expr("shiftleft(1, cast(_bit % 8 as int))").bitwiseAND(byte) != 0
    return place(docs).join(F.broadcast(bitmaps), "_bucket").where(held).select(docs.columns).join(ids.select(id), id, "left_semi")
