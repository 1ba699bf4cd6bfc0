"""Sets of integer ids as bitmaps, which go to where large rows are, so that these need not move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITMAPS = 16_384  # 4 KB each, for up to 32,768 ids in a row


def with_membership(rows: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether ``ids``, a table of one integer column,
    holds their ``key``. Null keys are in no set.

    Ids that are strewn too widely for MOST_BITMAPS are joined the plain way."""
    own = F.col(ids.columns[0])
    bitmaps = ids.where(own.isNotNull()).groupBy(F.bitmap_bucket_number(own).alias("id_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(own)).alias("id_bits")
    )
    if bitmaps.count() > MOST_BITMAPS:
        known = ids.select(own.alias("id_bucket"), F.lit(True).alias("id_bits")).distinct()
        held = F.coalesce("id_bits", F.lit(False))
        joined = rows.join(known, F.col(key) == F.col("id_bucket"), "left")
    else:
        position = F.bitmap_bit_position(key)
        byte = F.conv(F.hex(F.substring("id_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        bit = F.call_function("shiftright", byte, (position % 8).cast("int")).bitwiseAND(F.lit(1))
        held = F.coalesce(bit == 1, F.lit(False))
        joined = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(key) == F.col("id_bucket"), "left")
    return joined.withColumn(name, held).drop("id_bucket", "id_bits")
