"""A first, local test of whether a row's id occurs in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def with_maybe_in(rows: DataFrame, id_col: str, wanted: DataFrame, name: str) -> DataFrame:
    """Add ``name``: true for every id in the only column of ``wanted``, and for a few others.

    The ids are marked in a bitmap whose size is fixed (1 MB), however many
    there are. Rows without a match are so told apart where they are read,
    before a join shuffles them; the more ids, the fewer rows it spares. The
    bitmap is joined by its parts: tested in Python, all rows would wait in
    memory for the answer, and each task would need a second Python process.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITS)) + 1

    at = place(wanted.columns[0])
    marks = (wanted.groupBy(F.bitmap_bucket_number(at).alias("_part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits")))
    bit = F.bitmap_bit_position(place(id_col))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", F.bitmap_bucket_number(place(id_col)))
            .join(F.broadcast(marks), "_part", "left")
            .withColumn(name, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
            .drop("_part", "_bits"))
