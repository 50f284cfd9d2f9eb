"""Fingerprints of texts: the smallest hashes of their word shingles.

A fingerprint is a bottom-k sketch. It is a sorted array of the ``size``
smallest distinct 64-bit hashes among the text's shingles. Two fingerprints are
enough to estimate how much two texts share, and fingerprints of parts merge
into the fingerprint of the whole, so a source or a whole corpus has one too.

Everything is built from SQL expressions. Words are lower-cased (A-Z only) and
split at white space. A shingle is the run of up to five words that ends at a
word: five words everywhere but at the start of a text, where it is shorter, so
that texts of a few words have shingles as well. Null and blank texts have none
and an empty fingerprint; equal texts have equal fingerprints.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.util import as_col
from playmart.llm.storage import spare_name

SHINGLE_WORDS = 5
SIZE = 128
HASHES = 2.0 ** 64


def words_of(text) -> Column:
    """Lower-cased words of a text; an empty array for a null or blank one."""
    lowered = F.translate(as_col(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def smallest(hashes: Column, size: int) -> Column:
    """The ``size`` smallest distinct values of an array, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def with_fingerprint(texts: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text`` as array<bigint>.

    The words come from a one-element generator, which keeps Spark from
    splitting the text anew for every shingle.
    """
    held = spare_name(texts, "words")
    words = F.col(held)

    def shingle(_, at: Column) -> Column:
        first = F.greatest(at - (SHINGLE_WORDS - 2), F.lit(1))
        return F.xxhash64(F.slice(words, first, at + 2 - first))

    return (texts.withColumn(held, F.explode(F.array(words_of(text))))
            .withColumn(name, smallest(F.transform(words, shingle), size))
            .drop(held))


def distinct_shingles(fingerprint, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    kept = as_col(fingerprint)
    share = (F.element_at(kept, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(kept) < size, F.size(kept).cast("double")).otherwise((size - 1) / share)


def _merged(left: Column, right: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left, right, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1.

    Exact while both texts together have at most ``size`` shingles. Two texts
    without any shingle are alike (1); one without and one with are not (0).
    """
    left, right = as_col(left), as_col(right)
    union = _merged(left, right, size)
    both = F.size(F.array_intersect(F.array_intersect(left, right), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))


def containment(inner, outer, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``inner`` that ``outer`` has too, from 0 to 1.

    1 if ``inner`` has no shingles.
    """
    inner, outer = as_col(inner), as_col(outer)
    shared = resemblance(inner, outer, size) * distinct_shingles(_merged(inner, outer, size), size)
    return (F.when(F.size(inner) == 0, F.lit(1.0))
            .otherwise(F.least(F.lit(1.0), shared / distinct_shingles(inner, size))))


def merge_fingerprints(parts: DataFrame, keys: list[str], fingerprint: str, size: int = SIZE) -> DataFrame:
    """One fingerprint for each combination of ``keys``, as if its texts' shingles were pooled.

    Distinct hashes are ranked, and no task keeps more than ``size`` of them for
    a key before they meet, so a key may hold any share of the rows. A key
    with shingle-free texts only has an empty fingerprint.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last()))
    return (parts.select(*keys, F.explode_outer(fingerprint).alias("_hash")).distinct()
            .withColumn("_rank", rank).where(F.col("_rank") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(fingerprint)))


def as_text(fingerprint) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(as_col(fingerprint), lambda h: F.lpad(F.hex(h), 16, "0")), "")
