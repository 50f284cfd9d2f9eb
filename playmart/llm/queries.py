"""Jobs over a folder of tables: documents, labels and embeddings.

Each takes (spark, folder) and returns one row per document, piece or vector,
with the columns its docstring names.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import embedding_duplicates, mixing, near_duplicates, nearest, packing, personal_data, phrases, repeats, sharding, toxicity
from playmart.llm.storage import bounded_batches

SHARDS = 24
SOURCE_EXPONENT = 0.85
TOKENIZER = "byte_bpe_50k.json"
LABELLED_ROWS = 16_000
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bounded_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing order of all documents: doc_id, source, mix_source, mix_repeat,
    mix_slot and mix_offset (sort by the last two to read the mix)."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents, mixing.tempered_shares(documents, SOURCE_EXPONENT)).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit
    numbers. The tokenizer file is looked up in the folder TOKENIZER_DIR names.
    """
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    checksum = F.arrow_udf(ids_checksum, "long")
    return packed.select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC32 of each list of ids as little-endian 32-bit numbers."""
    return pa.array([zlib.crc32(piece.values.to_numpy().astype("<i4")) for piece in ids], pa.int64())


def tokenizer_file() -> str:
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes.

    ``law`` names what is kept equal; ``grown_shard`` is null, as adding a
    shard to a split by bytes moves documents between all shards.
    """
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id; never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame):
    """Weights learned from about ``LABELLED_ROWS`` labelled documents."""
    bounded_batches(documents.sparkSession)
    learned = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(toxicity.labelled_sample(documents.select("doc_id", "text"), learned, LABELLED_ROWS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score and predicted (score >= 0.3)."""
    documents = _table(spark, folder, "documents")
    model = toxicity_model(documents, _table(spark, folder, "labels"))
    return (documents.select("doc_id", held_out().alias("held_out"),
                             toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    return embedding_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding: query_id, rank, vec_id, score."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, one row each.

    n_email, n_ip, n_card and n_phone count matches; ``spans`` lists all as
    kind:start:end, revealing words included; ``base_sha256`` is the checksum of
    the same list without them.
    """
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != "term")
    return found.select(
        "doc_id",
        *(counted(kind) for kind in personal_data.PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without strings of 100 bytes that start earlier in the corpus:
    doc_id, n_bytes, n_removed, n_spans and the checksum of what is kept."""
    left = repeats.remove_repeated_strings(_table(spark, folder, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 13 words that an earlier document has:
    doc_id, n_words, n_removed and the checksum of what is kept."""
    left = repeats.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mined_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language that occur together most
    unusually often: lang, rank, phrase, a, l, r, n, score."""
    return phrases.collocations(_table(spark, folder, "documents"))
