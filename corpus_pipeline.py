"""Preparing a corpus for training, from raw documents to packed sequences.

    python corpus_pipeline.py FOLDER OUTPUT

reads the tables ``documents`` and ``labels`` in FOLDER. Every stage takes the
documents its predecessor kept; results between stages are written to the
cluster's shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import mixing, near_duplicates, packing, personal_data, queries, toxicity
from playmart.llm.storage import spare_name, stored
from playmart.session import build_session

MIX_ORDER = ("mix_slot", "mix_offset")
RANGE_TOKENS = 1 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels does not find toxic."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows are numbered in the order of their ids, as ids may be null or repeated.
    """
    number = spare_name(docs, "row_number")
    rows = stored(docs.orderBy(F.asc_nulls_last("doc_id")).withColumn(number, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(rows, id_col=number)
    copies = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias(number)), "copies")
    return rows.join(copies, number, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; n_chars follows the new text."""
    return personal_data.remove_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the mix, those of small sources repeated to reach their share."""
    mixed = mixing.mix_sources(docs, mixing.tempered_shares(docs, queries.SOURCE_EXPONENT))
    return mixed.select(*docs.columns, *MIX_ORDER)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens.

    Sequences are numbered in the order of the mix: each ``RANGE_TOKENS`` of it
    are packed by themselves, so every prefix holds the sources' shares.
    """
    return packing.pack_documents(docs.orderBy(*MIX_ORDER), queries.tokenizer_file(), group_tokens=RANGE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    folder, output = sys.argv[1:]
    run(build_session(app_name="corpus-pipeline"), folder).write.parquet(output)
