"""From raw documents to packed training sequences.

Five stages, each working on all that the one before it kept: texts of poor quality
go, one document of each group of near duplicates stays, personal data is masked,
sources are brought to their weights, and what is left is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import minhash, mixing, packing, pii, quality
from depotflow.llm.queries import source_weights
from depotflow.llm.tables import WORD, read_table, unbounded
from depotflow.operators.lineage import stored

# Part of the words that the mix takes.  After deduplication none is taken twice.
MIX_SHARE = 0.8
SEQUENCE = 1024


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = minhash.near_duplicates(docs)
    dropped = unbounded(groups.where("NOT kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows."""
    model = pii.fit(docs.select(pii.candidate_spans("text").alias("spans")))
    kind = docs.schema["n_chars"].dataType
    return pii.redact(docs, model).withColumn("n_chars", F.char_length("text").cast(kind)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that bring the sources to their weights."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "sized")
    mixed = mixing.mix(sizes, source_weights(sizes), share=MIX_SHARE, most_epochs=1)
    # A document that crosses its source's target stays if most of it fits.
    left_out = unbounded(mixed.where("2 * taken < size").select("doc_id"))
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, SEQUENCE, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
