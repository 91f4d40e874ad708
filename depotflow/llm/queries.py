"""The corpus operators applied to whole tables of a folder.

Each function takes a SparkSession and the folder that holds one Parquet
dataset per table, and returns the operator's result with the columns that
identify it: ids, sizes and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm import infill, languages, minhash, mixing, packing, passages, pii, quality, sharding, warc
from depotflow.llm.tables import WORD, read_table
from depotflow.operators.lineage import stored, work_folder


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    records = stored(sharding.measured(read_table(spark, root, "documents")), "measured")
    dealt = sharding.shard(records, 24, work_folder(spark, "slot-map"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, make the archives readable by record, and read them."""
    folder = work_folder(spark, "warc")
    archives = warc.write_archives(read_table(spark, root, "pages"), f"{folder}/streams", "2025-01-01T00:00:00Z")
    records = warc.read_records(warc.normalise(archives, f"{folder}/members"), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-word windows of earlier ones."""
    outline, changed = passages.remove_repeats(read_table(spark, root, "documents"))
    changed = changed.select("doc_id", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
    changed = changed.dropDuplicates(["doc_id"])  # repeated rows fare alike
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return outline.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), nothing).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, and counts of the fixed kinds."""
    docs = read_table(spark, root, "documents")
    found = stored(docs.select("doc_id", pii.candidate_spans("text").alias("spans")), "spans")
    kept = found.select("doc_id", pii.accepted(F.col("spans"), pii.fit(found)).alias("spans"))

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def only(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return kept.select(
        "doc_id",
        *[F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS],
        F.sha2(listed(only(*pii.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """All documents grouped by links of 85 % of their 3-word shingles."""
    return minhash.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the vocabulary in
    ``TOKENIZER_DIR``."""
    docs = read_table(spark, root, "documents")
    return packing.pack(docs, 1024, os.environ["TOKENIZER_DIR"], keep_ids=False)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs certified by language."""
    docs = read_table(spark, root, "documents")
    measured = docs.select("doc_id", F.col("lang").alias("stratum"), quality.measures("text").alias("measures"))
    judged = quality.judge(stored(measured, "measures"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "measures.*", "base_failed", "kept", "stratum")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, over the sources in code-point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (rank % 3 + 1).cast("int")).alias("weight")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to 150 % of their words, no source more than twice."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    docs = stored(read_table(spark, root, "documents").select("doc_id", "source", words.alias("size")), "sized")
    mixed = mixing.mix(docs, source_weights(docs), share=1.5, most_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their middle moved to the end, half of them suffix first."""
    done = infill.fill_in_middle(read_table(spark, root, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    network = languages.fit(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.detect(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
