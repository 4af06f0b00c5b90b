"""Jobs of this package: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``<table>.parquet`` files or folders.  Tokenizer files
are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_bpe,
    collocations,
    decontamination,
    embedding_forest,
    main_text,
    mixing,
    quality,
    secret_spans,
    shard_tree,
    token_alignment,
    token_files,
    web_archive,
)
from ledgerlens.llm import near_duplicates as near_duplicate_texts
from ledgerlens.llm.numbering import with_start
from ledgerlens.llm.storage import read_table, stored

SHARDS = 8
WORD_VOCABULARY = 49_408
"""Ids of word_bpe_49k.json, special tokens included."""
END_ID = 1
"""Id that ends every document in token files."""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    coded = docs.select("doc_id", byte_bpe.encode_and_decode("text", model).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    sources, pieces = mixing.mix(sizes)
    taken = pieces.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    named = sources.select(F.col("source").alias("named"), "source_size", "target")
    joined = sizes.join(named, F.col("source").eqNullSafe(F.col("named")))
    return joined.join(taken, F.col("doc_id") == F.col("taken_id"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality signals of all documents and whether certified rules keep them."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "lang", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality")
    signals = stored(quality.add_signals(docs).drop("text"), "signals")
    judged = quality.judge(signals, quality.fit_cutoffs(signals, labels))
    return judged.select(
        "doc_id",
        "signals.n_words",
        "signals.word_chars",
        "signals.n_symbols",
        "signals.n_dup_lines",
        "signals.n_repeat_words",
        "base_failed",
        "kept",
    )


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard if one more is added."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_tree.shard_of(F.col("doc_id"), shard_tree.cluster(SHARDS)).alias("shard"),
        shard_tree.shard_of(F.col("doc_id"), shard_tree.cluster(SHARDS + 1)).alias("grown_shard"),
        F.lit(1).alias("row"),
    )
    numbered = with_start(stored(placed, "placed"), "doc_id", "row", ("shard",), "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by known shape, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_spans.secret_spans("text").alias("found"))
    shapes = F.filter("found", lambda s: s["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secret_spans.span_text(shapes), 256).alias("base_sha256"),
        secret_spans.span_text(F.col("found")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings with equal labels."""
    return embedding_forest.link_embeddings(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one document kept of each."""
    return near_duplicate_texts.find_near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC packages and list the records read back from them."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    folder, names = web_archive.write_archives(web_archive.mark_revisits(pages))
    return web_archive.read_archives(folder, names).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and digest what is read back."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    folder, listed = token_files.write_token_files(docs, definition, end_id=END_ID, first_free=WORD_VOCABULARY)
    return token_files.read_token_files(folder, listed).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as source:
        model = source.read()
    aligned = token_alignment.align_tokens(docs, definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digested = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return token_alignment.rate_links(digested).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items, and the items."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents", "text", "lang"))
