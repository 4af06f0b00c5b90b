"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame with
the columns of ``docs``; the last one returns tokens.  :func:`run` writes each
stage's result to the shared storage and hands it to the next, so a lost
executor never costs more than the stage at work.  ``docs`` needs the columns
``doc_id`` (unique), ``text``, ``lang``, ``source`` and ``n_chars``; others
pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, mixing, near_duplicates, quality, secret_spans
from ledgerlens.llm.jobs import tokenizer_file
from ledgerlens.llm.storage import prepare, read_table, stored


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive or that a certified quality rule rejects.

    Null and empty texts are too short.
    """
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality")
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "lang", "text")
    signals = stored(quality.add_signals(whole).drop("text"), "signals")
    return quality.judge(signals, quality.fit_cutoffs(signals, labels)).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicate texts."""
    groups = near_duplicates.find_near_duplicates(docs.select("doc_id", "text"))
    others = stored(groups.where("not kept").select("doc_id"), "dropped")
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; ``n_chars`` follows the new text."""
    masked = docs.select(F.struct("*").alias("document"), secret_spans.redact_secrets("text").alias("masked"))
    return masked.select(*_document(docs, {"text": F.col("masked"), "n_chars": F.char_length("masked")}))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares.

    Each row of the result is a run of words that one document gives to one
    block, in shard and block order; words may repeat or be left out as the
    targets ask.  Documents without words give nothing.
    """
    sizes = stored(docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    _, pieces = mixing.mix(sizes)
    # A document gives at most three times its words, so its list of pieces is short beside its text.
    place = F.struct("shard", "slot", "source_no", "first_word", "n_words")
    lists = pieces.groupBy(F.col("doc_id").alias("piece_id")).agg(F.collect_list(place).alias("pieces"))
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name not in ("text", "n_chars")])
    found = docs.select("doc_id", "text", others.alias("document")).join(lists, F.col("doc_id") == F.col("piece_id"))
    runs = found.select("document", "pieces", mixing.cut_runs("text", "pieces.first_word", "pieces.n_words").alias("cut"))
    each = runs.select("document", F.explode(F.arrays_zip("pieces", "cut")).alias("one"))
    cut = each.select("document", "one.pieces.shard", "one.pieces.slot", "one.pieces.source_no", "one.cut")
    ordered = cut.repartition("shard").sortWithinPartitions("shard", "slot", "source_no")
    return ordered.select(*_document(docs, {"text": F.col("cut"), "n_chars": F.char_length("cut")}))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly that text."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    coded = docs.select("doc_id", "source", "text", byte_bpe.encode_and_decode("text", model).alias("coded"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "text", "coded.*").select(
        "doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("decodes")
    )


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def _document(docs: DataFrame, changed: dict) -> list:
    """The columns of ``docs`` out of the struct ``document``, some of them replaced."""
    kinds = dict(docs.dtypes)
    return [
        (changed[name].cast(kinds[name]) if name in changed else F.col(f"document.`{name}`")).alias(name)
        for name in docs.columns
    ]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    docs = prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
