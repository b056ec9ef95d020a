"""The corpus operators applied to a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmaudit.llm import (
    byte_bpe,
    collocations,
    compression,
    exact_dedup,
    language_id,
    licenses,
    line_dedup,
    mixing,
    simhash,
    spelling,
    token_counts,
    toxicity,
    url_filter,
)
from cdmaudit.llm.scratch import Scratch
from cdmaudit.sources import fs

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(fs.join(folder, f"{name}.parquet"))


def _fold(parts: int) -> Column:
    """A fixed fold of the documents, from 0, for keeping some out of the training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte-level vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def compression_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the compression bands, with their statistics."""
    measured = compression.with_statistics(_table(spark, folder, "documents").select("doc_id", "text"))
    measured = Scratch(spark, "compression").save(measured.drop("text"), "statistics")
    bands = compression.learn_bands(measured, _table(spark, folder, "labels"))
    return compression.with_verdict(measured, bands).select(
        "doc_id",
        "statistics.n_words",
        "statistics.word_chars",
        "statistics.n_symbols",
        "statistics.n_dup_lines",
        "statistics.n_repeat_words",
        "base_failed",
        "kept",
        "statistics.ratio",
        "statistics.chunk_low",
        "statistics.chunk_high",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes.

    Longer texts hold more connected context, so the odds of a document grow with the logarithm of its length.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, weight=F.log2(F.length("text") + 1))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    ranks = tokenizer_ranks()
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_tokens(encoded.select("doc_id", "token_ids"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id of its group of near copies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    grouped = simhash.group_near_copies(docs, carry=["doc_id"])
    return grouped.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and matched licence templates of each document."""
    return licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    model = language_id.learn_languages(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "language.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    model = toxicity.learn_toxicity(docs.where("NOT held_out"), _table(spark, folder, "labels"))
    scored = docs.withColumn("score", toxicity.score_column("text", model))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document, and which row of it stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.group_copies(docs).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for each page's URL; blocks also reach the aliases of blocked pages."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document repeat or resemble an earlier line of the corpus."""
    found = line_dedup.find_repeated_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeated_lines").alias("n_repeated"), "repeated_lines")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.top_collocations(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens each document has, and whether these are more than ``limit``.

    ``tokenizer`` is the path of a tokenizer's JSON; it defaults to the 50k byte-level vocabulary in
    TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        counted = token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), file.read())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, with the form that each is a variant of.

    One occurrence in 199 loses a character first, so that there are variants to find.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return spelling.group_variants(spelling.count_words(docs, misspell_one_in=199))
