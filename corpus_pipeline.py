"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus tables, and returns a
DataFrame.  ``run`` stores the result of a stage before the next one reads it, so a lost executor
costs the tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdmaudit.llm import byte_bpe, exact_dedup, jobs, mixing, simhash, toxicity
from cdmaudit.llm.scratch import Scratch
from cdmaudit.sources import fs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the clause grammar, learned from ``labels``, doesn't find toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(fs.join(folder, "labels.parquet")))
    score = toxicity.score_column("text", model)
    return docs.where(score < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by fingerprints of 4-word shingles within 4 bits."""
    return simhash.drop_near_copies(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the token ids of their texts in ``token_ids``, in place of the text."""
    return byte_bpe.encode_texts(docs, jobs.tokenizer_ranks()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``folder``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(fs.join(folder, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
