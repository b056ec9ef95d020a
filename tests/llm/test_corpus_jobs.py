"""The corpus jobs' columns and folds, and the whole chain from raw documents to token ids."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cdmaudit.llm import byte_bpe, jobs
from cdmaudit.llm.scratch import Scratch
from tests.llm.helpers import COLUMNS, ODD_ROWS, PROSE

FIRST_COLUMNS = {
    "compression_bands": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "token_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "judged_urls": "page_id bigint, host string, path string, rule string, verdict string",
    "license_scan": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "phrase_collocations": "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
    "document_tokens": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "spelling_variants": "word string, form string, root string, n bigint, n_near bigint, form_n bigint",
}


@pytest.mark.parametrize("name", FIRST_COLUMNS)
def test_columns_of_the_corpus_jobs(spark, data_dir, name):
    expected = dict(column.split() for column in FIRST_COLUMNS[name].split(","))
    found = dict(getattr(jobs, name)(spark, f"{data_dir}/sf0.001").dtypes)
    assert {column: found.get(column) for column in expected} == expected


@pytest.mark.parametrize("name, parts, fold", [("document_languages", 4, 2), ("document_toxicity", 5, 0)])
def test_documents_held_out_of_training(spark, data_dir, name, parts, fold):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len({r.doc_id for r in rows})
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == fold) and 0 <= r.score <= 1 for r in rows)


def test_mix_meets_its_targets_with_unequal_odds(spark, data_dir):
    by_source = {}
    for r in jobs.source_mix(spark, f"{data_dir}/sf0.01").collect():
        by_source.setdefault((r.source_size, r.target), []).append(r)
        assert r.taken <= 3 * r.size
    for (_, target), rows in by_source.items():
        assert abs(sum(r.taken for r in rows) - target) <= max(0.01 * target, min(r.size for r in rows))


def tables(spark, rows, labels):
    """A folder with these documents and labels."""
    scratch = Scratch(spark, "corpus")
    scratch.save(spark.createDataFrame(rows, COLUMNS.format(extra="copies")), "documents.parquet")
    scratch.save(spark.createDataFrame(labels, "doc_id long, toxic int"), "labels.parquet")
    return scratch


def test_each_stage_of_the_chain(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("ba", "ko", "lu", "mi") for b in ("dar", "fen", "gol", "hus") for c in ("a", "en", "o", "is")]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    clean = {i: text(60) for i in range(100, 160)}
    toxic = {i: f"{text(20)} blarg {text(20)} blarg" for i in range(200, 230)}  # an insult made up for the test
    long = text(4000)
    planted = {300: clean[100].replace(" ", "\n"), 301: long, 302: long + " again"}
    made = [(i, t, "en", "ab"[i % 2], "x") for i, t in (clean | toxic | planted).items()]
    labels = [(i, 0) for i in clean] + [(i, 1) for i in toxic]
    scratch = tables(spark, made + ODD_ROWS, labels)

    docs = spark.read.parquet(f"{scratch.root}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        texts = {(r.doc_id, r.text) for r in docs.collect()}
        docs = scratch.save(stage(spark, docs, scratch.root), name.replace(" ", "-"))
        after[name] = Counter(r.doc_id for r in docs.collect())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]

    everyone = Counter(i for i, *_ in made + ODD_ROWS)
    assert after["toxicity"] == everyone - Counter(toxic.keys())
    assert {100, 300} & set(after["exact dedup"]) == {100} and after["exact dedup"][1] == 1
    assert set(clean) | {301, 302} <= set(after["exact dedup"])
    assert {301, 302} & set(after["simhash near-dedup"]) == {301} and set(clean) <= set(after["simhash near-dedup"])
    assert set(after["source mix"]) <= set(after["simhash near-dedup"]) and max(after["source mix"].values()) <= 3
    decoded = byte_bpe.decode_tokens(docs, jobs.tokenizer_ranks()).select("doc_id", "decoded").collect()
    assert {(r.doc_id, bytes(r.decoded).decode()) for r in decoded} == {(i, t or "") for i, t in texts}


def test_chain_without_documents_or_labels(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], []).root).count() == 0
    one = tables(spark, [(1, PROSE, None, None, None)], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, one.root).collect()} == {1}
