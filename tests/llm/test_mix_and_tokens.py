"""The source mix and the byte-level encoding."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cdmaudit.llm import byte_bpe, mixing
from tests.llm.helpers import ODD_ROWS, WORD, documents, no_documents, odd_documents

# --- source mix -----------------------------------------------------------------------------------


def brute_targets(sizes, shares=(5, 2, 1), most=3):
    """Divide by weight, stop full sources, divide their excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: shares[i % len(shares)] for i, s in enumerate(order)}
    target, left, open_sources = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        given = {s: min(left * weight[s] / total, most * sizes[s] - target[s]) for s in open_sources}
        for s, words in given.items():
            target[s] += words
        left -= sum(given.values())
        open_sources = {s for s in open_sources if target[s] < most * sizes[s] - 1e-9}
    return target


def test_targets_equal_dividing_round_by_round(spark):
    rng = random.Random(8)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 3, 50, 400, 9000]) for i in range(9)} | {None: 70, "é": 20}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(brute_targets(sizes))


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(9)
    texts = [" ".join(["w"] * rng.choice([1, 5, 20, 80])) for _ in range(600)]
    docs = documents(spark, texts, [rng.choice("aaabc") for _ in texts])
    rows = mixing.mix_sources(docs).collect()
    by_source = {}
    for r in rows:
        assert r.size == len(WORD.findall(r.doc.text)) and 0 <= r.copies <= 3
        by_source.setdefault((r.doc.source, r.target), []).append(r.size * r.copies)
    # Whole documents fill a source up to half the size of the largest one.
    assert all(abs(sum(words) - target) <= 40 for (_, target), words in by_source.items())
    again = mixing.mix_sources(docs.repartition(5))
    assert sorted((r.doc.doc_id, r.copies) for r in again.collect()) == sorted((r.doc.doc_id, r.copies) for r in rows)
    total = sum(r.copies for r in rows)
    assert mixing.repeat_documents(mixing.mix_sources(docs)).count() == total


def test_a_very_long_document_leaves_no_gap(spark):
    texts = ["w " * 100] * 3000 + ["w " * 100_000]
    docs = documents(spark, texts, ["a"] * 3001).unionByName(documents(spark, ["w " * 400_000], ["b"]).withColumn("doc_id", F.lit(9000).cast("long")))
    for seed in range(4):
        rows = mixing.mix_sources(docs, shares=(1, 3), seed=seed).where("doc.source = 'a'").select("target", "size", "copies").collect()
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 100


def test_heavier_documents_are_drawn_more_often(spark):
    docs = documents(spark, ["one two three"] * 900, ["a" if i % 3 else "b" for i in range(900)])
    rows = mixing.mix_sources(docs, shares=(1, 3), weight=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).collect()
    light, heavy = ([r.copies for r in rows if r.doc.source == "a" and r.doc.doc_id % 2 == odd] for odd in (1, 0))
    assert 2 < np.mean(heavy) / np.mean(light) < 4


def test_mix_of_odd_rows_and_of_none(spark):
    rows = mixing.mix_sources(odd_documents(spark, extra="size")).collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r.copies <= 3 for r in rows)
    assert {r.doc.source: r.source_size for r in rows}[None] == sum(len(WORD.findall(t or "")) for _, t, _, s, _ in ODD_ROWS if s is None)
    assert mixing.mix_sources(no_documents(spark)).count() == 0
    assert mixing.mix_sources(documents(spark, ["", None])).count() == 2


# --- byte-level encoding --------------------------------------------------------------------------


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def public_encoder(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_token_table_is_minimal_and_exact(ranks):
    table = byte_bpe.TokenTable(ranks)
    assert len(table.tokens) == len(ranks) == len(set(table.tokens))
    assert all(table.find(token) == number for token, number in ranks.items())
    assert table.find(b"no such token") is None
    assert byte_bpe.TokenTable({}).find(b"a") is None


def test_encoding_equals_the_public_library(ranks, public_encoder):
    rng = random.Random(10)
    encoder = byte_bpe.Encoder(byte_bpe.TokenTable(ranks))
    alphabet = "ab cde \n\t.,'sé½漢🙂\x1c\x85　 re'll<|endoftext|>0"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(30))) for _ in range(5000)]
    texts += [row[1] or "" for row in ODD_ROWS] + ["x" * 5000, "ab" * 3000, "  lead", "trail  ", " "]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == public_encoder.encode_ordinary(text)


def test_forgotten_pieces_are_encoded_again(ranks, monkeypatch, public_encoder):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 8)
    encoder = byte_bpe.Encoder(byte_bpe.TokenTable(ranks))
    text = " ".join(f"wordy{i % 23}." for i in range(200))
    assert np.frombuffer(encoder.encode(text), "<i4").tolist() == public_encoder.encode_ordinary(text)


def test_long_pieces_are_not_remembered(ranks, public_encoder):
    encoder = byte_bpe.Encoder(byte_bpe.TokenTable(ranks))
    text = " ".join("漢字" * n + "。" + "x" * n for n in range(1, 120))  # text without spaces, made up for the test
    assert np.frombuffer(encoder.encode(text), "<i4").tolist() == public_encoder.encode_ordinary(text)
    kept = [*encoder.pieces, *encoder.words]
    assert kept and max(map(len, kept)) <= byte_bpe.LONGEST_CACHED


def test_round_trip_of_odd_rows_and_of_none(spark, ranks):
    docs = odd_documents(spark, extra="decoded")
    encoded = byte_bpe.encode_texts(docs, ranks)
    rows = byte_bpe.decode_tokens(encoded, ranks, data="bytes").collect()
    assert len(rows) == len(ODD_ROWS)
    assert all(bytes(r.bytes) == (r.text or "").encode() and (len(r.token_ids) > 0) == bool(r.text) for r in rows)
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(no_documents(spark), ranks), ranks).count() == 0
