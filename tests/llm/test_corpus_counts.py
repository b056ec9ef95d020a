"""Collocations, token counts and spelling variants against brute force on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdmaudit.llm import collocations, spelling, token_counts
from tests.llm.helpers import ODD_ROWS, PROSE, documents, no_documents, odd_documents

# --- collocations ---------------------------------------------------------------------------------


def brute_collocations(rows, fewest, longest, most):
    """All phrases of each language counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        kept = []
        for p, a in candidates.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(
                b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items()
            )
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], start=1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def phrase_rows():
    rng = random.Random(5)
    fixed = ["new york city hall", "as soon as possible", "Ça va bien", "a a a a"]
    rows = [(r[2], r[1]) for r in ODD_ROWS if not r[1] or len(r[1]) < 1000]
    for i in range(300):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 30))] + [rng.choice(fixed)] * rng.randrange(3)
        rng.shuffle(words)
        rows.append((rng.choice(["en", "fr", None]), rng.choice([" ", "  ", "\t", " "]).join(words) + rng.choice([". ", "\r\n", "!", " - "]) + "end"))
    return rows


@pytest.mark.parametrize("ranked, tile_pairs", [(1 << 19, 1 << 22), (1 << 19, 50), (5, 50)])
def test_collocations_equal_brute_force(spark, ranked, tile_pairs):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash")).repartition(3)
    found = collocations.top_collocations(docs, fewest=4, most=40, ranked=ranked, tile_pairs=tile_pairs)
    assert {tuple(r) for r in found.collect()} == brute_collocations(rows, 4, 5, 40)


def test_collocations_of_odd_rows_and_none(spark):
    found = collocations.top_collocations(odd_documents(spark, extra="word"))
    assert {r.lang for r in found.collect()} == {"en"}
    assert collocations.top_collocations(no_documents(spark)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_SLICE", 7)
    parts = list(collocations.words_of("One two,three\tfour  five-six".encode()))
    assert len(parts) > 2
    assert sum(parts, []) == [b"one", b"two", collocations.PIECE_END, b"three", b"four", b"five-six"]


def test_dense_and_sparse_tiles_add_up_alike():
    rng = np.random.default_rng(1)
    cells, counts = rng.integers(0, 50, 400), rng.integers(1, 9, 400)
    dense, sparse = collocations.add_up(cells, counts, 50), collocations.add_up(cells, counts, 1 << 30)
    assert all((a == b).all() for a, b in zip(dense, sparse))


# --- token counts ---------------------------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_counts_equal_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "​", "　", "a", "Word", "'s", "'ll", "12", "é", "漢字", "🙂", "!?", "<|endoftext|>", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)]
    texts += [r[1] for r in ODD_ROWS] + ["x" * 5000, PROSE * 3]
    library = Tokenizer.from_str(tokenizer)
    expected = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    for most in (1, 50_000):
        counted = token_counts.count_tokens(documents(spark, texts), tokenizer, most_frequent=most)
        assert {r.doc_id: r.n_tokens for r in counted.collect()} == expected


def test_token_counts_of_odd_rows_and_none(spark, tokenizer):
    counted = token_counts.count_tokens(odd_documents(spark, extra="n_tokens"), tokenizer)
    assert counted.count() == len(ODD_ROWS) and counted.where("n_tokens IS NULL").count() == 0
    assert token_counts.count_tokens(no_documents(spark), tokenizer).count() == 0


def test_full_worker_caches_change_no_count(tokenizer, monkeypatch):
    words = [f"word{i}" for i in range(60)] * 2
    table = token_counts.LengthTable.of(tokenizer, ["word1", " word2"])
    whole = token_counts.PreTokenCounter(table).count(" ".join(words))
    monkeypatch.setattr(token_counts, "MOST_KEPT", 3)
    monkeypatch.setattr(token_counts, "ENCODED_AT_ONCE", 2)
    assert token_counts.PreTokenCounter(table).count(" ".join(words)) == whole


# --- spelling variants ----------------------------------------------------------------------------


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def brute_variants(counts, times):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= times * n else None, n, len(near))
    rows = set()
    for word, (form, n, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, n, n_near, counts[form] if form else None))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(7)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 11)))
        for _ in range(8):  # variants of variants, with counts that often tie
            counts[word] = rng.choice([1, 1, 5, 25, 125, 700])
            place = rng.randrange(len(word))
            word = (word[:place] + rng.choice(["", "a", "zz", "x"]) + word[place + rng.randrange(2) :])[:14]
            if len(word) < 4:
                break
    counts |= {"a" * 300: 9, "a" * 299: 50, "a" * 150 + "b" + "a" * 149: 1}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == brute_variants(counts, 5)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Colour colour COLOUR naïve naïveté Éclair éclair_éclair short"] * 4 + [None, "", "colours, colours; colours?"]
    found = {tuple(r) for r in spelling.count_words(documents(spark, texts), fewest=3).collect()}
    assert found == {("colour", 12), ("naïveté", 4), ("Éclair", 4), ("éclair", 8), ("colours", 3)}


def test_misspelt_occurrences_are_always_the_same(spark):
    texts = ["seventeen wonderful elephants"] * 40
    expected = Counter()
    for i, text in enumerate(texts):
        for word in text.split():
            checksum = zlib.crc32(f"{i}:{word}".encode())
            place = checksum % len(word)
            expected[word if checksum % 3 else word[:place] + word[place + 1 :]] += 1
    found = spelling.count_words(documents(spark, texts), fewest=1, misspell_one_in=3)
    assert {r.word: r.n for r in found.collect()} == dict(expected)


def test_variants_of_odd_rows_and_none(spark):
    words = spelling.count_words(odd_documents(spark, extra="n"))
    assert spelling.group_variants(words).where("word = 'bridge'").count() == 1
    assert spelling.group_variants(spelling.count_words(no_documents(spark))).count() == 0


def test_pivots_are_the_rarest_pair_that_does_not_overlap():
    rarity = {"ab": 1, "bc": 1, "cd": 9, "de": 2}
    rarest, prefix = spelling.prefix_places("abcde", rarity)
    assert rarest == prefix == [0, 1, 3]
    assert spelling.pivot_places("abcde", rarest, rarity) == [0, 3]
