"""Exact copies, near copies and repeated lines against brute force."""

import hashlib
import random
import time
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cdmaudit.llm import exact_dedup, line_dedup, simhash
from cdmaudit.llm.components import connected_components
from cdmaudit.llm.scratch import Scratch
from tests.llm.helpers import ODD_ROWS, PROSE, WORD, documents, no_documents, odd_documents


def brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    links += [(rng.randrange(200, 320), rng.randrange(200, 320)) for _ in range(70)] + [(5, 5)]
    table = spark.createDataFrame([*links, (None, 3), (7, None)], "a long, b long")
    found = dict(connected_components(table, Scratch(spark, "test")).collect())
    linked = [(a, b) for a, b in links if a != b]
    assert found == brute_components({n for pair in linked for n in pair}, linked)


def test_components_of_no_links(spark):
    table = spark.createDataFrame([], "a string, b string")
    assert connected_components(table, Scratch(spark, "test")).count() == 0


# --- exact copies ---------------------------------------------------------------------------------


def plain(text):
    return "".join(WORD.findall(text or ""))


def test_exact_copies_of_odd_rows(spark):
    rows = exact_dedup.group_copies(odd_documents(spark), bucket_bytes=200).collect()
    assert len(rows) == len(ODD_ROWS)
    groups = {}
    for doc_id, text, *_ in ODD_ROWS:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id))
    for row in rows:
        members = groups[plain(row.doc.text)]
        assert row.group_size == len(members)
        assert row.keep_id == min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        assert row.text_sha256 == hashlib.sha256(plain(row.doc.text).encode()).hexdigest()
    kept = [plain(row.doc.text) for row in rows if row.kept]
    assert sorted(kept) == sorted(groups)


def test_null_texts_are_as_long_as_empty_ones(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, None)], "doc_id long, text string")
    rows = exact_dedup.group_copies(docs).collect()
    assert {(r.doc.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)}


def test_drop_copies_keeps_columns_and_one_row_of_each_text(spark):
    docs = odd_documents(spark, extra="slot")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({plain(row[1]) for row in ODD_ROWS})


def test_exact_copies_of_an_empty_table(spark):
    assert exact_dedup.group_copies(no_documents(spark)).count() == 0


def test_directory_splits_overfull_buckets_only():
    sizes = np.zeros(16, dtype=np.int64)
    sizes[[0, 1, 2, 12]] = [50, 50, 10, 90]
    depth = exact_dedup.grow_directory(sizes, 100)
    assert depth[[4, 12]].tolist() == [2, 1]  # 0-3 holds 110 and splits on, 8-15 fits one bucket
    assert depth[0] == 3 and depth[2] == 3
    assert exact_dedup.grow_directory(np.array([500, 0, 0, 0]), 100).tolist() == [2, 2, 1, 1]


def test_equal_keys_are_told_apart_by_their_bytes():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict(
        {"bucket": [0] * 5, "key": [7, 7, 7, 7, 9], "slot": [1, 2, 3, 4, 5], "text": ["a", "b", "a", "b", "a"]}
    )
    halves = [batch.slice(0, 2), batch.slice(2)]
    found = [slot for part in exact_dedup._chain(iter(halves)) for slot in part.column("text_slot").to_pylist()]
    assert found == [1, 2, 1, 2, 5]


# --- near copies ----------------------------------------------------------------------------------


def brute_fingerprint(text):
    words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_definition():
    texts = [row[1] for row in ODD_ROWS if not row[1] or len(row[1]) < 1000] + ["ÀB Cd", "a a a a a a", "w"]
    assert [simhash.fingerprint(t) for t in texts] == [brute_fingerprint(t) for t in texts]
    long_text = " ".join(f"w{i % 977}" for i in range(simhash.HASHES_AT_ONCE + 50))
    assert simhash.fingerprint(long_text) == brute_fingerprint(long_text)


@pytest.mark.parametrize("blocks", [2, 3])
def test_every_near_pair_meets_at_an_anchor(spark, blocks):
    rng = random.Random(blocks)
    values = [0, (1 << 64) - 1]
    for _ in range(60):
        start = rng.getrandbits(64)
        for flips in (0, 1, 3, 4, 5, 6):
            value = start
            for bit in rng.sample(range(64), flips):
                value ^= 1 << bit
            values.append(value)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {tuple(r) for r in simhash.near_links(table, Scratch(spark, "test"), distance=4, blocks=blocks).collect()}
    near = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert found == near


def test_groups_of_near_copies(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ko", "lu", "mi", "ne") for b in ("dar", "fen", "gol", "hus", "jit", "rax")]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        base[rng.randrange(400)] = "changed"
        texts.append(" ".join(base))
    texts += ["", None, "  "]
    prints = [brute_fingerprint(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = brute_components(range(len(texts)), links)
    rows = simhash.group_near_copies(documents(spark, texts)).collect()
    assert {r.doc.doc_id: r.component_id for r in rows} == expected
    assert {r.doc.doc_id for r in rows if r.kept} == set(expected.values())


def test_near_copies_of_odd_rows_and_of_none(spark):
    docs = odd_documents(spark, extra="fingerprint")
    assert simhash.group_near_copies(docs).count() == len(ODD_ROWS)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.where("text IS NULL OR trim(text) = ''").count() <= 1
    assert simhash.group_near_copies(no_documents(spark)).count() == 0


# --- repeated lines -------------------------------------------------------------------------------


def brute_repeated(texts, similarity=0.8):
    lines = [(i, k, line, set(WORD.findall(line))) for i, t in enumerate(texts) if t is not None for k, line in enumerate(t.split("\n"))]
    lines = [line for line in lines if line[3]]
    repeated = {i: [] for i in range(len(texts))}
    for n, (i, k, _, words) in enumerate(lines):
        if any(len(words & other) >= similarity * len(words | other) - 1e-9 for *_, other in lines[:n]):
            repeated[i].append(k)
    return repeated


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(40)]
    pool = [[rng.choice(words) for _ in range(rng.randrange(1, 14))] for _ in range(30)]
    texts = []
    for _ in range(40):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(pool))
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(words)
            rng.shuffle(line)
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    texts += [None, "", "\n \n", "w1 w2 w3 w4 w5\n\nw5 w4 w3 w2 w1"]
    found = {r.doc_id: r.repeated_lines for r in line_dedup.find_repeated_lines(documents(spark, texts)).collect()}
    assert found == brute_repeated(texts)


def test_lines_with_a_partner_are_found_by_one_shuffle_of_prefixes(spark):
    lines = [(i, i, 5, 0, [i % 9, 50 + i]) for i in range(90)] + [(90, 90, 5, 0, [99])]
    table = spark.createDataFrame(lines, "id long, first long, n int, sketch long, prefix array<long>")
    table = Scratch(spark, "one-shuffle").save(table, "lines")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = line_dedup._with_partner(table, 0.8)
        assert {r.id for r in found.collect()} == set(range(90))
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_long_lines_that_share_one_word_are_no_candidates(spark):
    rng = random.Random(5)
    lines = []
    for i in range(60):
        words = [7, *sorted(rng.sample(range(1000, 1 << 50), 199))]
        sketch = reduce(xor, (1 << (word & 63) for word in words))
        lines.append((i, i, 200, sketch - (sketch >> 63 << 64), words[:41], words))
    lines.append((60, 60, 200, lines[9][3], lines[9][4], lines[9][5]))
    table = spark.createDataFrame(lines, "id long, first long, n int, sketch long, prefix array<long>, words array<long>")
    scratch = Scratch(spark, "long-lines")
    assert [r.id for r in line_dedup._resembling(table, scratch, 0.8).collect()] == [60]
    assert spark.read.parquet(f"{scratch.root}/pairs").count() == 0


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffles()
    stored = Scratch(spark, "no-shuffles").save(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < deadline:  # Spark deletes them in the background
        time.sleep(0.1)
    assert shuffles() <= before
    assert stored.count() == 7


def test_repeated_lines_of_odd_rows_and_of_none(spark):
    rows = line_dedup.find_repeated_lines(odd_documents(spark, extra="line")).collect()
    assert len(rows) == len(ODD_ROWS)
    by_id = {(r.doc_id, r.n_lines): r.repeated_lines for r in rows}
    assert by_id[2, 1] == [0] and by_id[1, 1] == [] and by_id[4, 0] == []
    assert line_dedup.find_repeated_lines(no_documents(spark)).count() == 0


def test_text_without_its_repeated_lines(spark):
    table = spark.createDataFrame([("a\nb\nc", [0, 2]), (PROSE, [])], "text string, places array<int>")
    assert [r[0] for r in table.select(line_dedup.without_lines(F.col("text"), F.col("places"))).collect()] == ["b", PROSE]
