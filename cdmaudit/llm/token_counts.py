"""Token counts of whole texts without keeping their tokens.

A text is cut before each run of white space, where no token of a byte-level vocabulary can span the
cut.  What lies between two cuts, a word with its punctuation, is a pre-token here.  The lengths of the
corpus's frequent pre-tokens go to every task as a compact table; each worker encodes the others with
the tokenizer and remembers the short ones.  So no pre-token is ever joined or shuffled with a text.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that Unicode calls white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKENS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
LONGEST_KEPT = 48  # characters of a pre-token that is counted or remembered
MOST_KEPT = 300_000
ENCODED_AT_ONCE = 1000


def frequent_pre_tokens(texts: DataFrame, most: int = 1 << 16) -> list[str]:
    """About the ``most`` most frequent pre-tokens of all texts.

    Each task sends its own ``most`` most frequent ones with their counts, however long its input is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(PRE_TOKENS(text.as_py() or ""))
                if len(seen) > MOST_KEPT + most:
                    seen = Counter(dict(seen.most_common(most)))
        found = [(word, n) for word, n in seen.most_common(most) if n > 1 and len(word) <= LONGEST_KEPT]
        words, numbers = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], names=["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


@dataclass(frozen=True)
class LengthTable:
    """Token counts of frequent pre-tokens: the tokenizer as JSON, the joined pre-tokens and their lengths."""

    tokenizer: str
    words: str
    ends: bytes
    lengths: bytes

    @classmethod
    def of(cls, tokenizer: str, words: list[str]) -> "LengthTable":
        lengths = PreTokenCounter(cls(tokenizer, "", b"", b"")).encode(words)
        ends = np.cumsum([len(word) for word in words], dtype="<u4")
        return cls(tokenizer, "".join(words), ends.tobytes(), np.array(lengths, dtype="<u2").tobytes())

    def items(self) -> Iterator[tuple[str, int]]:
        start = 0
        for end, length in zip(np.frombuffer(self.ends, "<u4").tolist(), np.frombuffer(self.lengths, "<u2").tolist()):
            yield self.words[start:end], length
            start = end


class PreTokenCounter:
    """Counts tokens by the table first, then by what it remembers, then with the tokenizer."""

    def __init__(self, table: LengthTable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(table.tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.frequent = dict(table.items())
        self.remembered: dict[str, int] = {}

    def encode(self, words: list[str]) -> list[int]:
        return [len(found) for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, text: str) -> int:
        words = PRE_TOKENS(text)
        found = list(map(self.frequent.get, words))
        if None not in found:
            return sum(found)
        total = sum(filter(None, found))
        missed = [word for word, length in zip(words, found) if length is None]
        lengths = list(map(self.remembered.get, missed))
        total += sum(filter(None, lengths))
        new = [word for word, length in zip(missed, lengths) if length is None]
        for start in range(0, len(new), ENCODED_AT_ONCE):
            part = new[start : start + ENCODED_AT_ONCE]
            counts = self.encode(part)
            total += sum(counts)
            if len(self.remembered) > MOST_KEPT:
                self.remembered.clear()
            self.remembered.update((word, n) for word, n in zip(part, counts) if len(word) <= LONGEST_KEPT)
        return total


@lru_cache(maxsize=1)
def _shared_counter(table: LengthTable) -> PreTokenCounter:
    """One counter, with what it remembers, for all tasks that a Python worker runs with this table."""
    return PreTokenCounter(table)


def token_count(text: str, table: LengthTable) -> Column:
    """The number of tokens of a text column; NULL and empty texts have none."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _shared_counter(table)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return counts(text)


def count_tokens(docs: DataFrame, tokenizer: str, most_frequent: int = 1 << 16, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole ``text``.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer whose special tokens hold no white space and
    take none from around them.  Their strings in a text count as special tokens, as the tokenizers
    library does by default; none are added.  ``most_frequent`` bounds the table that goes to the tasks
    and never changes a count.  A NULL text counts as empty and has 0 tokens.  A column named like
    ``name`` is replaced, all others stay.
    """
    table = LengthTable.of(tokenizer, frequent_pre_tokens(docs, most_frequent))
    return docs.withColumn(name, token_count("text", table))
