"""License scan by template-markup matching.

Templates state the wording of a licence notice with optional and replaceable regions.  They are
compiled into automata over words, which accept a passage only if its mandatory wording is complete
and exact.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmaudit.llm.license_templates import TEMPLATES

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
# Every byte that is neither a digit, an ASCII letter nor part of a non-ASCII character ends a word.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
MARKUP = re.compile(r"(\[\[|\]\]|\{\d+\})")


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class TemplateMatcher:
    """One automaton over words for any number of labelled templates.

    ``steps`` maps a state and a word (None: any word) to the next states, ``skips`` a state to those
    reached without a word, ``accepts`` final states to labels.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.steps: dict[tuple[int, bytes | None], set[int]] = defaultdict(set)
        self.skips: dict[int, set[int]] = defaultdict(set)
        self.accepts: dict[int, str] = {}
        self.states = 1
        for label, texts in templates.items():
            for text in texts:
                self.accepts[self._compile(text)] = label
        self.start = self._closed({0})
        self.openers = {word for state in self.start for (at, word) in self.steps if at == state}
        if None in self.openers or self.start & self.accepts.keys():
            raise ValueError("a template must begin with a mandatory word")

    def _next(self, state: int, word: bytes | None) -> int:
        self.steps[state, word].add(self.states)
        self.states += 1
        return self.states - 1

    def _compile(self, text: str) -> int:
        state, opened = 0, []
        for part in MARKUP.split(text):
            if part == "[[":
                opened.append(state)
            elif part == "]]":
                self.skips[opened.pop()].add(state)
            elif part.startswith("{"):
                before, state = state, self._next(state, None)
                ends = [before, state]
                for _ in range(int(part[1:-1]) - 1):
                    state = self._next(state, None)
                    ends.append(state)
                for end in ends[:-1]:
                    self.skips[end].add(state)
            else:
                for word in split_words(part):
                    state = self._next(state, word)
        return state

    def _closed(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            new = self.skips.get(left.pop(), set()) - found
            found |= new
            left += new
        return frozenset(found)

    def labels(self, words: Sequence[bytes]) -> set[str]:
        """Labels of all templates that some passage of the text matches."""
        found = set()
        for i, opener in enumerate(words):
            if opener not in self.openers:
                continue
            states = self.start
            for word in words[i:]:
                after = {s for at in states for key in (word, None) for s in self.steps.get((at, key), ())}
                if not after:
                    break
                states = self._closed(after)
                found |= {self.accepts[s] for s in states if s in self.accepts}
        return found


def find_phrases(words: Sequence[bytes], phrases: Mapping[tuple[bytes, ...], str]) -> list[tuple[int, str]]:
    """Start and label of every place where the words of a phrase stand one after another."""
    found = []
    for phrase, label in phrases.items():
        start, first = -1, phrase[0]
        for _ in range(words.count(first)):
            start = words.index(first, start + 1)
            if tuple(words[start : start + len(phrase)]) == phrase:
                found.append((start, label))
    return found


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    name: str = "licenses",
) -> DataFrame:
    """Add a struct of ``SCAN`` for each whole ``text``; a column of that name is replaced.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and ``last_word`` are the smallest and
    largest of their starts, in words from 0, else NULL.  ``labels`` holds those of the phrases and of
    the matched templates.  ``score`` is 1 with a matched template, 0.5 with phrases alone, else 0.
    NULL and empty texts have no words and no labels.
    """
    matcher = TemplateMatcher(templates)
    own = {tuple(split_words(phrase)): label for phrase, label in phrases.items()}

    def scan(text: str | None) -> tuple:
        words = split_words(text)
        places = find_phrases(words, own)
        starts, base = [start for start, _ in places], {label for _, label in places}
        matched = matcher.labels(words)
        score = 1.0 if matched else 0.5 if base else 0.0
        ends = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | matched)), score

    @F.arrow_udf(SCAN)
    def scans(texts: pa.Array) -> pa.Array:
        names, kinds = zip(*(part.split() for part in SCAN.split(", ")))
        types = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
        columns = list(zip(*(scan(t.as_py()) for t in texts))) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names)

    return docs.withColumn(name, scans("text"))
