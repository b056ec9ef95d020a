"""Language identification in two steps: first the language family, then the language within it.

A text is represented by the frequencies of its letter trigrams.  Linear support vector machines, one
for each pair of families and one for each pair of languages of a family, vote at either step.  So
closely related languages are told apart by machines that have seen only them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

# Languages without an entry are a family of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
DIMENSIONS = 4096
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}").search


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which characters of the basic plane are letters; all higher ones count as letters."""
    return np.array([chr(i).isalpha() for i in range(1 << 16)] + [True])


def trigram_frequencies(text: str) -> np.ndarray:
    """Square roots of the trigram frequencies, hashed to ``DIMENSIONS``; a vector of length 1."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(_letters()[np.minimum(codes, 1 << 16)], codes, np.uint32(32))
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    mixed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    found = np.bincount((mixed >> np.uint32(20))[b != 32], minlength=DIMENSIONS).astype(np.float32)
    return np.sqrt(found / max(1.0, found.sum()))


def train_machine(vectors: np.ndarray, sides: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    ``sides`` holds 1 and -1; both count the same however many rows they have.  Accelerated gradient
    steps; the vectors have length 1, which bounds the step size.
    """
    x = np.hstack([vectors, np.ones((len(vectors), 1), dtype=np.float32)])
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    rate = 1 / (4 + penalty)
    for step in range(1, steps + 1):
        short = np.maximum(0, 1 - sides * (x @ ahead))
        after = ahead - rate * (penalty * ahead - 2 * x.T @ (share * short * sides))
        w, ahead = after, after + (step - 1) / (step + 2) * (after - w)
    return w.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """The families and, for each pair of families or of languages in one family, its machine."""

    families: dict[str, tuple[str, ...]]
    machines: dict[tuple[str, str], np.ndarray]

    def _vote(self, vectors: np.ndarray, names: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name with most votes, larger margins first in a tie, and a score from 0 to 1."""
        votes = np.zeros((len(vectors), len(names)))
        margins = np.zeros_like(votes)
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w = self.machines[a, b]
            margin = np.tanh(vectors @ w[:-1] + w[-1])
            votes[:, i] += margin > 0
            votes[:, j] += margin <= 0
            margins[:, i] += margin
            margins[:, j] -= margin
        others = max(1, len(names) - 1)
        best = np.argmax(votes + margins / (4 * others), axis=1)
        sure = margins[np.arange(len(best)), best] / others if len(names) > 1 else np.ones(len(best))
        return best, np.clip(0.5 + sure / 2, 0, 1)

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = tuple(self.families)
        if not names:
            return [UNDETERMINED] * len(vectors), np.zeros(len(vectors))
        family, score = self._vote(vectors, names)
        found = np.empty(len(vectors), dtype=object)
        for i, name in enumerate(names):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, sure = self._vote(vectors[rows], self.families[name])
                found[rows] = np.array(self.families[name], dtype=object)[best]
                score[rows] = np.minimum(score[rows], sure)
        return found.tolist(), score


def learn_languages(
    docs: DataFrame, families: Mapping[str, tuple[str, ...]] = FAMILIES, rows_per_language: int = 500
) -> LanguageModel:
    """Train on up to ``rows_per_language`` different texts of each value of ``lang``.

    Rows without ``lang`` or without a letter are left out.  The texts with the lowest hashes are taken,
    each once however many copies it has.  Each machine trains in a task of its own; the driver gets the
    weights only.  Without any labelled row the model knows no language.
    """
    known = docs.select("lang", "text", F.xxhash64("text").alias("text_hash")).where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    lowest = Window.partitionBy("lang").orderBy("text_hash")
    chosen = known.select("lang", "text_hash").distinct().withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= rows_per_language)
    chosen = Scratch(docs.sparkSession, "languages").save(chosen.drop("place"), "chosen")
    langs = sorted(row["lang"] for row in chosen.select("lang").distinct().collect())
    of = {lang: next((f for f, members in families.items() if lang in members), f"only {lang}") for lang in langs}
    grouped = {family: tuple(lang for lang in of if of[lang] == family) for family in sorted(set(of.values()))}

    pairs = list(combinations(grouped, 2)) + [pair for langs in grouped.values() for pair in combinations(langs, 2)]
    roles = [(lang, a, b, 1 if lang == a or of[lang] == a else -1) for lang in of for a, b in pairs if {lang, of[lang]} & {a, b}]
    if not roles:
        return LanguageModel(grouped, {})
    # Copies of a text fall together before they leave their task.
    sample = known.join(chosen, ["lang", "text_hash"]).groupBy("lang", "text_hash").agg(F.min("text").alias("text"))

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_frequencies(t).tobytes())

    def train(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["vector"]), dtype=np.float32).reshape(-1, DIMENSIONS)
        return pd.DataFrame({"a": [key[0]], "b": [key[1]], "weights": [train_machine(x, rows["side"].to_numpy()).tobytes()]})

    table = docs.sparkSession.createDataFrame(roles, "lang string, a string, b string, side int")
    trained = (
        sample.select("lang", vectors("text").alias("vector"))
        .join(F.broadcast(table), "lang")
        .groupBy("a", "b")
        .applyInPandas(train, "a string, b string, weights binary")
    )
    machines = {(a, b): np.frombuffer(bytes(w), dtype=np.float32) for a, b, w in trained.collect()}
    return LanguageModel(grouped, machines)


def identify_languages(docs: DataFrame, model: LanguageModel, at_once: int = 256, name: str = "language") -> DataFrame:
    """Add a struct of ``lang_pred`` and ``score`` (0 to 1) for each whole ``text``.

    A NULL text or one without a letter gets ``und`` and score 0.  A column named like ``name`` is
    replaced.
    """

    def predict(texts: list[str | None]) -> Iterator[tuple[str, float]]:
        for start in range(0, len(texts), at_once):
            part = texts[start : start + at_once]
            readable = [i for i, t in enumerate(part) if t and LETTER(t)]
            found = [(UNDETERMINED, 0.0)] * len(part)
            if readable:
                langs, scores = model.predict(np.stack([trigram_frequencies(part[i]) for i in readable]))
                for i, lang, score in zip(readable, langs, scores.tolist()):
                    found[i] = (lang, score)
            yield from found

    @F.arrow_udf("lang_pred string, score double")
    def predictions(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*predict(texts.to_pylist())) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return docs.withColumn(name, predictions("text"))
