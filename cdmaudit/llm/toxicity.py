"""Toxicity scores from a weighted finite-state grammar of clauses.

Single words don't decide: an insult can be aimed at someone, denied or only reported.  A first
transducer turns words into word classes; insults are learned from labelled documents, the closed
classes are listed here.  Four more, composed into one, follow intent, reported speech, negation and targets
through the sentence and turn each insult or threat into the kind of clause it stands in.  The one for
targets then reads the text once more from its end, for targets that follow.  Each kind has a weight,
fitted to the labels, and the clauses of a text add up to its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmaudit.llm.scratch import Scratch

INSULT, THREAT, TARGET, NEGATION, REPORT, FUTURE, INTENT, OTHER, COMMA, STOP = "itynrfwo,."

# Closed word classes of English, German, French and Spanish.
CLOSED_CLASSES = {
    TARGET: "you your yourself he she they them his her their this these those"
    " du dich dir dein ihr euch er sie diese tu toi vous votre il elle ils elles ce ces"
    " tú usted ustedes él ella ellos ellas este esta estos",
    NEGATION: "not no never nobody isn't aren't don't nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote writes called calls quoted claimed sagte sagt schrieb nannte"
    " dit écrit appelait appelé dijo dice escribió llamó",
    THREAT: "kill kills killed killing hurt hurts hurting beat beats beaten beating stab stabs stabbed stabbing"
    " shoot shoots shot shooting strangle strangles strangled strangling"
    " töten töte tötest tötet tötete töteten getötet umbringen umbringe umbringst umbringt umgebracht umzubringen"
    " erschießen erschieße erschießt erschoss erschossen verprügeln verprügle verprügelst verprügelt verprügelte verprügelten"
    " tuer tue tues tuons tuez tuent tuait tuant tué tuée tués tuées"
    " frapper frappe frappes frappons frappez frappent frappait frappant frappé frappée frappés frappées"
    " égorger égorge égorges égorgeons égorgez égorgent égorgeait égorgeant égorgé égorgée égorgés égorgées"
    " matar mato matas mata matamos matan maté mató mataron matando matado"
    " golpear golpeo golpeas golpea golpeamos golpean golpeé golpeó golpearon golpeando golpeado"
    " apuñalar apuñalo apuñalas apuñala apuñalamos apuñalan apuñalé apuñaló apuñalaron apuñalando apuñalado",
    # Threats whose form is the future.
    FUTURE: "tuerai tuera tuerons tueront frapperai frappera frapperons frapperont égorgerai égorgera égorgerons égorgeront"
    " mataré matará mataremos matarán golpearé golpeará golpearemos golpearán apuñalaré apuñalará apuñalaremos apuñalarán",
    INTENT: "will shall gonna going want wanna i'll you'll he'll she'll we'll they'll werde wirst wird werden werdet"
    " vais vas va allons allez vont veux voy vamos van quiero",
}
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?\n]|[,;:]").findall
STEM_LETTERS = 4
REACH = 3  # words that a negation covers

# Kinds of clauses: an insult or threat that is plain, aimed, denied or reported.
CLAUSES = {INSULT: "insult", "a": "aimed insult", "d": "denied insult", "q": "reported insult", THREAT: "threat", "b": "aimed threat", "e": "denied threat", "s": "reported threat"}
# Weights before any labels are seen.
PRIOR = {INSULT: 2.5, "a": 3.0, "d": 0.5, "q": 0.5, THREAT: 1.0, "b": 4.0, "e": 0.3, "s": 0.3}
PRIOR_BIAS = -2.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic letter-to-letter transducer; state 0 is the start.

    ``steps`` maps a state and a symbol to the next state and the symbol written.  What it leaves out
    keeps the state and copies the symbol.
    """

    steps: Mapping[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.steps.get((state, symbol), (state, symbol))

    def then(self, other: "Transducer", symbols: str) -> "Transducer":
        """The composition: ``other`` reads what this one writes."""
        numbers, steps, left = {(0, 0): 0}, {}, [(0, 0)]
        while left:
            mine, its = pair = left.pop()
            for symbol in symbols:
                next_mine, middle = self.step(mine, symbol)
                next_its, out = other.step(its, middle)
                after = (next_mine, next_its)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    left.append(after)
                steps[numbers[pair], symbol] = numbers[after], out
        return Transducer(steps)

    def write(self, symbols: Sequence[str]) -> list[str]:
        state, written = 0, []
        for symbol in symbols:
            state, out = self.step(state, symbol)
            written.append(out)
        return written


def target_grammar() -> Transducer:
    """A target lasts to the end of its clause, or to its beginning when the text is read backwards."""
    return Transducer(
        {(0, TARGET): (1, TARGET), (1, INSULT): (1, "a"), (1, THREAT): (1, "b"), (1, COMMA): (0, COMMA), (1, STOP): (0, STOP)}
    )


def intent_grammar() -> Transducer:
    """Violent verbs threaten in the future tense or after a word of intent in their clause; else they tell or report."""
    return Transducer(
        {(0, THREAT): (0, OTHER), (0, INTENT): (1, OTHER), (1, INTENT): (1, OTHER), (1, COMMA): (0, COMMA), (1, STOP): (0, STOP)}
        | {(state, FUTURE): (state, THREAT) for state in (0, 1)}
    )


def clause_grammar() -> Transducer:
    """Intent lasts to the end of its clause.  Reported speech lasts to the end of the sentence, a negation for a few words, a target for its clause."""
    reported = {(0, REPORT): (1, REPORT), (1, STOP): (0, STOP), (1, INSULT): (1, "q"), (1, THREAT): (1, "s")}
    denied = {(0, NEGATION): (REACH, NEGATION)}
    for left in range(1, REACH + 1):
        denied |= {(left, x): (left - 1, x) for x in (TARGET, REPORT, OTHER, "q", "s")}
        denied |= {(left, x): (0, x) for x in (COMMA, STOP)}
        denied |= {(left, INSULT): (left - 1, "d"), (left, THREAT): (left - 1, "e"), (left, NEGATION): (REACH, NEGATION)}
    symbols = INSULT + THREAT + TARGET + NEGATION + REPORT + FUTURE + INTENT + OTHER + COMMA + STOP
    return intent_grammar().then(Transducer(reported), symbols).then(Transducer(denied), symbols).then(target_grammar(), symbols)


class _WordClasses(dict):
    """The word classes met so far; others are looked up among the insults and their stems."""

    def __init__(self, insults: frozenset[str], stems: frozenset[str], most: int = 500_000):
        self.closed = {w: symbol for symbol, words in CLOSED_CLASSES.items() for w in words.split()}
        self.closed |= dict.fromkeys(".!?\n", STOP) | dict.fromkeys(",;:", COMMA)
        self.insults, self.stems, self.most = insults, stems, most

    def __missing__(self, word: str) -> str:
        if len(self) >= self.most:
            self.clear()
        insult = word in self.insults or word[:STEM_LETTERS] in self.stems
        found = self[word] = self.closed.get(word) or (INSULT if insult else OTHER)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    insults: frozenset[str]
    stems: frozenset[str]
    weights: Mapping[str, float] = field(default_factory=lambda: dict(PRIOR))
    bias: float = PRIOR_BIAS

    def counter(self) -> Callable[[str | None], list[int]]:
        """A function that counts the clauses of each kind in a text."""
        classes, grammar, backwards = _WordClasses(self.insults, self.stems), clause_grammar(), target_grammar()

        def count(text: str | None) -> list[int]:
            symbols = list(map(classes.__getitem__, TOKEN((text or "").lower())))
            if not {INSULT, THREAT, FUTURE} & set(symbols):
                return [0] * len(CLAUSES)
            written = grammar.write(symbols)
            if INSULT in written or THREAT in written:
                written = backwards.write(written[::-1])
            return [written.count(kind) for kind in CLAUSES]

        return count

    def score(self, counts: Sequence[int]) -> float:
        total = self.bias + sum(self.weights[kind] * math.log1p(n) for kind, n in zip(CLAUSES, counts) if n)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def learn_insults(labelled: DataFrame, fewest: int = 4, purity: float = 0.97) -> tuple[frozenset[str], frozenset[str]]:
    """Words, and word beginnings, that stand in toxic documents almost only.

    A word counts once for each different word before it, so that copies of one toxic document don't
    turn its rare words into insults.  It needs ``fewest`` such places, and a share of ``purity`` of
    its places, at equal numbers of toxic and clean documents, must be toxic.
    """
    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return frozenset(), frozenset()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    before = F.concat(F.array(F.lit("")), words)
    places = (
        labelled.select("toxic", F.explode(F.arrays_zip(words.alias("word"), before.alias("before"))).alias("place"))
        .select("toxic", F.col("place.word").alias("word"), F.col("place.before").alias("before"))
        .where("length(word) >= 3")
        .groupBy("toxic", "word", "before")
        .agg(F.lit(1))
    )
    counts = places.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    odds = totals[0] / totals[1]

    def pure(table: DataFrame) -> DataFrame:
        toxic = F.col("toxic") * odds
        return table.where((F.col("toxic") >= fewest) & (toxic >= purity * (toxic + F.col("clean"))))

    stem = F.substring("word", 1, STEM_LETTERS)
    long_enough = counts.where(F.length("word") >= STEM_LETTERS)
    stems = long_enough.groupBy(stem.alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return tuple(frozenset(row["word"] for row in pure(table).select("word").collect()) for table in (counts, stems))


def fit_weights(counts: np.ndarray, toxic: np.ndarray, pull: float = 0.01, steps: int = 500) -> tuple[dict[str, float], float]:
    """Logistic regression on the clause counts, pulled towards the prior weights."""
    x = np.hstack([np.log1p(counts), np.ones((len(counts), 1))])
    prior = w = np.array([*(PRIOR[kind] for kind in CLAUSES), PRIOR_BIAS])
    rate = 1 / (0.25 * (x * x).sum(axis=1).mean() + pull)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w = w - rate * (x.T @ (p - toxic) / len(x) + pull * (w - prior))
    # One clause of a kind that no label covers, if toxic by the prior weights, scores as with these.
    alone = prior[:-1] * math.log(2) + PRIOR_BIAS
    w[:-1] = np.where(counts.any(axis=0) | (alone < 0), w[:-1], (alone - w[-1]) / math.log(2))
    # A clause may speak for toxicity more or less, but never against it.
    return dict(zip(CLAUSES, np.maximum(w[:-1], 0).tolist())), float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> ToxicityModel:
    """Learn from about ``most_rows`` of the documents that ``labels`` marks as toxic or not.

    The sample takes ids by their hash and is stored, so that ``docs`` is read once.  The driver gets the
    learned words and, for each document of the sample, its label and clause counts.  Rows without a
    text or a label are left out.  Without labels of both kinds, no insult is known and the prior
    weights hold.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = known.count()
    if total > most_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < most_rows)
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(known, "doc_id").select("text", "toxic")
    sample = Scratch(docs.sparkSession, "toxicity").save(sample, "sample")
    insults, stems = learn_insults(sample)
    if not insults and not stems:
        return ToxicityModel(insults, stems)
    untrained = ToxicityModel(insults, stems)
    rows = sample.select(_clause_counts("text", untrained).alias("counts"), "toxic").toPandas()
    weights, bias = fit_weights(np.stack(rows["counts"]), rows["toxic"].to_numpy(dtype=float))
    return ToxicityModel(insults, stems, weights, bias)


def _clause_counts(text: str, model: ToxicityModel) -> Column:
    @F.arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        count = model.counter()
        return pa.array([count(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return counts(text)


def score_column(text: str, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1; from 0.5 on, a text counts as toxic.

    NULL and empty texts have no clauses and get the score of a text without any insult.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        count = model.counter()
        return pa.array([model.score(count(t.as_py())) for t in texts], pa.float64())

    return scores(text)
