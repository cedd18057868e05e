"""Toxicity scores from a weighted finite-state pattern grammar.

Words are read as symbols: insult, threat, target, negation, reported speech or other.
Four small transducers each turn a clause's symbols into factors (what a term weighs, a
person addressed nearby, a negation before it, speech that is only reported), and their
composition scores the clause in one pass. Terms are looked up as word beginnings; those
of the seed list are joined by beginnings learned from labelled documents. Each beginning
has a weight, so that many doubtful words count like one plain insult."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.texts import bounded_sample, labelled, map_texts
from tabflow.session import materialize

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Word beginnings that need no learning, in English, German, French and Spanish.
INSULTS = ("idiot", "moron", "stupid", "scumbag", "imbecil", "arschloch", "dummkopf", "connard", "estúpid")
THREATS = ("kill", "murder", "strangle", "stab", "töten", "umbringen", "tuerai", "mataré")
WORDS = {
    TARGET: "you your yourself du dich dir ihr euch tu toi vous te usted ustedes vosotros".split(),
    NEGATION: "not no never isn't aren't nicht kein keine nie ne pas jamais nunca".split(),
    REPORT: "said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó".split(),
}
NEAR = 4
PREFIXES = range(4, 10)
SEED_WEIGHT = 3.0
RATIO = 5  # how much likelier a learned beginning is in toxic documents than in clean ones
TOXIC_ROWS, CLEAN_ROWS = 2_000, 6_000
_WORD = regex.compile(r"[\p{L}\p{M}']+")
_CLAUSE_END = regex.compile(r"[.!?;:\n]")


@dataclass
class Transducer:
    """``step[state][symbol]`` is the next state and the factor written; state 0 starts."""
    step: list[list[tuple[int, float]]]

    def compose(self, other: Transducer) -> Transducer:
        """Both transducers read the same symbols; their factors multiply."""
        known, step = {(0, 0): 0}, []
        for a, b in (todo := [(0, 0)]):
            row = []
            for (p, x), (q, y) in zip(self.step[a], other.step[b]):
                if (p, q) not in known:
                    known[p, q] = len(known)
                    todo.append((p, q))
                row.append((known[p, q], x * y))
            step.append(row)
        return Transducer(step)

    def read(self, symbols: Iterable[tuple[int, float]]) -> float:
        """The sum of the factors written, each times its symbol's weight."""
        state, total = 0, 0.0
        for s, weight in symbols:
            state, factor = self.step[state][s]
            total += factor * weight
        return total


def _after(symbol: int, words: int, factor: float) -> Transducer:
    """Writes ``factor`` within so many words after ``symbol``, else 1."""
    rows = []
    for left in range(words + 1):
        rows.append([(words if s == symbol else max(left - 1, 0), factor if left else 1.0) for s in range(6)])
    return Transducer(rows)


def clause_grammar() -> Transducer:
    terms = Transducer([[(0, {INSULT: 1.0, THREAT: 1.5}.get(s, 0.0)) for s in range(6)]])
    reported = Transducer([[(int(s == REPORT), 1.0) for s in range(6)], [(1, 0.5)] * 6])
    return terms.compose(_after(TARGET, NEAR, 1.5)).compose(_after(NEGATION, 2, 0.4)).compose(reported)


@dataclass
class ToxicityModel:
    """``insults``: word beginnings and their weights; ``weights``: of a constant and of each of a
    text's measures."""
    insults: dict[str, float]
    weights: tuple[float, ...] = (-4.0, 1.0, 1.0, 0.0)

    def measurer(self) -> Callable[[bytes | None], tuple[float, float, float]]:
        """A function that gives a text's best clause score and the logarithms of the clauses' sum
        and of the text's length."""
        terms = {t: (THREAT, SEED_WEIGHT) for t in THREATS} | {t: (INSULT, w) for t, w in self.insults.items()}
        automaton = ahocorasick.Automaton()
        for stem in terms:
            automaton.add_word(stem, len(stem))
        automaton.make_automaton()
        grammar = clause_grammar()
        symbols = {w: (s, 0.0) for s, words in WORDS.items() for w in words}
        nothing = (OTHER, 0.0)

        def symbol(word: str) -> tuple[int, float]:
            return next((terms[word[:n]] for n in PREFIXES if word[:n] in terms), None) or symbols.get(word, nothing)

        def measure(text: bytes | None) -> tuple[float, float, float]:
            lower = (text or b"").decode().lower()
            scores, done = [0.0], 0
            for end, size in automaton.iter(lower):
                start = end - size + 1
                if start < done or start and lower[start - 1].isalpha():
                    continue
                begin = max([done, *(lower.rfind(c, done, start) + 1 for c in ".!?;:\n")])
                stop = _CLAUSE_END.search(lower, end)
                done = stop.start() if stop else len(lower)
                scores.append(grammar.read(map(symbol, _WORD.findall(lower, begin, done))))
            return max(scores), float(np.log1p(sum(scores))), float(np.log1p(len(lower)))

        return measure


def _stems(text: bytes | None) -> set[str]:
    words = set(_WORD.findall((text or b"").decode().lower()))
    return {w[:n] for w in words for n in PREFIXES if len(w) >= n}


def learned_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings typical of documents labelled 1 and the logarithm of how much likelier
    they are there, from rows (text, label) of distinct texts.

    Beginnings are counted per label on the cluster. Of those that are much rarer in clean
    documents the ones are kept that explain most toxic documents not yet explained twice,
    longer ones first among equals: this leaves out words that merely occur in a few."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                seen[label > 0].update(_stems(text))
        stems = list(seen[1] | seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in seen)],
                                         names=["stem", "clean", "toxic"])

    counts = sample.select("text", "label").mapInArrow(count, "stem string, clean long, toxic long")
    counts = counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    size = {r["label"] > 0: r["count"] for r in sample.groupBy("label").count().collect()}
    likelier = (F.col("toxic") / size.get(True, 1)) / ((F.col("clean") + 1) / (size.get(False, 0) + 1))
    typical = counts.where("toxic >= 3").withColumn("ratio", likelier).where(F.col("ratio") >= RATIO)
    candidates = {r["stem"]: float(np.log(r["ratio"])) for r in typical.collect()}
    known = set(candidates)
    documents = map_texts(sample.where("label > 0"), lambda: lambda texts: [[sorted(_stems(t).intersection(known)) for t in texts]],
                          "stems array<string>", keys=("label",)).collect()
    holders = defaultdict(set)
    for i, r in enumerate(documents):
        for s in r["stems"]:
            holders[s].add(i)
    open_twice, stems, least = Counter({i: 2 for i in range(len(documents))}), {}, max(3, len(documents) // 100)
    while holders:
        gain = {s: sum(open_twice[i] > 0 for i in rows) for s, rows in holders.items()}
        best = max(gain, key=lambda s: (gain[s], len(s), s))
        if gain[best] < least:
            break
        stems[best] = candidates[best]
        for i in holders.pop(best):
            open_twice[i] -= 1
        holders = {s: rows for s, rows in holders.items() if gain[s] >= least and not s.startswith(best) and not best.startswith(s)}
    return stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", toxic_rows: int = TOXIC_ROWS,
                 clean_rows: int = CLEAN_ROWS) -> ToxicityModel:
    """Learn terms and the weights of the clause scores from about so many labelled documents
    of each kind outside the held-out fold. Without any, the seed list and fixed weights
    stand."""
    known = labelled(docs, labels.withColumn(label, (F.col(label) > 0).cast("int")), label)
    parts = [bounded_sample(known.where(F.col("label") == i), "doc_id", n) for i, n in ((0, clean_rows), (1, toxic_rows))]
    sample = parts[0].unionByName(parts[1]).groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("label").alias("label"))
    sample = materialize(sample, "labelled-texts")
    model = ToxicityModel({t: SEED_WEIGHT for t in INSULTS} | learned_stems(sample))
    rows = measures(sample, model, ("label",)).collect()
    if len({r["label"] for r in rows}) > 1:
        x = np.array([(1.0, r["best"], r["total"], r["size"]) for r in rows])
        model.weights = tuple(_logistic(x, np.array([r["label"] for r in rows], float)).tolist())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Penalized logistic regression by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - penalty * w)
    return w


def measures(docs: DataFrame, model: ToxicityModel, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` of every document with its ``best`` clause score, and their ``total`` and the
    text's ``size`` on a log scale."""
    def start() -> Callable:
        measure = model.measurer()
        return lambda texts: list(zip(*map(measure, texts)))

    return map_texts(docs, start, "best double, total double, size double", keys)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, for every row; null and empty texts are scored as
    texts without any term."""
    x = sum((F.col(c) * w for c, w in zip(("best", "total", "size"), model.weights[1:])), F.lit(model.weights[0]))
    return measures(docs, model).select("doc_id", (1 / (1 + F.exp(-x))).alias("score"))
