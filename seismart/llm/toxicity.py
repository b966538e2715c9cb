"""Toxicity scores from a learned lexicon, tolerant of misspellings and of quotation.

The lexicon holds words and word stems that mark toxic documents in labelled
rows. A text's words are looked up in a trie that is walked together with a
Levenshtein automaton, so a word one edit away from an entry still counts.
Each hit is then judged by its context: hits inside quotation marks weigh
little, and hits that stand close together weigh more than scattered ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.llm.rows import bounded_sample, id_and_text, map_texts, whole_rows
from seismart.session import materialize

#: Labelled documents of each class used for training, chosen by a hash of their id.
TRAINING_ROWS = 4_000
#: Lengths of the word stems that can become lexicon entries, besides whole words.
STEMS = range(4, 9)
#: An entry occurs in at least this share of toxic documents, and this many times more often than in clean ones.
LEAST_SHARE, LEAST_RATIO = 0.004, 4.0
LEXICON_SIZE = 1_000
#: Whole words of at least this length also match with one edit.
FUZZY_LENGTH = 5
#: Words on each side of a hit that count as its context.
WINDOW = 25
#: What a quoted hit weighs in comparison with an open one, and a misspelled one with an exact one.
QUOTED, MISSPELLED = 0.1, 0.7
MEMO = 100_000

#: Words may hold signs that stand in for letters.
_WORD = re.compile(r"\w(?:[\w@$*]*\w)?")
_QUOTE = re.compile(r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|«[^»\n]{1,400}»|„[^“”\n]{1,400}[“”]')
#: Marks an entry that must be a whole word; without it, the entry is a stem.
END = "$"


class Lexicon:
    """Entries with weights: ``idiot$`` is a whole word, ``idio`` any word that starts so.

    ``forms`` are whole words that stems stand for; they match with one edit, at their stem's weight.
    """

    def __init__(self, weights: dict[str, float], known: frozenset[str] = frozenset(), forms: frozenset[str] = frozenset()):
        self.weights, self.known = weights, known
        self.trie: dict = {}
        self.fuzzy: dict = {}
        for entry, weight in weights.items():
            self._add(self.trie, entry, weight)
            if entry.endswith(END) and len(entry) > FUZZY_LENGTH:
                self._add(self.fuzzy, entry, weight)
        for form in forms:
            if len(form) >= FUZZY_LENGTH:
                self._add(self.fuzzy, form + END, self._exact(form))
        self.memo: dict[str, tuple[float, bool]] = {}

    @staticmethod
    def _add(trie: dict, entry: str, weight: float) -> None:
        word = entry.removesuffix(END)
        for letter in word:
            trie = trie.setdefault(letter, {})
        trie["whole" if entry.endswith(END) else "stem"] = weight

    def find(self, word: str) -> tuple[float, bool]:
        """(weight, misspelled) of a lower-case word; weight 0 if it is no entry."""
        if (found := self.memo.get(word)) is None:
            if len(self.memo) >= MEMO:
                self.memo.clear()
            weight = self._exact(word)
            near = 0.0 if weight or word in self.known else MISSPELLED * self._near(word)
            found = self.memo[word] = (weight or near, near > 0)
        return found

    def _exact(self, word: str) -> float:
        node, best = self.trie, 0.0
        for letter in word:
            if (node := node.get(letter)) is None:
                return best
            best = node.get("stem", best)
        return node.get("whole", best)

    def _near(self, word: str) -> float:
        """Weight of the best whole word at one edit: the trie and the automaton advance together."""
        if len(word) < FUZZY_LENGTH - 1:
            return 0.0
        exact, edited = self.fuzzy, []
        for letter in word:
            step = [n[letter] for n in edited if letter in n]
            if exact is not None:
                step.append(exact)  # the word has a letter too many
                for other, child in exact.items():
                    if len(other) == 1:
                        if other != letter:
                            step.append(child)  # another letter
                        if letter in child:
                            step.append(child[letter])  # a letter is missing
                exact = exact.get(letter)
            edited = step
            if exact is None and not edited:
                return 0.0
        if exact is not None:
            edited += [child for other, child in exact.items() if len(other) == 1]
        return max((n.get("whole", 0.0) for n in edited), default=0.0)

    def features(self, text: str | None) -> list[float]:
        """What a text's hits weigh in all, in the densest context window, and for every hundred words."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        hits = {w for w in set(words) if self.find(w)[0]}
        if not hits:
            return [0.0, 0.0, 0.0]
        quoted = [m.span() for m in _QUOTE.finditer(text)]
        at, weights, q = [], [], 0
        for i, m in enumerate(_WORD.finditer(text)):
            if m[0] in hits:
                while q < len(quoted) and quoted[q][1] <= m.start():
                    q += 1
                inside = q < len(quoted) and quoted[q][0] < m.start()
                at.append(i)
                weights.append(self.find(m[0])[0] * (QUOTED if inside else 1.0))
        sums = np.concatenate(([0.0], np.cumsum(weights)))
        place = np.array(at)
        window = (sums[np.searchsorted(place, place + WINDOW, "right")] - sums[np.searchsorted(place, place - WINDOW)]).max()
        return [float(np.log1p(x)) for x in (sums[-1], window, 100 * sums[-1] / len(words))]


@dataclass
class ToxicityModel:
    """A lexicon and a logistic function of what its hits weigh."""

    lexicon: dict[str, float] = field(default_factory=dict)
    known: frozenset[str] = frozenset()
    forms: frozenset[str] = frozenset()
    coefficients: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])
    intercept: float = -5.0

    def score(self, features: list[float]) -> float:
        return float(1 / (1 + np.exp(-self.intercept - np.dot(features, self.coefficients))))


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w + END for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def _term_counts(rows: DataFrame, among: frozenset[str] | None, least: int) -> dict[str, int]:
    """In how many texts each term occurs; with ``among``, only of those terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(_terms(text) if among is None else _terms(text) & among)
        yield pa.RecordBatch.from_pydict({"term": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    found = rows.mapInArrow(run, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return {r.term: r.n for r in found.collect()}


def choose_lexicon(toxic: dict[str, int], clean: dict[str, int], toxic_rows: int, clean_rows: int) -> dict[str, float]:
    """Weights of the terms that mark toxic documents, from document counts in both classes.

    Of a chain of stems with about the same count only the longest is kept, and
    an entry goes if a shorter one marks toxic documents about as well.
    """
    weight = {}
    for term, n in toxic.items():
        ratio = (n / toxic_rows) / ((clean.get(term, 0) + 0.5) / (clean_rows + 1))
        if ratio >= LEAST_RATIO:
            weight[term] = float(min(np.log(ratio), 6.0))
    longer: dict[str, int] = {}
    for term in weight:
        word = term.removesuffix(END)
        for n in range(min(STEMS), len(word) + term.endswith(END)):
            longer[word[:n]] = max(longer.get(word[:n], 0), toxic[term])
    closed = {t: w for t, w in weight.items() if longer.get(t, 0) < 0.95 * toxic[t]}
    kept = {
        t: w
        for t, w in closed.items()
        if not any(closed.get(t[:n], 0.0) >= w - 0.7 for n in range(min(STEMS), len(t)))
    }
    return dict(sorted(kept.items(), key=lambda x: (-x[1] * toxic[x[0]], x[0]))[:LEXICON_SIZE])


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[list[float], float]:
    """Logistic regression by Newton steps, with a small penalty that keeps separable classes finite."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([0.05] * (x.shape[1] - 1) + [0.001])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (y - p)) - penalty @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b[:-1].tolist(), float(b[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` that ``labels`` marks 1 or 0, about ``training_rows`` of each at most.

    Labels that are null or of no document are ignored. Without both classes
    the model has no lexicon and scores every text near 0.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    ids = bounded_sample(marked.where("toxic = 1"), "id", training_rows).union(bounded_sample(marked.where("toxic = 0"), "id", training_rows))
    # At most a few thousand ids, so the texts need no shuffle to find theirs.
    rows = id_and_text(docs, id_col, text_col).where("text IS NOT NULL").join(F.broadcast(ids), "id")
    rows = materialize(rows.select("text", "toxic").repartition(12))
    found = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(found) < 2:
        return ToxicityModel()
    toxic = _term_counts(rows.where("toxic = 1"), None, max(2, int(LEAST_SHARE * found[1])))
    clean = _term_counts(rows.where("toxic = 0"), frozenset(toxic), 1)
    weights = choose_lexicon(toxic, clean, found[1], found[0])
    forms = _forms(rows, weights, found[1], found[0])
    model = ToxicityModel(weights, _known_words(rows.where("toxic = 0"), Lexicon(weights, forms=forms)), forms)
    x = [(r.toxic, *r.features) for r in _features(rows, model).collect()]
    y, x = np.array([r[0] for r in x], float), np.array([r[1:] for r in x], float)
    # Both classes count as often as they do among all labels.
    share = np.where(y == 1, sizes[1] / found[1], sizes[0] / found[0])
    model.coefficients, model.intercept = _fit(x, y, share / share.mean())
    return model


def _forms(rows: DataFrame, weights: dict[str, float], toxic_rows: int, clean_rows: int) -> frozenset[str]:
    """Whole words that the lexicon's stems stand for, without those that are at least as usual in clean texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, toxic, clean = Lexicon(weights), Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = {w for w in set(_WORD.findall(text.lower())) if w + END not in weights and lexicon.find(w)[0] and not lexicon.find(w)[1]}
                (toxic if label else clean).update(found)
        words = [*(toxic | clean)]
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(words, pa.string()), "toxic": pa.array([toxic[w] for w in words], pa.int64()), "clean": pa.array([clean[w] for w in words], pa.int64())
        })

    counts = rows.mapInArrow(run, "word string, toxic bigint, clean bigint").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return frozenset(r.word for r in counts.where(F.col("toxic") * clean_rows > F.col("clean") * toxic_rows).collect())


def _known_words(clean: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Words of clean texts that are one edit from an entry: words of their own, not misspellings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = {w for b in batches for t in b.column("text").to_pylist() for w in set(_WORD.findall(t.lower())) if lexicon.find(w)[1]}
        yield pa.RecordBatch.from_pydict({"word": pa.array(near, pa.string())})

    return frozenset(r.word for r in clean.mapInArrow(run, "word string").distinct().collect())


def _features(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``features`` of each row's text beside its other columns."""

    def per_task():
        lexicon = Lexicon(model.lexicon, model.known, model.forms)
        return lambda texts: {"features": pa.array([lexicon.features(t) for t in texts], pa.list_(pa.float64()))}

    return map_texts(rows, "features array<double>", per_task)


def _with_score(rows: DataFrame, model: ToxicityModel, text_in_row: str | None = None) -> DataFrame:
    def per_task():
        lexicon = Lexicon(model.lexicon, model.known, model.forms)
        return lambda texts: {"score": pa.array([model.score(lexicon.features(t)) for t in texts], pa.float64())}

    return map_texts(rows, "score double", per_task, text_in_row)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) for each row of ``docs``: the chance from 0 to 1 that its text is toxic.

    Null, empty and wordless texts have no hits and get the model's lowest score.
    """
    return _with_score(id_and_text(docs, id_col, text_col), model)


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Like ``score``, but with each whole row in the struct column ``row`` in place of its id."""
    return _with_score(whole_rows(docs), model, text_col)
