"""Language identification by error-correcting output codes.

Every language has a codeword of bits. Each bit has its own binary classifier,
a log-ratio over character trigrams that tells the languages with a 1 from
those with a 0. A text gets the language whose codeword fits the classifiers'
answers best; a few wrong bits are outvoted by the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.llm.rows import id_and_text, map_texts, sample_of_each, whole_rows
from seismart.session import materialize

UNKNOWN = "und"
#: Labelled documents used for training, chosen by a hash of their id, and how many of each language at least, if it has them.
TRAINING_ROWS, LEAST_OF_EACH = 20_000, 50
BUCKETS = 1 << 16
CHUNK = 1 << 20
#: Share of the languages' mean trigram distribution mixed into each, so that unseen trigrams weigh nothing.
SMOOTHING = 0.05
#: A text is ambiguous if its best language scores less than this; two that fit alike score 0.5 each.
AMBIGUOUS_BELOW = 0.6

_LETTER = regex.compile(r"\p{L}")
_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's byte trigrams, in blocks; everything but letters counts as one gap."""
    kinds = _CLASS[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    kinds = np.concatenate(([0], kinds, [0]))
    kinds = kinds[np.concatenate(([True], (kinds[1:] != 0) | (kinds[:-1] != 0)))]
    for at in range(0, len(kinds) - 2, CHUNK):
        k = kinds[at : at + CHUNK + 2]
        yield (((k[:-2] * 155 + k[1:-1]) * 155 + k[2:]) * 2654435761 >> 12) % BUCKETS


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``count`` languages.

    Up to seven languages get every possible split, which is the longest code
    without repeats. More get random splits into halves, so that every bit tells
    some languages apart; of several drawn, the code whose closest pair of
    codewords is farthest apart.
    """
    if count < 2:
        return np.ones((count, 1), np.int8)
    if count <= 7:
        columns = [c for c in range(1, 1 << (count - 1))]
        return np.array([[1 if c >> i & 1 else -1 for c in columns] for i in range(count)], np.int8)
    rng = np.random.default_rng(0)
    length = 10 * int(np.ceil(np.log2(count)))
    halves = np.tile(np.where(np.arange(count) % 2, 1, -1).astype(np.int8)[:, None], length)
    drawn = [rng.permuted(halves, axis=0) for _ in range(50)]
    return max(drawn, key=lambda code: min((code[a] != code[b]).sum() for a, b in combinations(range(count), 2)))


@dataclass
class LanguageModel:
    """Codewords, trigram weights of each bit's classifier, and how reliable each bit is for each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Each bit classifier's mean log-ratio over the text: positive for a 1."""
        total, n = np.zeros(self.codes.shape[1]), 0
        for grams in trigrams(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        return total / max(n, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 without a letter or without any learned language."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        loss = np.log1p(np.exp(-4 * self.codes * self.margins(text)))
        distance = (self.reliability * loss).sum(axis=1)
        fit = np.exp(-8 * (distance - distance.min()))
        best = int(distance.argmin())
        return self.languages[best], float(fit[best] / fit.sum())


def _trigram_counts(rows: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts by language; the driver gets one vector a language and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in trigrams(text):
                    own += np.bincount(grams, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(counts, pa.string()), "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})

    total: dict[str, np.ndarray] = {}
    for row in rows.mapInArrow(run, "lang string, counts binary").collect():
        total[row.lang] = total.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    return dict(sorted(total.items()))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the labelled rows of ``docs``, about ``training_rows`` of them, with some of every language.

    Rows without a language, or whose text has no letter, are left out. The
    model of an empty table knows no language and answers ``und``.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = sample_of_each(labelled, id_col, lang_col, training_rows, LEAST_OF_EACH).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = materialize(rows.repartition(8))
    counts = _trigram_counts(rows)
    codes = codewords(len(counts))
    if not counts:
        return LanguageModel([], codes, np.zeros((BUCKETS, 1), np.float32), codes)
    share = np.array([c / max(c.sum(), 1) for c in counts.values()])
    share = (1 - SMOOTHING) * share + SMOOTHING * (share.mean(axis=0) + 1e-3 / BUCKETS)
    weights = np.zeros((BUCKETS, codes.shape[1]), np.float32)
    if len(counts) > 1:
        for bit, column in enumerate(codes.T):
            weights[:, bit] = np.log(share[column > 0].mean(axis=0) / share[column < 0].mean(axis=0))
    model = LanguageModel(list(counts), codes, weights, np.ones(codes.shape) / codes.shape[1])
    model.reliability = _reliability(rows, model)
    return model


def _reliability(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each language, how often each bit is right on its training texts; each row sums to 1."""
    at = {lang: i for i, lang in enumerate(model.languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.ones(model.codes.shape)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                right[at[lang]] += model.margins(text) * model.codes[at[lang]] > 0
        yield pa.RecordBatch.from_pydict({"right": pa.array([right.tobytes()], pa.binary())})

    right = sum(np.frombuffer(r.right, np.float64).reshape(model.codes.shape) for r in rows.mapInArrow(run, "right binary").collect())
    return right / right.sum(axis=1, keepdims=True)


def _with_language(rows: DataFrame, model: LanguageModel, text_in_row: str | None = None) -> DataFrame:
    def per_task():
        def compute(texts: list) -> dict[str, pa.Array]:
            found = [model.predict(t) for t in texts]
            return {
                "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
                "ambiguous": pa.array([f[0] != UNKNOWN and f[1] < AMBIGUOUS_BELOW for f in found], pa.bool_()),
            }

        return compute

    return map_texts(rows, "lang_pred string, score double, ambiguous boolean", per_task, text_in_row)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, lang_pred, score, ambiguous) for each row of ``docs``.

    A text that is null, empty or without a letter is ``und`` with score 0.
    ``ambiguous`` marks texts for which a second language fits almost as well.
    """
    return _with_language(id_and_text(docs, id_col, text_col), model)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Like ``identify``, but with each whole row in the struct column ``row`` in place of its id."""
    return _with_language(whole_rows(docs), model, text_col)
