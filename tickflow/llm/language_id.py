"""Language of a text: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and every other character counts as a space.  Runs of
one to three characters fall into ``BUCKETS`` hashed features.  Training
counts cover every labelled text; the matrix of log probabilities that goes
to all tasks holds ``BUCKETS`` floats per language, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.text_arrays import slices

BUCKETS = 1 << 16
UNKNOWN = "und"
_LAST = 0x3FFFF  # no letters are assigned beyond this code point

_tables: list[np.ndarray] = []


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its lower-case form (a space for all but letters)."""
    if not _tables:
        letter = np.fromiter((chr(c).isalpha() for c in range(_LAST + 1)), bool, _LAST + 1)
        lower = np.full(_LAST + 1, 0x20, np.uint32)
        for c in np.flatnonzero(letter).tolist():
            lower[c] = ord(chr(c).lower()[0])
        _tables.extend((letter, lower))
    return _tables[0], _tables[1]


def _features(data: np.ndarray, at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Feature numbers of each n-gram length, first character of each text, and letters per text.

    A run that leaves its text or holds only spaces gets the number ``BUCKETS``.
    """
    letter, lower = _characters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    first = begins[at]
    points = np.minimum(points, _LAST)
    letters = np.zeros(len(points) + 1, np.int64)
    np.cumsum(letter[points], out=letters[1:])
    chars = lower[points]
    out = []
    code = np.zeros(len(chars), np.uint64)
    for width in (1, 2, 3):
        code = code * np.uint64(0x100000001B3)
        code[: len(chars) - width + 1] += chars[width - 1 :] + np.uint64(width)
        number = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32)
        end = np.minimum(np.arange(len(chars)) + width, len(chars))
        number[letters[end] == letters[:-1]] = BUCKETS
        for back in range(1, width):
            cut = first[1:] - back
            number[cut[cut >= 0]] = BUCKETS
        out.append(number)
    return out, first, letters[first[1:]] - letters[first[:-1]]


@dataclass
class LanguageModel:
    """``weights[i, b]``: log probability of feature ``b`` in ``languages[i]``; the last column is 0."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def score(self, text: pa.Array) -> pa.StructArray:
        best = np.full(len(text), -1)
        share = np.zeros(len(text))
        for row, data, at in slices(text) if self.languages else ():
            numbers, first, letters = _features(data, at)
            has = np.flatnonzero(letters)  # texts without letters may be empty, which reduceat can't sum
            if not len(has):
                continue
            total = np.repeat(self.priors[:, None], len(has), axis=1)
            for number in numbers:
                for i, weights in enumerate(self.weights):
                    total[i] += np.add.reduceat(weights[number], first[has], dtype=np.float64)
            odds = np.exp(total - total.max(axis=0))
            best[row + has] = total.argmax(axis=0)
            share[row + has] = odds.max(axis=0) / odds.sum(axis=0)
        names = pa.array([*self.languages, UNKNOWN])
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.where(best < 0, len(self.languages), best))), pa.array(share)], ["lang", "score"]
        )


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on every row whose language is not null.

    The driver receives one number per language and feature that occurs.
    Without any labelled text the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for row, data, at in slices(batch.column(0)):
                numbers, first, _ = _features(data, at)
                own = langs[row : row + len(at) - 1]
                for name in set(own.tolist()):
                    total = seen.setdefault(name, np.zeros(BUCKETS + 2, np.int64))
                    member = np.repeat(own == name, np.diff(first))
                    for number in numbers:
                        total[: BUCKETS + 1] += np.bincount(number[member], minlength=BUCKETS + 1)
                    total[-1] += (own == name).sum()
        for name, total in seen.items():
            total[BUCKETS] = 0
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(total[at])],
                ["lang", "feature", "n"],
            )

    rows = (
        labelled.where(F.col(lang).isNotNull())
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInArrow(count, "lang string, feature int, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 2))
    counts[rows["lang"].map({name: i for i, name in enumerate(languages)}), rows["feature"]] = rows["n"]
    texts, counts = counts[:, -1], counts[:, :-1]
    weights = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    weights[:, BUCKETS] = 0
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())), weights.astype(np.float32))


def predicted(model: LanguageModel, text: Column) -> Column:
    """Struct of the likeliest language and its posterior probability.

    A text that is null or has no letter gives ``und`` and 0.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def language(column: pa.Array) -> pa.Array:
        return sent.value.score(column)

    return language(text)


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text is in one of the model's languages.

    Null texts, texts without letters and texts whose likeliest language has a
    posterior probability below ``least`` go.
    """
    guess = predicted(model, F.col("text"))
    return docs.where(guess["score"] >= least)
