"""Languages of a text as a mixture, from likelihoods of its letter n-grams.

Labelled texts give each language a distribution over hashed n-grams. For a text,
expectation-maximisation estimates which share of its n-grams each language explains; the
set of languages is the one whose likelihood, less a penalty for each language, is best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.tables import return_memory, slices

#: N-gram lengths in bytes, and the number of hashed n-grams that a model holds.
ORDERS, FEATURES = (3, 4), 1 << 15
UNKNOWN = "und"
#: Likelihood that one more language has to gain for each n-gram of the text, and at least.
PENALTY, LEAST_GAIN = 0.02, 4.0
ROUNDS = 10
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngrams(text: str) -> np.ndarray:
    """How often each hashed n-gram comes in the lower-cased letters of a text."""
    letters = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    data, found = np.frombuffer(letters, "u1").astype("u4"), []
    for n in ORDERS:
        if len(data) >= n:
            mixed = np.full(len(data) - n + 1, n, "u4")
            for i in range(n):
                mixed = (mixed ^ data[i:len(data) - n + 1 + i]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            found.append(mixed % np.uint32(FEATURES))
    return np.bincount(np.concatenate(found).astype("i8"), minlength=FEATURES) if found else np.zeros(FEATURES, "i8")


@dataclass
class LanguageModel:
    """``chances[feature, language]``: how likely a language's n-gram is that feature."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Share of each language of a text; none for null or a text without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return {}
        counts = ngrams(text)
        seen = np.flatnonzero(counts)
        weight, chance = counts[seen].astype("f8"), self.chances[seen]
        total, chosen = weight.sum(), np.arange(len(self.languages))
        price = max(LEAST_GAIN, PENALTY * total)
        shares, fit = self._shares(weight, chance)
        while len(chosen) > 1:
            fewer = shares > max(shares.min(), 0.02)  # without the weakest, and what hardly counts
            if not fewer.any():
                fewer = np.arange(len(chosen)) == shares.argmax()
            less, less_fit = self._shares(weight, chance[:, fewer])
            if fit - less_fit > price * (len(chosen) - fewer.sum()):
                break
            chosen, chance, shares, fit = chosen[fewer], chance[:, fewer], less, less_fit
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}

    @staticmethod
    def _shares(weight: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages and the log-likelihood they reach."""
        shares = np.full(chance.shape[1], 1 / chance.shape[1])
        for _ in range(ROUNDS if len(shares) > 1 else 0):
            shares = shares * (weight / (chance @ shares) @ chance) / weight.sum()
        return shares, float(weight @ np.log(chance @ shares))


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the n-grams of all labelled texts; rows without text or language teach nothing.

    What reaches the driver is one number for each language and hashed n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                for name, own in zip(part["language"].to_pylist(), part["text"].to_pylist()):
                    sums[name] = sums.get(name, 0) + ngrams(own)
        for name, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["language", "feature", "n"])
        return_memory()

    known = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    counts = known.mapInArrow(count, "language string, feature long, n long")
    table = counts.groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["language"].unique())
    chances = np.full((FEATURES, len(languages)), 0.5)
    chances[table["feature"].to_numpy("i8"), np.searchsorted(languages, table["language"])] += table["n"].to_numpy("f8")
    return LanguageModel(languages, chances / chances.sum(0))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column for each whole text: ``language`` (the largest share, or ``und`` for
    null and texts without a letter), ``score`` (that share, 0 for ``und``) and ``mixture``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double, mixture: map<string, double>>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            mixtures = [shared.value.mixture(t.as_py()) for t in texts]
            best = [max(m.items(), key=lambda x: x[1], default=(UNKNOWN, 0.0)) for m in mixtures]
            yield pa.StructArray.from_arrays(
                [pa.array([b[0] for b in best], pa.string()), pa.array([min(1.0, b[1]) for b in best], pa.float64()),
                 pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64()))], ["language", "score", "mixture"])
        return_memory()

    return identify(F.col(text))
