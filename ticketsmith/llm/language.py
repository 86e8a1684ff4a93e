"""Language of texts: sparse multinomial logistic regression on TF-IDF character n-grams.

The regression is trained one text at a time with follow-the-regularised-leader:
the L1 part of its penalty keeps the weights of uninformative n-grams at zero,
the L2 part keeps the others small.  A temperature, fitted on texts the
regression has not seen, turns its scores into honest probabilities.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_package
from .batches import annotate
from .sampling import labelled_sample
from .subwords import gram_buckets

BITS = 16
SIZES = (1, 2, 3)
LABELLED_PER_LANGUAGE = 800
"""Labelled documents of each language that the regression is trained on."""
UNDETERMINED = "und"
_REMEMBERED = 300_000
_WORD = re.compile(r"[^\W\d_]+")
_LONGEST_WORD = 60


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; fractions and numbers in circles are not."""
    return any(map(str.isalpha, text or ""))


def language_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; very long ones, as in scripts without spaces, in pieces."""
    words = _WORD.findall((text or "").lower())
    if words and max(map(len, words)) > _LONGEST_WORD:
        return [w[i:i + _LONGEST_WORD] for w in words for i in range(0, len(w), _LONGEST_WORD)]
    return words


def term_frequencies(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of a text and each one's share of all of them."""
    words = language_words(text)
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    grams, _ = gram_buckets(words, SIZES, BITS)
    found, counts = np.unique(grams, return_counts=True)
    return found, counts / len(grams)


def inverse_document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """IDF of every n-gram bucket over all given texts; tasks add up their texts before the shuffle."""
    ship_package(docs.sparkSession)

    def count(batches):
        import pyarrow as pa

        total, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                words = list(set(language_words(text.as_py())))
                if words:
                    seen = np.zeros(1 << BITS, bool)
                    seen[gram_buckets(words, SIZES, BITS)[0]] = True
                    total += seen
                    texts += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))],
                                         names=["bucket", "texts"])

    rows = (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts")).collect())
    sums = dict(map(tuple, rows))
    texts = sums.pop(-1, 0)
    idf = np.full(1 << BITS, np.log(1 + texts))
    for bucket, n in sums.items():
        idf[bucket] = np.log((1 + texts) / (1 + n)) + 0.1
    return idf


class LanguageModel:
    """Weights of each n-gram bucket for each language, times its IDF, and the temperature."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float) -> None:
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature
        self.known: dict[str, int] = {}
        self.sums = np.zeros((0, len(languages) + 1))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "sums": self.sums[:0]}

    def _learn(self, words: list[str]) -> None:
        """Remember what each word adds to the scores, and its number of n-grams."""
        grams, sizes = gram_buckets(words, SIZES, BITS)
        added = np.add.reduceat(self.weights[grams], np.cumsum(sizes) - sizes)
        at = len(self.known)
        if at + len(words) > len(self.sums):
            self.sums = np.resize(self.sums, (2 * (at + len(words)), self.sums.shape[1]))
        self.sums[at:at + len(words)] = np.column_stack([added, sizes])
        self.known.update(zip(words, range(at, at + len(words))))

    def scores(self, text: str | None) -> np.ndarray:
        words = language_words(text)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if missing := {w for w in words if w not in self.known}:
            self._learn(sorted(missing))
        known = self.known
        total = self.sums[[known[w] for w in words]].sum(0)
        return total[:-1] / max(total[-1], 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; undetermined without any letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chance = softmax(self.scores(text) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, classes: int, *, epochs: int = 3,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
                      seed: int = 1) -> np.ndarray:
    """Weights (buckets and a bias x classes) of a multinomial regression with an elastic-net penalty."""
    z, n = np.zeros(((1 << BITS) + 1, classes)), np.zeros(((1 << BITS) + 1, classes))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rnd = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rnd.permutation(len(rows)):
            at, value = np.append(rows[i][0], 1 << BITS), np.append(rows[i][1], 1.0)
            w = weights(at)
            error = softmax(value @ w)
            error[target[i]] -= 1
            gradient = value[:, None] * error
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, target: np.ndarray) -> float:
    """The temperature that makes the true classes of unseen texts likeliest."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(target)), target] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, *, per_language: int = LABELLED_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages in the ``lang`` column of the documents.

    The regression uses at most about ``per_language`` texts of each language,
    the IDF all texts.  Without labelled texts every text is undetermined.
    """
    # Chosen by id alone first, so that only these texts are read.
    sample = F.broadcast(labelled_sample(docs, "doc_id", "lang", per_language).select("doc_id"))
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
            .join(sample, "doc_id").orderBy(F.xxhash64("doc_id"), "text", "lang").select("text", "lang").collect())
    rows = [r for r in rows if has_letter(r.text)]
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros(0), 1.0)
    idf = inverse_document_frequencies(docs)
    scale = 100.0
    found = [(at, share * idf[at] * scale) for at, share in (term_frequencies(r.text) for r in rows)]
    target = np.array([languages.index(r.lang) for r in rows])
    unseen = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader([f for f, u in zip(found, unseen) if not u], target[~unseen], len(languages))
    scores = np.array([value @ weights[at] + weights[-1] for (at, value), u in zip(found, unseen) if u])
    return LanguageModel(languages, weights[:-1] * idf[:, None] * scale, weights[-1],
                         fit_temperature(scores, target[unseen]))


def detect_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, *,
                    text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``; texts without a letter are ``und`` with score 0.

    Input columns with one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts: list) -> dict:
            found = [shared.value.predict(t) for t in texts]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return compute
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return annotate(docs, text_col, make, fields, keep)


def held_out():
    """True for the quarter of documents that is kept from training, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Per document: language as a model sees it that has not learned from a quarter of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = detect_language(docs, fit_languages(docs.where(~held_out())), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
