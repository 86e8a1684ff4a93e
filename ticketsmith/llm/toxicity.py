"""Toxicity of texts: averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelled or inflected word
shares most of its vectors with the known one.  Vectors are averaged over
passages of a few dozen words, repetitions left out; a softmax tells toxic
passages from others, and a text is as toxic as its worst passage, however
long the rest is.  Embeddings
and softmax are trained together in numpy.

With a linear softmax each n-gram adds a fixed amount to a passage's logit, so
the trained model is used as one number for each n-gram.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate
from .sampling import labelled_sample
from .subwords import gram_buckets

BUCKET_BITS = 17
PASSAGE = 32
"""Words of a passage; passages overlap by half."""
LABELLED_PER_CLASS = 2_500
"""Labelled documents of each class that the model is trained on."""
THRESHOLD = 0.7
_REMEMBERED = 400_000
_WORD = re.compile(r"[^\W_]+")
_LONGEST_WORD = 40


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its n-grams of 3 to 5 characters, and how many each word has."""
    return gram_buckets(words, (3, 4, 5), BUCKET_BITS, whole=True)


def text_words(text: str | None) -> list[str]:
    """Distinct lower-cased words in order; very long runs of letters are cut into pieces."""
    words = list(dict.fromkeys(_WORD.findall((text or "").lower())))
    if words and max(map(len, words)) > _LONGEST_WORD:
        return [w[i:i + _LONGEST_WORD] for w in words for i in range(0, len(w), _LONGEST_WORD)]
    return words


def passage_means(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end word of each passage and its mean logit; a text shorter than a passage is one."""
    n = len(logits)
    start = np.unique(np.minimum(np.arange(0, max(n, 1), PASSAGE // 2), max(n - PASSAGE, 0)))
    end = np.minimum(start + PASSAGE, n)
    sums = np.concatenate([[0.0], np.cumsum(logits)])
    return start, end, (sums[end] - sums[start]) / np.maximum(end - start, PASSAGE // 2)


class ToxicityModel:
    """Logit contributions of n-gram buckets, and the bias."""

    def __init__(self, grams: np.ndarray, bias: float) -> None:
        self.grams, self.bias, self.known = grams, bias, {}

    def __getstate__(self) -> dict:
        return {"grams": self.grams, "bias": self.bias, "known": {}}

    def _learn(self, words: Iterable[str]) -> None:
        words = list(words)
        grams, sizes = word_grams(words)
        means = np.add.reduceat(self.grams[grams], np.cumsum(sizes) - sizes) / sizes
        self.known.update(zip(words, means.tolist()))

    def score(self, text: str | None) -> float:
        """Probability of the worst passage; 0 for a text without words."""
        words = text_words(text)
        if not words:
            return 0.0
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if missing := {w for w in words if w not in self.known}:
            self._learn(missing)
        known = self.known
        worst = passage_means(np.array([known[w] for w in words]))[2].max()
        return float(1 / (1 + np.exp(-np.clip(self.bias + worst, -30, 30))))


def _descend(value: np.ndarray, gradient: np.ndarray, squares: np.ndarray, rate: float, rows=slice(None)) -> None:
    """A gradient step whose size for each number shrinks with the steps it has taken."""
    squares[rows] += gradient * gradient
    value[rows] -= rate * gradient / np.sqrt(squares[rows])


def train(texts: list[str], toxic: np.ndarray, *, size: int = 8, steps: int = 600, batch: int = 64,
          rate: float = 0.3, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax on whole texts by gradient descent.

    In the first half of the steps a text is the average of all its words, so
    that words which many toxic texts share stand out; from then on it is its
    worst passage.  Both classes weigh the same.
    """
    rnd = np.random.default_rng(seed)
    place: dict[str, int] = {}
    docs = [np.fromiter((place.setdefault(w, len(place)) for w in text_words(t)), np.int32) for t in texts]
    docs, toxic = [d for d in docs if len(d)], toxic[[len(d) > 0 for d in docs]]
    if not docs:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -30.0)
    grams, sizes = word_grams(list(place))
    first = np.cumsum(sizes) - sizes
    vectors, softmax, bias = rnd.normal(0, 0.1, (1 << BUCKET_BITS, size)), rnd.normal(0, 0.1, (size, 2)), np.zeros(2)
    share = np.clip(toxic.mean(), 0.01, 0.99)
    balance = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))
    squares = [np.full(v.shape, 1e-6) for v in (vectors, softmax, bias)]
    order: list[int] = []

    def flat_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All n-grams of the words, and where those of each word start."""
        starts = np.cumsum(sizes[words]) - sizes[words]
        return grams[np.arange(sizes[words].sum()) + np.repeat(first[words] - starts, sizes[words])], starts

    for step in range(steps):
        if len(order) < batch:
            order += rnd.permutation(len(docs)).tolist()
        chosen, order = order[:batch], order[batch:]
        passages = [docs[i] for i in chosen]
        if 2 * step >= steps:
            direction = vectors @ (softmax[:, 1] - softmax[:, 0])
            for k, words in enumerate(passages):
                flat, starts = flat_grams(words)
                start, end, averages = passage_means(np.add.reduceat(direction[flat], starts) / sizes[words])
                worst = int(averages.argmax())
                passages[k] = words[start[worst]:end[worst]]
        lengths = np.array([len(p) for p in passages])
        weight = 1 / np.maximum(lengths, PASSAGE // 2)
        used = np.concatenate(passages)
        flat, starts = flat_grams(used)
        means = np.add.reduceat(vectors[flat], starts) / sizes[used][:, None]
        average = np.add.reduceat(means, np.cumsum(lengths) - lengths) * weight[:, None]
        scores = average @ softmax + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.stack([1 - toxic[chosen], toxic[chosen]], 1)) * balance[chosen, None] / len(chosen)
        back = np.repeat((error @ softmax.T) * weight[:, None], lengths, axis=0) / sizes[used][:, None]
        rows, inverse = np.unique(flat, return_inverse=True)
        gradient = np.stack([np.bincount(inverse, np.repeat(c, sizes[used]), len(rows)) for c in back.T], 1)
        _descend(softmax, average.T @ error, squares[1], rate)
        _descend(bias, error.sum(0), squares[2], rate)
        _descend(vectors, gradient, squares[0], rate, rows)
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, per_class: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """Train on at most about ``per_class`` labelled texts of each class.

    Without labels of both classes every text scores 0.
    """
    sample = F.broadcast(labelled_sample(labels, "doc_id", "toxic", per_class))
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(sample, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").select("text", "toxic").collect())
    toxic = np.array([float(r.toxic) for r in rows], np.float32)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -30.0)
    return train([r.text for r in rows], toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, *,
                   text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on); null counts as empty.

    Input columns with one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: {"score": [shared.value.score(t) for t in texts]}
    scored = annotate(docs, text_col, make, [T.StructField("score", T.DoubleType())], keep)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out(remainder: int, parts: int):
    """True for documents that are kept from training, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Per document: toxicity as a model sees it that has not learned from a third of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(1, 3)))
    return (score_toxicity(docs, model, ["doc_id"])
            .select("doc_id", held_out(1, 3).alias("held_out"), "score", "predicted"))
