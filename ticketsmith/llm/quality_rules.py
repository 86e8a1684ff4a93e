"""Quality rules: a decision list learned from labelled documents.

Sequential covering learns one rule after another.  A rule is a conjunction of
thresholds on text statistics: conditions are added while they separate bad
from good documents in one part of the labelled rows, then dropped from the
end where another part shows that they don't help.  The rules become one
ordered Spark conditional expression that a reader can check.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate
from .sampling import labelled_sample

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LABELLED_PER_CLASS = 4_000
"""Labelled documents of each class that the rules are learned from."""

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words"]

#: What rules may compare, as expressions over the counts of :func:`text_statistics`.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
}


def repeated_words(codes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur at least twice; ``window`` is a power of two.

    Windows of 2, 4, 8 words get exact codes from pairs of shorter ones.
    """
    n, size = len(codes), 1
    while size < window:
        if len(codes) <= size:
            return 0
        distinct = int(codes.max()) + 1
        found, codes, counts = np.unique(codes[:-size] * distinct + codes[size:],
                                         return_inverse=True, return_counts=True)
        if len(found) == len(codes):
            return 0
        size *= 2
    starts = np.flatnonzero(counts[codes] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``; words are separated by ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    code: dict[bytes, int] = {}
    codes = np.fromiter((code.setdefault(w, len(code)) for w in words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - len(data) + len(data.translate(None, _SPACE)),
            len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(codes) if len(code) < len(words) else 0, len(lines), len(code))


def text_statistics(docs: DataFrame, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole text; null counts as empty.

    Input columns with the name of a count are replaced.
    """
    def make():
        return lambda texts: dict(zip(_COUNTS, zip(*map(count_text, texts)))) if texts else dict.fromkeys(_COUNTS, [])
    return annotate(docs, text_col, make, [T.StructField(c, T.LongType()) for c in _COUNTS], keep)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict) -> np.ndarray:
    size = len(next(iter(table.values())))
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(size, bool)


def _cuts(values: np.ndarray) -> np.ndarray:
    """Thresholds to try: midway between neighbouring values, at most 200 of them."""
    levels = np.unique(np.quantile(values, np.linspace(0, 1, 201), method="nearest"))
    return (levels[1:] + levels[:-1]) / 2


def _grow(table: dict, bad: np.ndarray, thresholds: dict) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while (inside & ~bad).any() and len(rule) < 4:
        before = np.log2(max((inside & bad).sum(), 1e-9) / inside.sum())
        best, choice = 1e-9, None
        for feature, cuts in thresholds.items():
            for cut in cuts:
                for above in (True, False):
                    condition = Condition(feature, above, float(cut))
                    now = inside & condition.holds(table)
                    hits = (now & bad).sum()
                    if hits and (gain := hits * (np.log2(hits / now.sum()) - before)) > best:
                        best, choice = gain, condition
        if choice is None:
            break
        rule += (choice,)
        inside &= choice.holds(table)
    return rule


def _worth(rule: Rule, table: dict, bad: np.ndarray) -> float:
    """Precision on rows that the rule was not grown on, a little lower for few rows."""
    inside = _covered(rule, table)
    return (inside & bad).sum() / (inside.sum() + 2)


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 12) -> list[Rule]:
    """Rules that cover bad documents, in order; none if the labels don't support any."""
    grow_part = np.arange(len(bad)) % 3 != 0
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules:
        grow, prune = left & grow_part, left & ~grow_part
        if not (bad & grow).any() or not (bad & prune).any():
            break
        pick = lambda rows: {k: v[rows] for k, v in table.items()}
        thresholds = {k: _cuts(v[grow]) for k, v in table.items()}
        rule = _grow(pick(grow), bad[grow], thresholds)
        held = pick(prune)
        rule = max((rule[:n] for n in range(1, len(rule) + 1)),
                   key=lambda r: (_worth(r, held, bad[prune]), -len(r)), default=())
        covers = _covered(rule, held)
        if not rule or not covers.any() or (covers & bad[prune]).sum() < min_precision * covers.sum():
            break
        rules.append(rule)
        left &= ~_covered(rule, table)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a document, from 1; 0 if none does."""
    chain = None
    for number, rule in enumerate(rules, 1):
        test = rule[0].expression()
        for condition in rule[1:]:
            test = test & condition.expression()
        chain = F.when(test, number) if chain is None else chain.when(test, number)
    return F.lit(0) if chain is None else chain.otherwise(0)


def base_failure() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, *, per_class: int = LABELLED_PER_CLASS) -> list[Rule]:
    """Learn rules from at most about ``per_class`` labelled documents of quality 0 and as many of 1.

    Without labels of both classes there are no rules.
    """
    sample = F.broadcast(labelled_sample(labels, "doc_id", "quality", per_class))
    known = text_statistics(docs.select("doc_id", "text").join(sample, "doc_id"), ["doc_id", "quality"])
    rows = (known.where(~base_failure()).orderBy(F.xxhash64("doc_id"), "n_words")
            .select("quality", *[F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()]).toPandas())
    return learn_rules({n: rows[n].to_numpy() for n in FEATURES}, rows["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """Add the text statistics, ``base_failed``, the deciding ``rule`` and ``kept``."""
    return (text_statistics(docs, keep).withColumn("base_failed", base_failure())
            .withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Per document: text statistics, the base rule's verdict and that of the learned rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rules = fit_quality_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (judge_quality(docs, rules, ["doc_id"])
            .select("doc_id", *_COUNTS[:5], "base_failed", "kept", "rule"))
