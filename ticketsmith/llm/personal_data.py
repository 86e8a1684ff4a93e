"""Personal data and credentials in texts: fixed patterns plus a classifier learned without labels.

E-mail and IP addresses, card and phone numbers follow patterns with exact
rules.  Other spans only look suspicious: identity numbers, phone numbers
without a country code, credentials.  For these, labelers vote, each a weak
opinion from the span's form, from a word list or from the words before it.
Expectation-maximisation estimates from the votes of the whole corpus how far
each labeler can be trusted, and a logistic regression on the votes and the
span's form, fitted to these estimates, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("credential", "identity", "local_phone")
KINDS = BASE_KINDS + ADDED_KINDS

Span = tuple[str, int, int]

_MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """True if the check digit at the end fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, looking only around each at sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _MAIL_NAME_END.match(text, start - 1):
            start -= 1
        match = _MAIL_DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield "email", start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Spans of the four exact kinds; those of one kind never overlap."""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


# --- suspicious spans and what labelers think of them ----------------------------------------

_CANDIDATES = {
    "credential": re.compile(r"""(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[A-Za-z0-9_+/-]{12,}+(?![\w+/-])"""),
    "identity": re.compile(r"(?<![\w.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "local_phone": re.compile(r"(?<![\w+)-])(?<!\+[0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
}
#: Words before a span that tell what it is.
_SECRET_WORDS = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|bearer)\W{0,6}$")
_PERSON_WORDS = re.compile(r"(?i)(?:ssn|social security|id|identity|phone|tel|call|mobile|fax|contact)\W{0,6}(?:no|number)?\W{0,4}$")
_HARMLESS_WORDS = re.compile(r"(?i)(?:commit|sha|md5|revision|version|isbn|order|invoice|figure|page|build)\W{0,6}$")
#: Openings of keys that well-known services hand out.
_KEY_OPENINGS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "xoxb-", "xoxp-", "sk_live_", "AIza", "glpat-")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_CONTEXT = 32


def _votes(kind: str, span: str, before: str) -> str:
    """One letter for each labeler: y, n or - for no opinion."""
    credential = kind == "credential"
    mixed = len({"A" if c.isupper() else "a" if c.islower() else "0" for c in span if c.isalnum()}) >= 2
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    opinions = (
        True if (_SECRET_WORDS if credential else _PERSON_WORDS).search(before) else None,
        False if _HARMLESS_WORDS.search(before) else None,
        (True if span.startswith(_KEY_OPENINGS) else None) if credential else None,
        (True if _HEX.fullmatch(span) and len(span) >= 16 else None) if credential else None,
        (mixed and changes >= 4) if credential else len(set(span)) > 4,
        False if credential and ("-" in span or "/" in span) and changes <= 3 else None,
    )
    return "".join("-" if o is None else "y" if o else "n" for o in opinions)


def suspicious_spans(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Candidate spans with a pattern: kind, length class and votes."""
    if not _DIGIT.search(text):
        return
    for kind, form in _CANDIDATES.items():
        for m in form.finditer(text):
            votes = _votes(kind, m[0], text[max(0, m.start() - _CONTEXT):m.start()])
            yield kind, *m.span(), f"{ADDED_KINDS.index(kind)}{min(len(m[0]) // 8, 9)}{votes}"


def estimate_truth(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans of each vote pattern are personal data, by expectation-maximisation.

    Labelers err independently, each with its own rate for true and for false
    spans; no opinion says nothing.  A labeler is taken to be right four times
    in five at first, which weighs as much as a fifth of its votes.
    """
    votes = np.array([[{"y": 1, "n": -1, "-": 0}[v] for v in p[2:]] for p in patterns])
    prior = 0.2 * (counts[:, None] * (votes != 0)).sum(0) + 1
    truth = np.clip(0.5 + 0.3 * votes.sum(1), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.full(len(patterns), np.log(((truth * counts).sum() + 1) / (((1 - truth) * counts).sum() + 1)))
        for sign in (1, -1):
            weight = ((truth if sign > 0 else 1 - truth) * counts)[:, None]
            right = (weight * (votes == sign)).sum(0) + 0.8 * prior
            wrong = (weight * (votes == -sign)).sum(0) + 0.2 * prior
            odds += sign * np.where(votes == sign, np.log(right / (right + wrong)),
                                    np.where(votes == -sign, np.log(wrong / (right + wrong)), 0)).sum(1)
        truth = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return truth


@dataclass(frozen=True)
class SpanModel:
    """Logistic regression over one-hot votes, kind and length class."""

    weights: dict[tuple[int, str], float]
    bias: float

    def accepts(self, pattern: str) -> bool:
        return self.bias + sum(self.weights.get(f, 0.0) for f in enumerate(pattern)) > 0


def fit_classifier(patterns: list[str], counts: np.ndarray, truth: np.ndarray, steps: int = 400) -> SpanModel:
    """Fit the span classifier to soft labels, each pattern weighted by how often it occurs."""
    names = sorted({f for p in patterns for f in enumerate(p)})
    place = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(patterns), len(names) + 1))
    x[:, -1] = 1
    for row, p in enumerate(patterns):
        x[row, [place[f] for f in enumerate(p)]] = 1
    weight = np.sqrt(counts) / np.sqrt(counts).sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= 2.0 * (x.T @ (weight * (p - truth)) + 1e-4 * w)
    return SpanModel(dict(zip(names, w[:-1].tolist())), float(w[-1]))


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from the votes on every suspicious span of every document.

    Only the number of spans with each vote pattern reaches the driver.  A
    corpus without such spans gives a model that accepts none.
    """
    def make():
        return lambda texts: {"patterns": [[s[3] for s in suspicious_spans(t or "")] for t in texts]}
    found = annotate(docs, text_col, make, [T.StructField("patterns", T.ArrayType(T.StringType()))], [])
    rows = found.select(F.explode("patterns").alias("p")).groupBy("p").count().orderBy("p").collect()
    if not rows:
        return SpanModel({}, -1.0)
    patterns, counts = [r[0] for r in rows], np.array([r[1] for r in rows], float)
    return fit_classifier(patterns, counts, estimate_truth(patterns, counts))


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                   T.StructField("end", T.IntegerType())]))


def all_spans(text: str, model: SpanModel) -> list[Span]:
    """Base spans and accepted suspicious ones, by kind and place.

    A suspicious span may hold whole base spans, as a long credential can have
    digits like those of a card; one that touches them otherwise is left out.
    """
    spans = base_spans(text)
    holds = lambda a, b, start, end: a <= start and end <= b and b - a > end - start
    added = [(kind, a, b) for kind, a, b, pattern in suspicious_spans(text)
             if model.accepts(pattern) and all(b <= start or end <= a or holds(a, b, start, end) for _, start, end in spans)]
    return sorted(spans + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in square brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, model: SpanModel, keep: list[str] | None = None, *,
                       text_col: str = "text", masked_col: str | None = None) -> DataFrame:
    """Add ``spans``: kind, start and end (exclusive, in code points) of all personal data.

    Null texts count as empty.  ``masked_col`` names a further column for the
    text with the spans masked, null for null.  Input columns with one of the
    new names are replaced.
    """
    fields = [T.StructField("spans", _SPANS)]
    if masked_col:
        fields.append(T.StructField(masked_col, T.StringType()))

    def make():
        def compute(texts: list) -> dict:
            spans = [all_spans(t or "", model) for t in texts]
            out = {"spans": [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans]}
            if masked_col:
                out[masked_col] = [t and mask(t, own) for t, own in zip(texts, spans)]
            return out
        return compute
    return annotate(docs, text_col, make, fields, keep)


def personal_data(spark, tables_dir: str) -> DataFrame:
    """Per document: number of addresses and numbers found, and where all personal data lies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, fit_span_model(docs), ["doc_id"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
