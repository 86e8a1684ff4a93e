"""Token counts of whole texts with a shortcut for words that are one token.

Before any text is read, every string of the vocabulary is encoded once to
prove which ones stay whole.  A pre-token among these counts as one without
any merging; only the others go through the tokenizer's merges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate
from .vocabulary import PRETOKEN, PieceMemory, load_tokenizer, special_strings, split_pieces, whole_tokens

MAX_TOKENS = 512


class TokenCounter:
    """Counts tokens as the tokenizer of a .json file does, without special tokens around a text."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]) -> None:
        import regex

        self.tokenizer = load_tokenizer(tokenizer_json)
        self.specials = special_strings(self.tokenizer)
        self.whole, self.pretokens = whole, regex.compile(PRETOKEN).findall
        self.remembered = PieceMemory()

    def _count(self, pieces: list[str]) -> list[int]:
        """Whole pre-tokens count one; the rest are merged in one call."""
        counts, rest, owner = [0] * len(pieces), [], []
        for i, piece in enumerate(pieces):
            for token in self.pretokens(piece):
                if token in self.whole:
                    counts[i] += 1
                else:
                    rest.append(token)
                    owner.append(i)
        for i, e in zip(owner, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            counts[i] += len(e.ids)
        return counts

    def __call__(self, text: str) -> int:
        if any(s in text for s in self.specials):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = split_pieces(text, ())
        return self._count([text])[0] if pieces is None else sum(self.remembered(pieces, self._count))


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: list[str] | None = None, *,
                 text_col: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    ``tokenizer_path`` is the .json file of a byte-level vocabulary on the
    driver.  Null texts count as empty: no bytes, no tokens.  Special strings
    inside a text count as the tokenizer treats them by default.  Input columns
    with one of the new names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as fh:
        source = fh.read()
    shared = docs.sparkSession.sparkContext.broadcast((source, whole_tokens(load_tokenizer(source))))

    def make():
        count = TokenCounter(*shared.value)

        def compute(texts: list) -> dict:
            texts = [t or "" for t in texts]
            return {"n_bytes": [len(t.encode("utf-8")) for t in texts], "n_tokens": [count(t) for t in texts]}
        return compute

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return annotate(docs, text_col, make, fields, keep).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Per document: size in bytes and tokens, and whether it exceeds 512 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path, ["doc_id"])
