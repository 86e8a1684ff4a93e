"""Text column expressions: Unicode white space, tokens and sentences.

All work stays in JVM expressions.  White space follows Python's notion
(``str.isspace``): Java's Unicode ``\\s`` plus the separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, as Python's str.isspace() defines it.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"
_STRIP_PATTERN = r"(?U)\A" + WS_CLASS + r"+|" + WS_CLASS + r"+\z"
# A run of white space directly preceded by sentence punctuation.
_SENTENCE_BREAK = r"(?U)(?<=[.!?])" + WS_CLASS + "+"

# Cell values a raw export uses for "no value".
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip()``)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def space_trim(c) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.btrim(col_of(c), F.lit(" "))


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """Null when the cell equals one of the null tokens, else the cell unchanged."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def tokenize(c) -> Column:
    """Lower-case and split at runs of white space; punctuation stays attached.

    A null text gives an empty array.
    """
    pieces = F.split(F.lower(F.coalesce(col_of(c), F.lit(""))), WS_RUN)
    return F.filter(pieces, lambda t: t != F.lit(""))


def split_sentences(c) -> Column:
    """Split stripped text at white space that follows '.', '!' or '?'.

    Empty pieces are dropped; a line break alone does not end a sentence.
    """
    pieces = F.split(ustrip(F.coalesce(col_of(c), F.lit(""))), _SENTENCE_BREAK)
    return F.filter(pieces, lambda s: s != F.lit(""))


def jaccard(left_tokens, right_tokens) -> Column:
    """Distinct shared tokens over distinct tokens in either list; 0 when both are empty."""
    a = F.array_distinct(col_of(left_tokens))
    b = F.array_distinct(col_of(right_tokens))
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter.cast("double") / union)
