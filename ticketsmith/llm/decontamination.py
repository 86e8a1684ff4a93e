"""Find passages of benchmark items inside documents with a Wu-Manber search over words.

A window is ``WINDOW`` consecutive words of an item; an item with fewer words
is one shorter window.  The search looks only at the last two words of the
place where a window could end: a shift table tells how far the next possible
end is, so most words of a clean document are never looked at.  Where the
shift is zero, the suffix picks the few windows that end so, and these are
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import annotate, write_stage

WINDOW = 13
ITEM_WORDS_AT_ONCE = 500_000
"""Benchmark words per search table; more items are searched in further passes."""

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class WindowSearch:
    """Shift and suffix tables for windows that all have the same number of words."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shift: dict = {}
        self.by_suffix: dict = defaultdict(dict)

    def add(self, words: list[bytes], item: str) -> None:
        window, size = tuple(words), self.block
        for end in range(size, self.length + 1):
            block, left = window[end - size:end], self.length - end
            self.shift[block] = min(left, self.shift.get(block, left))
        self.by_suffix[window[-size:]].setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(start, items) for every place where a window occurs."""
        length, size, shift = self.length, self.block, self.shift
        furthest = length - size + 1
        end, n = length, len(words)
        while end <= n:
            block = tuple(words[end - size:end])
            step = shift.get(block, furthest)
            if step == 0:
                items = self.by_suffix[block].get(tuple(words[end - length:end]))
                if items:
                    yield end - length, items
                step = 1
            end += step


def build_searches(items: Iterable[tuple[str, str]], window: int = WINDOW) -> list[WindowSearch]:
    """One search per window length among the items (item_id, text)."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            searches.setdefault(length, WindowSearch(length)).add(words[start:start + length], item)
    return list(searches.values())


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sorted spans without overlaps."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; an item longer than a block is a block of its own."""
    block, size = [], 0
    rows = (benchmark.where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(item_col).cast("string"), F.col(text_col)).distinct().toLocalIterator())
    for item, text in rows:
        n = len(split_words(text))
        if block and size + n > ITEM_WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    yield block


_SPANS = T.ArrayType(T.ArrayType(T.IntegerType()))
_FOUND = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", _SPANS),
          T.StructField("found_items", T.ArrayType(T.StringType()))]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, *,
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``found_items`` to every document.

    ``hit_spans`` are [start, end) word ranges that lie in an occurring window,
    merged; ``found_items`` the ids of the items with occurring windows, as
    sorted strings.  Null and empty texts have no words and no hits, null items
    are ignored, and an empty benchmark finds nothing.  Input columns with one
    of these names are replaced.
    """
    def annotated(source: DataFrame, block: list, columns: list[str] | None) -> DataFrame:
        def make():
            searches = build_searches(block, window)

            def compute(texts: list) -> dict:
                out: dict = {"n_words": [], "hit_spans": [], "found_items": []}
                for text in texts:
                    words = split_words(text)
                    spans, items = [], set()
                    for search in searches:
                        for start, found in search.find(words):
                            spans.append((start, start + search.length))
                            items |= found
                    out["n_words"].append(len(words))
                    out["hit_spans"].append(merge_spans(spans))
                    out["found_items"].append(sorted(items))
                return out
            return compute
        return annotate(source, text_col, make, _FOUND, columns)

    blocks = _item_blocks(benchmark, item_col, item_text_col)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return annotated(docs, block, keep)
    columns = [c for c in (docs.columns if keep is None else keep)
               if c not in {f.name for f in _FOUND}]
    result = annotated(docs, block, list(dict.fromkeys([*columns, text_col])))
    while following is not None:
        earlier = write_stage(result.withColumnsRenamed(
            {"hit_spans": "__spans", "found_items": "__items"}), "benchmark-pass")
        result = (annotated(earlier, following, None)
                  .withColumn("hit_spans", _union_spans(F.concat("__spans", "hit_spans")))
                  .withColumn("found_items", F.array_sort(F.array_union("__items", "found_items")))
                  .drop("__spans", "__items"))
        following = next(blocks, None)
    return result.select(*columns, *[f.name for f in _FOUND])


def _union_spans(spans):
    """Merge overlapping [start, end) ranges of an array column."""
    def add(merged, span):
        last = F.try_element_at(merged, F.lit(-1))
        joined = F.array(F.try_element_at(last, F.lit(1)),
                         F.greatest(F.try_element_at(last, F.lit(2)), span[1]))
        return (F.when(span[0] <= F.try_element_at(last, F.lit(2)),
                       F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined)))
                .otherwise(F.concat(merged, F.array(span))))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<array<int>>"), add)


def hit_words(spans="hit_spans"):
    """Number of words inside the spans."""
    return F.aggregate(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated(n_hit, n_words):
    """True where at least one word in twenty lies in a benchmark window."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def benchmark_overlap(spark, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats the benchmark, which items, and whether it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, ["doc_id"])
    n_hit = F.col("n_hit")
    return (found.withColumn("n_hit", hit_words())
            .select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found_items", ",").cast("binary"), 256).alias("items_sha256"),
                    is_contaminated(n_hit, F.col("n_words")).alias("contaminated")))
