"""Exact token ids and counts of whole texts, remembered piece by piece.

A byte-level vocabulary splits a text before it merges: every space that
follows a visible character and precedes one starts a new pre-token.  Between
such spaces a text can be encoded piece by piece, and the pieces repeat, so a
task encodes each common piece once.  Texts with other white space around a
space, or with one of the vocabulary's special strings, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

REMEMBERED = 400_000
"""Pieces that a task remembers before it starts anew."""
LONGEST_REMEMBERED = 48
PRETOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_LOOSE_SPACE = re.compile(r"\s (?!\S)")


def load_tokenizer(tokenizer_json: str):
    """A tokenizer from the text of its .json file, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def split_pieces(text: str, specials: list[str]) -> list[str] | None:
    """Pieces whose encodings join to that of the text; None if it must be encoded whole."""
    if any(s in text for s in specials) or _LOOSE_SPACE.search(text):
        return None
    first, *rest = text.split(" ")
    return [first, *[" " + piece for piece in rest]]


class PieceMemory:
    """Remembers what ``encode`` returns for short pieces, in bounded space.

    It does not hold ``encode``, a method of its owner: the two would keep each
    other in memory after their task, for as long as the worker is used again.
    """

    def __init__(self) -> None:
        self.known = {}

    def __call__(self, pieces: list[str], encode) -> list:
        known = self.known
        try:
            return [known[p] for p in pieces]
        except KeyError:
            missing = list({p for p in pieces if p not in known})
        found = dict(zip(missing, encode(missing)))
        values = [known[p] if p in known else found[p] for p in pieces]
        if len(known) > REMEMBERED:
            known.clear()
        known.update((p, v) for p, v in found.items() if len(p) <= LONGEST_REMEMBERED)
        return values


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by the bytes of a token, whose vocabulary string has one character for each byte.

    Visible Latin-1 characters stand for their own byte, the characters from
    256 on for the other bytes in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}


def merging_encoder(tokenizer_json: str):
    """A faster encoder for text without special strings, or None if the ids are not in the order of the merges."""
    model = json.loads(tokenizer_json)["model"]
    vocabulary = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    if [vocabulary.get("".join(p)) for p in pairs] != list(range(256, 256 + len(pairs))):
        return None
    import tiktoken

    ranks = {t: i for t, i in token_bytes(vocabulary).items() if i < 256 + len(pairs)}
    return tiktoken.Encoding("merges", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.specials = special_strings(self.tokenizer)
        self.remembered = PieceMemory()
        self.merging = merging_encoder(tokenizer_json)
        spaced = [i for t, i in token_bytes(self.tokenizer.get_vocab()).items() if t.startswith(b" ")]
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[spaced] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode all words that follow a space as one text, and cut it where a token opens with a space."""
        words = [p for p in pieces if p[:1] == " " and not p[1:2].isspace() and len(p) > 1] if self.merging else []
        found = {}
        if words:
            ids = np.array(self.merging.encode_ordinary("".join(words)), "<u4")
            starts = np.flatnonzero(self.opens[ids]) * 4
            data = ids.tobytes()
            found = {w: data[a:b] for w, a, b in zip(words, starts, [*starts[1:], len(data)], strict=True)}
        others = [p for p in pieces if p not in found]
        found |= zip(others, self._encode(others))
        return [found[p] for p in pieces]

    def __call__(self, text: str) -> bytes:
        pieces = split_pieces(text, self.specials)
        return self._encode([text])[0] if pieces is None else b"".join(self.remembered(pieces, self._encode_pieces))


def whole_tokens(tokenizer) -> frozenset[str]:
    """The vocabulary's strings that the tokenizer encodes as exactly one token.

    Being in the vocabulary does not prove it: merges can reach another split
    first, and a string may contain several pre-tokens.  So each is encoded.
    """
    size = tokenizer.get_vocab_size()
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(size)]
    special = set(special_strings(tokenizer))
    candidates = [s for s in strings if s and "�" not in s and s not in special]
    return frozenset(s for s, e in zip(candidates, tokenizer.encode_batch(candidates, add_special_tokens=False))
                     if len(e.ids) == 1)
