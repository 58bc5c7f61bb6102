"""Exact token counts with a shortcut for words that are one token.

Texts are cut at single spaces, where byte-level BPE never merges across.  A word
that is proven to encode alone as one token counts as one; only the rest is split
and merged, each different word once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Such vocabularies write visible Latin-1 bytes as they are and number the others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + n for n, b in enumerate(b for b in range(256) if b not in VISIBLE)}
# A space between white space on both sides may belong to a longer white-space token.
INNER_SPACE = re.compile(r" (?<=\s.)(?=\s)", re.DOTALL)
EDGE_SPACE = re.compile(r"(?<=\S) | (?=\S)")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
PIECE = 1 << 20
CACHED_WORDS = 1 << 20


def read_vocabulary(definition: str) -> tuple[tiktoken.Encoding, list[str]]:
    """Rank-based encoder of a byte-level BPE tokenizer's JSON, and its special strings.

    Merging by rank gives the tokenizer's own tokens as long as merges are numbered
    in the order in which they apply; a file that numbers them otherwise is refused.
    """
    parsed = json.loads(definition)
    model, special = parsed["model"], [t["content"] for t in parsed["added_tokens"]]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in pairs]
    if merged != sorted(merged) or parsed["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError("the tokenizer isn't a byte-level BPE with merges numbered in order")
    value = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    ranks = {bytes(value.get(ord(c), ord(c)) for c in t): n for t, n in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}), special


def whole_words(encoding: tiktoken.Encoding) -> frozenset[str]:
    """Words that are proven to encode as one token when they follow a space."""
    texts = [t.decode(errors="ignore") for t in encoding.token_byte_values() if t[:1] == b" "]
    return frozenset(t[1:] for t in texts if " " not in t[1:] and len(encoding.encode_ordinary(t)) == 1)


class WordLengths(dict):
    """Token counts of words that follow a space, worked out once each; emptied when full."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = len(self.encode(" " + word))
        return count


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of about ``PIECE`` characters, cut before single spaces."""
    at = 0
    while len(text) - at > PIECE and (cut := SAFE_CUT.search(text, at + PIECE)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer does, without begin or end tokens."""

    def __init__(self, definition: str):
        encoding, special = read_vocabulary(definition)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.whole, self.lengths = whole_words(encoding), WordLengths(encoding)

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string counts as that one token."""
        plain = self.special.split(text or "")
        return len(plain) - 1 + sum(self._count(piece) for part in plain for piece in pieces(part))

    def _count(self, text: str) -> int:
        first, *words = EDGE_SPACE.split(text) if INNER_SPACE.search(text) else text.split(" ")
        merged = [w for w in words if w not in self.whole]
        return len(self.lengths.encode(first)) + len(words) - len(merged) + sum(map(self.lengths.__getitem__, merged))


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """The counter of a Python worker, kept with its known words from task to task."""
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, definition: str, limit: int) -> DataFrame:
    """Token count of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``definition`` is the JSON of a byte-level BPE tokenizer that adds no leading
    space; it travels to the tasks once and doesn't grow with the data.  Null texts
    count as empty: 0 bytes and 0 tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        count = counter(shared.value).count
        return pa.array([count(t.as_py()) for t in texts], pa.int64())

    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
