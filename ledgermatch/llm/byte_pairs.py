"""Byte-level BPE encoding and decoding with DataFrame expressions only.

A word is an array of bytes, written in hexadecimal; a fold merges the neighbours of
lowest rank until no two have one.  The words that a sample of the texts holds most
often are folded once and looked up from then on; every other word is folded where it
stands, so the sample decides the speed and never the result.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.texts import let
from ledgermatch.operators.numbering import materialize

# White space, and the letters and digits that Unicode got between versions 13 and 16: Java 17 doesn't know these.
SPACE = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
LATER_LETTERS = (
    "870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD A7D0-A7D1 "
    "A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9 "
    "105BB-105BC 105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 "
    "11071-11072 11075 1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF "
    "11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE "
    "16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D "
    "1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 "
    "2EBF0-2EE5D 31350-323AF"
)
LATER_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3 1E4F0-1E4F9 1E5F1-1E5FA"
EDGE = "-"  # stands at both ends of a word and merges with nothing
LONGEST_KNOWN = 64  # characters of a word that is kept for look-ups


def _later(ranges: str) -> str:
    spans = "".join("-".join(rf"\x{{{end}}}" for end in span.split("-")) for span in ranges.split())
    return rf"[\x{{870}}-\x{{323AF}}&&[{spans}]]"  # one comparison settles common characters


LETTER, DIGIT = rf"\p{{L}}{_later(LATER_LETTERS)}", rf"\p{{N}}{_later(LATER_DIGITS)}"
# Contractions, and runs of letters, digits, other signs or white space: where byte-level BPE never merges across.
WORD = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 and a number."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def literal_map(entries: Mapping[str, object], kind: str) -> tuple[Column, int]:
    """A literal map of any size that is found in quickly: short maps by checksum, and their number less one."""
    mask = (1 << (len(entries) // 4).bit_length()) - 1  # about four entries a part
    parts: list[dict] = [{} for _ in range(mask + 1)]
    for key, value in entries.items():
        parts[zlib.crc32(key.encode()) & mask][key] = value
    return F.from_json(F.lit(json.dumps(parts, separators=(",", ":"))), f"array<map<string,{kind}>>"), mask


def _find(parts: Column, mask: int, key: Column) -> Column:
    place = F.crc32(key.cast("binary")).bitwiseAND(F.lit(mask)).cast("int")
    return F.get(parts, place)[key]


def _listed(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


def merged_ids(word: Column, ranks: Column, mask: int) -> Column:
    """Token ids of one word: whole if it is a token, else by merging bytes in order of rank.

    Each step of the fold joins the leftmost pair of lowest rank and ranks only the two
    pairs beside it anew.
    """

    def rank(piece: Column) -> Column:
        return _find(ranks, mask, piece)

    def merge(state: Column, at: Column) -> Column:
        pieces, old = state["pieces"], state["ranks"]

        def joined(piece: Column) -> Column:
            beside = F.array(F.concat(F.get(pieces, at - 2), piece), F.concat(piece, F.get(pieces, at + 1)))
            return F.struct(
                F.concat(F.slice(pieces, 1, at - 1), F.array(piece), F.slice(pieces, at + 2, F.size(pieces))).alias("pieces"),
                F.concat(F.slice(old, 1, at - 2), F.transform(beside, rank), F.slice(old, at + 2, F.size(pieces))).alias("ranks"),
            )

        return let(F.concat(F.get(pieces, at - 1), F.get(pieces, at)), joined)

    def step(state: Column, _: Column) -> Column:
        lowest = F.array_position(state["ranks"], F.array_min(state["ranks"])).cast("int")
        return let(lowest, lambda at: F.when(at.isNull(), state).otherwise(merge(state, at)))

    def fold(digits: Column) -> Column:
        n = (F.length(digits) / 2).cast("int")
        each = F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(digits, i * 2 - 1, F.lit(2)))
        pairs = lambda p: F.transform(F.sequence(F.lit(1), n + 1), lambda i: rank(F.concat(F.get(p, i - 1), F.get(p, i))))
        start = let(F.concat(F.array(F.lit(EDGE)), each, F.array(F.lit(EDGE))), lambda p: F.struct(p.alias("pieces"), pairs(p).alias("ranks")))
        whole = lambda state: F.transform(F.slice(state["pieces"], 2, F.size(state["pieces"]) - 2), rank)
        return F.aggregate(F.sequence(F.lit(1), n), start, step, whole)

    one = lambda digits: let(rank(digits), lambda found: F.when(found.isNotNull(), F.array(found)).otherwise(fold(digits)))
    return let(F.hex(word), one)


class BytePairs:
    """Encodes and decodes texts by a vocabulary's ranks, as ``tiktoken`` does without special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = {token.hex().upper(): rank for token, rank in ranks.items()}
        self.known: dict[str, str] = {}

    def learn(self, documents: DataFrame, words: int = 1 << 17, sample: int = 20_000) -> BytePairs:
        """Fold the ``words`` most frequent words of about ``sample`` texts now, so that encoding only looks them up."""
        share = min(1.0, sample / max(documents.count(), 1))
        found = documents.sample(share, 0).select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
        common = (
            found.where(F.length("word") <= LONGEST_KNOWN)
            .groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(words)
        )
        # a bounded number of short words; after the sort they lie in one partition
        spread = materialize(common.select("word").repartition(documents.sparkSession.sparkContext.defaultParallelism))
        ranks, mask = literal_map(self.ranks, "int")
        ids = let(ranks, lambda r: merged_ids(F.col("word"), r, mask))
        found = spread.select("word", _listed(ids).alias("ids")).toArrow()
        self.known = dict(zip(*(found.column(i).to_pylist() for i in range(2))))
        return self

    def encode(self, text: Column) -> Column:
        """Token ids of a text; a null text has none."""
        words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
        ranks, mask = literal_map(self.ranks, "int")
        known, known_mask = literal_map(self.known, "string")  # lists as text: a task unpacks far fewer objects
        tables = F.struct(ranks.alias("ranks"), known.alias("known"))

        def ids(t: Column) -> Column:
            listed = lambda w: F.coalesce(_find(t["known"], known_mask, w), _listed(merged_ids(w, t["ranks"], mask)))
            return F.array_join(F.transform(words, listed), ",")

        return F.when(F.length(text) > 0, F.split(let(tables, ids), ",").cast("array<int>")).otherwise(F.array().cast("array<int>"))

    def decode(self, ids: Column) -> Column:
        """Bytes of a list of token ids, put together from each token's own."""
        pieces = [""] * (max(self.ranks.values(), default=-1) + 1)
        for digits, rank in self.ranks.items():
            pieces[rank] = digits
        table = F.split(F.lit(",".join(pieces)), ",")
        return F.unhex(let(table, lambda t: F.array_join(F.transform(ids, lambda i: F.get(t, i)), "")))


def encode_documents(documents: DataFrame, coder: BytePairs) -> DataFrame:
    """Tokens of every text and what they decode to: ``doc_id``, ``ids``, ``decoded``.

    One row per input row, also for repeated or null ids; null and empty texts have an
    empty list and no bytes.  Other columns are left out, whatever their names.  Time
    grows with a text's length, but with the square of the longest run of letters
    without any break.
    """
    encoded = documents.select("doc_id", coder.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", coder.decode(F.col("ids")).alias("decoded"))
