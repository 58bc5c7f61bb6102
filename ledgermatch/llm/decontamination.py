"""Find test-set passages in training documents with an FM-index per shard of documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.phrase_index import PhraseIndex
from ledgermatch.llm.texts import keyed, utf8

BLOCK_BYTES = 32 << 20  # test texts sent to the tasks at once
# Bytes of words: digits, letters with A-Z lower-cased, and everything beyond ASCII.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


class TestPhrases:
    """Windows of a block of test items, as rows of word numbers, and the items that have them."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[tuple(words[i : i + window])].update([item] if item is not None else [])
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.phrases = np.array([(0,) * (window - len(p)) + p for p in owners], np.int64).reshape(-1, window)
        self.owners = [sorted(o) for o in owners.values()]

    def runs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and places of the runs that are long enough for a phrase, each with a separator behind.

        A word that no test item has can't be part of an occurrence, so it ends a run.
        """
        number = self.numbers.get
        known = np.array([0, *[number(w, 0) for w in words], 0], np.int64)
        edges = np.flatnonzero(np.diff(known > 0))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        long = ends - starts >= self.lengths.min(initial=1 << 30)
        starts, sizes = starts[long], (ends - starts + 1)[long]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return known[at], at - 1

    def find(self, documents: list[list[bytes]]) -> list[tuple[list[dict], list[str]]]:
        """Merged word spans and items of every document of a shard."""
        runs = [self.runs(words) for words in documents]
        found: list[tuple[list[dict], list[str]]] = [([], []) for _ in documents]
        sequence = np.concatenate([r for r, _ in runs]) if runs else np.empty(0, np.int64)
        if not len(sequence) or not len(self.phrases):
            return found
        place = np.concatenate([p for _, p in runs])
        owner = np.repeat(np.arange(len(runs)), [len(r) for r, _ in runs])
        index = PhraseIndex(sequence)
        low, high = index.search(self.phrases)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        position = index.locate(rows)
        order = np.lexsort((position, owner[position]))
        document, start, phrase = owner[position][order], place[position][order], phrase[order]
        for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(document)) + 1) if len(order) else []:
            spans = merge_spans(start[part], start[part] + self.lengths[phrase[part]])
            found[document[part[0]]] = spans, sorted({o for p in set(phrase[part].tolist()) for o in self.owners[p]})
        return found


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Union of spans that are sorted by their start."""
    reach = np.maximum.accumulate(ends)
    new = np.r_[True, starts[1:] > reach[:-1]]
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(reach) - 1]
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], reach[last])]


def _search(documents: DataFrame, items: list[tuple[str | None, bytes | None]], window: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(TestPhrases(items, window))

    def shard(texts: pa.Array) -> pa.Array:
        words = [words_of(t) for t in utf8(texts)]
        rows = [{"n_words": len(w), "spans": s, "items": i} for w, (s, i) in zip(words, shared.value.find(words))]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", kind), ("items", pa.list_(pa.string()))]))

    found = F.arrow_udf(shard, FOUND)("text")
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), found.alias("f")).select("doc_id", "text_hash", "f.*")


def find_test_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of every document lie in a passage of ``window`` words that a test item has.

    Shorter items count as one window.  Returns ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items``, ``items_sha256``, ``contaminated`` and ``spans``, the merged passages to
    remove as word numbers from 0, the end exclusive.  Null texts have no words.  Items
    without an id hit words but aren't counted.

    Test texts are sent to the tasks in blocks of about ``BLOCK_BYTES``, however many
    there are, and each block is searched in all documents.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    item = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    parts = [
        _search(documents, [tuple(r) for r in item.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()], window)
        for b in range(blocks)
    ]
    found = parts[0] if blocks == 1 else _merge_blocks(parts)
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def _merge_blocks(parts: list[DataFrame]) -> DataFrame:
    """One row per document from its rows for each block of test items; repeated documents stay repeated."""
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)

    def joined(spans: pa.Array) -> pa.Array:
        rows = [np.array([(s["start"], s["end"]) for s in row], np.int64).reshape(-1, 2) for row in spans.to_pylist()]
        return pa.array([merge_spans(*r.T) if len(r) else [] for r in rows], spans.type)

    merged = F.arrow_udf(joined, "array<struct<start:int,end:int>>")
    grouped = every.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count(F.lit(1)) / len(parts)).cast("int").alias("copies"),
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return grouped.select("doc_id", "n_words", merged("spans").alias("spans"), "items", copies.alias("copy")).drop("copy")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Documents without any test passage, all columns unchanged, whether they have a ``doc_id`` or not."""
    rows = keyed(documents, "text")
    found = find_test_passages(rows.select("doc_id", "text"), benchmark, window).where("contaminated")
    return rows.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")
