"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A pair of fingerprints within ``max_distance`` bits agrees on at least two of
``max_distance + 2`` bit blocks.  Every pair of blocks and their values names a
shard; each shard's distinct fingerprints form one BK-tree, and a search follows
only the edges whose distance lies within the radius.  Shards travel to the
tasks by key, so no task needs more than its own trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import connected_components
from ledgermatch.llm.texts import keyed, splittable, utf8
from ledgermatch.operators.numbering import materialize

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
VISITS_AT_ONCE = 1 << 22


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: folds A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    firsts, lasts = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(firsts), HASHES_AT_ONCE):
        spans = zip(firsts[at : at + HASHES_AT_ONCE].tolist(), lasts[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(firsts), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    return simhash(text)


def shard_keys(code: Column, max_distance: int) -> Column:
    """One key per pair of bit blocks: the pair's number and the two blocks' bits."""
    blocks = max_distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]

    def bits(i: int) -> Column:
        return F.shiftrightunsigned(code, cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))

    return F.array(*[F.xxhash64(F.lit(n), bits(i), bits(j)) for n, (i, j) in enumerate(combinations(range(blocks), 2))])


def grow_trees(shard: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of consecutive shards, all grown level by level.

    A shard's first row is its root; of the rows at the same distance from a node,
    the first becomes the child under that distance and the others move below it.
    Returns each row's root, the sorted edges as ``parent * 65 + distance``, and the children.
    """
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    root = np.repeat(starts, np.diff(np.r_[starts, len(shard)]))
    rows = np.flatnonzero(root != np.arange(len(shard)))
    at, edges, children = root[rows], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(rows):
        edge = at * 65 + np.bitwise_count(codes[rows] ^ codes[at])
        found, first, which = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(found)
        children.append(rows[first])
        below = np.ones(len(rows), bool)
        below[first] = False
        at, rows = rows[first][which][below], rows[below]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    return root, edge[order], child[order]


def search_trees(
    codes: np.ndarray, root: np.ndarray, edge: np.ndarray, child: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different rows of a shard within ``radius`` bits, in parts of bounded size."""
    in_shard = np.bincount(root, minlength=len(root))[root]
    part = np.cumsum(in_shard) // VISITS_AT_ONCE
    for queries in np.split(np.arange(len(root)), np.flatnonzero(np.diff(part)) + 1):
        node = root[queries]
        while len(queries):
            distance = np.bitwise_count(codes[queries] ^ codes[node]).astype(np.int64)
            near = (distance <= radius) & (queries != node)
            yield queries[near], node[near]
            low = np.searchsorted(edge, node * 65 + np.maximum(distance - radius, 0))
            count = np.searchsorted(edge, node * 65 + np.minimum(distance + radius, 64), "right") - low
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            queries, node = np.repeat(queries, count), child[np.repeat(low, count) + step]


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the groups of each pair; every row's label is its group's first row."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up
    return label


def sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by their first column, in parts that never divide a shard and are never empty."""
    held: list[list[np.ndarray]] = []
    enough = HASHES_AT_ONCE
    for batch in batches:
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        if sum(len(x[0]) for x in held) < enough:
            continue
        columns = [np.concatenate(x) for x in zip(*held)]
        last = int(np.searchsorted(columns[0], columns[0][-1]))  # the last shard may go on in the next batch
        if last:
            yield [x[:last] for x in columns]
        held = [[x[last:] for x in columns]]
        enough = max(HASHES_AT_ONCE, 2 * len(held[0][0]))  # a large shard is copied a few times only
    if any(len(x[0]) for x in held):
        yield [np.concatenate(x) for x in zip(*held)]


def link_shards(radius: int):
    """Links between the documents of sorted shard rows ``(shard, code, node)``: each row to its group's first."""

    def linked(shard: np.ndarray, codes: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        shared = np.r_[False, shard[1:] == shard[:-1]]
        shared |= np.r_[shared[1:], False]
        shard, codes, node = shard[shared], codes[shared], node[shared]
        label = np.arange(len(shard))
        if len(shard):
            root, edge, child = grow_trees(shard, codes)
            for a, b in search_trees(codes, root, edge, child, radius):
                label = merge(label, a, b)
        moved = label != np.arange(len(shard))
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[label[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, codes, node in sorted_shards(batches):
            yield linked(shard, codes.view(np.uint64), node)

    return run


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within ``max_distance`` bits.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    reachable over links.  Texts without words (null, empty, white space) have
    fingerprint zero and form groups like any other.  A group without any
    ``doc_id`` has a null ``component_id``.  Equal fingerprints collapse to one
    before the search, so copies never meet pairwise.
    """
    marked = materialize(documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("code")))
    nodes = materialize(marked.groupBy("code").agg(F.min("doc_id").alias("node")))
    shards = (
        nodes.where("node IS NOT NULL")
        .select(F.explode(shard_keys(F.col("code"), max_distance)).alias("shard"), "code", "node")
        .repartition("shard")
        .sortWithinPartitions("shard", "node")
    )
    links = shards.mapInArrow(link_shards(max_distance), "a long, b long")
    groups = connected_components(links)
    by_code = nodes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return marked.join(splittable(by_code), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, max_distance: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, all columns unchanged.

    Rows that repeat a ``doc_id``, or lack one and have the same text, count as one
    document and stay or go together.
    """
    rows = keyed(documents, "text")
    groups = near_duplicate_groups(rows.select("doc_id", "text"), shingle_words, max_distance)
    return rows.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select("row.*")
