"""Exact duplicates by recipes of content-defined chunks.

Texts are cut where a rolling hash of the last 32 bytes says so, so equal texts have
equal cuts.  Each different chunk, told apart by its SHA-256, gets a short identifier;
texts are equal when their ordered lists of identifiers are.  Texts themselves never
move: only digests and lists do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.texts import splittable, utf8
from ledgermatch.operators.numbering import index_rows, materialize

CUT_BITS = 11  # chunks of 2 KiB on average
STEP = 1 << 20  # bytes hashed at once
WINDOW = 32
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def cut_points(text: bytes) -> np.ndarray:
    """Ends of chunks: where the gear hash of the last ``WINDOW`` bytes has ``CUT_BITS`` zeros on top."""
    cuts, limit = [], np.uint32(1 << (32 - CUT_BITS))
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data), STEP):
        start = max(at - WINDOW, 0)
        rolled = GEAR[data[start : at + STEP]]
        width = 1
        while width < WINDOW:  # doubling: a window is two halves, the older one shifted
            older = np.zeros_like(rolled)
            older[width:] = rolled[:-width] << np.uint32(width)
            rolled, width = rolled + older, width * 2
        found = np.flatnonzero(rolled < limit) + start + 1
        cuts.append(found[found > at])
    return np.unique(np.r_[np.concatenate(cuts), len(data)]) if cuts else np.empty(0, np.int64)


def chunk_digests(text: bytes) -> list[bytes]:
    """SHA-256 of each chunk of a text, in order."""
    ends = cut_points(text).tolist()
    return [hashlib.sha256(text[a:b]).digest() for a, b in zip([0, *ends], ends)]


def digests(texts: pa.Array) -> pa.Array:
    """Digest of the text with A-Z lower-cased, and of each of its chunks."""
    folded = [(t or b"").lower() for t in utf8(texts)]
    whole = pa.array([hashlib.sha256(t).hexdigest() for t in folded])
    return pa.StructArray.from_arrays([whole, pa.array(map(chunk_digests, folded), pa.list_(pa.binary()))], ["text_sha256", "chunks"])


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z only.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of
    its group), ``group_size``, ``kept`` and ``text_sha256``.  Null texts count as
    empty.  Exactly one row of a group is kept, also where rows repeat their id; a
    null id is smaller than any other.
    """
    recipe = F.arrow_udf(digests, "text_sha256 string, chunks array<binary>")
    read = materialize(documents.select("doc_id", recipe("text").alias("r")).select("doc_id", "r.*"))
    rows, _ = index_rows(read, out="row")
    pieces = rows.select("row", F.posexplode("chunks").alias("at", "chunk"))
    known, _ = index_rows(materialize(pieces.select("chunk").distinct()), out="chunk_id")
    in_order = F.array_sort(F.collect_list(F.struct("at", "chunk_id")))
    lists = pieces.join(known, "chunk").groupBy("row").agg(F.transform(in_order, lambda c: c["chunk_id"]).alias("recipe"))
    listed = materialize(
        rows.join(lists, "row", "left").select(
            "row", "doc_id", "text_sha256", F.coalesce("recipe", F.array().cast("array<bigint>")).alias("recipe")
        )
    )
    groups = listed.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(splittable(groups), "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
