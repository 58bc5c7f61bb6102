"""Repeated and slightly changed lines across documents; one occurrence of each group stays.

Lines are compared as sequences of normalised words.  An edit changes at most two of
a line's word pairs, so two alike lines share one of their rarest pairs: that is where
candidates meet.  A first pass deals out bare codes and finds those with a possible
partner; only their lines travel with their words, and word-level edit similarity
decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import connected_components
from ledgermatch.llm.decontamination import words_of
from ledgermatch.llm.simhash_dedup import merge, sorted_shards
from ledgermatch.llm.texts import utf8
from ledgermatch.operators.numbering import index_rows, materialize

WORD = "<u2"  # a word's place in a line is kept as 16 bits of its hash
PARITY_BITS = 52  # of a code: whether an odd number of a line's words fall on each; the number of words stands above
LONGEST = (1 << 63 - PARITY_BITS) - 1
CELLS_AT_ONCE = 1 << 19  # of the tables in which pairs of lines are compared together
MOST_EDITS = 1_000  # with more, as in very long lines, one pair at a time is faster
PAIRS_AT_ONCE = 20_000
TALLIES = 256  # of a line's words, by their hashes
LINE = {"line": pa.int32(), "code": pa.int64(), "digest": pa.int64(), "words": pa.binary()}


def line_signatures(text: bytes | None) -> list[dict]:
    """Number, code, digest and short word hashes of every line that isn't blank.

    A line without words, such as a row of dashes, is told apart by its characters.
    """
    lines = [(i, words_of(line), line.strip()) for i, line in enumerate((text or b"").split(b"\n")) if line.strip()]
    if not lines:
        return []
    digests = np.array([xxhash.xxh3_64_intdigest(b" ".join(w) or b"\n" + line) for _, w, line in lines], np.uint64)
    sizes = np.array([len(words) for _, words, _ in lines], np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for _, words, _ in lines for w in words], np.uint64).astype(WORD)
    starts = np.cumsum(sizes) - sizes
    codes = np.minimum(sizes, LONGEST).astype(np.uint64) << np.uint64(PARITY_BITS)
    if len(hashes):
        bits = np.uint64(1) << hashes.astype(np.uint64) % np.uint64(PARITY_BITS)
        codes[sizes > 0] |= np.bitwise_xor.reduceat(bits, starts[sizes > 0])
    return [
        {"line": i, "code": c, "digest": d, "words": hashes[a : a + n].tobytes()}
        for (i, *_), c, d, a, n in zip(lines, codes.view(np.int64).tolist(), digests.view(np.int64).tolist(), starts.tolist(), sizes.tolist())
    ]


def signed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the signature of every line that isn't blank."""

    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array([line_signatures(t) for t in utf8(texts)], pa.list_(pa.struct(list(LINE.items()))))

    found = F.arrow_udf(signatures, "array<struct<line:int,code:long,digest:long,words:binary>>")("text")
    return documents.select("doc_id", F.explode(found).alias("l")).select("doc_id", "l.*")


def edit_distance(a: list, b: list) -> int:
    """Levenshtein distance of two sequences, one column of the table per step (Hyyrö, 2003)."""
    if not a:
        return len(b)
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = every, 0  # where the column rises or falls from one row to the next
    for item in b:
        equal = places.get(item, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & every
        right, left = down | (every & ~(diagonal | up)), diagonal & up
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 | 1, left << 1
        up, down = (left | ~(diagonal | right)) & every, right & diagonal & every
    return distance


def within_edits(words: np.ndarray, x: np.ndarray, y: np.ndarray, surplus: np.ndarray, size: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether at most ``allowed`` edits turn the line of ``size`` words at ``x`` into the one at ``y``, ``surplus`` words longer.

    Every line in ``words`` ends in a mark of its own.  Each round allows one more edit and
    notes how far into ``x`` every shift of ``y`` then agrees (Landau and Vishkin, 1989).
    """
    result, pair = np.zeros(len(x), bool), np.arange(len(x))
    far = np.full((len(x), 1), -1, np.int32)
    for edits in range(int(allowed.max(initial=0)) + 1):
        shifts = np.arange(-edits, edits + 1)
        if edits:
            last = np.full((len(x), 2 * edits + 3), -1, np.int32)
            last[:, 2:-2] = far
            far = np.maximum(np.maximum(last[:, 1:-1], last[:, 2:]) + 1, last[:, :-2])
        else:
            far = far + 1
        far = np.minimum(far, np.minimum(size[:, None], (size + surplus)[:, None] - shifts)).astype(np.int32)
        flat = far.ravel()
        going = np.arange(flat.size)
        at, other = (x[:, None] + far).ravel(), (y[:, None] + far + shifts).ravel()
        while len(going := going[words[at[going]] == words[other[going]]]):
            flat[going] += 1
            at[going] += 1
            other[going] += 1
        equal = (np.abs(surplus) <= edits) & (far[np.arange(len(x)), np.clip(edits + surplus, 0, 2 * edits)] == size)
        result[pair[equal]] = True
        left_over = ~equal & (allowed > edits)
        x, y, surplus, size, allowed, pair, far = (v[left_over] for v in (x, y, surplus, size, allowed, pair, far))
        if not len(x):
            break
    return result


class Lines:
    """Lines of short word hashes, compared many pairs at a time."""

    def __init__(self, texts: Sequence[bytes]):
        self.sizes = np.array([len(t) // 2 for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.words = np.empty(int(self.sizes.sum()) + len(texts), np.int32)
        ends = self.starts + self.sizes
        inside = np.ones(len(self.words), bool)
        inside[ends] = False
        self.words[inside] = np.frombuffer(b"".join(texts), WORD)
        self.words[ends] = -1 - np.arange(len(texts))
        cell = np.repeat(np.arange(len(texts)) * TALLIES, self.sizes) + self.words[inside] % TALLIES
        tallies = np.bincount(cell, minlength=len(texts) * TALLIES)
        self.tallies = np.minimum(tallies, 255).astype(np.uint8).reshape(len(texts), TALLIES)

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """By how much the tallies of both lines' words differ: each edit changes two at most, by one."""
        parts = range(0, len(a), CELLS_AT_ONCE // TALLIES)
        tallies = ((self.tallies[a[i : i + parts.step]], self.tallies[b[i : i + parts.step]]) for i in parts)
        return np.concatenate([np.zeros(0, np.int64), *[(np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64) for x, y in tallies]])

    def alike(self, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
        """For which pairs at most ``1 - similarity`` of the longer line's words must change to make the lines equal."""
        x, y = self.sizes[a], self.sizes[b]
        allowed = (np.maximum(x, y) * (1 - similarity) + 1e-9).astype(np.int64)
        result = np.zeros(len(a), bool)
        near = np.flatnonzero((np.abs(x - y) <= allowed) & (self.differing(a, b) <= 2 * allowed))
        near = near[np.argsort(allowed[near], kind="stable")]
        while len(near):
            most = 2 * int(allowed[near[0]]) + 8  # pairs of about the same size share a table
            part, near = np.split(near, [min(np.searchsorted(allowed[near], most, "right"), CELLS_AT_ONCE // (2 * most + 3) + 1)])
            if most > MOST_EDITS:
                result[part] = [edit_distance(self.line(a[i]), self.line(b[i])) <= allowed[i] for i in part]
            else:
                result[part] = within_edits(self.words, self.starts[a[part]], self.starts[b[part]], (y - x)[part], x[part], allowed[part])
        return result

    def line(self, i: int) -> list[int]:
        return self.words[self.starts[i] : self.starts[i] + self.sizes[i]].tolist()


def maybe_alike(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the codes of two lines allow them to be alike: an edit changes the length by one and two parities at most."""
    x, y = a >> PARITY_BITS, b >> PARITY_BITS
    allowed = (np.maximum(x, y) * (1 - similarity) + 1e-9).astype(np.int64)
    return (np.abs(x - y) <= allowed) & (np.bitwise_count((a ^ b) & ((1 << PARITY_BITS) - 1)) <= 2 * allowed)


def word_counts(signed: DataFrame) -> np.ndarray:
    """How often each short word hash occurs in all lines; each task sends at most one row a hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            words = b"".join(batch.column("words").to_pylist())
            counts += np.bincount(np.frombuffer(words, WORD), minlength=1 << 16)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["word", "n"])

    counted = signed.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 16, np.int64)
    counts[counted.column("word").to_numpy()] = counted.column("n").to_numpy()
    return counts


def rare_pairs(counts: np.ndarray, similarity: float):
    """The rarest pairs of neighbouring words of each line, as ``(pair, code)``: so many that alike lines share one.

    With k edits, all but 2k pairs of the longer line are in the other one, so in any
    common order the first 2k + 1 pairs of the longer and 2k + 2 of the shorter line meet,
    k counted by each line's own length.
    """
    weight = np.log(counts + 1.0).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column("digest").to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            codes = batch.column("code").to_numpy()
            texts = batch.column("words").to_pylist()
            words = np.frombuffer(b"".join(texts), WORD).astype(np.int64)
            sizes = np.array([len(t) // 2 for t in texts], np.int64)
            line = np.repeat(np.arange(len(sizes)), sizes)
            inside = np.flatnonzero(line[1:] == line[:-1])
            a, b, line = words[inside], words[inside + 1], line[inside]
            pair = a << 16 | b
            order = np.lexsort((pair, weight[a] + weight[b], line))
            pair, line = pair[order], line[order]
            place = np.arange(len(line)) - np.searchsorted(line, line)
            chosen = place < 2 * (sizes * (1 - similarity) + 1e-9).astype(np.int64)[line] + 2
            chosen[1:] &= (pair[1:] != pair[:-1]) | (line[1:] != line[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(pair[chosen].astype(np.uint32).view(np.int32)), pa.array(codes[line[chosen]])], ["pair", "code"])

    return run


def bounds(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each row's shard."""
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    sizes = np.diff(np.r_[starts, len(shard)])
    return np.repeat(starts, sizes), np.repeat(sizes, sizes)


def too_long(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines with codes ``b`` have too many words to be alike to those with codes ``a``; so have all longer ones."""
    longer = b >> PARITY_BITS
    return longer - (a >> PARITY_BITS) > (longer * (1 - similarity) + 1e-9).astype(np.int64)


def partnered(pair: np.ndarray, codes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the sorted rows have a possible partner with the same ``pair``.

    Codes are sorted by their lines' lengths, so each row looks both ways until lengths differ too much.
    """
    start, size = bounds(pair)
    found = np.zeros(len(pair), bool)
    ahead = behind = np.flatnonzero(size > 1)
    step = 1
    while len(ahead) or len(behind):
        ahead = ahead[~found[ahead] & (ahead + step < (start + size)[ahead])]
        ahead = ahead[~too_long(codes[ahead], codes[ahead + step], similarity)]
        behind = behind[~found[behind] & (behind - step >= start[behind])]
        behind = behind[~too_long(codes[behind - step], codes[behind], similarity)]
        for rows, other in ((ahead, ahead + step), (behind, behind - step)):
            near = maybe_alike(codes[rows], codes[other], similarity)
            found[rows[near]] = found[other[near]] = True
        step += 1
    return found


def with_partners(similarity: float):
    """Of sorted rows ``(pair, code)``, the codes with a possible partner, as ``(code, party)``.

    A party stands for all such codes of one pair, so lines that share many pairs meet only once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, codes in sorted_shards(batches):
            new = np.r_[True, (pair[1:] != pair[:-1]) | (codes[1:] != codes[:-1])]
            pair, codes = pair[new], codes[new]
            found = partnered(pair, codes, similarity)
            pair, codes = pair[found], codes[found]
            if len(pair):
                start, size = bounds(pair)
                mixed = codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed ^= mixed >> np.uint64(32)
                party = np.repeat(np.add.reduceat(mixed, np.unique(start)), size[np.unique(start)]).view(np.int64)
                codes, party = np.unique(np.stack([codes, party]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(party)], ["code", "party"])

    return run


def link_alike(similarity: float):
    """Links between the alike lines of each party in sorted rows ``(party, code, id, words)``.

    Every possible pair is compared unless its lines are linked already, so a large group
    of changed copies costs about one comparison a line.
    """

    def joined(lines: Lines, label: np.ndarray, waiting: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not waiting:
            return label
        a, b = (np.concatenate(x) for x in zip(*waiting))
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        near = lines.alike(a, b, similarity)
        return merge(label, a[near], b[near])

    def linked(party: np.ndarray, codes: np.ndarray, ids: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        lines, label = Lines(words), np.arange(len(party))
        start, size = bounds(party)
        rows, step, waiting = label.copy(), 1, []
        while len(rows := rows[rows + step < (start + size)[rows]]):
            rows = rows[~too_long(codes[rows], codes[rows + step], similarity)]
            a = rows[label[rows] != label[rows + step]]
            a = a[maybe_alike(codes[a], codes[a + step], similarity)]
            waiting.append((a, a + step))
            if step & (step - 1) == 0 or sum(len(x) for x, _ in waiting) >= PAIRS_AT_ONCE:
                label, waiting = joined(lines, label, waiting), []
                # leave out parties that are linked throughout
                whole = np.logical_and.reduceat(label == start, np.unique(start))
                rows = rows[~np.repeat(whole, size[np.unique(start)])[rows]]
            step += 1
        label = joined(lines, label, waiting)
        moved = label != np.arange(len(party))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in sorted_shards(batches):
            yield linked(*columns)

    return run


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines to drop from every document: ``doc_id``, ``n_lines``, ``n_dropped``, ``dropped`` (line numbers from 0).

    Lines are linked when their words - letters and digits, A-Z lower-cased - are
    equal, or when at most ``1 - similarity`` of the longer line's words must change.
    Of each connected group the first line of the smallest ``doc_id`` stays.
    Lines without words are linked when their characters are equal; blank lines always
    stay.  Null texts have no lines; rows that repeat a ``doc_id`` are one document with
    the lines of all.
    """
    if not 0.75 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.75 and 1: less alike lines may share no pair of words")
    signed = materialize(signed_lines(documents))
    different = signed.groupBy("code", "digest").agg(F.min(F.struct("doc_id", "line")).alias("first"), (F.count(F.lit(1)) > 1).alias("repeated"))
    lines, _ = index_rows(materialize(different), out="id")
    pairs = signed.select("digest", "code", "words").mapInArrow(rare_pairs(word_counts(signed), similarity), "pair int, code long")
    near = pairs.repartition("pair").sortWithinPartitions("pair", "code").mapInArrow(with_partners(similarity), "code long, party long")
    same_code = lines.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND code != 0").select("code", F.col("code").alias("party"))
    parties = near.union(same_code).groupBy("code").agg(F.collect_set("party").alias("parties"))
    candidates = materialize(parties.join(lines.drop("repeated"), "code"))
    # words are fetched from each candidate's first occurrence; repeated documents may hold it twice
    first = signed.join(candidates, ["code", "digest"]).where(F.struct("doc_id", "line").eqNullSafe(F.col("first")))
    worded = first.dropDuplicates(["id"]).select(F.explode("parties").alias("party"), "code", "id", "words")
    links = worded.repartition("party").sortWithinPartitions("party", "code").mapInArrow(link_alike(similarity), "a long, b long")
    groups = connected_components(links)
    grouped = lines.join(groups, F.col("id") == F.col("node"), "left").where("repeated OR component IS NOT NULL")
    grouped = materialize(grouped.select("code", "digest", "first", "component"))
    kept = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("kept"))
    decided = materialize(grouped.join(kept, "component", "left").select("code", "digest", F.coalesce("kept", "first").alias("kept")))
    dropped = (
        signed.select("doc_id", "line", "code", "digest")
        .join(decided, ["code", "digest"])
        .where(~F.struct("doc_id", "line").eqNullSafe(F.col("kept")))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("line")).alias("dropped"))
        .withColumnRenamed("doc_id", "id")
    )
    count = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    counted = documents.select("doc_id", count.cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return counted.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "n_lines", F.size(F.coalesce("dropped", none)).cast("long").alias("n_dropped"), F.coalesce("dropped", none).alias("dropped")
    )
