"""Stretches of words that repeat with a short period, as scraped menus and broken generators leave them.

A run with period ``p`` agrees with itself ``p`` words on for at least ``exponent - 1``
periods, so one point of a grid of that width lies in it.  The grids of all periods
together have a harmonic number of points for each word.  Where two words a period apart are
equal, a grammar over the words tells exactly how far the agreement reaches on both
sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.texts import utf8
from ledgermatch.llm.word_grammar import WordGrammar

WORDS_AT_ONCE = 1 << 18  # short texts share one grammar
POINTS_AT_ONCE = 1 << 20
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def grid_points(sizes: np.ndarray, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, word number and period of every point to look at, in parts of about ``POINTS_AT_ONCE``."""
    periods = sizes // exponent
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = period * (exponent - 1)
    points = -(-(sizes[text] - period) // width)
    starts = np.cumsum(points) - points
    cuts = np.searchsorted(starts, np.arange(0, points.sum(), POINTS_AT_ONCE))
    for low, high in zip(cuts, [*cuts[1:], len(text)]):
        of = np.repeat(np.arange(low, high), points[low:high])
        nth = np.arange(len(of)) + starts[low : low + 1] - starts[of]
        yield text[of], nth * width[of], period[of]


def find_runs(texts: list[np.ndarray], least: int, exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and smallest period of each run, ordered by text, start and period."""
    sizes = np.array([len(t) for t in texts])
    # every text stands between two marks that occur once
    marks = np.arange(len(texts) + 1)
    begins = np.cumsum(sizes + 1) - sizes
    words = np.empty(sizes.sum() + len(marks), np.int64)
    words[np.append(begins - 1, len(words) - 1)] = marks
    for begin, text in zip(begins, texts):
        words[begin : begin + len(text)] = text + len(marks)
    grammar = None
    found = [np.empty((4, 0), np.int64)]
    for text, at, period in grid_points(sizes, exponent):
        at = at + begins[text]
        hit = words[at] == words[at + period]
        text, at, period = text[hit], at[hit], period[hit]
        if not len(at):
            continue
        grammar = grammar or WordGrammar(words)
        before = grammar.extent(at - 1, at + period - 1, -1)
        length = before + grammar.extent(at, at + period, 1) + period
        whole = length >= np.maximum(least, exponent * period)
        found.append(np.stack([text, at - before - begins[text], length, period])[:, whole])
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    # multiples of a run's period find the same stretch again
    new = np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))[: runs.shape[1]]
    text, start, length, period = runs[:, new]
    order = np.lexsort([period, start, text])
    return text[order], start[order], length[order], period[order]


def collapse(texts: list[list[bytes]], least: int, exponent: int) -> tuple[list[np.ndarray], list[str]]:
    """Runs of each text as rows of start, length and period, and the text without their repeats."""
    known: dict[bytes, int] = {}
    numbers = [np.fromiter((known.setdefault(w, len(known)) for w in t), np.int64, len(t)) for t in texts]
    text, start, length, period = find_runs(numbers, least, exponent)
    runs = np.split(np.stack([start, length, period], axis=1), np.searchsorted(text, np.arange(1, len(texts))))
    left = []
    for words, own in zip(texts, runs):
        if len(own):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            words = compress(words, np.cumsum(depth) == 0)
        left.append(b" ".join(words).decode())
    return runs, left


def in_parts(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of each text, in parts of about ``WORDS_AT_ONCE`` words; a longer text is a part of its own."""
    part, n = [], 0
    for text in utf8(texts):
        words = (text or b"").split()
        if part and n + len(words) > WORDS_AT_ONCE:
            yield part
            part, n = [], 0
        part.append(words)
        n += len(words)
    if part:
        yield part


def periodic_runs(documents: DataFrame, least_words: int = 6, exponent: int = 4) -> DataFrame:
    """Periodic runs of every text and what is left without them: ``doc_id``, ``n_words``, ``runs``, ``collapsed``.

    Words lie between ASCII white space.  A run is a stretch of at least ``least_words``
    words and ``exponent`` (2 or more) periods that can't be made longer; ``runs`` lists
    ``start`` (from 0), ``length`` and smallest ``period`` by start, then period.
    ``collapsed`` keeps the first period of each run and joins the words by one space.

    One row per input row, also for repeated or null ids; null and empty texts have no
    words and no runs.  Other columns are left out, whatever their names.  A text is
    handled whole by one task, which needs about 200 bytes for each of its words.
    """

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        sizes, runs, left = [], [], []
        for part in in_parts(texts):
            own, rest = collapse(part, least_words, exponent)
            sizes += map(len, part)
            runs += own
            left += rest
        flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
        items = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], fields=list(RUN_TYPE.value_type))
        ends = np.cumsum([0, *map(len, runs)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists, pa.array(left, pa.string())], ["n_words", "runs", "collapsed"])

    return documents.select("doc_id", found("text").alias("r")).select("doc_id", "r.*")
