"""Periodic runs against plain scans of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgermatch.llm import periodic_runs as runs
from ledgermatch.llm.queries import run_digests
from ledgermatch.llm.word_grammar import WordGrammar

SCHEMA = "doc_id long, text string, runs int, r string, collapsed long"  # the last columns clash with the operator's own


def scanned(words: list, least: int, exponent: int) -> list[tuple[int, int, int]]:
    """Runs by following every period through the whole text; the first period to find a stretch is its smallest."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i + p == len(words) or words[i] != words[i + p]:
                if i + p - start >= max(least, exponent * p):
                    found.setdefault((start, i + p - start), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(seed: int) -> list[int]:
    draw = random.Random(seed)
    words: list[int] = []
    while len(words) < draw.randrange(150):
        unit = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 9))]
        words += unit * draw.randrange(1, 9) + unit[: draw.randrange(len(unit) + 1)] + [draw.randrange(30)] * draw.randrange(3)
    return words


@pytest.mark.parametrize("exponent,points", [(4, 1 << 20), (4, 40), (2, 40), (3, 1 << 20)])
def test_runs_equal_a_scan_of_every_period(monkeypatch, exponent, points):
    monkeypatch.setattr(runs, "POINTS_AT_ONCE", points)
    texts = [made_up(i) for i in range(200)]
    text, *rest = runs.find_runs([np.array(t, np.int64) for t in texts], 6, exponent)
    found = list(zip(text.tolist(), *(r.tolist() for r in rest)))
    assert found == [(i, *r) for i, t in enumerate(texts) for r in scanned(t, 6, exponent)]


def test_grammar_extends_as_far_as_words_agree():
    words = np.array([90, *made_up(3), *made_up(5) * 3, 91])
    grammar, inner = WordGrammar(words), np.arange(1, len(words) - 1)
    a, b = (x.ravel() for x in np.meshgrid(inner, inner))
    a, b = a[a != b], b[a != b]
    for way in (1, -1):
        plain = []
        for x, y in zip(a.tolist(), b.tolist()):
            n = 0
            while words[x + way * n] == words[y + way * n]:
                n += 1
            plain.append(n)
        assert grammar.extent(a, b, way).tolist() == plain


def test_documents_keep_one_period_of_each_run(spark):
    texts = [None, "", " \n ", "a " * 5, "a " * 6, "x\ty\x0bz " * 4 + "x end", "é\xa0b " * 9, "new line\n" * 30_000, " ".join(map(str, range(5000)))]
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)] + [(None, texts[5], None, None, None), (4, texts[4], None, None, None)]
    found = runs.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = []
    for i, t, *_ in rows:
        words = (t or "").encode().split()
        own = scanned(words, 6, 4) if len(words) < 100 else [(0, 60_000, 2)] if i == 7 else []
        dropped = {k for s, n, p in own for k in range(s + p, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
        expected.append((i, len(words), own, left))
    assert sorted(str((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)) for r in found) == sorted(map(str, expected))
    assert runs.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_name_the_longest_run(spark):
    import hashlib

    text = "a b " * 4 + "c " * 8 + "d"
    row, none = run_digests(spark.createDataFrame([(1, text, 0, "", 0), (2, None, 0, "", 0)], SCHEMA)).orderBy("doc_id").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(row) == (1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c d"))
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))
