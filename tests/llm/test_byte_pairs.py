"""Byte-level BPE with DataFrame expressions against tiktoken."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgermatch.llm.byte_pairs import BytePairs, encode_documents, read_ranks
from ledgermatch.llm.token_counts import PRE_TOKEN

SCHEMA = "doc_id long, text string, ids string, decoded int"  # the last columns clash with the operator's own


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as lines:
        return read_ranks(lines)


def made_up_texts() -> list[str | None]:
    letters = random.Random(1)
    ranges = [(32, 127), (9, 14), (0xA0, 0x17F), (0x370, 0x5FF), (0x900, 0x97F), (0x3040, 0x30FF), (0x4E00, 0x4FFF), (0x1F600, 0x1F64F)]
    mixed = ["".join(chr(letters.randrange(*letters.choice(ranges))) for _ in range(60)) for _ in range(150)]
    return mixed + [
        None, "", " ", "  \n\n ", "a", "don't WE'LL I'd", "x" * 700, "<|endoftext|>", "½ ² Ⅷ", "\x1c\x1f", "12345 67",
        "ⱾⰯ ꟁ \U00011f02", "word " * 20_000,
    ]


def test_encodes_and_decodes_as_tiktoken(spark, ranks):
    encoding = tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, texts[3], None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3).persist()
    expected = sorted(str((i, encoding.encode_ordinary(t or ""), (t or "").encode())) for i, t, *_ in rows)
    for coder in (BytePairs(ranks), BytePairs(ranks).learn(documents, words=20)):
        found = [(r.doc_id, r.ids, bytes(r.decoded)) for r in encode_documents(documents, coder).collect()]
        assert sorted(map(str, found)) == expected


def test_no_python_runs_in_the_tasks(spark, ranks):
    documents = spark.createDataFrame([(1, "some words", None, None)], SCHEMA)
    plan = encode_documents(documents, BytePairs(ranks))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], SCHEMA)
    assert encode_documents(empty, BytePairs(ranks).learn(empty)).collect() == []
