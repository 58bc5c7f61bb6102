"""Texts far longer than usual, and odd columns, in classifiers, secret scan and mixing."""

from __future__ import annotations

import random
import time

from ledgermatch.llm.decontamination import drop_contaminated
from ledgermatch.llm.language_id import identify_languages, train_languages
from ledgermatch.llm.mixing import mixed_documents
from ledgermatch.llm.secret_scan import find_secrets
from ledgermatch.llm.simhash_dedup import drop_near_duplicates
from ledgermatch.llm.toxicity import score_toxicity, train_toxicity

ENGLISH = "the river runs through a quiet green valley and the old bridge stands over it".split()
FRENCH = "la rivière coule dans une vallée verte et le vieux pont se dresse au dessus".split()


def text(words: list[str], seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


def test_a_language_with_long_texts_only_is_learned(spark):
    rows = [(i, text(ENGLISH, i, 40), "en") for i in range(20)] + [(100 + i, text(FRENCH, i, 5000), "fr") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(documents)
    tried = [(1, text(FRENCH, 77, 30), None), (2, text(ENGLISH, 78, 30), None), (3, "½ ² Ⅷ", None), (4, "12 __", None), (5, None, None)]
    found = identify_languages(spark.createDataFrame(tried, "doc_id long, text string, lang string"), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["fr", "en", "und", "und", "und"]


def test_long_toxic_texts_are_learned(spark):
    rude = [*ENGLISH, "grumblefool", "snarkwit"]  # made-up insults
    # clean texts of both lengths, so that length alone tells nothing
    rows = [(i, text(ENGLISH, i, [40, 5000][i % 2])) for i in range(80)] + [(100 + i, text(rude, i, 5000)) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows], "doc_id long, toxic int")
    model = train_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    tried = spark.createDataFrame([(1, text(ENGLISH, 905, 5000)), (2, text(rude, 906, 5000))], "doc_id long, text string")
    clean, toxic = (r.score for r in score_toxicity(tried, model).orderBy("doc_id").collect())
    assert clean < 0.5 < toxic


def test_secrets_of_a_long_text_keep_their_places(spark):
    draw = random.Random(4)
    word = lambda: "%032x" % draw.getrandbits(128) if draw.random() < 0.9 else "Zz9" + "%030X" % draw.getrandbits(120)
    long = " ".join(word() for _ in range(60_000))  # 2 MB of made-up hashes and opaque strings
    start = time.monotonic()
    row = find_secrets(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    expected, at = [], 0
    for w in long.split(" "):
        if w == w.lower() and len(w) == 32:
            expected.append(f"hex:{at}:{at + 32}")
        at += len(w) + 1
    assert row.n_hex == len(expected) and [s for s in row.spans.split(",") if s.startswith("hex")] == expected
    assert time.monotonic() - start < 60


def test_mixing_takes_a_column_named_like_its_own(spark):
    rows = [(i, "some words here", "a", 7) for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns and {r.copies for r in mixed.collect()} == {7}


def test_filters_judge_documents_without_ids(spark):
    words = [f"w{i}" for i in range(400)]
    clean, copied, leaked = text(words, 1, 90), text(words, 2, 90), text(words, 3, 90)
    rows = [(None, clean, "a", 7), (4, copied, "a", 7), (None, copied, "a", 7), (None, leaked + " " + clean[:40], "a", 7), (None, None, "a", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row int").repartition(3)
    benchmark = spark.createDataFrame([(1, " ".join(leaked.split()[20:40]))], "item_id long, text string")
    one_each = drop_near_duplicates(documents, 4, 4)
    assert sorted((str(r.doc_id), r.text) for r in one_each.collect() if r.text in (clean, copied)) == [("4", copied), ("None", clean)]
    assert {r.text for r in drop_contaminated(documents, benchmark).collect()} == {clean, copied, None}
    mixed = mixed_documents(documents, weights=(1,), share=2.0)
    assert mixed.columns == documents.columns and {clean, copied} <= {r.text for r in mixed.collect()}
