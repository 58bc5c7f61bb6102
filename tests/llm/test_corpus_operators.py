"""Corpus operators against brute force on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm import simhash_dedup
from ledgermatch.llm.components import connected_components
from ledgermatch.llm.decontamination import drop_contaminated, find_test_passages
from ledgermatch.llm.exact_dedup import exact_duplicate_groups
from ledgermatch.llm.language_id import identify_languages, train_languages
from ledgermatch.llm.line_dedup import Lines, edit_distance, repeated_lines, signed_lines, word_counts
from ledgermatch.llm.mixing import mix_sources, mixed_documents
from ledgermatch.llm.secret_scan import find_secrets
from ledgermatch.llm.sharding import assign_shards, hilbert_index, shard_documents
from ledgermatch.llm.simhash_dedup import drop_near_duplicates, fingerprint, near_duplicate_groups
from ledgermatch.llm.token_counts import TokenCounter, count_tokens
from ledgermatch.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

# The last columns clash with names that the operators produce.
SCHEMA = "doc_id long, text string, lang string, source string, score double, shard int, component_id long, size long"
WORDS = "the of and river stone cloud paper green quiet lamp seven window bread north salt glass wheel".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [
        None, "", " \n\t ", "word", "Word", "two words", prose(1, 40), prose(1, 40), prose(1, 40).upper(),
        prose(1, 40) + " end", prose(2, 3000), prose(2, 3000) + " x", "naïve café 日本語 \x1c é", prose(3, 12) + "\n" + prose(4, 30),
        "Other " + prose(4, 30) + "\n" + prose(5, 9),
    ]
    rows = [(i, t, ["en", None, "fr"][i % 3], ["b", "a", None][i % 3], 0.5, 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[6], (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, documents, empty):
    rows = [(i, prose(i // 4, 300) + f" tail{i % 4}") for i in range(60)]
    many = spark.createDataFrame(rows, "doc_id long, text string")
    for frame in (documents, many):
        codes = [(i, fingerprint((t or "").encode(), 4) & (2**64 - 1)) for i, t in texts_of(frame)]
        group = {c: {c} for _, c in codes}
        for a in list(group):
            for b in list(group):
                if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                    group[a] |= group[b]
                    for c in group[b]:
                        group[c] = group[a]
        least = {c: min((i for i, k in codes if k in group[c] and i is not None), default=None) for _, c in codes}
        found = near_duplicate_groups(frame, 4, 4).collect()
        assert sorted(map(str, found)) == sorted(
            f"Row(doc_id={i}, fingerprint='{c:016x}', component_id={least[c]})" for i, c in codes
        )
    assert near_duplicate_groups(empty).count() == 0
    kept = drop_near_duplicates(many, 4, 4)
    assert kept.columns == many.columns and kept.count() == len({r.component_id for r in found})


def test_shards_larger_than_a_part_stay_whole(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "HASHES_AT_ONCE", 4)
    shard, code = np.repeat([1, 2, 3], [3, 40, 2]), np.r_[1 << np.arange(3) * 9, np.arange(40), 5, 5 << 40]
    columns = [pa.array(x.astype(np.int64)) for x in (shard, code, np.arange(45))]
    for rows in (columns, [c[3:43] for c in columns]):
        batches = pa.Table.from_arrays(rows, ["shard", "code", "node"]).to_batches(max_chunksize=3)
        parts = list(simhash_dedup.sorted_shards(iter(batches)))
        assert all(len(p[0]) for p in parts) and np.concatenate([p[2] for p in parts]).tolist() == rows[2].to_pylist()
        links = [x for b in simhash_dedup.link_shards(1)(iter(batches)) for x in b.to_pylist()]
        assert {x["a"] for x in links if x["b"] == 3} == set(range(4, 43))


def test_mix_meets_targets_and_repeats(spark, documents, empty):
    rows = [(i, prose(i, 5 + i % 90), "abc"[i * i % 3]) for i in range(6000)]
    big = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(big).withColumn("rest", F.col("taken") % F.greatest("size", F.lit(1)))
    first = {r.doc_id: r.taken for r in mix.collect()}
    assert first == {r.doc_id: r.taken for r in mix_sources(big.repartition(7)).collect()}
    assert mix.where("rest != 0 OR taken > 2 * size").count() == 0
    totals = mix.groupBy("target").agg(F.sum("taken").alias("taken"), F.first("source_size").alias("of")).collect()
    assert all(abs(r.taken / r.target - 1) < 0.01 and r.target <= 2 * r.of + 1e-6 for r in totals)
    assert mix_sources(documents).count() == documents.count() and mix_sources(empty).count() == 0
    assert mixed_documents(documents).columns == documents.columns


def test_exact_duplicates_equal_hashing(documents, empty):
    found = exact_duplicate_groups(documents).collect()
    digests = [(i, hashlib.sha256((t or "").encode().lower()).hexdigest()) for i, t in texts_of(documents)]
    for row in found:
        ids = [i for i, d in digests if d == row.text_sha256]
        assert (row.keep_id, row.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in found) == len({d for _, d in digests}) and len(found) == len(digests)
    assert exact_duplicate_groups(empty).count() == 0


def brute_passages(text, items, window=10):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = words_of(text), set(), set()
    for item, phrase in items:
        p = words_of(phrase)
        for k in range(max(len(p) - window, 0) + 1 if p else 0):
            part = p[k : k + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    names.add(str(item))
    return len(words), len(hit), len(names)


@pytest.mark.parametrize("block", [1 << 25, 40])
def test_test_passages_equal_scanning(spark, documents, empty, monkeypatch, block):
    monkeypatch.setattr("ledgermatch.llm.decontamination.BLOCK_BYTES", block)
    items = [(1, prose(1, 25)), (2, "river stone"), (3, None), (4, ""), (5, prose(2, 400)[500:900]), (5, "日本語 é")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_test_passages(documents, benchmark).collect()
    expected = [(i, *brute_passages(t, items)) for i, t in texts_of(documents)]
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in found))) == sorted(map(str, expected))
    clean = {i for i, _, hit, _ in expected if not hit}
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == clean
    assert find_test_passages(empty, benchmark).count() == 0


def test_languages_and_toxicity_on_held_out_texts(spark, documents, empty):
    # Made-up languages and insults: letters and stems that only one class uses.
    rng = random.Random(5)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(i, make(("abcde", "defgh", "ijklé")[i % 3], 40) + " grobian" * (i % 4 == 0), ("x", "y", "z")[i % 3]) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = train_languages(frame.where("doc_id < 400"))
    right = identify_languages(frame.where("doc_id >= 400"), languages).join(frame, "doc_id")
    assert right.where("lang_pred = lang").count() >= 195
    none = identify_languages(documents.where("text IS NULL OR trim(text) = ''"), languages)
    assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity(frame, labels)
    scored = score_toxicity(frame.where("doc_id >= 400"), model)
    assert scored.where((F.col("score") >= 0.5) == (F.col("doc_id") % 4 == 0)).count() >= 195
    assert score_toxicity(documents, model).count() == documents.count()
    assert drop_toxic(documents, model).columns == documents.columns
    assert train_toxicity(empty, labels.limit(0)).score("text") >= 0
    assert identify_languages(documents, train_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_token_counts_equal_the_tokenizer(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, counter = Tokenizer.from_file(path), TokenCounter(definition)
    expected = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    parts, rng = [" ", " ", "  ", "\n", "\t", "\x1c", "\xa0", "a", "é", "²", "12", "'s", ".", "<|endoftext|>", "日本", " the"], random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert counter.count(text) == expected(text), text
    rows = count_tokens(documents, definition, 1024).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(expected(t) for _, t in texts_of(documents))


def test_shards_are_even_and_follow_the_curve(documents, empty):
    grid = np.stack([a.ravel() for a in np.meshgrid(*[np.arange(8)] * 3, indexing="ij")])
    walk = grid[:, np.argsort(hilbert_index(grid, 3))]
    assert (np.abs(np.diff(walk)).sum(axis=0) == 1).all()
    for n in (1, 4, 40):
        placed = assign_shards(documents, n).collect()
        slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in {r.shard for r in placed}}
        assert all(v == list(range(len(v))) for v in slots.values())
        sizes = [len(slots.get(s, [])) for s in range(n)]
        assert sum(sizes) == documents.count() and max(sizes) - min(sizes) <= 1
    laid_out = shard_documents(documents, 4)
    assert set(laid_out.columns) == set(documents.columns) and laid_out.count() == documents.count()
    assert assign_shards(empty, 4).count() == shard_documents(empty, 4).count() == 0


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randint(0, 70)) for _ in range(2))
        assert edit_distance(a, b) == slow_distance(a, b)


def test_pairs_of_lines_compared_together_equal_the_full_table():
    rng, lines = random.Random(5), []
    for size in [0, 1, 4, 5, 9, 20, 57, 130] * 12:
        words = rng.choices(range(rng.choice([3, 60_000])), k=size)
        for _ in range(3):
            lines.append(list(words))
            for _ in range(rng.randint(0, size // 8 + 1)):
                at = rng.randint(0, len(words))
                words[at : at + rng.randint(0, 1)] = rng.choices(range(60_000), k=rng.randint(0, 1))
    a, b = np.array([(i, j) for i in range(len(lines)) for j in range(i + 1, min(i + 4, len(lines)))]).T
    found = Lines([np.array(words, "<u2").tobytes() for words in lines]).alike(a, b, 0.8)
    longest = [max(len(lines[i]), len(lines[j])) for i, j in zip(a, b)]
    assert found.tolist() == [slow_distance(lines[i], lines[j]) <= n * 0.2 + 1e-9 for i, j, n in zip(a, b, longest)]
    assert 50 < found.sum() < len(found) - 50


def brute_lines(texts, similarity=0.8):
    """Lines to drop per document, from comparing every line with every other."""
    lines = {}
    for doc_id, text in texts:
        for n, line in enumerate((text or "").split("\n")):
            if line.strip():
                lines[doc_id, n] = re.findall(r"[^\W_]+", line.lower()) or [line.strip()]
    label = {k: k for k in lines}
    for a, words in lines.items():
        for b, more in lines.items():
            if a < b and label[a] != label[b] and slow_distance(words, more) <= max(len(words), len(more)) * (1 - similarity) + 1e-9:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: sorted(n for d, n in lines if d == i and label[d, n] != (d, n)) for i, _ in texts}


def test_lines_keep_one_of_each_group(spark, documents, empty):
    dropped = {r.doc_id: r.dropped for r in repeated_lines(documents).collect()}
    assert dropped[7] == [0] and dropped[8] == [0] and dropped[9] == [0] and dropped[6] == []
    assert dropped[0] == [] and dropped[3] == []
    assert repeated_lines(empty).count() == 0
    # the same words in another order aren't alike; only some of the orders are near each other
    rng, texts = random.Random(8), []
    for i in range(60):
        words = [f"{w}{i // 12}" for w in WORDS]
        order = words if i % 3 else words[::-1]
        a, b = rng.randrange(16), rng.randrange(16)
        order[a], order[b] = order[b], order[a]
        texts.append((i, " ".join(order) + "\n" + prose(i % 20, 60) + " end" * (i % 2) + "\nshort line"))
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.dropped for r in repeated_lines(frame).collect()}
    assert found == brute_lines(texts) and 60 < sum(map(len, found.values())) < 175


def test_changed_lines_of_any_length_are_found(spark):
    rng, texts = random.Random(4), []
    for i in range(150):
        words = prose(i // 3, 4 + i // 3 % 27).split()
        for _ in range(rng.randint(0, len(words) // 5 + 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choices(["new", "river", "salt"], k=rng.randint(0, 1))
        texts.append((i, " ".join(words)))
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.dropped for r in repeated_lines(frame).collect()} == brute_lines(texts)


def test_words_of_whole_lines_are_counted(spark):
    frame = spark.createDataFrame([(i, "river " * 300 + "salt") for i in range(3)], "doc_id long, text string").repartition(2)
    assert sorted(word_counts(signed_lines(frame)))[-2:] == [3, 900]


def test_short_lines_repeat_exactly(spark):
    texts = [(1, "All rights reserved\n\n---\n本日は晴天なり。"), (2, "all rights reserved.\n\n---\n===\n本日は晴天なり。")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in repeated_lines(frame).collect()} == {1: [], 2: [0, 2, 4]}


def test_secrets_equal_regular_expressions_and_link_parts(spark, documents, empty):
    # Made-up credentials.
    key, far = "AKIA" + "Q7" * 8, " filler" * 80
    opaque = "aB3" * 9
    texts = [
        f"é {key} password=token:abcdefgh secret: 'hunter22'", f"API_KEY=abc {'0f' * 12}", f"{key}X {'f' * 23}",
        f"user=alice {opaque} https://db.example.org/x", f"user=alice {far} {opaque} {far} https://db.example.org/x", f"{opaque} alone",
        f"aws_access_key_id = {key}\naws_secret_access_key = {'wJa/1rXUt+' * 4}", f"login: alice {opaque} {far} https://db.example.org/x",
        f"{opaque} https://db.example.org/x", f"login: alice {'k' * 45}7Q",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    found = {r.doc_id: r for r in find_secrets(frame).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), n, k, m.end()) for n, (k, p, g, least) in enumerate(patterns) for m in re.finditer(p, text) if len(m[g]) >= least]
        listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
    assert [s.split(":")[0] for s in found[3].spans.split(",")] == ["identifier", "opaque", "endpoint"]
    assert found[4].spans == found[5].spans == ""
    assert [s.split(":")[0] for s in found[6].spans.split(",")] == ["access", "opaque"]
    assert [s.split(":")[0] for s in found[7].spans.split(",")] == ["identifier", "opaque"]
    assert found[8].spans == ""
    assert [s.split(":")[0] for s in found[9].spans.split(",")] == ["identifier", "opaque"]
    assert find_secrets(documents).count() == documents.count() and find_secrets(empty).count() == 0
