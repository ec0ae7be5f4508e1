"""Ranked search, token counts and the dataset manifest against plain Python versions.

All texts are made up for the tests. Columns with clashing names stand beside the real ones.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm import lexical_search, manifest, token_counts
from quoteflow.llm.tokens import tokenizer_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = str.maketrans(UPPER, UPPER.lower())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    letters = " \n\t\x1c\x85\xa0aB1,'s漢é \r-"
    texts = [None, "", " ", "Solo", "a b " * 3000, "x<|endoftext|>  y", "ab" * 20_000, "İ ẞ Émile"]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(120)]
    texts += [" ".join(rng.choices(["Red", "fox", "jumps", "over", "42", "dogs"], k=rng.randint(1, 30))) for _ in range(120)]
    langs = [None, "", "aa", "b", "é"]
    # The last language has a single row.
    ids = rng.sample(range(-300, 90_000), len(texts))
    return [(i, rng.choice(langs), "web", len(t or ""), t, "clash") for i, t in zip(ids, texts, strict=True)] + [(10**12, "zz", None, None, "Z", "clash")]


@pytest.fixture(scope="module")
def source_dir(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string, row string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "The red FOX"), (2, None), (3, "unknown words"), (4, "42 42 dogs é"), (4, "fox"), (None, "a b solo")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def expected_ranking(docs: dict, items: list, k: int) -> list:
    def terms(text):
        return TERM.findall((text or "").translate(LOWER_CASE))

    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    out = []
    for item, text in items:
        scores = Counter()
        for term in set(terms(text)):
            holding = [i for i, c in counts.items() if term in c]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
            for i in holding:
                tf, length = counts[i][term], sum(counts[i].values())
                m = 50 + (50 * length * n) // total
                scores[i] += weight * (10**9 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("bucket_rows,batch_chars", [(4096, 20_000_000), (7, 150)])
def test_ranked_search_equals_brute_force(spark, source_dir, rows, monkeypatch, bucket_rows, batch_chars):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(lexical_search, "BATCH_CHARS", batch_chars)
    found = [tuple(r) for r in lexical_search.benchmark_sources(spark, source_dir).collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{source_dir}/benchmark.parquet").collect()]
    expected = expected_ranking({r[0]: r[4] for r in rows}, items, 50)
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_ranked_search_without_rows(spark, source_dir):
    docs, items = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    assert lexical_search.ranked_search(docs.limit(0), items, 5).isEmpty()
    assert lexical_search.ranked_search(docs, items.limit(0), 5).isEmpty()


def test_token_counts_equal_the_tokenizer(spark, source_dir, rows, monkeypatch):
    tokenizer = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    expected = [
        (r[0], len((r[4] or "").encode()), n := len(tokenizer.encode(r[4] or "", add_special_tokens=False)), n > 1024) for r in rows
    ]
    for frequent in (token_counts.FREQUENT, 20):
        monkeypatch.setattr(token_counts, "FREQUENT", frequent)
        found = token_counts.document_token_counts(spark, source_dir)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_token_counts_of_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one"), (7, "two"), (7, "two")], "doc_id int, text string")
    found = token_counts.count_tokens(docs, tokenizer_text("byte_bpe_50k.json"))
    assert sorted((r["id"] or 0, r["n_tokens"]) for r in found.collect()) == [(0, 1), (0, 2), (7, 1), (7, 1)]
    assert token_counts.count_tokens(docs.limit(0), tokenizer_text("byte_bpe_50k.json")).isEmpty()


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top_and_paths(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(at):
            run = digests[place // 8 * 8 :][:8]
            paths[i].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
            at[i] = place // 8
        digests = [sha(*digests[i : i + 8]) for i in range(0, len(digests), 8)]
    return digests[0], paths


def test_manifest_equals_a_plain_tree(spark, source_dir, rows):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots, paths = {}, {}
    for lang in langs:
        group = sorted(r for r in rows if r[1] == lang)
        subroots[lang], found = top_and_paths([leaf_of(r[0], r[2], r[1], r[3], r[4]) for r in group])
        paths.update({r[0]: p for r, p in zip(group, found, strict=True)})
    root, upper = top_and_paths([subroots[lang] for lang in langs])
    expected = []
    for doc_id, lang, source, n_chars, text, _ in rows:
        leaf = digest = leaf_of(doc_id, source, lang, n_chars, text)
        path = paths[doc_id] + upper[langs.index(lang)]
        if zlib.crc32(str(doc_id).encode()) % 3 == 0:
            digest = leaf_of(doc_id, source, lang, n_chars, text and text.translate(LOWER_CASE))
        for left, right in path:
            digest = sha(left, digest, right)
        proof = sha(*[left + right for left, right in path])
        expected.append((doc_id, leaf, subroots[lang], root, proof, digest, digest == root))
    found = manifest.verified_documents(spark, source_dir)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_manifest_with_missing_and_repeated_ids(spark):
    data = [("a", 5, "x"), ("a", 5, "y"), ("a", None, "z"), ("a", 9, "u"), (None, 5, "v")]
    rows = spark.createDataFrame(data, "group string, id int, text string")
    leaves = rows.withColumn("leaf", manifest.leaf_digest(F.col("text")))
    found = manifest.merkle_manifest(leaves).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path")))
    found = {r["text"]: r for r in found.collect()}
    assert {t: r["place"] for t, r in found.items()} == {"z": 0, "x": 1, "y": 1, "u": 2, "v": 0}
    assert [t for t, r in sorted(found.items()) if r["folded"] == r["root"]] == ["u", "v", "z"]
    shuffled = manifest.merkle_manifest(leaves.orderBy(F.desc("text"))).first()["root"]
    assert shuffled == found["x"]["root"]
    other = leaves.where("text <> 'y'").union(leaves.where("text = 'x'"))
    assert manifest.merkle_manifest(other).first()["root"] != shuffled
    assert manifest.merkle_manifest(leaves.limit(0)).isEmpty()
