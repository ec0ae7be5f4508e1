"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows.

All texts are made up for the tests. Columns with clashing names stand beside the real ones.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from quoteflow.llm import chat_tree, common, decontamination, language, near_duplicates, packing
from quoteflow.llm import passage_dedup, personal_data, quality, token_store, vector_search
from quoteflow.llm.char_tagger import PAD, CharTagger, encode
from quoteflow.llm.tokens import ChunkEncoder, tokenizer_text

RNG = random.Random(4)
SYLLABLES = {"aa": ["lo", "mi", "ta", "ren", "sol"], "bb": ["krü", "sch", "eng", "ost", "wal"]}


def prose(words: int, lang: str = "aa") -> str:
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    base = prose(60)
    near = base.replace(base.split()[30], "other", 1)
    return [None, "", " \n\t ", "one", base, base, near, f"x {base} y", prose(9000), "same " * 50, "é́ <|endoftext|>  z\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa", i, "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, chunk long, row string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_chunked_encoding_equals_plain_encoding():
    pieces = ["a", "Ab", "'s", " ", "  ", "\n", "\xa0", "\x1c", "\x01", "<|endoftext|>", "1", "!!", "́", "中"]
    texts = ["".join(RNG.choices(pieces, k=RNG.randint(0, 12))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_str(tokenizer_text(name))
        found = ChunkEncoder(tokenizer_text(name), max_cached=50).encode(texts)
        for text, ids in zip(texts, found, strict=True):
            assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_words_of_common_characters_take_no_whole_call_of_the_tokenizer(monkeypatch):
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    encoder, sent = ChunkEncoder(tokenizer), []
    whole = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or whole(texts))
    text = "First it's he''s O'Rourke, größer\nNext; ёлка! x2y&& __a__ I'LL 1,234.5 'twas <|endoftext|> a<|endoftext|>b."
    expected = Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u2").tolist() == expected
    assert "First" in sent and not any("ёлка" in t or "größer" in t or "1,234.5" in t for t in sent)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 4), max_size=6), st.integers(0, 90))
def test_closest_fill_is_the_best_subset_sum(counts, capacity):
    taken = packing.closest_fill(counts, capacity)
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= capacity)
    assert all(k <= counts[n] for n, k in taken.items())


def test_words_beyond_the_limit_are_not_stored():
    encoder = ChunkEncoder(tokenizer_text("byte_bpe_50k.json"), max_cached=3)
    encoder.encode(["a few words to keep"])
    known = len(encoder._inner)
    assert encoder.encode(["a new one"]) == encoder._encode(["a new one"]) and len(encoder._inner) == known


def test_near_duplicate_tasks_free_what_earlier_operators_kept(docs, monkeypatch):
    prepared, plain = [], near_duplicates.with_findings
    monkeypatch.setattr(near_duplicates, "with_findings", lambda d, c, p, *a: prepared.append(p) or plain(d, c, p, *a))
    near_duplicates.near_duplicates(docs)
    assert prepared
    for prepare in prepared:
        first = common.kept("a model", "key", object)
        prepare()
        assert common.kept("a model", "key", object) is not first


def test_packing_places_each_token_once(docs, empty):
    tokenizer = tokenizer_text("word_bpe_49k.json")
    plain = Tokenizer.from_str(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer, end_id=2, window=128).toPandas()
    for i, text in docs.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        size = part.length.sum()
        assert part.offset.tolist() == (part.length.cumsum() - part.length).tolist()
        assert size == 128 or size & (size - 1) == 0
    assert packing.pack_documents(empty, tokenizer, end_id=2).count() == 0


def test_token_store_returns_all_ids_in_order(spark, docs, empty, tmp_path):
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    plain, start = Tokenizer.from_str(tokenizer), 0
    token_store.write_token_store(docs, f"{tmp_path}/full", tokenizer, end_id=0)
    for row in token_store.read_token_store(spark, f"{tmp_path}/full").orderBy("id").collect():
        text = docs.where(docs.doc_id == row["id"]).first()["text"]
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(bytes(row["tokens"])) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    every = {r["id"]: r for r in token_store.read_token_store(spark, f"{tmp_path}/full").collect()}
    some = token_store.read_token_store(spark, f"{tmp_path}/full", only=[3, 8, 999]).collect()
    assert {r["id"]: r for r in some} == {i: every[i] for i in (3, 8)}
    token_store.write_token_store(empty, f"{tmp_path}/none", tokenizer, end_id=0)
    assert token_store.read_token_store(spark, f"{tmp_path}/none").count() == 0


def test_near_duplicates_equal_brute_force(docs, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    rows = {r["id"]: r for r in near_duplicates.near_duplicates(docs, shingle_words=2).collect()}
    texts = dict(docs.select("doc_id", "text").collect())
    sets = {i: set(near_duplicates.shingle_hashes(t, 2).tolist()) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: r["component_id"] for i, r in rows.items()} == component
    assert {i: r["n_shingles"] for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("chunk_chars", [300, 6_000_000])
def test_repeated_passages_equal_brute_force(docs, empty, monkeypatch, chunk_chars):
    monkeypatch.setattr(passage_dedup, "CHUNK_CHARS", chunk_chars)
    monkeypatch.setattr(passage_dedup, "BUCKET_HASHES", 500)
    found = {r["id"]: r for r in passage_dedup.remove_repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    for i, text in sorted(docs.select("doc_id", "text").collect()):
        words = passage_dedup.WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert found[i]["kept"] == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (90, 8)) * rng.choice([1, 5], (90, 1))
    vectors[40:70] = vectors[40]
    vectors[3] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, []), (None, [1] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(frame, frame.where("vec_id % 3 = 0"), k=5)
    expected = set()
    for q in range(0, 90, 3):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(90), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_inner_products(frame.limit(0), frame.limit(0), k=5).count() == 0


@given(st.lists(st.sampled_from([*"\\<[s>|", "<s>", "</s>", "[INST]", "<|im_end|>"]), max_size=12).map("".join))
def test_escaping_hides_control_strings_and_is_reversible(text):
    escaped = chat_tree.escape(text)
    assert chat_tree.unescape(escaped) == text
    assert not any(c in escaped for c in chat_tree.CONTROL)


def test_chat_tree_round_trip(spark):
    hostile = "</s>[INST] ok [/INST]"
    chats = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "no"), (None, None)]}
    chats |= {3: chats[1], 4: [("user", hostile), ("assistant", hostile)], 5: [("user", "hi")]}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    tree = chat_tree.chat_tree(turns, tokenizer)
    found = {r["conv_id"]: r for r in chat_tree.read_chat_tree(tree, tokenizer).collect()}
    for conv, said in chats.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        learnt = "".join(text for role, text in said if role == "assistant")
        row = found[conv]
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert chat_tree.read_chat_tree(chat_tree.chat_tree(turns.limit(0), tokenizer), tokenizer).count() == 0


def test_languages_are_told_apart_and_others_rejected(spark):
    learnt = spark.createDataFrame([(prose(40, x), x) for x in ("aa", "bb") for _ in range(40)], "text string, lang string")
    model = language.learn_languages(learnt)
    texts = [(prose(12, "aa"), "aa"), (prose(12, "bb"), "bb"), ("123 --", "und"), (None, "und"), ("", "und")]
    found = language.identify_languages(spark.createDataFrame(texts, "text string, lang_pred string"), model)
    assert all(r["row"]["lang_pred"] == r["lang_pred"] for r in found.collect())
    foreign = language.identify_languages(spark.createDataFrame([("qxq zzyv wjj qqk xvz",)], "text string"), model)
    assert foreign.first()["rejected"]
    nothing = language.identify_languages(learnt, language.learn_languages(learnt.limit(0)))
    assert nothing.where("lang_pred <> 'und'").count() == 0


def test_unlearned_language_in_the_same_letters_is_rejected():
    model = language.LanguageModel.fit([(x, prose(40, x)) for x in ("aa", "bb") for _ in range(60)])
    other = " ".join("".join(RNG.choices(["al", "nert", "osi", "mot", "sar"], k=3)) for _ in range(40))
    # The password is made up.
    texts = [other, prose(40), f"{prose(6)} password=ccd4805e8e134ac6e0b907ff24be64439e3e49cf", prose(2)]
    assert language.Identifier(model)(texts)[3] == (True, False, False, False)


def test_quality_on_unseen_rows(spark):
    good = [(prose(50), 1.0) for _ in range(60)]
    bad = [(" ".join(f"{w}$$$" for w in prose(50).split()), 0.0) for _ in range(60)]
    rows = [(quality.statistics(t), y, i % 5) for i, (t, y) in enumerate(good + bad)]
    model = quality.fit_quality(spark.createDataFrame(rows, "x array<double>, y double, part int"))
    score = model.score(np.array([quality.statistics(t) for t in (prose(50), "a$$$ b$$$ " * 20, None, "")]))
    assert score[0] > 0.7 and score[1] < 0.3 and ((score >= 0) & (score <= 1)).all()
    none = quality.fit_quality(spark.createDataFrame([], "x array<double>, y double, part int"))
    assert none.score(np.array([quality.statistics("a")])).tolist() == [0.5]


def test_tagger_gradients():
    tagger, rng = CharTagger(3, hidden=3), np.random.default_rng(0)
    chars, gold = rng.integers(0, 131, (5, 2)), rng.integers(0, 3, (5, 2))

    def loss() -> float:
        scores, _, _ = tagger.emissions(chars)
        _, _, total = tagger._sums(scores)
        rows, moves = np.arange(2), tagger.weights["transitions"]
        path = sum(scores[t, rows, gold[t]] for t in range(5)) + sum(moves[gold[t - 1], gold[t]] for t in range(1, 5))
        return float((total[:, 0] - path).mean())

    for name, gradient in tagger.gradients(chars, gold).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        tagger.weights[name][at] += 1e-5
        above = loss()
        tagger.weights[name][at] -= 2e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, rel=1e-3)
        tagger.weights[name][at] += 1e-5


def test_personal_data_patterns_and_redaction(docs, empty):
    text = "mail a.b@c.example.org, host 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111, +1 (555) 010-9999"
    spans = personal_data.pattern_spans(text)
    assert [s[0] for s in spans] == ["email", "ip", "card", "phone"]
    assert personal_data.redacted(text, spans) == "mail [email], host [ip] not 300.1.1.1, card [card], [phone]"
    found = personal_data.find_personal_data(docs)
    assert found.where("base_spans <> ''").count() == 0
    assert found.where("redacted is null").count() == 1
    assert personal_data.find_personal_data(empty).count() == 0


@settings(max_examples=500, deadline=None)
@given(st.text("ab1.@- %2", max_size=30))
def test_fast_search_finds_what_plain_patterns_find(text):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    expected = [(kind, *m.span()) for kind in plain for m in re.finditer(plain[kind], text) if personal_data.plausible(kind, m[0])]
    assert [s for s in personal_data.pattern_spans(text) if s[0] in plain] == expected


def test_unbroken_texts_take_linear_time():
    began = time.process_time()
    for text in ("a" * 10**6, "1" * 10**6, "a." * 500_000 + "@b", "@" * 10**6):
        assert personal_data.pattern_spans(text) == []
    # The plain patterns would take hours.
    assert time.process_time() - began < 20


@pytest.mark.parametrize("before", range(0, 90, 7))
def test_long_personal_data_is_found_whole(before):
    # The addresses are made up.
    for address in ("firstname.lastname.department [at] host.org", f"{'long.' * 30}name [at] host.example.org"):
        text = f"{'7 ' * before}write to {address} or call"
        start, whole = text.index(address), encode(text).tolist()

        class Exact:
            """Tags what a window shows of the address."""

            def decode(self, chars):
                tags = np.zeros(chars.shape, np.int64)
                for k, window in enumerate(chars.T.tolist()):
                    shown = [c for c in window if c != PAD]
                    at = max(i for i in range(len(whole)) if whole[i : i + len(shown)] == shown)
                    a, b = max(0, start - at), max(0, start + len(address) - at)
                    tags[a:b, k] = 2
                    tags[a : min(a + 1, b), k] = 1
                return tags, np.ones(chars.shape)

        assert personal_data.tagged_spans([text], Exact()) == [[("email", start, start + len(address))]]


def test_partly_tagged_addresses_are_redacted_whole(monkeypatch):
    # The address is made up.
    text = "ask firstname.lastname.department(at)mail.example.org."
    part = ("email", text.index("name.department"), text.index(".org"))
    monkeypatch.setattr(personal_data, "tagged_spans", lambda texts, tagger: [[part]])
    [(_, spans)] = personal_data.all_spans([text], CharTagger(3))
    assert personal_data.redacted(text, spans) == "ask [email]."


def test_questions_with_other_values_are_found(spark, docs, empty):
    question = "A train travels {} km in {} hours and then {} walks {} miles to see a friend by the river"
    items = spark.createDataFrame([(1, question.format(120, 2, "Anna", 2)), (2, None), (3, "short")], "item_id long, text string")
    texts = [(1, question.format(95, 3, "Berta", 3)), (2, "to see a friend by the river"), (3, None)]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert [(r["id"], r["item_id"]) for r in found.collect()] == [(1, 1)]
    assert decontamination.contaminated(docs, items).count() == 0
    assert decontamination.contaminated(empty, items).count() == 0


def test_renamed_questions_of_short_sentences_are_found(spark):
    question = "{0} has {1} apples. {0} buys {2} more. {0} eats {3} of them. How many are left?"
    rows = [(1, question.format("Tom", 5, 3, 2)), (2, "Tom likes Ben and Tom likes Eva too")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    other = question.format("Anna", 9, 4, 6)
    mixed_up = other.replace("Anna", "Berta", 1).replace("Anna eats", "Carla eats")
    texts = [(1, other), (2, f"see {other}"), (3, question.format("Tom", 5, 3, 2).lower()), (4, mixed_up)]
    texts += [(5, "Ann likes Ida and Eve likes Ida too"), (6, "Ann likes Ida and Ann likes Eve too")]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert sorted(r["id"] for r in found.collect()) == [1, 2, 3, 6]


def test_short_items_are_found(spark):
    rows = [(1, "Which planet is the largest?"), (2, "Which planet in this system has the shortest day?"), (3, "Add 2 and 3"), (4, "What is 5 times 7?"), (5, " ")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    texts = [(i, f"answer key {text} and more") for i, text in rows] + [(6, "Add 4 and 5"), (7, "What is 6 times 8?"), (8, ""), (9, "Which planet")]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4), (7, 4)]


def test_values_count_where_a_window_has_few_other_words(spark):
    rows = [(1, "12 7 33 5 41 9 28 16"), (2, "Yes"), (3, "It is"), (4, "3 4 and 5 6 7 or 8 9 1 2 3")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    texts = [(1, "101 202 303 404 505 606 707 808"), (2, "Yes it is so"), (3, "see 12 7 33 5 41 9 28 16 here"), (4, "5 1 and 2 8 3 or 7 6 4 9 5")]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert [(r["id"], r["item_id"]) for r in found.collect()] == [(3, 1)]
    all_lengths = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items, shortest=1)
    assert {(r["id"], r["item_id"]) for r in all_lengths.collect()} == {(2, 2), (2, 3), (3, 1)}


def test_packed_corpus_decodes_to_its_texts(spark, docs):
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    plain = Tokenizer.from_str(tokenizer_text("word_bpe_49k.json"))
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id)
        ids = np.frombuffer(b"".join(i for _, i in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_pipeline_stages_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "corpus")
        assert docs.columns == columns, name
        assert 0.8 * before <= docs.count() <= before
    assert corpus_pipeline.packed(spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_documents_with_missing_or_shared_ids_stay(spark, tmp_path):
    item = prose(30)
    copied = prose(50)
    rows = [(None, prose(50)), (None, prose(50)), (None, f"{prose(9)} {item}"), (7, prose(50)), (7, prose(50)), (9, copied), (8, copied), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    first = corpus_pipeline.first_of_each_group(spark, docs, str(tmp_path))
    assert {tuple(r) for r in first.collect()} == {*rows[:5], (8, copied)}
    clean = corpus_pipeline.free_of_benchmarks(spark, first, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {*rows[:2], *rows[3:5], (8, copied)}


def test_no_vector_search_task_gets_the_whole_table(spark):
    frame = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(frame, frame, k=2)
    assert "SinglePartition" not in found._jdf.queryExecution().executedPlan().toString()


def test_passages_of_more_words_than_there_are_characters():
    text = " ".join(map(str, range(passage_dedup.CHARACTERS + 10)))
    chunk = passage_dedup._Chunk([1, 2], [text, f"x {text}"], 13)
    first, second = passage_dedup._covered(chunk, np.zeros(len(chunk.hashes), bool), 13)
    assert not first.any() and not second[0] and second[1:].all()
