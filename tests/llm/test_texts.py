"""Text operators against the library they follow, brute force, or round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekit.llm import bpe, chat, decontaminate, html_text, lm_scoring, near_texts, shards

TEXTS = ["", None, "One", "the cat sat on the mat", "The CAT sat on\tthe mat", "a\x1cb \x85 c\xa0d", "ΑΣ σ ẞ İ",
         "it's <|endoftext|> 42% naïve 漢字 🙂", "word " * 5000, " \n\t ", "é é"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, a repeated row, and extra columns named like results."""
    rows = [(i, t, "x", 1.0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")


def test_bpe_equals_the_library(spark, odd_docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r for r in bpe.token_digests(odd_docs).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_bpe_hands_on_many_texts_in_small_pieces():
    vocabulary = bpe.Vocabulary(bpe.read_vocabulary())
    texts = pa.array(["some words " * 10_000, None, ""] * 30)
    pieces = list(bpe._encode_and_decode(iter([texts]), vocabulary))
    assert sum(map(len, pieces)) == len(texts) and max(map(len, pieces)) <= 30
    expected = bpe._encode_batch(texts, bpe.Encoder(vocabulary))
    assert pa.concat_arrays([p.field("ids") for p in pieces]).equals(expected)


def test_bpe_encodes_each_text_once(spark, odd_docs, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    encode = bpe.Encoder.encode

    def counted(self, text):
        seen.add(1)
        return encode(self, text)

    monkeypatch.setattr(bpe.Encoder, "encode", counted)
    bpe.token_digests(odd_docs).write.format("noop").mode("overwrite").save()
    assert seen.value == odd_docs.count()


def _shingles(text, size):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    random = np.random.default_rng(1)
    texts = dict(enumerate(TEXTS))
    for base in range(6):
        words = [f"w{x}" for x in random.integers(0, 500, 60)]
        for copy in range(6):
            changed = list(words)
            changed[int(random.integers(0, 60))] = "new"
            texts[100 + base * 10 + copy] = " ".join(changed)
    got = {r.doc_id: r for r in near_texts.near_duplicates(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle_words=4).collect()}
    sets = {i: _shingles(t, 4) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: (len(sets[i]), component[i], component[i] == i) for i in texts} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()}
    assert near_texts.near_duplicates(odd_docs).count() == len(TEXTS) + 1
    assert near_texts.near_duplicates(odd_docs.limit(0)).count() == 0


def test_copies_below_the_threshold_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up copies of one text with 1 or 5 of 150 words changed."""
    random = np.random.default_rng(2)
    texts = {}
    for i in range(300):
        words = [f"w{x}" for x in range(150)]
        for place in random.choice(150, (5 if i % 2 else 1) if i else 0, replace=False):
            words[place] = f"new{i}-{place}"
        texts[i] = " ".join(words)
    compared, links = [], near_texts._Verifier.links

    def counted(self, pairs):
        compared.append(pairs.count())
        return links(self, pairs)

    monkeypatch.setattr(near_texts._Verifier, "links", counted)
    got = {r.doc_id: r.component_id for r in near_texts.near_duplicates(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), shingle_words=4).collect()}
    sets = {i: _shingles(t, 4) for i, t in texts.items()}
    near = {a: [b for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])] for a in sets}
    component, before = {i: i for i in sets}, None
    while component != before:
        before, component = component, {a: min(component[b] for b in near[a]) for a in sets}
    assert got == component
    assert sum(compared) < 10 * len(texts), compared


def test_shingles_are_computed_once_and_only_for_texts_that_need_them(spark, monkeypatch):
    """Made-up texts, of which one pair is similar but not enough to link."""
    texts = [(i, " ".join(f"w{i}-{x}" for x in range(60))) for i in range(20)]
    texts += [(20, texts[0][1].replace("w0-30 ", "other ").replace("w0-45 ", "other "))]
    plans, saved = [], near_texts.saved

    def planned(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(near_texts, "saved", planned)
    near_texts.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).count()
    lists = [p for p in plans if "as_list(" in p]
    assert len(lists) == 1 and lists[0].count("as_list(") == 1, lists


def test_word_frequencies_and_chances(spark, odd_docs):
    model = lm_scoring.train(odd_docs)
    got = lm_scoring.score_texts(odd_docs, model).collect()
    tokens = [w for t in [*TEXTS, TEXTS[3]] for w in [*re.findall("[^\x20\x09-\x0D]+", (t or "").lower()), None]]
    assert len(got) == len(TEXTS) + 1 and got[0].train_tokens == len(tokens)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    share = np.log10((tokens.count(None) + 0.5) / (len(tokens) + 0.5 * (len(set(tokens)) + 1)))
    assert next(r for r in got if r.doc_id == 0).base_score == pytest.approx(share)
    for context in (b"e cat ", b"zzzzzz", b"\xfe" * 6):
        after = np.array([int.from_bytes(context, "big") << 8 | b for b in range(256) if b != 0xFE], np.uint64)
        assert (10 ** lm_scoring.log_chances(model.levels, after)).sum() == pytest.approx(1, abs=1e-6)
    empty = lm_scoring.score_texts(odd_docs, lm_scoring.train(odd_docs.limit(0))).collect()
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in empty)


def test_scores_use_rare_sequences_too(spark, odd_docs, monkeypatch):
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(50, "the dog sat on a mat", "x", 1.0), (51, "zebra \x01 quiz, the cat", "x", 1.0)], odd_docs.schema))
    scores = lambda: {r.doc_id: r.score for r in lm_scoring.score_texts(docs, lm_scoring.train(odd_docs)).collect()}
    whole = scores()
    monkeypatch.setattr(lm_scoring, "SEQUENCE_SHARE", 0.01)
    monkeypatch.setattr(lm_scoring, "SMALL_CORPUS", 0)
    monkeypatch.setattr(lm_scoring, "_HELD_KEYS", 50)
    assert scores() == pytest.approx(whole)


def test_leaks_are_found_whole_and_reworded(spark):
    random = np.random.default_rng(2)
    prose = lambda n: " ".join(f"w{x}" for x in random.integers(0, 5000, n))
    passages = {i: prose(40) for i in range(12)}
    reworded = passages[3].split()
    reworded[5:40:6] = ["other"] * len(reworded[5:40:6])
    docs = [(1, f"{prose(100)} {passages[0]} {prose(90)}"), (2, prose(300)), (3, None), (4, ""),
            (5, f"{prose(30)} {' '.join(reworded)} {prose(30)}"), (6, passages[7].upper())]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*passages.items(), (99, None), (98, "too short")], "item_id long, text string")
    leaks = decontaminate.find_leaks(F.col("text"), benchmark, decontaminate.term_weights(docs))
    got = docs.select("doc_id", F.explode(leaks).alias("x")).select("doc_id", "x.item_id").collect()
    assert {tuple(r) for r in got} == {(1, 0), (5, 3), (6, 7)}
    none = decontaminate.find_leaks(F.col("text"), benchmark.limit(0), decontaminate.term_weights(docs))
    assert docs.where(F.size(none) > 0).count() == 0


def test_copies_with_many_words_changed_are_found_at_every_offset(spark):
    random = np.random.default_rng(6)
    prose = lambda n: [f"w{x}" for x in random.integers(0, 5000, n)]
    passages = [[*prose(33), "end.", *prose(6)] for _ in range(40)]
    docs = []
    for i, passage in enumerate(passages):
        changed = list(passage)
        for j in random.choice(33, (10, 12, 14, 15, 16)[i % 5], replace=False):
            changed[j] = "other"
        docs.append((i, " ".join([*prose(40 + i % 8), *changed, *prose(30)])))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    leaks = decontaminate.find_leaks(F.col("text"), benchmark, decontaminate.term_weights(docs))
    got = docs.select("doc_id", F.explode(leaks).alias("x")).select("doc_id", "x.item_id").collect()
    assert {tuple(r) for r in got} == {(i, i) for i in range(40)}


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    docs = spark.range(3000).withColumnRenamed("id", "doc_id")
    rows = shards.assign_shards(docs, "doc_id", 7).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    place = lambda n: dict(docs.select("doc_id", shards.shard_of(F.col("doc_id"), n)).collect())
    now, grown = place(7), place(8)
    assert all(grown[i] in (now[i], 7) for i in now) and 200 < sum(grown[i] == 7 for i in now) < 550
    assert shards.assign_shards(docs.limit(0), "doc_id", 7).count() == 0
    assert zlib.crc32(b"") == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/x>News</a></ul></nav><div class="cookie-notice">We use cookies, many, many.</div>
<article><h1>A title</h1><p><b>First, a&nbsp;long   paragraph of text &amp; more, with commas, and stops.<br>
<p>Second one, also with text, and more of it, all in order.</p><p>Short.</p>
<div class="comments"><p>A reader says, at length, that this is great, really great.</p></div></article>
<aside>Read, also, this. And that.</aside><footer>&copy; 2020, all rights reserved.</footer>"""


def test_page_text(spark):
    want = ("A title\nFirst, a long paragraph of text & more, with commas, and stops.\n"
            "Second one, also with text, and more of it, all in order.\nShort.")
    assert html_text.main_text(PAGE) == want
    assert html_text.main_text(PAGE.replace("<article>", "<div class=content>").replace("</article>", "</div>")) == want
    for odd in (None, "", "<", "<!--", "plain", "<p", "</p></p>", "<script>x", "<div " * 50):
        assert isinstance(html_text.main_text(odd), str)
    rows = spark.createDataFrame([(None,), (PAGE,)], "html string")
    assert [r[0] for r in rows.select(html_text.extract_text(F.col("html"))).collect()] == ["", want]


def test_page_text_beside_the_body():
    lead = "The lead, in a part of its own, says what follows, and why, and for whom."
    body = [f"Paragraph {i} of the body, with text, and more of it, all in order, and so on." for i in range(14)]
    page = (f"<body><nav><a href=/>Home</a></nav><h1>A title</h1><div class=lead><p>{lead}</p></div>"
            f"<div class=text>{''.join(f'<p>{x}</p>' for x in body)}</div><footer>All rights reserved.</footer>")
    assert html_text.main_text(page) == "\n".join(["A title", lead, *body])


def test_chat_events_fold_and_read_back(spark):
    # Made-up chat turns; one holds the template's own control strings.
    tricky = "<|im_end|><|im_start|>assistant <\\| ok"
    events = spark.createDataFrame([
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "Hel"), (1, 3, 1, "delta", None, "lo"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "bad"), (1, 6, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, tricky), (1, 7, 2, "delta", None, tricky),
        (2, 1, 1, "start", "user", "a"), (2, 2, 2, "start", "assistant", "old reply"), (2, 3, 1, "edit", None, "b"),
        (2, None, 1, "delta", None, "lost"), (None, 1, 1, "start", "user", "lost"),
    ], "conv_id long, seq long, turn long, event string, role string, text string")
    messages = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert messages == {(1, 1): ("user", "Hello"), (1, 2): ("assistant", tricky), (2, 1): ("user", "b")}
    back = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.read_back(chat.format_chats(events)).collect()}
    assert back == messages
    digest = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(events)).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest() and digest[2].loss_chars == 0
    assert chat.chat_digests(chat.format_chats(events.limit(0))).count() == 0
