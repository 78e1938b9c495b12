"""Phrase mining, hard negatives and token files against brute force, on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import decontaminate, token_files
from tablekit.llm.hard_negatives import hard_negatives
from tablekit.llm.phrases import collocations
from tablekit.llm.token_files import TokenCodes, encode_ids, read_segments, token_file_documents, write_token_files


def _phrases(docs, min_count, per_language):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        rows = []
        for phrase, a in found.items():
            around = [b for longer, b in found.items() if len(longer) == 3 and b >= min_count
                      and phrase in (longer[:2], longer[1:])]
            if len(phrase) < 2 or a < min_count or any(100 * b >= 50 * a for b in around):
                continue
            score, _, left, right = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                         found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:per_language], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_phrases_equal_brute_force_whatever_the_sample_proposes(spark, sample, monkeypatch):
    from tablekit.llm import phrases

    mined = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, longest, least: mined(docs, longest, least, sample))
    random = np.random.default_rng(3)
    words = ["Red", "red", "fox", "É", "é", "b\x1cc", "漢字", "of", "of", "the", "the."]
    docs = [(lang, " ".join(random.choice(words, 40)) + end) for lang in ("en", "de", None, "und")
            for end in ("", "\n", ", fox  fox\tfox fox") for _ in range(3)]
    docs += [("en", None), ("en", ""), ("fr", "one word"), ("en", " \t.")] + [docs[0]] * 12
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, text string, phrase string, count int")
    got = sorted(tuple(r) for r in collocations(table, min_count=6, per_language=15).collect())
    assert got == _phrases(docs, 6, 15)
    assert collocations(table.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(0.2, 0.5, (150, 11)).round(1)
    vectors[100:120] = vectors[0]  # ties
    labels = np.where(np.arange(150) < 90, 0, random.integers(0, 4, 150))
    rows = [(i, v.tolist(), int(g), "x") for i, (v, g) in enumerate(zip(vectors, labels))]
    odd = [(200, None, 1, "x"), (210, [float("nan")] * 11, 1, "x"), (220, [None] * 11, 1, "x"),
           (230, [1.0] * 11, None, "x"), (240, [], 1, "x"), (250, [1.0] * 3, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, anchor string")
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for anchor in range(0, 150, 10):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(150), -scores))
        for positive in [j for j in order if labels[j] == labels[anchor] and j != anchor][:5]:
            fits = [j for j in order if labels[j] != labels[anchor]
                    and 30 * scores[positive] <= 100 * scores[j] <= 90 * scores[positive]][:10]
            expected += [(anchor, positive, rank, j, scores[positive], scores[j]) for rank, j in enumerate(fits, 1)]
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=40)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("high", [1, 4096, 50_000, 2**32])
def test_any_token_is_read_in_place(high):
    ids = np.random.default_rng(high).integers(0, high, 3000).astype(np.uint32)
    codes = TokenCodes(encode_ids(ids))
    assert len(codes) == 3000 and (codes[:] == ids).all() and (codes[511:1600] == ids[511:1600]).all()
    assert [codes[i] for i in range(-3000, 3000, 97)] == [ids[i] for i in range(-3000, 3000, 97)]
    assert len(TokenCodes(encode_ids(ids[:0]))[:]) == 0
    with pytest.raises(IndexError):
        codes[3000]


def test_words_in_use_are_encoded_once_while_others_make_room(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files._Encoder(file.read())
    monkeypatch.setattr(token_files, "_REMEMBERED", 100)
    learnt, learn = Counter(), encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learnt.update(words), learn(words)))
    for i in range(50):
        text = "so " + " ".join(f"common{x} rare{i}-{x}" for x in range(20))
        assert encoder.encode([text]) == encoder._whole([text])
    assert len(learnt) == 1020 and set(learnt.values()) == {1}
    assert len(encoder.known) + len(encoder.older) <= 200


def test_parts_of_words_are_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files._Encoder(file.read())
    # Made-up words that try all ways in which a word can be split.
    tricky = "so don't 'S 's we'll'd it\n\nis a\n\n\n!b x1y22,z .\nÉté été× ÷ǆɏɐ漢 a_b \x00 \x7f <|endoftext|>. endoftext ''re a\tb ¼½ \n c"
    assert encoder.encode([tricky]) == encoder._whole([tricky])
    asked = Counter()

    class Model:
        def encode_batch_fast(self, texts, model=encoder.model, **options):
            asked.update(texts[0].split(" "))
            return model.encode_batch_fast(texts, **options)

    encoder.model = Model()
    for text in ("so unheard, unseen.\nUnsaid", "so unseen, unheard.", "so unheard.\nUnsaid unseen!"):
        assert encoder.encode([text]) == encoder._whole([text])
    assert asked["Ġunheard"] == asked["Ġunseen"] == asked["Unsaid"] == 1 and set(asked.values()) == {1}


def test_token_files_hold_every_document_in_order(spark, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    library = tokenizers.Tokenizer.from_str(vocabulary)
    texts = {7: "a # b", -3: None, 5: "", 2: "naïve 漢字 🙂 <|endoftext|>", 11: "long text " * 3000, 12: "a # b"}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    write_token_files(table, f"{scratch}/ids", vocabulary, end_id=2, segment_ids=10)
    expected, start = [], 0
    for doc in sorted(texts):
        ids = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_file_documents(spark, f"{scratch}/ids").collect()) == sorted(expected)
    assert read_segments(spark, f"{scratch}/ids").agg(F.sum("n_ids")).first()[0] == start
    write_token_files(table.limit(0), f"{scratch}/none", vocabulary, end_id=2)
    assert token_file_documents(spark, f"{scratch}/none").count() == 0


def test_close_pairs_equal_all_products():
    random = np.random.default_rng(4)
    windows, passages = (random.standard_normal((n, 8)) * random.uniform(0.05, 1.2, (n, 1)) / 3 for n in (900, 60))
    products = windows @ passages.T
    rows, columns, found = decontaminate.close_pairs(windows, passages)
    expected = np.nonzero(products >= decontaminate.CANDIDATE_COSINE)
    assert len(rows) > 100
    np.testing.assert_array_equal((rows, columns), expected)
    np.testing.assert_allclose(found, products[expected])
    assert not len(decontaminate.close_pairs(windows[:0], passages)[0])
    assert not len(decontaminate.close_pairs(windows, passages[:0])[0])
