"""Importance resampling, token counts and spelling groups against plain restatements."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from civicstar.llm import resampling, spellings, token_counts
from civicstar.llm.shared import HASH_BITS, hash_limit

from .texts import prose, texts_of


def test_samples_of_large_tables_are_never_empty():
    assert hash_limit(50_000_000_000, 1_500) * 50_000_000_000 >> HASH_BITS in (1_499, 1_500)
    assert hash_limit(10, 1_500) == hash_limit(0, 1_500) == 2**HASH_BITS


def test_crc_of_joined_texts():
    draw = random.Random(1)
    pairs = [(draw.randbytes(draw.randrange(9)), draw.randbytes(draw.randrange(3_000))) for _ in range(50)]
    first, second = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    joined = resampling.joined_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def runs_of(text, longest):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_runs_fall_into_their_buckets(docs, empty, monkeypatch):
    monkeypatch.setattr(resampling, "SCANNED_TOGETHER", 1_000)
    texts = [*texts_of(docs).values(), "É café\x85nbsp\xa0x", "", "a\nb"]
    words, found = resampling.run_buckets([t.encode() for t in texts], 3, 997)
    for text, count, buckets in zip(texts, words, found, strict=True):
        expected_words, runs = runs_of(text, 3)
        assert count == len(expected_words)
        assert Counter(buckets.tolist()) == Counter(zlib.crc32(run.encode()) % 997 for run in runs)


def test_the_draw_prefers_texts_like_the_targets(spark, empty):
    rows = [(i, prose(i, 40) + (" target words here" * 5 if i % 10 == 0 else "")) for i in range(400)]
    rows += [(None, None), (401, "short"), (7, prose(7, 40))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    targets = spark.createDataFrame([(1, "Target words here, " * 3_000), (2, None)], "item_id long, text string")
    got = resampling.resample_documents(texts, targets).collect()
    assert sorted(map(str, got)) == sorted(map(str, resampling.resample_documents(texts, targets).collect()))
    assert len(got) == len(rows)
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, 41))
    assert sum(r.doc_id % 10 == 0 for r in drawn) > 30
    assert [(r.score, -r.doc_id) for r in drawn] == sorted(((r.score, -r.doc_id) for r in drawn), reverse=True)
    source = resampling.bucket_counts(resampling.text_features(texts, "doc_id"))
    target = resampling.bucket_counts(resampling.text_features(targets, "item_id"))
    gains = resampling.bucket_gains(source, target)
    bucket = zlib.crc32(b"target") % 10_000
    assert gains[bucket] == math.floor(1000 * math.log((target[bucket] + 1) * (source.sum() + 10_000) / ((source[bucket] + 1) * (target.sum() + 10_000))))
    weights = {r.doc_id: r.weight for r in got}
    assert weights[401] == gains[zlib.crc32(b"short") % 10_000] and weights[None] == 0
    assert resampling.resample_documents(empty, targets).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    definition = token_counts.read_tokenizer()
    direct, texts = Tokenizer.from_str(definition), texts_of(docs)
    rows = token_counts.count_tokens(docs, definition).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = len(direct.encode(texts[r.doc_id], add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len(texts[r.doc_id].encode()), expected > 512)
    assert token_counts.count_tokens(empty, definition).count() == 0


def test_chunks_resynchronise():
    from tokenizers import Tokenizer

    definition = token_counts.read_tokenizer()
    counter, direct = token_counts.TokenCounter(definition), Tokenizer.from_str(definition)
    draw = random.Random(3)
    parts = ["we'll ", "they've", "don't", "  ", "\n\n", "word", " 123", "...", "<|endoftext|>", "<|end", "ελλάς ", "x" * 90, " " * 70, "é", "'", "ll", "\x1c", "½"]
    for _ in range(150):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 120)))
        chunk, overlap = draw.randrange(40, 200), draw.randrange(1, 39)
        expected = len(direct.encode(text, add_special_tokens=False))
        assert token_counts.count_by_chunks(text, counter.measure, counter.margin, chunk, overlap) == expected, (text, chunk, overlap)


def test_spelling_groups_equal_restatement(spark, empty):
    draw = random.Random(4)
    counts = {"".join(draw.choice("ab") for _ in range(draw.randrange(5, 9))): draw.choice([4, 5, 6, 30, 200]) for _ in range(150)}
    counts |= {"straßen": 50, "strassen": 5, "Éclairs": 40, "éclairs": 7, "letters": 1000, "lettres": 5, "leters": 30, "letterss": 6}
    rows = [(" ".join([word] * n) + ", 1", "x") for word, n in counts.items()] + [(None, "x"), ("", "x")]
    got = {r.word: r for r in spellings.group_spellings(spark.createDataFrame(rows, "text string, word string")).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert set(got) == set(words)

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    forms = {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near, got[word].form, got[word].form_n) == (n, len(others), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root
    assert spellings.group_spellings(empty).count() == 0
