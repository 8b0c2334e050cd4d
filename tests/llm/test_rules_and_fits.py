"""Rules and scores against brute force, and what the fitted operators may learn from."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from civicstar.llm import bpe, languages, quality, toxicity, urls

from .texts import VOCABULARY, prose


def test_indexed_rules_judge_like_running_all_of_them(spark):
    rules = urls.standard_rules()
    draw = random.Random(5)
    words = [*(w for ws in urls.UNWANTED_HOST_WORDS.values() for w in ws), *VOCABULARY[:60], "example", "www", "en", "es", "fr"]
    paths = [*urls.UNWANTED_PATH_PARTS, "en", "es", "fr", "News", "a.html", "b.PNG", "song.mp3", "png"]
    found = []
    for _ in range(1_500):
        host = draw.choice(["", "www.", "m."]) + draw.choice(["-", ".", ""]).join(draw.sample(words, 2)) + draw.choice([".com", ".net", ".org", ".example.com"])
        found.append("https://" + host + "".join("/" + p for p in draw.choices(paths, k=draw.randint(0, 3))) + draw.choice(["", "/", "?q=casino", "#login"]))
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == len(found) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        host, path = re.match(r"https://([^/?#]*)([^?#]*)", found[r.page_id]).groups()
        fitting = [x for x in rules if re.search(x.pattern, host + path)]
        best = max(fitting, key=lambda x: (x.rank, x.name or ""), default=None)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((best.name, best.verdict) if best else (None, "allow")), found[r.page_id]


def test_unwanted_paths_and_files(spark):
    cases = {
        "http://a.org/Login": "block", "http://a.org/x/cart/": "block", "http://a.org/cartoons": "allow", "http://a.org/a.ZIP?x": "block",
        "http://a.org/zip": "allow", "http://a.org/a.zip.html": "allow", "http://login.org/": "allow", "http://a.org/casino": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, urls.standard_rules()).collect()} == dict(enumerate(cases.values()))


def buckets_of(text):
    """Buckets of all words and pairs of neighbours of a text with plain spaces."""
    def signed(number):
        return number - 2**64 if number >= 2**63 else number

    def more(number, seed):
        return xxhash.xxh64_intdigest(number.to_bytes(8, "little"), seed)

    hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in text.split()]
    return [signed(h) % quality.BUCKETS for h in [*hashes, *(more(b, more(a, 42)) for a, b in zip(hashes, hashes[1:]))]]


def test_quality_score_equals_its_formula(spark, monkeypatch):
    texts = [prose(i % 50, 60 + i) for i in range(90)] + ["", None]
    trusted = [i for i in range(90) if i % 3 == 0]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    labelled = spark.createDataFrame([(i,) for i in [*trusted, *trusted[:4], None, 10_000]], "doc_id long")
    seen = Counter(b for t in texts for b in buckets_of(t or ""))
    good = Counter(b for i in trusted for b in buckets_of(texts[i]))
    share = good.total() / seen.total()
    ratio = {b: math.log((good[b] + quality.PRIOR) / (n * share + quality.PRIOR)) for b, n in seen.items()}
    for most in (quality.BROADCAST_IDS, 0):  # with the trusted ids broadcast, and shuffled
        monkeypatch.setattr(quality, "BROADCAST_IDS", most)
        for r in quality.rate_quality(docs, quality.ngram_ratios(docs, labelled)).collect():
            own = buckets_of(texts[r.doc_id] or "")
            score = sum(ratio[b] for b in own) / max(len(own), 1)
            assert math.isclose(r.score, score, abs_tol=1e-9)
            assert r.kept == (not r.base_failed and score >= quality.THRESHOLD)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_toxicity_ignores_held_out_labels(spark):
    # A made-up insult stands for real ones.
    texts = [(i, prose(i, 20) + (" zwarkob" if i % 2 else "")) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    models = []
    for change in (0, 1):
        labels = [(i, (i + change * held_out(i)) % 2) for i, _ in texts]
        models.append(toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")))
    assert np.array_equal(models[0].weights, models[1].weights) and np.array_equal(models[0].logistic, models[1].logistic)
    assert models[0].weights.any()


def test_languages_ignore_held_out_labels(spark):
    models = []
    for change in (False, True):
        rows = [(i, prose(i, 20), "other" if change and held_out(i) else "ab"[i % 2]) for i in range(80)]
        models.append(languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert models[0].languages == models[1].languages == ["a", "b"]
    assert np.array_equal(models[0].weights, models[1].weights)


def test_long_training_texts_are_reduced():
    assert toxicity.training_words("Ab cd " * 1_000 + "x y z ab") == "ab\ncd\nab\ncd\nab\ncd\nxyz"
    texts = [prose(i, 40) + (" zwarkob" * 9 if i % 2 else "") for i in range(60)]
    labels = [i % 2 for i in range(60)]
    whole, reduced = (toxicity.fit(t, labels, 0.5) for t in (texts, [toxicity.training_words(t) for t in texts]))
    assert np.allclose(whole.weights, reduced.weights) and np.allclose(whole.logistic, reduced.logistic)
    short = prose(1, 200)
    assert languages.training_stretches(short + " 12 --") == short
    long = " ".join(f"w{i}" for i in range(100_000))
    kept = languages.training_stretches(long).split()
    assert len(kept) == languages.TEXT_STRETCHES * languages.STRETCH and (kept[0], kept[-1]) == ("w0", "w99999")


def test_blocks_keep_many_words_for_each_group():
    assert bpe.word_groups(0) == bpe.word_groups(1_000) == bpe.FEWEST_GROUPS
    assert bpe.word_groups(50_000_000_000) < bpe.BLOCK_WORDS
