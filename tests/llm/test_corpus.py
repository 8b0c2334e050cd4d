"""Corpus operators on small rows made up for the tests, against plain restatements."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from civicstar.llm import bpe, fingerprints, languages, licenses, mixing, neardups, quality, sharding, toxicity, urls
from civicstar.llm.components import connected_components

from .texts import VOCABULARY, prose, texts_of


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert rows == mixing.mix_sources(docs).collect() or sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    largest = max(r["size"] for r in rows)
    for target in {(r.source_size, r.target) for r in rows}:
        own = [r for r in rows if (r.source_size, r.target) == target]
        assert abs(sum(r.taken for r in own) - target[1]) <= largest
        assert sum(r["size"] for r in own) == target[0]
    assert all(r.taken <= 3 * r["size"] for r in rows)
    repeated = mixing.repeat_documents(docs, mixing.mix_sources(docs))
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_excess_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source string, size long")
    # b and c weigh 2 and 3; a can give 30 words at most, less than its weight asks for.
    got = {r.source: r.target for r in mixing.source_targets(sizes, (10, 2, 3), 3).collect()}
    assert got["a"] == 30
    assert got["b"] == pytest.approx(180 * 2 / 5)
    assert got["c"] == pytest.approx(180 * 3 / 5)


def test_base_measures(docs, empty, spark):
    trusted = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    rows = quality.rate_quality(docs, quality.ngram_ratios(docs, trusted)).collect()
    assert len(rows) == docs.count()
    texts = texts_of(docs)
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.rate_quality(empty, quality.ngram_ratios(empty, trusted)).count() == 0


def test_url_rules(spark):
    cases = {
        "http://Example.com/en/1": ("example.com/en/", "block"),
        "https://www.example.com/en/1?x": ("www.example.com/en/", "allow"),
        "https://a.www.example.com/de#top": ("com/", "allow"),
        "https://x.net/es/": ("net/es/", "block"),
        "https://notexample.com": (None, "allow"),
        "https://free-bets.org/a": (None, "block"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    rows = urls.judge_urls(pages, urls.standard_rules()).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert (r.rule, r.verdict) == [*cases.values(), (None, "allow")][r.page_id]


def test_shards(docs, empty):
    tree = sharding.even_tree(7, 2, 2)
    rows = sharding.shard_documents(docs, tree, sharding.with_new_shard(tree)).collect()
    assert len(rows) == docs.count()
    assert all(r.grown_shard in (r.shard, 7) for r in rows)
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, tree, tree).count() == 0


def test_tokens_equal_direct_encoding(docs, empty):
    ranks = bpe.read_ranks()
    rows = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    texts, direct = texts_of(docs), bpe._encoder(ranks)
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == direct.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    assert bpe.encode_documents(empty, ranks).count() == 0


def test_near_duplicates(spark, empty):
    base = [prose(i, 200).split() for i in range(12)]
    rows, expected = [], {}
    for i, words in enumerate(base):
        for copy in range(5):  # every copy has one word of the source replaced
            edited = list(words)
            if copy:
                edited[37 * copy] = "changed"
            rows.append((len(rows), " ".join(edited)))
            expected[rows[-1][0]] = 5 * i
    for text in (None, "", "short text", "Short  text"):
        rows.append((len(rows), text))
        expected[rows[-1][0]] = 60 + len([t for t in (60, 62) if rows[-1][0] > t + 1]) * 2
    got = {r.doc_id: r.class_id for r in neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected
    assert neardups.near_duplicates(empty).count() == 0


def test_near_duplicates_with_a_common_template(spark):
    template = prose(0, 170)
    rows = []
    for i in range(2_000):  # made-up texts: 85% template; each one's copy has four words replaced
        own = prose(i + 1, 34).split()
        rows.append((i, " ".join([template, *own])))
        rows.append((i + 2_000, " ".join([template, *own[:-4], *prose(-i - 1, 4).split()])))
    got = {r.doc_id: r.class_id for r in neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % 2_000 for i in range(4_000)}


def test_edited_copies_of_a_missing_source_meet(spark):
    source, rows = prose(7, 200).split(), []
    for i in range(600):  # made-up copies with two edits each; no copy is the source itself
        draw, edited = random.Random(i), list(source)
        for _ in range(2):
            edited[draw.randrange(200)] = f"e{draw.randrange(10**6)}"
        rows.append((i, " ".join(edited)))
    got = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("class_id").count().collect()
    assert max(r["count"] for r in got) > 0.95 * len(rows)


def test_no_link_between_edited_copies_is_lost(spark):
    """Copies made up for the test, of which only few pairs are just alike enough: classes equal those of all pairs."""
    draw = random.Random(8)
    source = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    texts = []
    for _ in range(300):
        copy = list(source)
        for place in draw.sample(range(200), 3):
            copy[place] = f"x{draw.randrange(10**6)}"
        texts.append(copy)
    shingles = [neardups.labelled_shingles(neardups.word_hashes(words)) for words in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if root[a] != root[b] and neardups.aligned_similarity(shingles[a], shingles[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 1 < len(set(root)) < len(texts)
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(root))


def test_tiles_hold_every_pair_once_apart(spark, monkeypatch):
    monkeypatch.setattr(neardups, "TILE", 7)
    members = spark.createDataFrame([(b, i, i // 2) for b in (1, 2) for i in range(40)], "bucket long, id long, root long")
    alike = neardups.bitmap(np.arange(1, 50, dtype=np.uint64))
    sketches = spark.createDataFrame([(i, 49, alike) for i in range(40)], "id long, size long, bits binary")
    got = sorted(map(tuple, neardups.possible_pairs(members, sketches, False).collect()))
    assert got == [(a, b) for a, b in itertools.combinations(range(40), 2) if a // 2 != b // 2]
    nearest = neardups.possible_pairs(members, sketches, True).collect()
    assert {i for pair in nearest for i in pair} == set(range(40)) and len(nearest) < len(got)


def test_later_passes_skip_texts_without_a_possible_pair(spark, monkeypatch):
    source, template, rows = prose(1, 200).split(), prose(0, 170), []
    for i in range(20):  # made-up copies with one edit each, and texts that only share a long passage
        rows.append((i, " ".join([*source[: 9 * i], "changed", *source[9 * i + 1 :]])))
        rows.append((i + 20, f"{template} {prose(i + 2, 34)}"))
    find, passes = neardups.possible_pairs, []

    def recorded(members, sketches, nearest):
        passes.append({r.id for r in members.select("id").distinct().collect()})
        return find(members, sketches, nearest)

    monkeypatch.setattr(neardups, "possible_pairs", recorded)
    classes = spark.createDataFrame([(i, i) for i, _ in rows], "id long, root long")
    links = neardups.remaining_links(spark.createDataFrame(rows, "id long, text string"), classes, spark.createDataFrame([], "a long, b long"))
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert passes[0] == set(range(40)) and len(passes) > 1
    assert not any(ids & set(range(20, 40)) for ids in passes[1:])


def test_alignment_minds_order():
    a, b = (neardups.labelled_shingles(np.arange(s, s + 500, dtype=np.uint64)) for s in (1, 1000))
    assert neardups.aligned_similarity(np.concatenate([a, b]), np.concatenate([a, b])) == 1
    assert neardups.aligned_similarity(np.concatenate([a, b]), np.concatenate([b, a])) == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_fingerprints(docs, empty):
    rows = fingerprints.fingerprint_documents(docs).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(rows) == docs.count()
    assert prints[3] == prints[64] == prints[65] != prints[4]
    assert fingerprints.fingerprint_documents(empty).count() == 0
    edited = prose(5, 400)
    pair = docs.sparkSession.createDataFrame(
        [(fingerprints.fingerprint(edited.encode()), fingerprints.fingerprint((edited[:900] + "!" + edited[900:]).encode()), prints[7])], "a string, b string, c string"
    ).select(fingerprints.likeness("a", "b").alias("near"), fingerprints.likeness("a", "c").alias("far"), fingerprints.likeness("a", "a").alias("same"))
    row = pair.first()
    assert row.same == 1 and row.near > 0.9 and row.far < 0.4


def test_fingerprints_cover_texts_with_repeated_lines():
    for seed in range(20):  # made-up texts: one short line many times, then prose
        start, end = (prose(seed, 3) + "\n") * 150, prose(seed + 100, 300)
        whole, replaced = (fingerprints.fingerprint((start + x).encode()).split(":") for x in (end, prose(seed + 200, 300)))
        assert max(map(len, whole[1:])) <= fingerprints.SIGNATURE
        # The prose has cuts of its own, so that another prose changes more than the last character.
        assert whole[0] != replaced[0] or whole[1][:-1] != replaced[1][:-1]


def test_edited_copies(spark, tmp_path):
    rows = [(i * 3, prose(i, 20 + i)) for i in range(25)] + [(7, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_edited_documents(spark, str(tmp_path)).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows)]
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert got[i] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()


def test_license_notices(docs, empty):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(rows) == docs.count()
    assert (rows[70].n_base, rows[70].first_word, rows[70].last_word, rows[70].base_labels) == (2, 0, 2, "mit")
    assert (rows[60].n_words, rows[60].n_base, rows[60].first_word, rows[60].labels) == (0, 0, None, "")
    assert licenses.scan_licenses(empty).count() == 0


def test_license_expressions():
    assert licenses.evaluate("mit or gpl-3.0 and apache-2.0") == (frozenset({"mit", "gpl", "apache"}), 0.1)
    assert licenses.evaluate("(mit or gpl-3.0) and apache-2.0").restriction == 0.2
    assert licenses.evaluate("gpl-2.0 with classpath-exception-2.0").restriction == 0.4
    for wrong in ("", "mit or", "or mit", "(mit", "mit)", "mit apache-2.0"):
        assert licenses.evaluate(wrong) is None


def test_longest_license_phrase_counts(spark):
    texts = {"under CC BY-NC 4.0": "cc-by-nc", "CC BY and CC-BY-SA": "cc-by,cc-by-sa", "Affero General Public License": "agpl,gpl"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()} == dict(enumerate(texts.values()))


def test_license_tags_in_running_text(spark):
    tag = "SPDX-License-Identifier:"
    texts = {  # made-up notices
        f"<!-- {tag} MIT -->": "mit",
        f"{tag} (MIT OR Apache-2.0) Copyright 2020 Someone": "apache,mit",
        f'/* {tag} "ISC" */ {tag} MPL-2.0, see below': "isc,mpl",
        f"{tag} -- none": "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()} == dict(enumerate(texts.values()))


def test_words_are_labelled_where_a_text_switches():
    draw = random.Random(1)
    endings = {"north": ["ung", "heit", "lich"], "south": ["ción", "ados", "illo"]}
    def text(lang, n):
        return [draw.choice(VOCABULARY) + draw.choice(endings[lang]) for _ in range(n)]
    names = ["north", "south"] * 40
    model = languages.fit([" ".join(text(x, 60)) for x in names], names)
    switched = text("north", 20) + text("south", 20)
    found = languages.label_words(switched, model)
    assert sum(a == b for a, b in zip(found, ["north"] * 20 + ["south"] * 20)) >= 37


def test_languages_of_odd_texts(docs, empty, spark):
    labelled = spark.createDataFrame([(i, prose(i, 30), "xx") for i in range(40)], "doc_id long, text string, lang string")
    model = languages.fit_languages(labelled)
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()}
    assert len(found) == docs.count()
    assert [found[i] for i in (60, 61, 62, 0)] == ["und", "und", "und", "xx"]
    assert languages.identify_languages(empty, model).count() == 0
    none = languages.fit_languages(labelled.where("false"))
    assert {r.lang_pred for r in languages.identify_languages(docs, none).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = spark.range(100_000).selectExpr("id AS doc_id", "concat('word ', id % 97) AS text", "if(id % 12500 = 1, 'rare', 'common') AS lang")
    assert set(languages.fit_languages(rows).languages) == {"common", "rare"}


def test_toxicity_finds_inserted_characters(docs, empty, spark):
    # Made-up insults stand for real ones.
    insults = ["zwarkob", "quixomud", "vexolump"]
    draw = random.Random(2)
    texts = [prose(i, 60) + (" " + " ".join(draw.sample(insults, 2)) if i % 2 else "") for i in range(400)]
    model = toxicity.fit(texts, [i % 2 for i in range(400)], 0.5)
    new = spark.createDataFrame([(0, prose(900, 60)), (1, prose(901, 60) + " zwar-kob"), (2, prose(902, 50) + " quixxomud"), (3, None), (4, prose(903, 50) + " V e x o l u m p")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(new, model).collect()}
    assert score[0] < 0.3 and score[3] < 0.3 and min(score[1], score[2], score[4]) > 0.3
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(empty, model).count() == 0
