"""Label the words of a text by language with a linear-chain conditional random field.

A word's features are its character n-grams (those at its ends are its affixes) and the word
itself, as an entry of a learned lexicon. Learned transitions tie the labels of neighbours, and
the forward-backward algorithm gives each word's probability for every language, so a text that
switches languages is labelled word by word. A text's language is the one with most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shared import HASH_BITS, hash_limit, in_training_part, sample_by_hash
from civicstar.llm.wordtables import WordTable, characters, word_hashes
from civicstar.sources.tables import table_path

# The model is fitted on at most about this many labelled documents.
TRAINING_DOCUMENTS = 1_500
# A language has at least about this many among them, or all that it has.
LANGUAGE_DOCUMENTS = 50
FEATURES = 1 << 16
# Training sequences join stretches of several documents, so that transitions are learned from switches.
SEQUENCES, SEQUENCE_WORDS, STRETCH = 2_000, 60, 15
# A longer text gives the fit so many stretches, evenly spaced over all of it.
TEXT_STRETCHES = 64
STEPS, LEARNING_RATE, PENALTY = 40, 0.2, 1e-5
UNDETERMINED = "und"
# Words labelled at once by a task.
BATCH_WORDS = 500_000


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature, language
    transitions: np.ndarray  # from, to


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and the word that each belongs to."""
    codes, word = characters(words)
    c = codes.astype(np.uint64)
    inside = word < len(words)
    found, owner = [], []
    gram = c.copy()
    for size in (1, 2, 3, 4):  # n-grams that reach over a word's end belong to it up to the space
        if size > 1:
            gram = gram[:-1] * np.uint64(1_000_003) + c[size - 1 :]
            # Only the last character may be the next word's leading space.
            inside = word[: len(gram)] == word[size - 2 : size - 2 + len(gram)]
        ok = np.flatnonzero(inside[: len(gram)] & (word[: len(gram)] < len(words)))
        found.append(gram[ok] * np.uint64(size))
        owner.append(word[ok])
    found.append(word_hashes(words))  # the whole word, as a lexicon entry
    owner.append(np.arange(len(words)))
    hashed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> np.uint64(48)).astype(np.int64) % FEATURES, np.concatenate(owner)


def emissions(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Each word's score for every language."""
    if not words or not weights.shape[1]:
        return np.zeros((len(words), weights.shape[1]))
    ids, owner = features(words)
    return np.stack([np.bincount(owner, w[ids], len(words)) for w in weights.T], axis=1)


def marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, count_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` has the words of all sequences in order. Returns each word's probability for every
    label, and (if ``count_pairs``) how often each label is expected to follow each other one.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes, begins = lengths[order], (np.cumsum(lengths) - lengths)[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(longest), side="right")  # longer than each step
    potential = np.exp(scores - scores.max(axis=1, keepdims=True))
    step, forward, backward = np.exp(transitions), np.empty_like(potential), np.ones_like(potential)
    pairs = np.zeros_like(step)
    last = None
    for t in range(longest):
        at = begins[: active[t]] + t
        now = potential[at] if last is None else potential[at] * (last[: len(at)] @ step)
        forward[at] = last = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begins[: active[t + 1]] + t
        after = potential[at + 1] * backward[at + 1]
        if count_pairs:
            joint = forward[at][:, :, None] * step * after[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        before = after @ step.T
        backward[at] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), pairs


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def training_stretches(text: str) -> str:
    """The words with letters that the fit draws from: all of a short text, stretches of a long one."""
    words = [w for w in text.lower().split() if has_letter(w)]
    if len(words) > TEXT_STRETCHES * STRETCH:
        starts = [i * (len(words) - STRETCH) // (TEXT_STRETCHES - 1) for i in range(TEXT_STRETCHES)]
        words = [w for start in starts for w in words[start : start + STRETCH]]
    return " ".join(words)


def fit(texts: list[str], languages: list[str], seed: int = 3) -> Model:
    """Fit the field on code-switched sequences made of stretches of the texts."""
    names = sorted(set(languages))
    split = [[w for w in t.lower().split() if has_letter(w)] for t in texts]
    pool = [(words, names.index(x)) for words, x in zip(split, languages, strict=True) if words]
    if not pool:
        return Model([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    draw = np.random.default_rng(seed)
    sequence, labels = [], []
    for _ in range(SEQUENCES * SEQUENCE_WORDS // STRETCH):
        words, label = pool[draw.integers(len(pool))]
        start = draw.integers(max(1, len(words) - STRETCH + 1))
        stretch = words[start : start + STRETCH]
        sequence += stretch
        labels += [label] * len(stretch)
    labels = np.array(labels)
    lengths = np.full(-(-len(labels) // SEQUENCE_WORDS), SEQUENCE_WORDS)
    lengths[-1] = len(labels) - lengths[:-1].sum()
    distinct, word = np.unique(np.array(sequence, object), return_inverse=True)
    ids, owner = features(distinct.tolist())
    n = len(names)
    weights, transitions = np.zeros((FEATURES, n)), np.zeros((n, n))
    truth = np.eye(n)[labels]
    follows = np.flatnonzero(np.arange(1, len(labels)) % SEQUENCE_WORDS)
    true_pairs = np.zeros((n, n))
    np.add.at(true_pairs, (labels[follows], labels[follows + 1]), 1)
    squares, pair_squares = np.full(weights.shape, 1e-8), np.full((n, n), 1e-8)
    for _ in range(STEPS):  # gradient ascent on the mean log-likelihood, with a rate for each weight
        scores = np.stack([np.bincount(owner, w[ids], len(distinct)) for w in weights.T], axis=1)
        probability, pairs = marginals(scores[word], lengths, transitions, count_pairs=True)
        missing = (truth - probability) / len(labels)
        by_word = np.stack([np.bincount(word, m, len(distinct)) for m in missing.T], axis=1)
        gradient = np.stack([np.bincount(ids, g[owner], FEATURES) for g in by_word.T], axis=1) - PENALTY * weights
        squares += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(squares)
        pair_gradient = (true_pairs - pairs) / len(labels) - PENALTY * transitions
        pair_squares += pair_gradient**2
        transitions += LEARNING_RATE * pair_gradient / np.sqrt(pair_squares)
    return Model(names, weights, transitions)


def label_words(words: list[str], model: Model) -> list[str]:
    """The likeliest language of every word of one text."""
    probability, _ = marginals(emissions([w.lower() for w in words], model.weights), np.array([len(words)]), model.transitions)
    return [model.languages[i] for i in probability.argmax(axis=1)]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit on documents that have a language and aren't held out: a bounded sample with all languages.

    Long texts are reduced on the executors, so what reaches the driver is bounded in words too.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & in_training_part(id_col))
    labelled = labelled.select(id_col, text_col, lang_col)
    sizes = {lang: size for lang, size in labelled.groupBy(lang_col).count().collect()}
    overall = TRAINING_DOCUMENTS / max(sum(sizes.values()), 1)
    rare = [lang for lang, size in sizes.items() if size * overall < LANGUAGE_DOCUMENTS]
    sample = sample_by_hash(labelled.where(~F.col(lang_col).isin(rare)), id_col, TRAINING_DOCUMENTS, "languages")
    if rare:
        drawn = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("rare languages")), 64 - HASH_BITS)
        shares = [(lang, hash_limit(sizes[lang], LANGUAGE_DOCUMENTS)) for lang in rare]
        shares = labelled.sparkSession.createDataFrame(shares, "rare_lang string, share long")
        sample = sample.union(labelled.join(F.broadcast(shares), F.col(lang_col) == F.col("rare_lang")).where(drawn < F.col("share")).select(labelled.columns))
    reduced = F.udf(training_stretches, "string", useArrow=False)
    sample = sample.withColumn(text_col, reduced(text_col)).orderBy(id_col).toPandas()
    return fit(sample[text_col].tolist(), sample[lang_col].tolist())


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text, one row per input row.

    Returns the id, ``lang_pred`` (``und`` if the text is null or has no letter, or nothing was
    learned) and ``score`` (the mean probability of that language over the words with letters; 0
    for ``und``). Other columns of ``docs`` are ignored.
    """
    languages = len(model.languages)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def compute(words: list[str]) -> np.ndarray:
            scores = emissions(words, model.weights)
            return np.column_stack([scores, np.fromiter(map(has_letter, words), float, len(words))]).astype(np.float32)

        table = WordTable(compute)

        def labelled(texts: list[list[list[str]]]) -> tuple[list[str], list[float]]:
            lines = [line for text in texts for line in text]  # each line is a sequence of its own
            lengths = np.fromiter(map(len, lines), np.int64, len(lines))
            rows = table.rows(lines)
            letters = rows[:, languages:]
            text = np.repeat(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), lengths)
            # A word without letters says nothing, but keeps its neighbours tied.
            probability, _ = marginals(rows[:, :languages] * letters, lengths, model.transitions) if languages else (letters[:, :0], None)
            totals = np.column_stack([np.bincount(text, x, len(texts)) for x in np.hstack([probability * letters, letters]).T])
            known = (totals[:, languages] > 0) & (languages > 0)
            best = totals[:, :languages].argmax(axis=1) if languages else np.zeros(len(texts), int)
            share = totals[np.arange(len(texts)), best] / np.maximum(totals[:, languages], 1)
            return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, np.minimum(share, 1), 0.0).tolist()

        for batch in batches:
            names, scores, waiting, size = [], [], [], 0
            for text in batch["text"]:
                lines = [words for line in (text.as_py() or "").lower().split("\n") if (words := line.split())]
                waiting.append(lines)
                size += sum(map(len, lines))
                if size >= BATCH_WORDS:
                    found = labelled(waiting)
                    names, scores, waiting, size = names + found[0], scores + found[1], [], 0
            if waiting:
                found = labelled(waiting)
                names, scores = names + found[0], scores + found[1]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = docs.select("id").schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from those that aren't held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), "lang_pred", "score")
