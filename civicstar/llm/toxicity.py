"""Score texts for toxicity with a string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences that they share, gaps included, so
an insult with inserted characters or another ending stays close to it. Landmark words span the
space (Nyström's method): a word is described by its kernel values with them. As the kernel is a
sum over subsequences, the trained machine folds into one weight for each subsequence, and scoring
a word takes no comparison with landmarks any more.

Labels come with whole documents. A document is as toxic as its worst words, so training picks
those as witnesses, fits the machine, and picks again with the scores it gives.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shared import in_training_part, sample_by_hash
from civicstar.llm.wordtables import WordTable, characters
from civicstar.sources.tables import table_path

# Fitted on at most about this many documents of either label.
TRAINING_DOCUMENTS = 1_500
LANDMARKS = 160  # half from toxic documents, half from others
SPAN, DECAY = 6, 0.7  # a subsequence reaches over six characters at most; each one weakens it
WITNESSES = 3  # words that speak for a document
ROUNDS, PENALTY = 3, 1.0
TOXIC_FROM = 0.3

_LETTERS = 32
_SUBSEQUENCES = _LETTERS**3
_SPACED_OUT = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){2,}(?!\S)")


class Model(NamedTuple):
    weights: np.ndarray  # of each subsequence
    bias: float
    logistic: np.ndarray  # from a document's witnesses to its probability


def split_words(text: str | None) -> list[str]:
    """The words of a text in lower case; three or more single letters in a row are one word."""
    return _SPACED_OUT.sub(lambda letters: letters[0].replace(" ", ""), (text or "").lower()).split()


def training_words(text: str | None) -> str:
    """The words that the fit can use, one a line: of equal ones as many as may be witnesses."""
    seen: Counter[str] = Counter()
    kept = []
    for word in split_words(text):
        seen[word] += 1
        if seen[word] <= WITNESSES:
            kept.append(word)
    return "\n".join(kept)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All three-letter subsequences within the span: their number, weight and word.

    The weights of a word have length 1. Letters are told apart by the last five bits of their
    lower-case code; other characters only widen gaps.
    """
    codes, word = characters(words)
    codes, word = codes.astype(np.int64), word.astype(np.int64)
    letter = ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
    code = codes % _LETTERS
    ids, strength, owner = [], [], []
    for reach in range(2, SPAN):
        n = len(codes) - reach
        if n <= 0:
            break
        whole = np.flatnonzero(letter[:n] & letter[reach:] & (word[:n] == word[reach:]))
        for middle in range(1, reach):
            at = whole[letter[whole + middle]]
            ids.append((code[at] * _LETTERS + code[at + middle]) * _LETTERS + code[at + reach])
            strength.append(np.full(len(at), DECAY ** (reach + 1)))
            owner.append(word[at])
    if not ids:
        return np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    ids, strength, owner = np.concatenate(ids), np.concatenate(strength), np.concatenate(owner)
    length = np.sqrt(np.bincount(owner, strength**2, len(words)))
    return ids, strength / length[owner], owner


def word_scores(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    ids, strength, owner = subsequences(words)
    return np.bincount(owner, strength * weights[ids], len(words)) + bias


def _worst(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The highest word scores of each text in falling order; a text lacking words gets -1."""
    found = np.full((len(lengths), WITNESSES), -1.0)
    text = np.repeat(np.arange(len(lengths)), lengths)
    # Only words that may matter are sorted: those above the floor.
    high = np.flatnonzero(scores > -1)
    high = high[np.lexsort((-scores[high], text[high]))]
    begins = np.searchsorted(text[high], np.arange(len(lengths)))
    place = np.arange(len(high)) - begins[text[high]]
    ok = place < WITNESSES
    found[text[high][ok], place[ok]] = scores[high][ok]
    return found


def probability(worst: np.ndarray, logistic: np.ndarray) -> np.ndarray:
    inputs = np.column_stack([np.clip(worst, -1, 1), np.ones(len(worst))])
    return 1 / (1 + np.exp(-np.clip(inputs @ logistic, -30, 30)))


def fit(texts: list[str], toxic: list[int], toxic_share: float) -> Model:
    """Fit on labelled texts. ``toxic_share`` is the true share of toxic texts, if the sample has another."""
    numbers: dict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # a new word gets the next number
    split = [np.array([numbers[w] for w in split_words(t)], np.int64) for t in texts]
    label = np.array(toxic, bool)
    lengths = np.array([len(w) for w in split], np.int64)
    if not label.any() or label.all() or not lengths.sum():
        # Nothing to tell apart: every text gets the overall share.
        share = np.clip(toxic_share, 1e-4, 1 - 1e-4)
        return Model(np.zeros(_SUBSEQUENCES), -1.0, np.array([0.0] * WITNESSES + [np.log(share / (1 - share))]))
    word, distinct, text = np.concatenate(split), list(numbers), np.repeat(np.arange(len(split)), lengths)
    # How much more often a word occurs in toxic texts, each text counted once.
    once = np.unique(text * len(distinct) + word)
    in_toxic = np.bincount(once % len(distinct), label[once // len(distinct)], len(distinct)) / label.sum()
    in_clean = np.bincount(once % len(distinct), ~label[once // len(distinct)], len(distinct)) / (~label).sum()
    leaning = (in_toxic - in_clean) / np.sqrt(in_toxic + in_clean)
    rank = np.argsort(-leaning, kind="stable")
    common = np.argsort(leaning - in_clean, kind="stable")
    landmarks = [*rank[: LANDMARKS // 2], *common[: LANDMARKS // 2]]

    def of(chosen: np.ndarray) -> np.ndarray:
        """Dense subsequence weights of a few words, one row each."""
        ids, strength, owner = subsequences([distinct[i] for i in chosen])
        rows = np.zeros((len(chosen), _SUBSEQUENCES), np.float32)
        np.add.at(rows, (owner, ids), strength)
        return rows

    landmarks = np.unique(landmarks)
    spanned = of(landmarks)
    values, vectors = np.linalg.eigh((spanned @ spanned.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = (vectors[:, kept] / np.sqrt(values[kept])) @ vectors[:, kept].T

    scores = leaning  # the first witnesses are the words that lean most
    for _ in range(ROUNDS):
        order = np.lexsort((-scores[word], text))
        begins = np.searchsorted(text[order], np.arange(len(split)))
        place = np.arange(len(order)) - begins[text[order]]
        witness = order[place < WITNESSES]
        bad = np.unique(word[witness[label[text[witness]]]])
        clean_words = np.unique(word[~label[text]])
        # A word that clean texts hold as well is no insult.
        bad = bad[in_toxic[bad] > 4 * in_clean[bad]]
        good = np.union1d(word[witness[~label[text[witness]]]], clean_words[:: max(1, len(clean_words) // 3000)])
        good = np.setdiff1d(good, bad)
        chosen = np.concatenate([bad, good])
        target = np.repeat([1.0, -1.0], [len(bad), len(good)])
        inputs = np.concatenate([of(part) @ spanned.T @ whiten for part in np.array_split(chosen, len(chosen) // 200 + 1)])
        inputs = np.column_stack([inputs, np.ones(len(inputs))])
        # How typical each example is: words seen in many texts of their label weigh more.
        weight = np.where(target > 0, in_toxic[chosen] * label.sum(), 1 + np.minimum(in_clean[chosen] * (~label).sum(), 20))
        weight *= np.where(target > 0, 1 / weight[target > 0].sum(), 1 / weight[target < 0].sum()) * len(target) / 2
        solution, held = np.zeros(inputs.shape[1]), np.ones(len(target), bool)
        for _ in range(20):  # Newton steps of the squared hinge loss: only margin errors count
            x, y, w = inputs[held], target[held], weight[held]
            solution = np.linalg.solve(x.T @ (x * w[:, None]) + PENALTY * np.eye(x.shape[1]), x.T @ (w * y))
            now = target * (inputs @ solution) < 1
            if (now == held).all():
                break
            held = now
        weights = (whiten @ solution[:-1]) @ spanned
        pieces = (distinct[i : i + 10_000] for i in range(0, len(distinct), 10_000))
        scores = np.concatenate([word_scores(piece, weights, solution[-1]) for piece in pieces])
    inputs = np.column_stack([np.clip(_worst(scores[word], lengths), -1, 1), np.ones(len(split))])
    weight = np.where(label, toxic_share / label.mean(), (1 - toxic_share) / (1 - label.mean()))
    logistic = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ logistic))
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(logistic))
        logistic += np.linalg.solve(curve, inputs.T @ (weight * (label - p)) - 0.1 * logistic)
    return Model(weights.astype(np.float64), float(solution[-1]), logistic)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on a bounded sample of the labelled documents that aren't held out.

    Only the words that the fit uses leave the executors, so a long text that repeats its words is short here.
    """
    rows = labels.where(F.col(label_col).isNotNull() & in_training_part(id_col)).select(F.col(id_col).alias("labelled"), (F.col(label_col) == 1).cast("int").alias("toxic"))
    toxic, clean = (sample_by_hash(rows.where(F.col("toxic") == x), "labelled", TRAINING_DOCUMENTS, "toxicity") for x in (1, 0))
    sample = F.broadcast(toxic.union(clean))  # as many rows as the parameter allows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, F.col("id") == F.col("labelled"))
    reduced = F.udf(training_words, "string", useArrow=False)
    found = texts.select("id", reduced("text").alias("text"), "toxic").orderBy("id").toPandas()
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    return fit(found["text"].tolist(), found["toxic"].tolist(), share)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (probability that a text is toxic) of every whole text, row by row.

    A null text counts as an empty one, which gets the score of a text without a toxic word.
    Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = WordTable(lambda words: word_scores(words, model.weights, model.bias))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [split_words(t.as_py()) for t in piece["text"]]
                lengths = np.fromiter(map(len, texts), np.int64, len(texts))
                scores = probability(_worst(table.rows(texts), lengths), model.logistic)
                yield pa.RecordBatch.from_arrays([piece["id"], pa.array(scores, pa.float64())], ["id", "score"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, docs.select("id").schema.add("score", "double")).withColumnRenamed("id", id_col)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` that aren't held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = fit_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", (~in_training_part("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
