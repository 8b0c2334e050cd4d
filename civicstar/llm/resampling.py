"""Importance resampling: draw documents so that their words are spread as in target texts.

1. Words get an automaton with the words of a stretch of text, each between two delimiters. It
   carries every word's CRC-32 and length. Scanning the text yields these numbers in order.
2. Numbers of adjacent words are composed to the CRC-32 of the run of words, without building its
   text. The CRC-32 picks the run's bucket.
3. Buckets are counted over all documents and over all target texts. A bucket that is more frequent
   among the targets raises the weight of a document, a less frequent one lowers it.
4. Weights plus Gumbel noise are sorted: the highest ones are a draw without replacement in which
   the odds of a document grow with its weight.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shared import stored
from civicstar.operators.keys import number_rows
from civicstar.sources.tables import table_path

LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# An automaton is built for about so many bytes of text at a time.
SCANNED_TOGETHER = 1_000_000

# Letters and digits stay, A to Z in lower case, as do all bytes of characters beyond ASCII; other bytes part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Stands between texts; no text holds it after the step above.
_BREAK = b"\n"
_BREAK_PAYLOAD = 2**64 - 1


def _byte_steps() -> np.ndarray:
    """How appending 1, 2, 4, ... zero bytes changes a CRC-32: ``[power, byte of it, its value]``."""
    numbers = np.arange(256, dtype=np.uint32)
    table = numbers.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    step = np.stack([table, numbers, numbers << 8, numbers << 16]).astype(np.uint32)
    steps = [step]
    for _ in range(31):
        steps.append(_stepped(steps[-1], steps[-1]))
    return np.stack(steps)


def _stepped(crc: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][(crc >> 8) & 255] ^ step[2][(crc >> 16) & 255] ^ step[3][crc >> 24]


_STEPS = _byte_steps()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined texts, from theirs and the length in bytes of the second one."""
    for power in range(int(length.max(initial=0)).bit_length()):
        first = np.where((length >> power) & 1, _stepped(first, _STEPS[power]), first)
    return first ^ second


def word_payloads(data: bytes) -> np.ndarray:
    """CRC-32 and length (times 2**32) of every word of a text that only has spaces between words."""
    import ahocorasick

    found, start = [], 0
    data = b" " + data + b" "
    while start < len(data) - 1:
        end = data.find(b" ", start + SCANNED_TOGETHER)
        part = data[start : end + 1] if end >= 0 else data[start:]
        automaton = ahocorasick.Automaton()
        for word in set(part.split(b" ")) - {b""}:
            payload = _BREAK_PAYLOAD if word == _BREAK else zlib.crc32(word) | len(word) << 32
            automaton.add_word(f" {word.decode('latin-1')} ", payload)
        if len(automaton):
            automaton.make_automaton()
            found.append(np.fromiter((payload for _, payload in automaton.iter(part.decode("latin-1"))), np.uint64))
        start += len(part) - 1  # the next part starts with the space that ends this one
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def run_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of words of each text, and the buckets of all its runs of 1 to ``longest`` words."""
    payload = word_payloads((b" " + _BREAK + b" ").join(text.translate(_WORD_BYTES) for text in texts))
    breaks = payload == _BREAK_PAYLOAD
    text = np.cumsum(breaks)
    crc, length = (payload & 0xFFFFFFFF).astype(np.uint32), (payload >> np.uint64(32)).astype(np.int64)
    space = np.uint32(zlib.crc32(b" "))
    run, places, found = crc, np.flatnonzero(~breaks), []
    for size in range(1, longest + 1):
        if size > 1:  # runs go on by a word where the same text has one
            places = places[places < len(payload) - size + 1]
            places = places[~breaks[places + size - 1] & (text[places] == text[places + size - 1])]
            spaced = joined_crc(run[places], np.full(len(places), space), np.ones(len(places), np.int64))
            run = run.copy()
            run[places] = joined_crc(spaced, crc[places + size - 1], length[places + size - 1])
        found.append((text[places], run[places] % np.uint32(buckets)))
    owner, bucket = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return np.bincount(text[~breaks], minlength=len(texts)), np.split(bucket[order], ends[:-1])


def _number_type(buckets: int) -> np.dtype:
    return np.dtype(np.uint16 if buckets <= 2**16 else np.uint32).newbyteorder("<")


def text_features(texts: DataFrame, id_col: str, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """The runs of words of every text: the id, ``n_words, n_features`` and ``buckets``.

    ``buckets`` holds a bucket for each run, repeats included, as little-endian unsigned integers.
    """
    number = _number_type(buckets)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [text or b"" for text in piece["text"].cast(pa.binary()).to_pylist()]
                words, found = run_buckets(texts, longest, buckets)
                columns = [piece["id"], pa.array(words), pa.array([len(f) for f in found], pa.int64()), pa.array([f.astype(number).tobytes() for f in found], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "buckets"])

    id_type = texts.schema[id_col].dataType.simpleString()
    rows = texts.select(F.col(id_col).alias("id"), "text").mapInArrow(features, f"id {id_type}, n_words bigint, n_features bigint, buckets binary")
    return rows.withColumnRenamed("id", id_col)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket; as long as there are buckets."""
    number = _number_type(buckets)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch["buckets"]:
                total += np.bincount(np.frombuffer(found.as_buffer(), number), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    summed = features.select("buckets").mapInArrow(counts, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    result = np.zeros(buckets, np.int64)
    for bucket, runs in summed.collect():
        result[bucket] = runs
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share of the target's and the source's runs, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def gumbel_noise(key: object, seed: int) -> int:
    """1000 times a Gumbel-distributed number, rounded down, that depends on the key and the seed only."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def weigh_documents(features: DataFrame, id_col: str, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """Each document's ``weight``, the sum of its runs' gains, and its ``score``, the weight with noise."""
    number = _number_type(len(gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.array([gains[np.frombuffer(found.as_buffer(), number)].sum() for found in batch["buckets"]], np.int64)
            noise = np.array([gumbel_noise(key, seed) for key in batch["id"].to_pylist()], np.int64)
            columns = [batch["id"], batch["n_words"], batch["n_features"], pa.array(weight), pa.array(weight + noise)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight", "score"])

    id_type = features.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_words bigint, n_features bigint, weight bigint, score bigint"
    return features.withColumnRenamed(id_col, "id").mapInArrow(weigh, schema).withColumnRenamed("id", id_col)


def resample_documents(
    docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", target_id: str = "item_id",
    longest: int = LONGEST_RUN, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of all documents with at least ``least_words`` words, likelier those that read like the targets.

    Returns a row per input row: the id, ``n_words, n_features, weight, score`` and ``rank``, which
    counts the drawn documents by falling score, ties by rising id; null if not drawn. Both tables
    have a ``text``; a null one has no words and weight 0. Rows that repeat an id get equal noise,
    as do all rows without one. Other columns are ignored. Reruns give the same draw.
    """
    features = stored(text_features(docs, id_col, longest, buckets), "text-features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(text_features(targets, target_id, longest, buckets), buckets))
    weighed = stored(weigh_documents(features, id_col, gains, seed), "weighed-documents")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * weighed.where(long_enough).count() // 100
    numbered = number_rows(weighed.where(long_enough), [F.desc("score"), F.asc_nulls_last(id_col)], "place")
    try:
        ranked = numbered.frame.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")
        return stored(ranked.unionByName(weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))), "resampled")
    finally:
        numbered.release()


def resample_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of all longer ``documents`` by likeness to the ``benchmark`` texts."""
    docs, targets = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    return resample_documents(docs, targets).select("doc_id", "n_features", "weight", "score", "rank")
