"""Token counts of whole texts, as a tokenizer's own library gives them.

A tokenizer merges characters within pieces of text only, mostly words. So each distinct piece is
encoded once in a task, and a text's count is the sum over its pieces.

Very long texts are read in chunks that overlap, for bounded memory. A chunk starts anywhere, so its
first pieces may be wrong. But where both chunks end a piece at the same place, with a few more
characters in sight, they agree on all that follows: the count goes on in the next chunk from there.
If an overlap has no such place, as in a word longer than itself, it is widened until there is one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.bpe import plain_pre_tokens
from civicstar.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Characters of a chunk and of the overlap of two; texts up to a chunk are read whole.
CHUNK = 1_000_000
OVERLAP = 1_000
# Distinct pieces remembered before a task starts afresh.
MOST_PIECES = 400_000

# For every piece of a text, its end in characters and the tokens up to there.
Measured = tuple[np.ndarray, np.ndarray]


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition, from the folder given or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TokenCounter:
    """Counts tokens without adding any; strings of special tokens within a text count as one token."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        # So many characters further on may still change where a piece ends.
        self.margin = max(map(len, [*added, "'ll"]))
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self._known_split = (
            not parts["normalizer"] and not parts["post_processor"]
            and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        )
        self._tokens: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str] | None:
        """The text's pieces, if they are surely those of the library."""
        return plain_pre_tokens(text) if self._known_split and not self._special.search(text) else None

    def _learn(self, pieces: set[str]) -> None:
        if len(self._tokens) > MOST_PIECES:
            self._tokens.clear()
        new = list(pieces - self._tokens.keys())
        self._tokens.update(zip(new, map(len, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """The tokens of each text."""
        split = [self._pieces(text) for text in texts]
        self._learn({piece for pieces in split if pieces for piece in pieces})
        tokens = self._tokens.__getitem__
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False)) if pieces is None else sum(map(tokens, pieces))
            for text, pieces in zip(texts, split, strict=True)
        ]

    def measure(self, text: str) -> Measured:
        """Where the pieces of a text end, and the tokens up to there."""
        pieces = self._pieces(text)
        if pieces is not None:
            self._learn(set(pieces))
            return np.cumsum(list(map(len, pieces))), np.cumsum(list(map(self._tokens.__getitem__, pieces)))
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        piece = np.array(encoded.word_ids)
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else np.empty(0, np.int64)
        return np.array([end for _, end in encoded.offsets], np.int64)[last], last + 1


def count_by_chunks(text: str, measure: Callable[[str], Measured], margin: int, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The tokens of a text that is read in overlapping chunks."""
    total = before = start = 0  # tokens counted, and those of the present chunk that are part of them
    end, width = min(chunk, len(text)), overlap
    ends, tokens = measure(text[:end])
    while end < len(text):
        following = end - width
        following_end = min(following + max(chunk, 2 * width), len(text))
        next_ends, next_tokens = measure(text[following:following_end])
        common = np.intersect1d(ends + start, next_ends + following)
        # A library may leave white space out of a piece's place, so pieces count that end otherwise.
        common = [place for place in common[common <= end - margin].tolist() if not text[place - 1].isspace()]
        if common:
            total += int(tokens[np.searchsorted(ends, common[-1] - start)]) - before
            before = int(next_tokens[np.searchsorted(next_ends, common[-1] - following)])
            start, end, ends, tokens, width = following, following_end, next_ends, next_tokens, overlap
        else:
            width *= 2
            end = min(following + width, len(text))
            ends, tokens = measure(text[start:end])
    return total + int(tokens[-1] if len(tokens) else 0) - before


def count_tokens(docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: the id, ``n_bytes, n_tokens`` and ``over_limit``, one row per input row.

    ``definition`` is the content of a tokenizer's JSON file. A null text counts as empty and has no
    tokens. Rows that repeat an id or have none stay separate; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [text or "" for text in piece["text"].to_pylist()]
                tokens = counter.count([text if len(text) <= CHUNK else "" for text in texts])
                for row, text in enumerate(texts):
                    if len(text) > CHUNK:
                        tokens[row] = count_by_chunks(text, counter.measure, counter.margin)
                yield pa.RecordBatch.from_arrays([piece["id"], piece["n_bytes"], pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), read_tokenizer())
