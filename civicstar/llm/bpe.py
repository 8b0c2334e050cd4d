"""Byte-level BPE for whole corpora: encode every distinct word once, decode by a table.

1. Texts are split into pre-tokens. Each task keeps a list of its distinct ones and, for every
   text, their places in that list in text order.
2. The lists are shuffled by word, so that each distinct word of the corpus meets in one task and
   is encoded there once, however many texts hold it.
3. The token ids go back to the texts and are put together by position.

Between the steps travel blocks of many words and positions, compressed, not a row per word.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from civicstar.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before merging: contractions, letters, numbers, other signs, space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for Python's faster standard engine, right only for texts of the characters below:
# it counts fractions and superscripts as letters, and four control characters as space.
_PLAIN_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
_PLAIN_TEXT = re.compile("[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ʯ‐-‧]*")

# A block of texts ends when it holds so many distinct words or words in all.
BLOCK_WORDS = 400_000
BLOCK_LENGTH = 6_000_000
# Words are encoded in at least so many groups.
FEWEST_GROUPS = 16

_BLOCKS = "part string, key bigint, block bigint, lengths array<int>, places binary, body binary"


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A vocabulary's rank file, from the folder given or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens={})


@functools.lru_cache(maxsize=1)
def _full_split():
    import regex

    return regex.compile(SPLIT_PATTERN)


def plain_pre_tokens(text: str) -> list[str] | None:
    """The same as ``pre_tokens``, faster; None if the text holds less common characters."""
    return _PLAIN_SPLIT.findall(text) if _PLAIN_TEXT.fullmatch(text) else None


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are merged separately; joined they give the text."""
    found = plain_pre_tokens(text)
    return _full_split().findall(text) if found is None else found


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed; small ones leave three planes of zeros."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<u4").ravel()


def _split_texts(groups: int, id_type: pa.DataType):
    """Texts to blocks: one row of positions, and a row of words for each group of words."""

    def rows(number: int, ids: list, words: dict[str, int], texts: list[np.ndarray]) -> pa.RecordBatch:
        places = np.concatenate(texts) if texts else np.empty(0, np.uint32)
        # Frequent words first: their places are small numbers, which compress best.
        order = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words), dtype=np.uint32)
        listed = list(words)
        by_rank = [listed[i] for i in order]
        group = np.fromiter((zlib.crc32(w.encode()) % groups for w in by_rank), np.uint32, len(by_rank))
        members: dict[int, list[str]] = defaultdict(list)
        for g, w in zip(group.tolist(), by_rank, strict=True):
            members[g].append(w)
        found = [("texts", number, number, [len(t) for t in texts], _packed(group), _packed(rank[places]), ids)]
        for g, own in members.items():
            body = json.dumps(own, ensure_ascii=False).encode()
            body = len(body).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True)
            found.append(("words", g, number, None, None, body, None))
        types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(id_type)]
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["part", "key", "block", "lengths", "places", "body", "ids"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def empty():
            words = defaultdict()
            words.default_factory = words.__len__  # a new word gets the next number
            return words, [], [], 0

        number = None
        words, ids, texts, length = empty()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                number = piece["block"][0].as_py() if number is None else number
                for text in piece["text"]:
                    found = pre_tokens(text.as_py() or "")
                    texts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                    length += len(found)
                ids += piece["id"].to_pylist()
                if len(words) >= BLOCK_WORDS or length >= BLOCK_LENGTH:
                    yield rows(number, ids, words, texts)
                    number = None
                    words, ids, texts, length = empty()
        if ids:
            yield rows(number, ids, words, texts)

    return split


def _encode_words(ranks: bytes):
    """Encode the words of one group, each once; positions of texts pass unchanged."""

    def encode(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() == "texts":
            return table
        encoder, known, bodies = _encoder(ranks), {}, []
        for body in table["body"]:
            body = body.as_py()
            words = json.loads(pa.decompress(body[8:], int.from_bytes(body[:8], "little"), codec="zstd", asbytes=True))
            for word in words:
                if word not in known:
                    known[word] = encoder.encode_ordinary(word)
            ids = [known[w] for w in words]
            counts = np.fromiter(map(len, ids), np.uint32, len(ids))
            flat = np.fromiter((i for own in ids for i in own), np.uint32, int(counts.sum()))
            bodies.append(_packed(np.concatenate([counts, flat])))
        return table.set_column(table.schema.get_field_index("body"), "body", pa.array(bodies, pa.binary()))

    return encode


def _join_texts(id_type: pa.DataType):
    """Put the ids of a block's words together in the order of its texts, a few texts at a time."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        texts = next(r for r in rows if r["part"] == "texts")
        group = _unpacked(texts["places"])
        by_group = np.argsort(group, kind="stable")
        first = np.searchsorted(group[by_group], np.arange(int(group.max(initial=0)) + 2))
        counts, starts = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        flat, used = [], 0
        for r in rows:
            if r["part"] == "words":
                members = by_group[first[r["key"]] : first[r["key"] + 1]]
                numbers = _unpacked(r["body"])
                own = numbers[: len(members)].astype(np.int64)
                counts[members] = own
                starts[members] = used + np.cumsum(own) - own
                flat.append(numbers[len(members) :])
                used += len(flat[-1])
        flat = np.concatenate(flat) if flat else np.empty(0, np.uint32)
        places, at = _unpacked(texts["body"]), 0
        for start in range(0, len(texts["lengths"]), 512):
            result = []
            for length in texts["lengths"][start : start + 512]:
                words = places[at : at + length]
                at += length
                own = counts[words]
                ends = np.cumsum(own)
                index = np.arange(ends[-1] if length else 0) + np.repeat(starts[words] - ends + own, own)
                result.append(flat[index].astype("<u4").tobytes())
            ids = pa.array(texts["ids"][start : start + 512], id_type)
            yield pa.RecordBatch.from_arrays([ids, pa.array(result, pa.binary())], ["id", "token_ids"])

    return join


def word_groups(documents: int) -> int:
    """Groups in which the distinct words of so many documents are encoded.

    Distinct words grow about with the square root of a corpus (Heaps' law), and so do the groups:
    a block then still has many words for each of them.
    """
    return max(FEWEST_GROUPS, int(documents**0.5 / 2))


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id and ``token_ids``, one row per input row.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. A null or empty text
    has none. Rows that repeat an id stay separate; other columns of ``docs`` are ignored.
    """
    id_field = docs.schema[id_col]
    schema = StructType.fromDDL(_BLOCKS).add("ids", ArrayType(id_field.dataType))
    arrow_type = pa.int64() if id_field.dataType.typeName() in ("long", "integer") else pa.string()
    groups = word_groups(docs.count())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("block"))
    blocks = texts.mapInArrow(_split_texts(groups, arrow_type), schema)
    encoded = blocks.groupBy("part", "key").applyInArrow(_encode_words(ranks), schema)
    joined = encoded.groupBy("block").applyInArrow(_join_texts(arrow_type), StructType().add("id", id_field.dataType).add("token_ids", "binary"))
    return joined.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes of each row's token ids, joined from the token-byte table.

    The table is as long as the vocabulary, so every task holds it. Null ids decode to null.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in _vocabulary(ranks).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                piece = batch.slice(start, 512)
                texts = [
                    None if ids is None else b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                    for ids in piece[ids_col].to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.binary())], [*piece.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields]).add("decoded", "binary"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all ``documents``, decode the ids, and return the digests of both."""
    ranks = read_ranks()
    coded = decode_documents(encode_documents(spark.read.parquet(table_path(folder, "documents")), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
