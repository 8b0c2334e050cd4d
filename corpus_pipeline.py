"""Prepare a training corpus: rate, clean, deduplicate, mix and tokenize the ``documents`` table.

Each stage takes ``(spark, docs, folder)`` and returns a table; it is written and read back before
the next stage starts, so a lost executor repeats work of one stage only. ``folder`` holds the
tables of labels that two stages learn from. All stages but the last keep the columns of
``documents`` and only drop or repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm import bpe, mixing, neardups, quality, toxicity
from civicstar.llm.shared import stored
from civicstar.sources.tables import table_path


# Tells the rows of a stage apart, as ids may repeat or be missing.
ROW = "_row_in_stage"


def _marked(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of each row's id and text, for verdicts that depend on the text alone.

    Only rows alike in both share one, so copies of a text under many ids don't meet in one task.
    """
    text = F.md5(F.coalesce("text", F.lit("")))
    return docs.withColumn(ROW, F.unhex(F.md5(F.concat(text, F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written so that every use sees the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def _kept(rows: DataFrame, verdicts: DataFrame, keep: str) -> DataFrame:
    """The rows with a true ``keep`` in ``verdicts``, without what tells them apart."""
    return rows.join(verdicts.where(keep).select(ROW).distinct(), ROW, "left_semi").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike trusted text.

    Every row gets its own verdict. A null or empty text fails the rules; an empty table stays empty.
    """
    rows = _marked(docs)
    ratios = quality.ngram_ratios(rows, quality.trusted_documents(spark, folder))
    return _kept(rows, quality.rate_quality(rows, ratios, id_col=ROW), "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely to be toxic, each row by its own text; null texts stay."""
    rows = _marked(docs)
    model = toxicity.fit_toxicity(rows, spark.read.parquet(table_path(folder, "labels")))
    return _kept(rows, toxicity.score_toxicity(rows, model, id_col=ROW), f"score < {toxicity.TOXIC_FROM}")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate class, whatever their ids; null texts are empty ones."""
    rows = _numbered(docs)
    return _kept(rows, neardups.near_duplicates(rows, id_col=ROW), f"{ROW} = class_id")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of the words.

    Rows that share an id are taken equally often.
    """
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every row; a null text has none."""
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
