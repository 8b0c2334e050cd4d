"""Keep the documents whose words look more like trusted text than like the corpus at large.

Single words and word pairs are hashed into a fixed number of buckets. Two multinomial
distributions over the buckets are counted: one over trusted documents, one over the whole
corpus. A document's score is the mean log-likelihood ratio of its n-grams between the two, and
one fixed threshold decides on every document. Plain rules on length and repetition come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shared import BROADCAST_IDS, broadcast_if_small, stored, words
from civicstar.sources.tables import table_path

BUCKETS = 1 << 17
# A bucket's ratio is drawn towards 1 as if this many more trusted n-grams had been seen in it.
PRIOR = 4.0
# Mean log-likelihood ratio from which a document is kept.
THRESHOLD = -0.15

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Repeated windows of a text up to which each is looked up in a list.
FEW_WINDOWS = 16
SYMBOLS = "[#*$%&|<>]"


def _hashes(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _with_buckets(docs: DataFrame, hashes: str) -> DataFrame:
    """A row for every single word and every pair of neighbours: the other columns and ``bucket``.

    ``place`` numbers the rows of a document from 0; one without words gets one row with nulls.
    """
    rest = [c for c in docs.columns if c != hashes]
    h = F.col(hashes)
    singles = F.arrays_zip(h.alias("a"), F.array_repeat(F.lit(None).cast("long"), 0).alias("b"))
    pairs = F.arrays_zip(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))).alias("a"), F.slice(h, 2, 2**31 - 1).alias("b"))
    gram = F.when(F.col("gram.b").isNull(), F.col("gram.a")).otherwise(F.xxhash64("gram.a", "gram.b"))
    return docs.select(*rest, F.posexplode_outer(F.concat(singles, pairs)).alias("place", "gram")).select(
        *rest, "place", F.pmod(gram, F.lit(BUCKETS)).cast("int").alias("bucket")
    )


def ngram_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log-likelihood ratio of every bucket that occurs: ``bucket, ratio``.

    The corpus distribution counts every document, the trusted one every trusted document. Ids in
    ``trusted`` that are null, repeated or not in ``docs`` add nothing.
    """
    ids = trusted.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
    hashed = (
        docs.join(broadcast_if_small(ids, BROADCAST_IDS), F.col(id_col) == F.col("trusted_id"), "left")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"), words(text_col).alias("words"))
        .select("trusted", _hashes("words").alias("hashes"))
    )
    grams = _with_buckets(hashed, "hashes").where("bucket is not null")
    counts = stored(grams.groupBy("bucket").agg(F.count("*").alias("seen"), F.sum("trusted").alias("trusted")), "ngram-counts")
    totals = counts.agg(F.sum("seen").alias("all_seen"), F.sum("trusted").alias("all_trusted"))
    expected = F.col("seen") * F.col("all_trusted") / F.col("all_seen")
    ratio = F.log((F.col("trusted") + PRIOR) / (expected + PRIOR))
    return counts.join(F.broadcast(totals)).select("bucket", ratio.alias("ratio"))  # totals: one row


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once.

    The optimizer may copy a column's expression into a function that runs for every element; a
    function's argument stays a value.
    """
    return F.transform(F.array(value), lambda known: use(known))[0]


def repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more in a text, by the hashes of its words.

    Windows are compared by a 64-bit hash. A text that repeats few of them looks each window up
    among those; one that repeats many is sorted by window, so that long texts stay cheap.
    """

    def alike(a: Column, b: Column) -> Column:
        return F.coalesce(a == b, F.lit(False))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda a, i: F.xxhash64(a, F.get(h, i + 1), F.get(h, i + 2)))

    def repeated(s: Column) -> Column:
        return F.array_distinct(F.filter(s, lambda a, i: alike(a, F.get(s, i + 1))))

    def looked_up(w: Column, r: Column) -> Column:
        return F.filter(F.transform(w, lambda a, i: F.when(F.array_contains(r, a), i)), lambda i: i.isNotNull())

    def sorted_out(w: Column) -> Column:
        numbered = F.sort_array(F.transform(w, lambda a, i: F.struct(a.alias("window"), i.alias("start"))))
        again = _bound(
            numbered,
            lambda s: F.filter(s, lambda x, i: alike(F.get(s, i - 1)["window"], x["window"]) | alike(F.get(s, i + 1)["window"], x["window"])),
        )
        return F.sort_array(F.transform(again, lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        steps = _bound(starts, lambda p: F.transform(p, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - a, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, more: total + more)

    def count(w: Column) -> Column:
        starts = _bound(_bound(F.sort_array(w), repeated), lambda r: F.when(F.size(r) <= FEW_WINDOWS, looked_up(w, r)).otherwise(sorted_out(w)))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), covered(starts)).otherwise(F.lit(0).cast("long"))

    return _bound(_bound(hashes, windows), count)


def rate_quality(docs: DataFrame, ratios: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The verdict on every document, one row per input row.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that repeat
    an earlier one), ``n_repeat_words``, ``base_failed`` (too short or too repetitive), ``score``
    (mean log-likelihood ratio; 0 without words) and ``kept``. A null text counts as one without
    words, which fails the base rules. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    measured = (
        docs.select(
            F.col(id_col).alias("id"),
            words(text_col).alias("words"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            lines.alias("lines"),
        )
        .select(
            "id", "n_symbols", _hashes("words").alias("hashes"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
    )
    measures = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    grams = _with_buckets(measured.withColumn("n_repeat_words", repeated_words(F.col("hashes"))), "hashes")
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    first = F.coalesce("place", F.lit(0)) == 0
    return (
        grams.join(F.broadcast(ratios), "bucket", "left")  # a row per bucket at most
        .groupBy(*measures)
        # Rows alike in id and measures are rated together and returned as often as they occur.
        .agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score"), F.count_if(first).alias("rows"))
        .select(*measures, "score", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .select(F.col("id").alias(id_col), *measures[1:], "base_failed", "score", "kept")
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people have labelled as good."""
    return spark.read.parquet(table_path(folder, "labels")).where("quality = 1").select("doc_id")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return rate_quality(docs, ngram_ratios(docs, trusted_documents(spark, folder)))
