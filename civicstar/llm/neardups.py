"""Classes of near-duplicate documents by order-sensitive MinHash and alignment.

A text is a sequence of five-word shingles, each labelled by how often it has occurred before.
Several hash functions each sample the two smallest labelled shingles and keep their order in the
text; texts that agree on such a pair share a bucket. That happens the more often the fewer edits
lie between them, and less if passages are moved around.

Within a bucket, a few pairs are compared for each member first: with the member that shares most
buckets with others (of many edited copies, their common source), and with its neighbours in a
random order. A pair is a link if its aligned shingles make up 80% of all.

That leaves pairs of larger buckets, which fill up where many texts share a long passage. Their
members are brought together again by their rarest shingles: two texts that are 80% alike share one
of the rarest fifth. Short bitmaps of all shingles then rule out most pairs for certain. What they
leave between different classes is compared: first each text with the one that seems nearest, while
that still joins classes, and at last every pair. So no link is lost, yet large groups of similar
texts become one class long before all their pairs are compared.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.components import connected_components
from civicstar.llm.shared import BROADCAST_IDS, BROADCAST_ROWS, broadcast_if_small, stored
from civicstar.llm.wordtables import WordTable, mixed, word_hashes
from civicstar.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
SAMPLES = 12
NEIGHBOURS = 2
# All pairs left are compared once fewer than one in so many of the nearest is a link.
WORTHWHILE = 10
# Bits that stand for the shingles of a text, and how many texts of a bucket one task holds against as many others.
BITS = 2_048
TILE = 2_000
WORDS_AT_ONCE = 4
# Shingles are counted among so many at a time, and the counts of about so many are told apart.
COUNTED_TOGETHER = 1_000_000
COMMON_SHINGLES = 1_000_000

_LARGEST = np.uint64(2**64 - 1)
# Odd factors: a product with one permutes the 64-bit numbers, in another order for each.
_FACTORS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def labelled_shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the shingles of one text in order, no two alike: repeats are told apart by number.

    A text shorter than a shingle is one shingle; an empty one has none.
    """
    if not len(hashes):
        return hashes
    size = min(SHINGLE, len(hashes))
    count = len(hashes) - size + 1
    shingles = np.zeros(count, np.uint64)
    for i in range(size):
        shingles = mixed(shingles + hashes[i : i + count]) + np.uint64(i)
    order = np.argsort(shingles, kind="stable")
    same = np.flatnonzero(shingles[order][1:] == shingles[order][:-1]) + 1
    if len(same):
        first = np.arange(count)
        first[same] = 0
        occurrence = np.arange(count) - np.maximum.accumulate(first)
        shingles[order] += mixed(occurrence.astype(np.uint64)) * (occurrence > 0).astype(np.uint64)
    return shingles


def signatures(shingles: np.ndarray) -> np.ndarray:
    """One bucket for each sample: its two smallest shingles, in text order."""
    if not len(shingles):
        return np.empty(0, np.int64)
    found = []
    for number, factor in enumerate(_FACTORS):
        drawn = shingles * factor
        one = int(drawn.argmin())
        smallest = drawn[one]
        drawn[one] = _LARGEST
        two = int(drawn.argmin())
        low, high = (smallest, drawn[two]) if one <= two else (drawn[two], smallest)
        found.append([low, high, number])
    low, high, number = np.array(found, np.uint64).T
    return (mixed(mixed(low) + high) + mixed(number + np.uint64(1))).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles of the best alignment over all shingles of both texts; 0 if below ``least``.

    Texts that alike only match within a band around the diagonal: an alignment that leaves its
    band has skipped too many shingles already.
    """
    def share(matches: int) -> float:
        return matches / max(len(a) + len(b) - matches, 1)

    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if share(len(at_a)) < least:
        return 0.0
    band = (1 / least - 1) * min(len(a), len(b)) + 1
    inside = np.abs(at_a - at_b) <= band
    path = at_b[inside][np.argsort(at_a[inside])]
    if len(path) > 1 and (np.diff(path) < 0).any():
        tails: list[int] = []  # the longest rising run of positions is the alignment
        for position in path.tolist():
            place = bisect.bisect_left(tails, position)
            tails[place : place + 1] = [position]
        found = share(len(tails))
    else:
        found = share(len(path))
    return found if found >= least else 0.0


def _shingled(texts: pa.Array, table: WordTable) -> Iterator[np.ndarray]:
    """The labelled shingles of each text; words are looked up for many texts at once."""
    words = [(t.as_py() or "").lower().split() for t in texts]
    yield from map(labelled_shingles, np.split(table.rows(words), np.cumsum([len(w) for w in words])[:-1]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordTable(word_hashes)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            piece = batch.slice(start, 256)
            found = pa.array([signatures(x) for x in _shingled(piece["text"], table)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([piece["id"], piece["digest"], found], ["id", "digest", "buckets"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of one bucket that follow each other closely in sorted order."""
    before = np.empty((0, 2), np.int64)
    for batch in batches:
        rows = np.concatenate([before, np.column_stack([batch[c].to_numpy() for c in ("bucket", "id")])])
        pairs = [np.empty((0, 2), np.int64)]
        for gap in range(1, NEIGHBOURS + 1):
            one, two = rows[:-gap], rows[gap:]
            pairs.append(np.column_stack([one[:, 1], two[:, 1]])[one[:, 0] == two[:, 0]])
        before = rows[-NEIGHBOURS:]
        pairs = np.sort(np.concatenate(pairs), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def neighbouring_pairs(members: DataFrame) -> DataFrame:
    """Pairs of ids, ``a < b``, next to each other in a bucket, some repeated; ``members`` has ``bucket, id``.

    Rows are sorted by bucket and a hash, so that a large bucket spreads over many tasks. The order
    is the same in all buckets: copies that share many of them are compared once. These pairs only
    come first; ``remaining_links`` finds the links among all others.
    """
    rows = members.select("bucket", "id", F.xxhash64("id").alias("place"))
    rows = rows.repartitionByRange("bucket", "place").sortWithinPartitions("bucket", "place")
    return rows.mapInArrow(_neighbours, "a bigint, b bigint").where("a < b")


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``bucket, id, size`` of all buckets with more than one member."""
    members = sketches.select("id", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of ids to compare first, ``a < b``, a few for each bucket that an id is in."""
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    central = shared.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", "id"))["id"].alias("centre"))
    stars = shared.join(central, "bucket").where("id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    return stars.union(neighbouring_pairs(shared)).where("a < b").distinct()


def _alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordTable(word_hashes)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            piece = batch.slice(start, 256)
            found = list(map(aligned_similarity, _shingled(piece["text_a"], table), _shingled(piece["text_b"], table)))
            yield pa.RecordBatch.from_arrays([piece["a"], piece["b"], pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _similar(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts are alike."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    if paired.count() > BROADCAST_ROWS:
        paired = stored(paired.distinct(), "paired")
    wanted = texts.join(broadcast_if_small(paired, BROADCAST_IDS), "id", "left_semi")
    compared = (
        pairs.join(wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_alignments, "a bigint, b bigint, similarity double")
    )
    return compared.where(F.col("similarity") > 0)


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that occur more than once among those counted together, and how often."""
    def counted(together: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate([np.empty(0, np.uint64), *together]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[times > 1].view(np.int64)), pa.array(times[times > 1])], ["shingle", "times"])

    table, together, size = WordTable(word_hashes), [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for shingles in _shingled(batch["text"].slice(start, 256), table):
                together.append(shingles)
                size += len(shingles)
                if size >= COUNTED_TOGETHER:
                    yield counted(together)
                    together, size = [], 0
    yield counted(together)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, sorted, and about how often each occurs."""
    counts = texts.select("text").mapInArrow(_repeated_shingles, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))
    counts = stored(counts.withColumn("digits", F.length(F.bin("times"))), "repeated-shingles")
    least, total = 65, 0
    for digits, size in sorted(counts.groupBy("digits").count().collect(), reverse=True):
        total += size
        if total > COMMON_SHINGLES:
            break
        least = digits
    found = counts.where(F.col("digits") >= least).select("shingle", "times").toArrow()
    shingles, times = found["shingle"].to_numpy().view(np.uint64), found["times"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], times[order]


def rarest(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The rarest shingles of a text, of which any text that is 80% alike has at least one.

    This holds for any order of shingles that is the same for all texts; the counts only keep
    those apart that many texts share.
    """
    known, times = common
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        order = np.lexsort([shingles, np.where(known[at] == shingles, times[at], 0)])
    else:
        order = np.argsort(shingles)
    return shingles[order[: int((1 - SIMILARITY) * len(shingles) + 1e-6) + 1]]


def bitmap(shingles: np.ndarray) -> bytes:
    """For each of ``BITS`` hash values, whether an odd number of shingles has it.

    Two bitmaps differ in no more bits than there are shingles in only one of both texts.
    """
    return np.packbits(np.bincount((mixed(shingles) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1 == 1).tobytes()


def rare_shingles(texts: DataFrame) -> DataFrame:
    """``id, size, bits, rare`` of every text: its number of shingles, their bitmap and the rarest of them."""
    common = common_shingles(texts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(word_hashes)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                found = [(len(x), bitmap(x), rarest(x, common).view(np.int64)) for x in _shingled(piece["text"], table)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.binary(), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([piece["id"], *columns], ["id", "size", "bits", "rare"])

    return texts.select("id", "text").mapInArrow(find, "id bigint, size bigint, bits binary, rare array<bigint>")


def _nearest(pairs: np.ndarray) -> np.ndarray:
    """Of pairs with their distance, the nearest one of each text on either side."""
    chosen = np.zeros(len(pairs), bool)
    for side in (0, 1):
        order = np.lexsort([pairs[:, 1 - side], pairs[:, 2], pairs[:, side]])
        chosen[order[np.diff(pairs[order, side], prepend=-1) > 0]] = True
    return pairs[chosen]


def _possible_pairs(tile: pa.Table, nearest: bool) -> np.ndarray:
    """Pairs of ids of one tile that are in different classes and, by size and bitmap, may be alike."""
    ids, roots, sizes, second = (tile[c].to_numpy() for c in ("id", "root", "size", "second"))
    bits = np.frombuffer(b"".join(tile["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
    one = np.flatnonzero(~second)
    two = np.flatnonzero(second) if second.any() else one
    found = [np.empty((0, 3), np.int64)]
    step = max(1, 100_000 // max(len(two), 1))
    for rows in (one[start : start + step] for start in range(0, len(one), step)):
        # Of all shingles of two texts, at most a fifth may be in only one of them.
        most = ((1 - SIMILARITY) * (sizes[rows, None] + sizes[two]) + 1e-6) / (1 + SIMILARITY)
        apart = np.abs(sizes[rows, None] - sizes[two])
        a, b = np.nonzero((roots[rows, None] != roots[two]) & (apart <= most))
        most, apart, differ = most[a, b], apart[a, b], np.zeros(len(a), np.int64)
        # Most pairs differ too much in the first words of their bitmaps already.
        for word in range(0, bits.shape[1], WORDS_AT_ONCE):
            words = slice(word, word + WORDS_AT_ONCE)
            differ += np.bitwise_count(bits[rows[a], words] ^ bits[two[b], words]).sum(axis=1, dtype=np.int64)
            left = differ <= most
            a, b, most, apart, differ = a[left], b[left], most[left], apart[left], differ[left]
        pairs = np.column_stack([rows[a], two[b], np.maximum(apart, differ)])
        found.append(_nearest(pairs) if nearest else pairs)
    pairs = np.concatenate(found)
    return np.unique(np.sort(ids[(_nearest(pairs) if nearest else pairs)[:, :2]], axis=1), axis=0)


def possible_pairs(members: DataFrame, sketches: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of ids, ``a < b``, in one bucket but different classes that may be alike.

    All of them, or for each text only the ``nearest`` by its bitmap, so that each text of a possible
    pair is in one. Large buckets are cut into parts, and
    each two parts are one tile, so that no task holds more than two parts at once.
    """
    # Few buckets are cut, so these go to the members, and no task gets a large bucket whole.
    cut = members.groupBy("bucket").agg(F.ceil(F.count("*") / TILE).alias("parts")).where("parts > 1")
    rows = members.join(F.broadcast(cut), "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(tile.alias("tile"), "id", "root", (F.col("part") > F.col("other")).alias("second"))
    rows = rows.join(sketches.select("id", "size", "bits"), "id").repartition("tile").sortWithinPartitions("tile", "id")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(tile: pa.Table) -> pa.RecordBatch:
            found = _possible_pairs(tile, nearest)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        open_tile: list[pa.RecordBatch] = []
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            starts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
            for start, end in zip(starts[:-1], starts[1:]):
                if end > start:
                    if open_tile and open_tile[0]["tile"][0].as_py() != tiles[start]:
                        yield pairs(pa.Table.from_batches(open_tile))
                        open_tile = []
                    open_tile.append(batch.slice(start, end - start))
        if open_tile:
            yield pairs(pa.Table.from_batches(open_tile))

    return rows.mapInArrow(find, "a bigint, b bigint").where("a < b").distinct()


def _between_classes(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """The members, with their ``root``, of buckets that hold more than one class."""
    members = rare.select("bucket", "id").join(broadcast_if_small(classes), "id")
    mixed_buckets = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("bucket")
    return members.join(mixed_buckets, "bucket", "left_semi")


def _merged_roots(classes: DataFrame, links: DataFrame) -> DataFrame:
    """For the ``root`` of each class that links join to others, the root of all of them: ``merged``."""
    ends, classes = links, broadcast_if_small(classes)
    for end in ("a", "b"):
        ends = ends.join(classes.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}")), end)
    merged = connected_components(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return broadcast_if_small(merged.select(F.col("id").alias("root"), F.col("root").alias("merged")))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (``id, root``) after links between their members."""
    return classes.join(_merged_roots(classes, links), "root", "left").select("id", F.coalesce("merged", "root").alias("root"))


def remaining_links(texts: DataFrame, classes: DataFrame, compared: DataFrame) -> DataFrame | None:
    """Links that join all texts that are alike but still in different classes; None if there are none.

    ``texts`` has ``id, text``, ``classes`` the ``root`` of each id, ``compared`` the pairs to skip.
    """
    sketches = stored(rare_shingles(texts), "rare-shingles")
    members, found, nearest = sketches.select("id", F.explode("rare").alias("bucket")), None, True
    while True:
        members = stored(_between_classes(members, classes), "between-classes")
        known = broadcast_if_small(compared.withColumn("known", F.lit(True)))
        possible = stored(possible_pairs(members, sketches, nearest).join(known, ["a", "b"], "left"), "possible-pairs")
        pairs = possible.where("known is null").select("a", "b")
        links = stored(_similar(texts, pairs), "similar-pairs")
        linked = links.count()
        if linked:
            found = links if found is None else found.union(links)
        if not nearest:
            return found
        nearest = linked * WORTHWHILE > pairs.count()
        compared = compared.union(pairs)
        # Classes only grow, so a text without a possible pair now never gets one.
        paired = possible.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        members = members.select("bucket", "id").join(broadcast_if_small(paired), "id", "left_semi")
        if linked:
            classes = stored(_merged(classes, links), "classes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: the id and ``class_id``, the smallest id of its class.

    One row per input row. Equal texts (null counts as empty) are one class; so are texts linked,
    directly or over others, by aligned shingles of at least 80%, whatever their case or spacing.
    Ids are integers; a row without one gets a null class. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketched = texts.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(_sketches, "id bigint, digest binary, buckets array<bigint>")
    sketched = stored(sketched, "sketches")
    # Equal texts are compared once, by the smallest id among them.
    first = stored(sketched.groupBy("digest").agg(F.min("id").alias("first"), F.min_by("buckets", "id").alias("buckets")), "distinct-texts")
    distinct = first.where("first is not null").select(F.col("first").alias("id"), "buckets")
    shared = stored(shared_buckets(distinct), "buckets")
    pairs = stored(first_pairs(shared), "pairs")
    links = stored(_similar(texts, pairs), "similar")
    roots = connected_components(links)
    # Two members are compared above; among more, some pairs may be left.
    crowded = shared.where("size > 2").select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    crowded = stored(crowded, "crowded")
    crowded_texts = stored(texts.join(broadcast_if_small(crowded.select("id"), BROADCAST_IDS), "id", "left_semi"), "crowded-texts")
    found = remaining_links(crowded_texts, crowded, pairs)
    classes = first.select("digest", "first").join(roots, F.col("first") == F.col("id"), "left").select("digest", F.coalesce("root", "first").alias("root"))
    if found is not None:
        classes = classes.join(_merged_roots(crowded, found), "root", "left").select("digest", F.coalesce("merged", "root").alias("root"))
    return sketched.select("id", "digest").join(classes, "digest").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.col("root")).alias("class_id")
    )


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
