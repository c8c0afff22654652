"""Near duplicates: documents whose sets of word shingles overlap.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, and a component is what links reach.  No link is lost:

1. Equal sets are reduced to one.
2. Linked sets differ in a limited number of shingles.  Shingles are dealt by hash
   into more parts than that, so two linked sets have the same shingles in one part at
   least.  Sets that agree in a part fall into one family.  It takes several shingles
   to agree by, so texts with a few phrases in common stay apart however large the
   corpus is.  Passages that very many documents hold are left out where enough is
   left without them.
3. A family is cut into tiles by size, since linked sets are nearly as large as
   each other, and a large tile into squares.  Inside a tile each set has a
   hashed bitmap; the bits only one of two sets has bound their overlap from
   above.  Pairs that pass, and are not connected yet, are settled by
   intersecting their sorted arrays.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.rows import as_documents, keep_rows, sent, with_row_keys
from keelson.llm.staging import prepare, staged
from keelson.llm.words import hashed_words, mix, shingles
from keelson.sources.tables import read_table

TILE_SHINGLES = 2_000_000  # of one side of a tile, 16 MB
COUNT_BITS = 23  # shingles are counted in so many slots, 8 MB
COUNT_BLOCK = 1 << 14
COMMON = 64  # occurrences from which shingles can count as common
BUCKET_KEYS = 2_000_000  # compared in one task
SENT_KEYS = 1_000_000  # gathered before they are sent to their buckets
KEY_BYTES = 5  # keys that agree by chance, about two in a bucket, only cost a comparison
_LOW_HALF = np.uint64((1 << 32) - 1)


def _slots(found: np.ndarray) -> np.ndarray:
    return (mix(found) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def size_bands(percent: int) -> np.ndarray:
    """The smallest size of each band: linked sets are in the same band or in neighbours."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(100 * lows[-1] // percent + 1)
    return np.array(lows)


def part_keys(found: np.ndarray, common: np.ndarray, lows: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, one of which it shares with each other set it links to.

    Two sets are compared by the band of the smaller one, which limits the shingles
    that only one of them has to ``most``.  A set with more than ``most`` parts that
    are not empty has one that the other set holds too.  Else it also gets keys of its
    parts with the ``common`` shingles, and at last of its single shingles.
    """
    band = int(np.searchsorted(lows, len(found), "right")) - 1
    keys, mixed = [np.empty(0, np.uint64)], mix(found)
    rare = mixed[~common[_slots(found)]]
    for smaller in range(max(band - 1, 0), band + 1):
        most = int((100 - percent) * (lows[smaller + 1] - 1) // percent)
        if not most:
            continue  # only equal sets link
        parts = most + most // 8 + 4
        for level, some in enumerate((rare, mixed)):
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, ((some & _LOW_HALF) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), mix(some))
            filled = np.flatnonzero(sums)
            keys.append(mix(sums[filled] + mix((filled + (2 * smaller + level << 42)).astype(np.uint64))))
            if len(filled) > most:
                break
        else:
            keys.append(mix(mixed + np.uint64(smaller + 1)))
    return np.concatenate(keys)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        first = 0
        for words, begins in hashed_words(batch.column(1)):
            found = [shingles(words[a:b], width) for a, b in zip(begins, begins[1:])]
            yield batch.column(0)[first:first + len(found)], found
            first += len(found)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)))


def common_slots(docs: DataFrame, width: int) -> np.ndarray:
    """Which slots hold shingles that are far more frequent than others.

    Keys may leave out any fixed choice of shingles, so counts may be rough, also where
    many shingles share a slot.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint16)
        for _, found in _sets(batches, width):
            np.add.at(counts, _slots(np.concatenate(found)), 1)
        capped = np.minimum(counts, 255).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([
            pa.array(range(0, len(capped), COUNT_BLOCK), pa.int64()),
            pa.array([capped[i:i + COUNT_BLOCK] for i in range(0, len(capped), COUNT_BLOCK)], pa.binary())],
            names=["first", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                more = np.frombuffer(counts, np.uint8)
                sums[first] = sums.get(first, np.zeros(COUNT_BLOCK, np.int64)) + more
        weights = [np.minimum(8 * np.log2(x + 1), 255).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(weights, pa.binary())],
                                         names=["first", "counts"])

    schema = "first long, counts binary"
    blocks = docs.select("doc_id", "text").mapInArrow(count, schema).repartition("first").mapInArrow(add_up, schema)
    often = np.zeros(1 << COUNT_BITS, np.uint8)
    for first, counts in blocks.collect():  # 8 MB in all
        often[first:first + COUNT_BLOCK] = np.frombuffer(counts, np.uint8)
    return often > max(8 * math.log2(COMMON), np.median(often) + 24)  # 24: eight times as often


def described(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its number of shingles and two fingerprints of the whole set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _sets(batches, width):
            whole = np.array([[mix(x).sum(), np.bitwise_xor.reduce(x)] for x in found], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(x) for x in found], pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1])],
                names=["doc_id", "n_shingles", "f1", "f2"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, f1 long, f2 long")


def packed(numbers: np.ndarray) -> bytes:
    """The steps between numbers: all their lowest bytes first, all their highest last.
    Most bytes are zero when numbers rise slowly, which compression makes small."""
    return np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def key_blocks(ids: np.ndarray, keys: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket: the documents with keys in it, where the keys of each
    end, and the keys."""
    order = np.argsort(ids, kind="stable")
    owner, every = np.repeat(ids[order], [len(keys[i]) for i in order]), np.concatenate([keys[i] for i in order])
    bucket = ((every >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    owner, every, bucket = owner[order], every[order], bucket[order]
    heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])))
    lasts = np.append(heads[1:], len(every))
    names, begins = np.unique(bucket, return_index=True)
    begins = np.append(begins, len(every))
    places = np.searchsorted(heads, begins)
    short = every.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    return pa.RecordBatch.from_arrays([
        pa.array(names), pa.array([packed(owner[heads[a:b]]) for a, b in zip(places, places[1:])], pa.binary()),
        pa.array([packed(lasts[a:b] - begins[i]) for i, (a, b) in enumerate(zip(places, places[1:]))], pa.binary()),
        pa.array([short[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary())],
        names=["bucket", "ids", "ends", "keys"])


def agreements(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """Pairs (a, b) that connect all documents with a key in common.

    Keys travel in blocks, each document's id once for its keys of a bucket.  The more
    buckets there are, the fewer keys share an id, so ids are packed to take little room.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_slots(docs, width))
    lows = size_bands(percent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, held = [], [], 0
        for some, found in _sets(batches, width):
            ids.append(some.to_numpy())
            keys += [part_keys(x, common.value, lows, percent) if len(x) else x for x in found]
            held += sum(map(len, keys[-len(found):]))
            if held >= SENT_KEYS:
                yield key_blocks(np.concatenate(ids), keys, buckets)
                ids, keys, held = [], [], 0
        if held:
            yield key_blocks(np.concatenate(ids), keys, buckets)

    def agree(rows: pa.Table) -> pa.Table:
        ids = np.concatenate([unpacked(x) for x in rows["ids"].to_pylist()])
        counts = np.concatenate([np.diff(unpacked(x), prepend=0) for x in rows["ends"].to_pylist()])
        short = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint8)
        keys = np.zeros((len(short) // KEY_BYTES, 8), np.uint8)
        keys[:, :KEY_BYTES] = short.reshape(-1, KEY_BYTES)
        keys = keys.view(np.uint64).ravel()
        order = np.argsort(keys)
        keys, owner = keys[order], np.repeat(ids, counts)[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lowest = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(keys))))
        apart = owner != lowest
        return pa.table([lowest[apart], owner[apart]], names=["a", "b"]).group_by(["a", "b"]).aggregate([])

    return docs.select("doc_id", "text").mapInArrow(
        send, "bucket long, ids binary, ends binary, keys binary").repartition(buckets, "bucket").groupBy(
        "bucket").applyInArrow(agree, "a long, b long")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document its sorted distinct shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([ids, _lists(found)], names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, shingles array<long>")


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = 1 << max(8, (4 * max(map(len, sets))).bit_length())
    maps = np.empty((len(sets), bits // 64), np.uint64)
    for i, found in enumerate(sets):
        row = np.zeros(bits, bool)
        row[(found % np.uint64(bits)).astype(np.int64)] = True
        maps[i] = np.packbits(row).view(np.uint64)
    return maps


def links_of_tile(sets: list[np.ndarray], side: np.ndarray, low: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in a tile.

    Sets come by rising size.  ``side`` tells the tile's two sides apart (1 and
    2; 3 is both) and ``low`` (0 or 1) marks its lower size band: only pairs from
    one side to the other, with a set of the lower band, are this tile's.
    """
    sizes, maps = np.array([len(x) for x in sets]), _bitmaps(sets)
    root, links = np.arange(len(sets)), []
    for i, found in enumerate(sets):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        others = np.arange(i + 1, last)
        across = ((side[i] & 1) & (side[others] >> 1)) | ((side[i] >> 1) & (side[others] & 1))
        others = others[(root[others] != root[i]) & (across > 0) & ((low[i] | low[others]) > 0)]
        if not len(others):
            continue
        ours = sizes[i] - np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        theirs = sizes[others] - np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64)
        enough = (100 + percent) * np.minimum(ours, theirs) >= percent * (sizes[i] + sizes[others])
        for j in others[enough]:
            if root[j] == root[i]:
                continue
            shared = len(np.intersect1d(found, sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal each member (doc_id, n_shingles, component) into its tiles.

    A tile holds one size band of a family with the next one; beyond
    ``TILE_SHINGLES`` it is cut into squares of that size by hash.  A set is
    copied to each square of its row and column, so squares are as large as
    memory allows.
    """
    band = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    banded = members.select("doc_id", "n_shingles", "component", F.explode(F.array(
        F.struct(band.alias("band"), F.lit(1).alias("low")),
        F.struct((band - 1).alias("band"), F.lit(0).alias("low")))).alias("at")).select(
        "doc_id", "n_shingles", "component", "at.*")
    counts = banded.groupBy("component", "band").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"), F.max("low").alias("lows")).where("sets > 1 and lows = 1")
    cut = banded.join(counts, ["component", "band"]).withColumn("cuts", F.ceil(F.col("shingles") / TILE_SHINGLES))
    # Row `own` and column `own` of the upper triangle of squares.
    own = F.pmod(F.xxhash64("doc_id"), F.col("cuts"))
    squares = F.transform(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1), lambda other: F.struct(
        F.least(own, other).alias("x"), F.greatest(own, other).alias("y"),
        F.when(own == other, 3).when(own < other, 1).otherwise(2).alias("side")))
    return cut.select("doc_id", "component", "band", "low", F.explode(squares).alias("square")).select(
        "doc_id", "component", "band", "low", "square.*")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents (doc_id, text) under shingle similarity.

    Words are runs of characters other than ASCII white space, A-Z lower-cased;
    a shingle is ``width`` words, and a shorter text is one shingle.  Documents
    link when 100 * intersection >= ``percent`` * union of their distinct
    shingles; those without words link with none.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable.  Rows
    without an id are left out; rows that repeat an id are one node of the
    graph, linked through it.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    found = staged(described(known, width), "shingles")
    same = ["n_shingles", "f1", "f2"]
    first = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    found = staged(found.join(first, same, "left"), "sets")
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total * 3 * (100 - percent) // (100 * BUCKET_KEYS)
    families = staged(components(agreements(known, width, percent, buckets)), "families")

    members = found.where("doc_id = first_id").select("doc_id", "n_shingles").distinct().join(
        families.withColumnRenamed("node", "doc_id"), "doc_id")
    placed = staged(tiles(members, percent), "tiles")
    compared = staged(placed.select(F.col("doc_id").alias("node")).distinct(), "compared")
    sets = shingle_sets(known.join(sent(compared), F.col("doc_id") == F.col("node"), "left_semi"), width)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(rows: pa.Table) -> pa.Table:
        lists = rows["shingles"].combine_chunks()
        ends, values = np.asarray(lists.offsets), lists.values.to_numpy().view(np.uint64)
        order = np.argsort(np.diff(ends), kind="stable")
        ids = rows["doc_id"].to_numpy()[order]
        links = links_of_tile([values[ends[i]:ends[i + 1]] for i in order], rows["side"].to_numpy()[order],
                              rows["low"].to_numpy()[order], percent)
        return pa.table([ids[[a for a, _ in links]], ids[[b for _, b in links]]] if links else
                        [[], []], schema=schema)

    links = sets.join(sent(placed), "doc_id").groupBy("component", "band", "x", "y").applyInArrow(
        link, "a long, b long")
    again = found.where("first_id is not null").groupBy("doc_id").agg(
        F.min("first_id").alias("low"), F.max("first_id").alias("b")).where("low != b")
    linked = components(links.union(again.select("low", "b")))
    return found.join(linked, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one that names it.

    Rows without an id stay; rows that repeat an id are judged each by its text.
    """
    keyed = with_row_keys(docs)
    found = near_duplicates(as_documents(keyed), width, percent)
    kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return keep_rows(keyed, found.select("doc_id", kept)).select(docs.columns)


def run_shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return near_duplicates(read_table(prepare(spark), data_dir, "documents"), width=3, percent=90)
