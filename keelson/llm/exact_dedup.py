"""Exact duplicates against a minimal perfect hash of texts seen before.

Texts are equal when they agree after white space is deleted; SHA-256 of what is
left stands for them.  The digests of earlier texts are dealt into buckets, and
each bucket gets a minimal perfect hash: every digest owns one slot of a dense
table that holds the full digest and the document kept for it.  A new digest is
looked up by computing its slot and comparing all 32 bytes, so an unknown text
is never taken for a known one.  New texts that no slot knows are grouped among
themselves.

The hash is built in levels: digests that collide on one level's bit array move
on to the next, and a digest's slot is the rank of its bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.rows import as_documents, keep_rows, with_row_keys
from keelson.llm.staging import prepare, staged
from keelson.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_DIGESTS = 200_000
GROUPS = "digest binary, keep_id long, chars int, group_size long"
INDEX = ("bucket long, levels array<binary>, level_bits array<long>, digests binary, "
         "keep_ids array<long>, chars array<int>, sizes array<long>")


def slot_positions(digests: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Positions of digests (rows of four 64-bit words) in a level of ``bits`` bits."""
    with np.errstate(over="ignore"):
        mixed = np.full(len(digests), np.uint64(0x9E3779B97F4A7C15) * np.uint64(level + 1))
        for word in digests.T:
            mixed = (mixed ^ word) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(31)
    return (mixed % np.uint64(bits)).astype(np.int64)


def build_hash(digests: np.ndarray) -> list[np.ndarray]:
    """The bit arrays of a minimal perfect hash over distinct digests."""
    levels, rest = [], digests
    while len(rest):
        bits = max(64, 2 * len(rest))
        at = slot_positions(rest, len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(alone)
        rest = rest[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has it.  A digest that was not
    hashed may get any slot, so compare the digest found there."""
    slots, rest, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        at = slot_positions(digests[rest], level, len(bits))
        hit = bits[at]
        slots[rest[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        before += int(bits.sum())
        rest = rest[~hit]
    return slots


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the digest of its text without white space, and the
    text's length in code points.  A NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.char_length(text).alias("chars"),
                       F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"))


def _groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per digest: the longest text's smallest id, and how many rows share it."""
    best = F.min(F.struct((-F.col("chars")).alias("less"), "doc_id"))
    return digests.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest",
        F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("chars"), "group_size")


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket: its perfect hash and the tables its slots point into."""
    def index(key: tuple, rows: pa.Table) -> pa.Table:
        found = _words(b"".join(rows["digest"].to_pylist()))
        levels = build_hash(found)
        order = np.empty(len(found), np.int64)
        order[find_slots(levels, found)] = np.arange(len(found))
        put = {c: rows[c].to_numpy()[order] for c in ("keep_id", "chars", "group_size")}
        return pa.table({
            "bucket": [key[0].as_py()], "levels": [[np.packbits(x).tobytes() for x in levels]],
            "level_bits": [[len(x) for x in levels]], "digests": [found[order].tobytes()],
            "keep_ids": [put["keep_id"]], "chars": [put["chars"]], "sizes": [put["group_size"]],
        }, schema=pa.schema([
            ("bucket", pa.int64()), ("levels", pa.list_(pa.binary())), ("level_bits", pa.list_(pa.int64())),
            ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())), ("chars", pa.list_(pa.int32())),
            ("sizes", pa.list_(pa.int64()))]))

    return _groups(digests, buckets).groupBy("bucket").applyInArrow(index, INDEX)


def merge_into_index(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """Groups of all texts, earlier and new: one row per digest.

    New rows are first reduced to one per digest, so a text copied any number
    of times is looked up once.
    """
    schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("chars", pa.int32()),
                        ("group_size", pa.int64())])

    def merge(old: pa.Table, new: pa.Table) -> pa.Table:
        fresh = {c: new[c].to_numpy() for c in ("keep_id", "chars", "group_size")}
        asked = _words(b"".join(new["digest"].to_pylist()))
        if not old.num_rows:
            return new.select(schema.names).cast(schema)
        row = old.to_pylist()[0]
        levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)
                  for x, n in zip(row["levels"], row["level_bits"])]
        kept = _words(row["digests"])
        ids, chars, sizes = (np.array(row[c]) for c in ("keep_ids", "chars", "sizes"))
        slots = find_slots(levels, asked)
        known = (slots >= 0) & (kept[slots] == asked).all(axis=1)
        at = slots[known]
        new_ids, new_chars = fresh["keep_id"][known], fresh["chars"][known]
        better = (new_chars > chars[at]) | ((new_chars == chars[at]) & (new_ids < ids[at]))
        ids[at[better]], chars[at[better]] = new_ids[better], new_chars[better]
        sizes[at] += fresh["group_size"][known]
        every = np.concatenate([kept, asked[~known]])
        data = every.tobytes()
        return pa.table([
            pa.array([data[i:i + 32] for i in range(0, len(data), 32)], pa.binary()),
            pa.array(np.concatenate([ids, fresh["keep_id"][~known]]), pa.int64()),
            pa.array(np.concatenate([chars, fresh["chars"][~known]]), pa.int32()),
            pa.array(np.concatenate([sizes, fresh["group_size"][~known]]), pa.int64())], schema=schema)

    return index.groupBy("bucket").cogroup(_groups(digests, buckets).groupBy("bucket")).applyInArrow(
        merge, GROUPS)


def exact_duplicates(seen: DataFrame, new: DataFrame) -> DataFrame:
    """One row per row of ``seen`` and ``new`` (doc_id, text): ``doc_id``,
    ``keep_id`` (the group's longest text in code points, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256``.

    Rows without a ``doc_id`` are left out.  Rows that repeat both id and text
    count each and are all marked kept.  Either table may be empty.
    """
    old, fresh = (staged(text_digests(x.where(F.col("doc_id").isNotNull())), "digests") for x in (seen, new))
    buckets = -(-max(1, old.count() + fresh.count()) // BUCKET_DIGESTS)
    index = staged(build_index(old, buckets), "digest-index")
    groups = merge_into_index(index, fresh, buckets)
    return old.union(fresh).join(groups.drop("chars"), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def in_two_loads(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a corpus by its range of ids, which rise with arrival: an earlier
    load, whose texts are indexed, and a later one that is checked against it."""
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = (ends.low + ends.high) // 2 if ends.low is not None else 0
    return docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id") > middle)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once.

    Rows without an id stay; rows that repeat an id are judged each by its text.
    """
    keyed = with_row_keys(docs)
    found = exact_duplicates(*in_two_loads(as_documents(keyed)))
    return keep_rows(keyed, found.select("doc_id", "kept")).select(docs.columns)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document kept for each text of the corpus."""
    docs = read_table(prepare(spark), data_dir, "documents").select("doc_id", "text")
    return exact_duplicates(*in_two_loads(docs))
