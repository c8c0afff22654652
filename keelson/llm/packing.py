"""Token files: ids packed at the fewest bits the vocabulary needs.

A token file is a Parquet folder with one row per block of whole documents, in
ascending document order.  A block holds its documents' ids back to back, each
``width`` bits wide (least significant bit first), and the offset at which each
document ends, so numpy unpacks a block at once and any slice of it without the
rest.  ``first_id`` places a block in its file part; parts follow each other in
document order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers import Tokenizer

from keelson.llm.staging import prepare
from keelson.llm.word_cache import WHITE_SPACE, WordCache, bare_words, in_slices
from keelson.session import new_work_dir
from keelson.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
# Marks between letters, digits and white space make tokens of their own.  Beside other
# signs they may share one, also after a dotted capital I, whose small form ends in a dot.
MARKS = re.escape(".,;:!?()[]{}<>\"#$%&*+-/=@\\^_`|~")
_LONE_MARKS = re.compile(f"[{MARKS}](?<![^{WHITE_SPACE}\\w].|[_\u0130].)[{MARKS}]*+(?![^{WHITE_SPACE}\\w])")
_ACCENTS = re.compile("[\u0300-\u036f]")
SLICE_TEXTS = 500
BLOCK_IDS = 1 << 18
BLOCKS = ("part int, first_id long, width int, doc_ids array<long>, doc_ends array<long>, "
          "payload binary")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def pieces(text: str) -> list[str]:
    """The words of ``text``, with marks apart from letters and digits around them, as
    the tokenizer takes them.  ASCII letters are lower-cased, as it would, unless an
    accent may join them."""
    if text.isascii():
        text = text.lower()
    elif not _ACCENTS.search(text):
        text = text.encode().lower().decode()
    return bare_words(_LONE_MARKS.sub(r" \g<0> ", text))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[WordCache, int]:
    """The word cache of a tokenizer, and the bits its largest id needs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_pieces(new: list[str]) -> Iterator[list[int]]:
        """One call for all of them: a space between pieces keeps them apart."""
        coded = tokenizer.encode(" ".join(new), add_special_tokens=False)
        ids, places = coded.ids, [start for start, _ in coded.offsets]
        ends = np.searchsorted(places, np.cumsum([len(piece) + 1 for piece in new])).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    largest = max(tokenizer.get_vocab(with_added_tokens=True).values())
    return WordCache(pieces, encode_pieces), int(largest).bit_length()


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack unsigned ids at ``width`` bits each."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(payload: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids of a packed block from position ``first`` on."""
    low, high = first * width, (first + count) * width
    some = np.frombuffer(payload, np.uint8)[low // 8:-(-high // 8)]
    bits = np.unpackbits(some, bitorder="little")[low % 8:low % 8 + count * width]
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits.reshape(count, width)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int | None = END_ID,
                 block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write them as a token file at ``path``.

    Documents are written by ascending ``doc_id`` (NULL first; rows that repeat
    an id stand side by side).  ``end_id`` is added after each document, so an
    empty or NULL text has that one id.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, width = _tokenizer(vocabulary)
        part, first_id = TaskContext.get().partitionId(), 0
        doc_ids, ends, ids, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"), width)
            row = {"part": part, "first_id": first_id, "width": width, "doc_ids": doc_ids,
                   "doc_ends": ends, "payload": packed}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first_id", pa.int64()), ("width", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                ("payload", pa.binary())]))

        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            coded = (x for some in in_slices(texts, SLICE_TEXTS) for x in cache.encode(some))
            for doc_id, more in zip(batch.column(0).to_pylist(), coded):
                ids.append(more + end)
                held += len(ids[-1]) // 4
                doc_ids.append(doc_id)
                ends.append(held)
                if held >= block_ids:
                    yield block()
                    first_id += held
                    doc_ids, ends, ids, held = [], [], [], 0
        if doc_ids:
            yield block()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (ids before it in
    the file) and ``ids`` as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(
        F.max(F.col("first_id") + F.coalesce(F.element_at("doc_ends", -1), F.lit(0))).alias("n_ids"))
    # One row per file part, so one task orders them all.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = np.array(block["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(block["payload"], block["width"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + block["first_id"] + block["part_start"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(starts), "part").mapInArrow(
        documents, "doc_id long, start long, ids binary")


def pack_and_read(docs: DataFrame, vocabulary: str, path: str) -> DataFrame:
    """Write the token file, read it back and describe each document's ids."""
    write_tokens(docs, vocabulary, path)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def run_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to a token file in the shared folder."""
    docs = read_table(prepare(spark), data_dir, "documents")
    return pack_and_read(docs, vocabulary_path(), f"{new_work_dir(spark, 'tokens')}/ids")
