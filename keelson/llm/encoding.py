"""Byte-level BPE encoding and decoding with the tiktoken library.

``encode`` adds a text's token ids, ``decode`` turns ids back into the bytes
they stand for.  Decoding gives bytes, not text, since an id can stand for part
of a character.  NULL and empty texts have no ids; ids of any text decode to
exactly its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.staging import prepare
from keelson.llm.word_cache import WordCache, in_slices, spaced_words
from keelson.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank file.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
ONE_PIECE = r"(?s:.+)"  # takes a text as a single piece
# A longer run of white space is encoded by itself: the split pattern's
# look-ahead would overflow the regex engine's stack on it.
LONGEST_SPLIT_RUN = 1_000


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=4)
def _encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _word_ids(path: str, word: str) -> list[int]:
    encode = _encoding(path).encode_ordinary
    if len(word) <= LONGEST_SPLIT_RUN:
        return encode(word)
    rest = word.lstrip()
    run = word[:len(word) - len(rest)]
    if len(run) <= LONGEST_SPLIT_RUN:
        return encode(word)
    whole = _encoding(path, ONE_PIECE).encode_ordinary
    if not rest:
        return whole(run)
    # The last white space of a run goes with what follows it.
    return whole(run[:-1]) + encode(run[-1] + rest)


@lru_cache(maxsize=2)
def _cache(path: str) -> WordCache:
    return WordCache(spaced_words, lambda words: [_word_ids(path, w) for w in words], limit=250_000)


def encode_texts(texts: list[str], path: str) -> list[bytes]:
    """Token ids of each text, as 32-bit integers."""
    return [ids for some in in_slices(texts) for ids in _cache(path).encode(some)]


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of column ``text`` as an array column ``ids``.

    ``path`` is the rank file, present on every machine.  A column already
    called ``ids`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        found = encode_texts([t or "" for t in texts.to_pylist()], path)
        ends = np.cumsum([0, *map(len, found)]) // 4
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return docs.withColumn(ids, token_ids(F.col(text)))


@lru_cache(maxsize=2)
def _tokens(path: str) -> pa.Array:
    """The bytes of each id, in order."""
    with open(path, "rb") as lines:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return pa.array([tokens[i] for i in range(len(tokens))], pa.binary())


def decode(tokens: DataFrame, path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that an array column of token ids stands for (NULL: none).

    Ids that ``encode`` has just made are decoded by the same Python worker.  They come
    back with their bytes, since another use of the column would encode the texts again.
    """
    others = tokens.drop(decoded)
    both = T.StructType([T.StructField("ids", others.schema[ids].dataType), T.StructField("decoded", T.BinaryType())])

    @F.arrow_udf(both)
    def with_bytes(lists: pa.Array) -> pa.Array:
        spelled = pa.ListArray.from_arrays(lists.offsets, _tokens(path).take(lists.values))
        return pa.StructArray.from_arrays([lists, pc.binary_join(spelled, b"")], names=["ids", "decoded"])

    found = others.withColumn("_both", with_bytes(F.col(ids)))
    return found.select(*[F.col("_both.ids").alias(ids) if c == ids else c for c in others.columns],
                        F.col("_both.decoded").alias(decoded))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Per document: its number of tokens, and SHA-256 digests of its ids
    (decimal, joined by commas) and of the bytes they decode to."""
    coded = decode(encode(docs.select("doc_id", "text"), path).select("doc_id", "ids"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(read_table(prepare(spark), data_dir, "documents"), rank_path())
