"""Counting and looking up 64-bit keys with numpy, inside tasks of bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import mix

HELD_KEYS = 1 << 20
BATCH_KEYS = 1 << 16


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sums of its columns of ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.add.reduceat(counts[:, order], starts, axis=1) if len(starts) else counts


class Tally:
    """Sums of counts by key.  It gives back what it has whenever it holds more than
    ``HELD_KEYS``, so a key may come more than once."""

    def __init__(self, columns: int):
        self.columns = columns
        self._start()

    def _start(self) -> None:
        self.held = (np.empty(0, np.uint64), np.empty((self.columns, 0), np.int64))
        self.waiting, self.size = [], 0

    def _settle(self) -> None:
        self.held = added_up(*(np.concatenate(x, axis=-1) for x in zip(self.held, *self.waiting)))
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray, *counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.waiting.append(added_up(keys, np.stack(counts).astype(np.int64)))
        self.size += len(self.waiting[-1][0])
        if self.size > HELD_KEYS:
            self._settle()
            if len(self.held[0]) > HELD_KEYS:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self._settle()
        (keys, counts) = self.held
        self._start()
        for at in range(0, len(keys), BATCH_KEYS):
            yield keys[at:at + BATCH_KEYS], counts[:, at:at + BATCH_KEYS]


def as_batch(keys: np.ndarray, counts: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Keys and their columns of counts as rows, keys as signed integers."""
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, counts)], names=names)


class Lookup:
    """Values of keys in hash tables: keys that find their slot taken go to the next."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            bits = max(4, int(2 * len(keys)).bit_length())
            slots = self._slots(keys, len(self.levels), bits)
            table = np.full(1 << bits, -1)
            table[slots] = np.arange(len(keys))
            own = table[slots] == np.arange(len(keys))
            held, found = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan, values.dtype)
            held[slots[own]], found[slots[own]] = keys[own], values[own]
            self.levels.append((bits, held, found))
            keys, values = keys[~own], values[~own]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' values, NaN for those not in the tables."""
        result, left = np.full(len(keys), np.nan), np.arange(len(keys))
        for level, (bits, held, found) in enumerate(self.levels):
            slots = self._slots(keys[left], level, bits)
            hit = (held[slots] == keys[left]) & ~np.isnan(found[slots])
            result[left[hit]] = found[slots[hit]]
            left = left[~hit]
        return result


def most_used(table: DataFrame, use: str, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows with the greatest ``use``, at most ``most`` of them, and the others.

    They are told apart by the power of two below ``use``.
    """
    power = F.floor(F.log2(F.greatest(use, F.lit(1))))
    least, left = 64, most
    for row in table.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row.power
    return table.where(power >= least), table.where(power < least)
