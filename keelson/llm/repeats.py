"""Stretches of text that repeat themselves word by word.

A run is a stretch of words with a period: words that far apart are the same, all
through the stretch, and no neighbouring word goes on with it.  Runs are found
while a suffix automaton reads the words.  Its suffix links form a tree in which a
node stands for strings that ended at the same places, and the nodes are kept in
paths of equal last end (a link-cut tree).  Each word read walks from the newest
node to the root and takes that path over.  Where the walk meets a path, the longest
string there ended ``distance`` words ago.  If it is at least that long, the text has
that period up to here, a square at least, and the squares of a run share their start.

Python would be slow on every word of a corpus, so the automaton reads only the
stretches in which a long enough run is possible: behind its first period, each word
of a run has come within one period before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
CHUNK_WORDS = 1 << 18
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def squares(words: list) -> dict[tuple[int, int], int]:
    """The end of every run of two periods or more, by its start and period.

    Takes about 1 KB of memory for each of ``words``.
    """
    # State 0 is none, 1 the empty string.  `up` is a node's parent in its path's
    # splay tree, or for its root the node above the path; `left` is nearer the root.
    length, link, steps = [0, 0], [0, 0], [{}, {}]
    up, left, right, last_end = [0, 0], [0, 0], [0, 0], [-1, -1]
    ends: dict[tuple[int, int], int] = {}

    def rotate(x: int, y: int) -> None:
        z = up[y]
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        if left[y] == x:
            left[y] = b = right[x]
            right[x] = y
        else:
            right[y] = b = left[x]
            left[x] = y
        if b:
            up[b] = y
        up[y], up[x] = x, z

    def splay(x: int) -> None:
        """Make ``x`` the root of its path's tree, where the path's last end is kept."""
        y = up[x]
        if not y or left[y] != x and right[y] != x:
            return
        while y and (left[y] == x or right[y] == x):
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                if (left[z] == y) == (left[y] == x):
                    rotate(y, z)
                else:
                    rotate(x, y)
                rotate(x, up[x])
            else:
                rotate(x, y)
                last_end[x] = last_end[y]
                return
            if up[x] == 0 or left[up[x]] != x and right[up[x]] != x:
                last_end[x] = last_end[z]
                return
            y = up[x]

    def add_state(of_length: int, step: dict) -> int:
        for values, value in ((length, of_length), (link, 0), (steps, step), (up, 0), (left, 0), (right, 0), (last_end, -1)):
            values.append(value)
        return len(length) - 1

    newest = 1
    for i, word in enumerate(words):
        state, newest = newest, add_state(i + 1, {})
        while state and word not in steps[state]:
            steps[state][word] = newest
            state = link[state]
        above = 1
        if state:
            above = known = steps[state][word]
            if length[known] != length[state] + 1:
                above = add_state(length[state] + 1, steps[known].copy())
                link[above], link[known] = link[known], above
                while state and steps[state].get(word) == known:
                    steps[state][word] = above
                    state = link[state]
                # The new state goes into the path of `known`, just above it.
                splay(known)
                left[above] = left[known]
                if left[above]:
                    up[left[above]] = above
                left[known], up[above] = above, known
        link[newest] = up[newest] = above

        below, x = newest, above
        while x:
            splay(x)
            end = last_end[x]
            distance = i - end
            if distance <= length[x]:
                ends[end - length[x] + 1, distance] = i + 1
            if right[x]:
                last_end[right[x]] = end
            right[x] = below
            below, x = x, up[x]
        last_end[below] = i
    return ends


def stretches(gaps: np.ndarray, begins: np.ndarray, least_words: int,
              least_periods: int) -> Iterator[tuple[int, int]]:
    """Where runs may be: parts of texts, in order and apart from each other.

    The texts follow each other and start at ``begins``.  ``gaps`` has each word's
    distance to where its text had it before, or a very large number.
    """
    breaks, found, low = np.flatnonzero(gaps > 0), [], 1
    ends = np.append(breaks, len(gaps))
    while len(ends) > 1 and low <= len(gaps) // least_periods:
        high = max(low, low * 5 // 4)
        ends = ends[np.append(gaps[ends[:-1]] > high, True)]
        enough = max(least_words, least_periods * low) - low
        at = np.flatnonzero(np.diff(ends) > enough)
        found.append(np.stack([ends[at] + 1 - high, ends[at + 1]]))
        low = high + 1
    if found:
        starts, stops = np.concatenate(found, axis=1)
        starts = np.maximum(starts, begins[np.searchsorted(begins, stops - 1, "right") - 1])
        order = np.argsort(starts)
        start = stop = -1
        for a, b in zip(starts[order].tolist(), stops[order].tolist()):
            if a >= stop:
                if stop > start:
                    yield start, stop
                start, stop = a, b
            stop = max(stop, b)
        if stop > start:
            yield start, stop


def _gaps(words: list[bytes]) -> np.ndarray:
    """Distance of each word to where it came before; very large at its first place."""
    first: dict[bytes, int] = {}
    codes = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
    order = np.argsort(codes, kind="stable")
    gaps = np.full(len(words), np.iinfo(np.int64).max)
    same = codes[order[1:]] == codes[order[:-1]]
    gaps[order[1:][same]] = (order[1:] - order[:-1])[same]
    return gaps


def runs_of_texts(texts: list[list[bytes]], least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each text's runs that have at least so many words
    and periods, by start and period."""
    begins = np.cumsum([0, *map(len, texts)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not begins[-1]:
        return runs
    gaps = np.concatenate([_gaps(words) for words in texts])
    for start, stop in stretches(gaps, begins, least_words, least_periods):
        at = int(np.searchsorted(begins, stop - 1, "right")) - 1
        offset = start - int(begins[at])
        runs[at] += [(a + offset, end - a, period) for (a, period), end in
                     squares(texts[at][offset:stop - int(begins[at])]).items()
                     if end - a >= max(least_words, least_periods * period)]
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def find_repeats(text: Column, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Column:
    """A text's ``runs`` and the text without them (``collapsed``).

    Words are what ASCII white space separates, numbered from 0; they count as the
    same if their bytes are.  ``collapsed`` has each run's first period only, and one
    space between words.  NULL and empty texts have no runs and collapse to "".
    """
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found, waiting, held = [], [], 0

        def settle() -> None:
            for words, runs in zip(waiting, runs_of_texts(waiting, least_words, least_periods)):
                found.append({"runs": [{"start": a, "length": b, "period": c} for a, b, c in runs],
                              "collapsed": b" ".join(without_repeats(words, runs)).decode()})
            waiting.clear()

        for value in texts:
            waiting.append((value.as_py() or "").encode().split())
            held += len(waiting[-1])
            if held > CHUNK_WORDS:
                settle()
                held = 0
        settle()
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array(found, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return find(text)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, the longest one, and digests of
    all runs and of the text without them.

    Of runs equally long, the first counts, then the one with the smaller period.
    Every row is reported by itself, repeated ids too.
    """
    found = docs.select("doc_id", find_repeats(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
