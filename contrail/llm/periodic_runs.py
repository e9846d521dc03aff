"""Periodic runs: stretches of words that repeat with a period, as menus, tables and broken
generators leave them.

**Where runs can be.** In a stretch that repeats its period four times, every word occurs four
times or more. So a word that is rarer than that in its surroundings ends every run, and cuts
the text there; in what lies between the cuts other words become rare. Most texts are gone
after a few turns. This drops no run and costs little.

**Which runs there are.** Each run holds its period as a Lyndon word, in one of two opposite
orders of the words, and that word is the longest Lyndon word at its place. Grouping suffixes
from the greatest to the least, the first phase of a suffix sorter, yields these longest words
for all places. Where one is followed by its copy, the longest common extension to both sides
gives the run.

Rules for odd input: a null text has no words; a text of any length is searched as a whole, in
memory of some times its size; repeated rows are searched one by one; ids may be null; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import mix, text_slices, word_hashes

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclass(frozen=True)
class RunParams:
    """A run has ``least`` words and ``times`` periods (at least 3) or more."""

    least: int = 6
    times: int = 4


def lyndon_lengths(word: str) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``word``.

    Suffixes lie in groups, ordered by the Lyndon word known of each. The greatest group that
    has not been handled is final. Its Lyndon word, as often as it is repeated there, prolongs
    that of the nearest place before it in a lower group; places of one group that are
    prolonged alike form a new group right above it."""
    order = sorted(range(len(word)), key=word.__getitem__)
    place, group, before = [0] * len(word), [0] * len(word), [-1] * len(word)
    ends, known = {}, {}  # of each group, named by where it starts in the order
    start = 0
    for at, i in enumerate(order):
        if word[i] != word[order[start]]:
            start = at
        place[i], group[i] = at, start
        ends[start], known[start] = at + 1, 1
    lengths = [0] * len(word)
    top = len(word)
    while top:
        start = group[order[top - 1]]
        length = known[start]
        repeats: dict[int, int] = {}
        for i in sorted(order[start:top]):
            lengths[i] = length
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                repeats[j] = repeats.get(j, 0) + 1
        prolonged = defaultdict(list)
        for j, times in repeats.items():
            prolonged[times, group[j]].append(j)
        for (times, old), members in sorted(prolonged.items(), reverse=True):
            end = ends[old]
            new = ends[old] = end - len(members)
            for at, j in enumerate(members, new):  # to the end of the old group's places
                other = order[at]
                order[place[j]], place[other] = other, place[j]
                order[at], place[j] = j, at
            for j in members:
                group[j] = new
            ends[new], known[new] = end, known[old] + times * length
        top = start
    return lengths


def _common(word: str, i: int, j: int) -> int:
    """How far the word reads alike from ``i`` and from ``j > i``."""
    found, step = 0, 1
    while j + found + step <= len(word) and word[i + found : i + found + step] == word[j + found : j + found + step]:
        found += step
        step *= 2
    while step > 1:
        step //= 2
        if j + found + step <= len(word) and word[i + found : i + found + step] == word[j + found : j + found + step]:
            found += step
    return found


def runs_of(values: list, params: RunParams = RunParams()) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in a sequence, in this order."""
    letters = {value: k for k, value in enumerate(sorted(set(values)))}
    found = set()
    for ranks in ([letters[v] for v in values], [len(letters) - 1 - letters[v] for v in values]):
        word = "".join(map(chr, ranks))
        backward = word[::-1]
        ends: dict[int, int] = {}  # of the last run with each period
        for i, period in enumerate(lyndon_lengths(word)):
            if ends.get(period, 0) >= i + 2 * period or word[i : i + period] != word[i + period : i + 2 * period]:
                continue
            end = i + period + _common(word, i, i + period)
            start = i - _common(backward, len(word) - i - period, len(word) - i)
            ends[period] = end
            if end - start >= max(params.least, params.times * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_parts(words: np.ndarray, rows: np.ndarray, params: RunParams) -> Iterator[tuple[int, int]]:
    """First and last place of the stretches of ``words`` that can hold runs. ``words`` are
    hashes of the words of several rows, one row after the other."""
    places, parts = np.arange(len(words)), rows.astype(np.uint64)
    while len(places):
        _, kind, times = np.unique(mix(words[places] ^ mix(parts)), return_inverse=True, return_counts=True)
        kept = times[kind] >= params.times
        before, places, parts = len(places), places[kept], parts[kept]
        opens = np.ones(len(places), bool)
        opens[1:] = (np.diff(places) > 1) | (parts[1:] != parts[:-1])
        part = np.cumsum(opens) - 1
        long = np.bincount(part, minlength=1)[part] >= params.least if len(part) else kept[:0]
        places, parts = places[long], part[long].astype(np.uint64)
        if len(places) > 0.98 * before:
            break
    opens = np.flatnonzero(np.diff(parts, prepend=parts[:1] + np.uint64(1)))
    for first, last in zip(opens, [*opens[1:], len(places)]):
        yield int(places[first]), int(places[last - 1]) + 1


def _finder(params: RunParams):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for first, last, data, starts in text_slices(batch.column(1)):
                hashes, rows = word_hashes(data, starts, lower=False)
                firsts = np.searchsorted(rows, np.arange(last - first))
                texts = [data[a:b].tobytes().split() for a, b in zip(starts, starts[1:])]
                runs: list[list] = [[] for _ in texts]
                for a, b in repetitive_parts(hashes, rows, params):
                    row = int(rows[a])
                    shift = a - int(firsts[row])
                    runs[row] += [(start + shift, length, period) for start, length, period in runs_of(texts[row][shift : shift + b - a], params)]
                for row, found in enumerate(runs):
                    if found:
                        kept = np.ones(len(texts[row]), bool)
                        for start, length, period in found:
                            kept[start + period : start + length] = False
                        texts[row] = [texts[row][i] for i in np.flatnonzero(kept)]
                named = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, last - first), pa.array(named, pa.list_(kind)),
                        pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )
                at += last - first

    return find


def periodic_runs(docs: DataFrame, params: RunParams = RunParams()) -> DataFrame:
    """The ``runs`` of every document by start, then period: stretches of words with a period
    that no neighbouring word continues. Words are counted from 0. ``collapsed`` has the words
    that no run contains after its first period, joined by spaces."""
    return docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(_finder(params), RUNS)
