"""Removing passages that repeat across documents, by column-wise suffix ordering.

A passage of fixed length that also starts in a document with a smaller id is removed
wherever it stands. To find such passages, the suffixes of many texts are put in order
together, one column at a time: each round puts one more symbol in front of every text,
re-sorts the texts stably by it, and updates how many symbols each text shares with the
one before it. What a round needs is the last order, the shared lengths and one column,
all read in sequence; texts that share a whole passage end up side by side.

Ordering whole documents this way would take as many rounds as the longest has bytes. So
it works on blocks cut around anchors. The anchor of a passage is its inner piece with the
least hash, so equal passages have equal anchors at equal places, and a passage can only
repeat in blocks with the same anchor. Rounds are then bounded by the block, and blocks
with different anchors are ordered in different tasks.

1. Anchors of all texts meet by hash, packed in arrays, each with a hash of its block. A
   block that an earlier document has too is repeated as a whole, and needs no more work.
2. The texts give the other blocks of anchors that stand in several different blocks.
3. Each group of blocks is ordered column by column, which gives the first document of
   every passage.
4. Documents collect the repeated runs found in both ways, and lose the bytes under them.

Rules for odd input: a null text counts as an empty one; documents without an id lose
nothing; rows that repeat an id are taken for copies of one document; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored
from contrail.llm.text_arrays import BYTE_VALUES, mix, powers, text_slices

#: Bytes in a passage, and in the piece of it that serves as anchor.
PASSAGE = 50
ANCHOR = 20
#: Places of an anchor in a passage, and bytes of a block: all passages around an anchor.
PLACES = PASSAGE - ANCHOR + 1
BLOCK = PASSAGE + PLACES - 1
#: Bytes of text whose anchors meet in one task.
PER_BUCKET = 16 << 20
#: Bytes of text whose anchors are found at a time, and such slices that are packed together.
SLICE = 1 << 19
SLICES = 16


def _over_places(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """The best of every ``PLACES`` neighbours, from ever longer runs."""
    run = 1
    while 2 * run <= PLACES:
        values, run = best(values[:-run], values[run:]), 2 * run
    rest = PLACES - run
    return best(values[: len(values) - rest], values[rest:])


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``data`` that are the anchor of a passage of their text, the hashes of the
    anchors, and those of their blocks, as far as these lie in the text."""
    if len(data) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:-ANCHOR]) | np.uint64(1)
    least = _over_places(hashes, np.minimum)
    for end in starts[1:-1]:  # no passage runs from one text into the next
        least[max(0, end - PASSAGE + 1) : end] = 0
    padded = np.zeros(len(least) + 2 * (PLACES - 1), np.uint64)
    padded[PLACES - 1 : PLACES - 1 + len(least)] = least
    chosen = np.flatnonzero(_over_places(padded, np.maximum) == hashes)
    row = np.searchsorted(starts, chosen, side="right") - 1
    low, high = np.maximum(chosen - PLACES + 1, starts[row]), np.minimum(chosen + PASSAGE, starts[row + 1])
    lengths = ((chosen - low) * BLOCK + high - chosen).astype(np.uint64)
    return chosen, hashes[chosen], mix(mix((sums[high] - sums[low]) * down[low]) + lengths)


def _dealt(hashes: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The rows of ``columns``, packed into one row for each bucket of their hashes."""
    bucket = (hashes >> np.uint64(32)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    used, at = np.unique(bucket[order], return_index=True)
    packs = [[part.tobytes() for part in np.split(c[order], at[1:])] if len(at) else [] for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *[pa.array(p, pa.binary()) for p in packs]], ["bucket", *columns])


def _unpacked(group: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in kinds.items()]


def _by_document(docs: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """``values`` and the documents they belong to, packed by buckets of documents."""
    return _dealt(mix(docs.view(np.uint64)), buckets, {"docs": docs, "values": values})


def _collected(group: pa.Table) -> pa.Table:
    """One row per document of a bucket, with all its values."""
    docs, values = _unpacked(group, {"docs": np.int64, "values": np.int32})
    order = np.argsort(docs, kind="stable")
    found, at = np.unique(docs[order], return_index=True)
    lists = np.split(values.reshape(len(docs), -1)[order], at[1:])
    return pa.table({"of": found, "values": pa.array([v.tobytes() for v in lists], pa.binary())})


def _anchor_rows(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), []
            for first, last, data, starts in text_slices(batch.column(1), SLICE):
                at, hashes, names = anchors(data, starts)
                rows = np.searchsorted(starts, at, side="right") - 1
                parts.append((hashes, names, ids[first + rows], (at - starts[rows]).astype(np.int32)))
                if len(parts) == SLICES or last == len(batch):
                    hashes, names, docs, places = (np.concatenate(p) for p in zip(*parts))
                    parts = []
                    # A bucket holds few enough anchors for the lower half of the hash.
                    yield _dealt(hashes, buckets, {"hashes": hashes.astype(np.uint32), "names": names, "docs": docs, "places": places})

    return run


def _met(buckets: int):
    def run(group: pa.Table) -> pa.Table:
        """Of the anchors of one bucket that several documents have: the spans of blocks
        that an earlier document has too, and, ``asked``, the places of other blocks that
        must be compared."""
        hashes, names, docs, places = _unpacked(group, {"hashes": np.uint32, "names": np.uint64, "docs": np.int64, "places": np.int32})
        order = np.argsort(hashes, kind="stable")
        turn = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
        heads = np.flatnonzero(turn)
        sizes = np.diff(np.append(heads, len(order)))
        own = docs[order]
        several = np.minimum.reduceat(own, heads) != np.maximum.reduceat(own, heads) if len(heads) else np.empty(0, bool)
        order = order[np.repeat(several, sizes)]
        order = order[np.lexsort((docs[order], names[order], hashes[order]))]
        hashes, names, docs, places = hashes[order], names[order], docs[order], places[order]

        new_anchor = np.append(True, hashes[1:] != hashes[:-1])[: len(order)]
        new_block = new_anchor | np.append(True, names[1:] != names[:-1])[: len(order)]
        later = docs > docs[np.flatnonzero(new_block)][np.cumsum(new_block) - 1]
        anchor = np.cumsum(new_anchor) - 1
        asked = ~later & (np.bincount(anchor, new_block)[anchor] > 1)
        spans = np.stack([places - PLACES + 1, places + PASSAGE], axis=1)
        found = _by_document(docs[later], spans[later], buckets), _by_document(docs[asked], places[asked], buckets)
        return pa.concat_tables(
            pa.Table.from_batches([part]).append_column("asked", pa.array([kind] * len(part), pa.bool_()))
            for kind, part in zip((False, True), found)
        )

    return run


def _blocks(buckets: int):
    """The blocks at the asked places. Each starts with two bytes that say how much of it
    lies before and after the text."""
    ahead = PLACES - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text, asked in zip(*(column.to_pylist() for column in batch.columns)):
                if asked is None:
                    continue
                places = np.frombuffer(asked, np.int32)
                data = np.frombuffer(text, np.uint8)
                places = places[places + ANCHOR <= len(data)].astype(np.int64)
                padded = np.concatenate([np.zeros(ahead, np.uint8), data, np.zeros(PASSAGE, np.uint8)])
                own = np.empty((len(places), BLOCK + 2), np.uint8)
                own[:, 0] = np.maximum(0, ahead - places)
                own[:, 1] = np.maximum(0, places + PASSAGE - len(data))
                own[:, 2:] = np.lib.stride_tricks.sliding_window_view(padded, BLOCK)[places]
                parts.append((own, np.full(len(own), doc), places.astype(np.int32)))
            if parts:
                blocks, docs, places = (np.concatenate(p) for p in zip(*parts))
                hashes = np.zeros(len(blocks), np.uint64)
                for column in range(ahead + 2, ahead + 2 + ANCHOR):
                    hashes = mix(hashes + BYTE_VALUES[blocks[:, column]])
                yield _dealt(hashes, buckets, {"blocks": blocks, "docs": docs, "places": places})

    return run


def _range_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low:high]`` for each of many non-empty ranges."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    level = np.log2(high - low).astype(np.int64)
    least = np.empty(len(low), values.dtype)
    for k in np.unique(level):
        own = level == k
        least[own] = np.minimum(levels[k][low[own]], levels[k][high[own] - 2**k])
    return least


def first_documents(blocks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each block and each place in it where a passage starts, the smallest document
    that has the passage there; the largest integer where there is no passage."""
    table, before, after = blocks[:, 2:], blocks[:, 0].astype(int), blocks[:, 1].astype(int)
    none = np.iinfo(np.int64).max
    order, shared = np.arange(len(table)), np.zeros(len(table), np.int64)
    first = np.full((len(table), PLACES), none)
    for column in range(BLOCK - 1, -1, -1):
        symbols = table[order, column]
        move = np.argsort(symbols, kind="stable")
        same = symbols[move][1:] == symbols[move][:-1]
        longer = np.zeros(len(table), np.int64)
        # Between two texts that the new symbol makes neighbours lie those it moved away.
        low, high = move[:-1][same] + 1, move[1:][same] + 1
        if column == BLOCK - 1:
            longer[1:][same] = 1
        elif len(low):
            longer[1:][same] = 1 + _range_least(shared, low, high)
        order, shared = order[move], longer
        if column < PLACES:
            heads = np.flatnonzero(np.append(True, shared[1:] < PASSAGE))
            inside = (column >= before[order]) & (column + PASSAGE <= BLOCK - after[order])
            least = np.minimum.reduceat(np.where(inside, docs[order], none), heads)
            first[order, column] = np.where(inside, np.repeat(least, np.diff(np.append(heads, len(order)))), none)
    return first


def _ordered(buckets: int):
    def run(group: pa.Table) -> pa.Table:
        """The spans of passages in the blocks of a group that an earlier document has too."""
        blocks, docs, places = _unpacked(group, {"blocks": np.uint8, "docs": np.int64, "places": np.int32})
        first = first_documents(blocks.reshape(-1, BLOCK + 2), docs)
        repeated = np.zeros((len(docs), PLACES + 2), np.int8)
        repeated[:, 1:-1] = first < docs[:, None]
        turns = np.diff(repeated, axis=1)
        (rows, low), (_, end) = np.nonzero(turns == 1), np.nonzero(turns == -1)
        begin = places[rows] - PLACES + 1
        spans = np.stack([begin + low, begin + end - 1 + PASSAGE], axis=1).astype(np.int32)
        return pa.Table.from_batches([_by_document(docs[rows], spans, buckets)])

    return run


def _merged(packed: bytes | None, length: int) -> list[tuple[int, int]]:
    """The maximal runs that the packed spans cover in a text."""
    spans = np.frombuffer(packed or b"", np.int32).reshape(-1, 2).clip(0, length)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    low, high = spans[:, 0], np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, low[1:] > high[:-1])[: len(low)])
    return list(zip(low[new].tolist(), high[np.append(new[1:], len(low)) - 1].tolist())) if len(low) else []


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes under their spans, and the runs that went."""
    for batch in batches:
        kept, sizes, runs = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            removed = _merged(spans, len(text))
            edges = [0, *[edge for run in removed for edge in run], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
            runs.append(len(removed))
        removed = [size - len(k) for size, k in zip(sizes, kept)]
        digests = [hashlib.sha256(k).hexdigest() for k in kept]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, pa.int64()) for c in (sizes, removed, runs)], pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeated_passages(docs: DataFrame, per_bucket: int = PER_BUCKET) -> DataFrame:
    """One row per document: the bytes it had, how many were removed in how many runs, and
    what is ``kept``, as bytes of UTF-8, with its SHA-256."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // per_bucket + 1

    met = stored(
        texts.where("doc_id is not null")
        .mapInArrow(_anchor_rows(buckets), "bucket long, hashes binary, names binary, docs binary, places binary")
        .groupBy("bucket").applyInArrow(_met(buckets), "bucket long, docs binary, values binary, asked boolean")
    )

    def with_texts(found: DataFrame) -> DataFrame:
        """All texts with the values of their document. Both uses share one shuffle of the texts."""
        values = found.groupBy("bucket").applyInArrow(_collected, "of long, values binary")
        return texts.join(values, F.col("doc_id") == F.col("of"), "left").select("doc_id", F.col("text").cast("binary"), "values")

    compared = (
        with_texts(met.where("asked").drop("asked"))
        .mapInArrow(_blocks(buckets), "bucket long, blocks binary, docs binary, places binary")
        .groupBy("bucket").applyInArrow(_ordered(buckets), "bucket long, docs binary, values binary")
    )
    spans = met.where("not asked").drop("asked").union(compared)
    return with_texts(spans).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
