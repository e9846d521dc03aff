"""Packing documents into training windows with their lexical neighbours.

A window of one long document, or of documents on one subject, teaches more than a
window of strangers. The corpus is cut into shards of documents that share their most
telling terms, and each shard gets an inverted index with BM25 weights over token ids. A
seed document opens a window; its most telling terms are looked up in the index, and the
best neighbours that are still unused fill the window one by one. The document that
overflows is cut there, and its rest opens the next window as the new seed.

Texts are encoded once and stored as token ids, together with the number of documents that
have each token. Weights therefore count the whole corpus. Documents are then sorted over
all partitions by their two most telling terms, and a shard is a run of them with a bounded
number of tokens: related documents meet wherever they were stored, and documents that all
share their terms still spread over many tasks. Every window is full but the last of a
partition.

Rules for odd input: a null text counts as an empty one, which still has its end token;
repeated rows are packed as often as they occur; ids may be null; an empty table gives no
pieces; further columns are ignored. A very long text is a shard of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.storage import stored
from contrail.llm.text_arrays import text_slices
from contrail.llm.word_tokens import word_tokens

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Text encoded at a time.
ENCODED_BYTES = 8 << 20


@dataclass(frozen=True)
class PackParams:
    """``window``: tokens in a sequence. ``end_id``: closes each document.
    ``shard_tokens``: tokens in one index. ``query_terms``: tokens looked up for a seed.
    ``neighbours``: ranked for one look-up. ``k1``, ``b``: of BM25. ``keep_words``: a worker
    process remembers the words it has encoded for its next partition, which saves a quarter of
    the time; without it, other stages that the process serves find its memory free."""

    window: int = 4096
    end_id: int = 2
    shard_tokens: int = 2_000_000
    query_terms: int = 12
    neighbours: int = 16
    k1: float = 1.2
    b: float = 0.75
    keep_words: bool = True


class Weights:
    """BM25 weights from ``seen``, the number of documents with each token, followed by the
    numbers of all documents and of all their tokens. A token that one document has tells
    nothing about neighbours and weighs nothing."""

    def __init__(self, seen: np.ndarray, params: PackParams):
        spread, (docs, tokens) = seen[:-2], seen[-2:]
        self.rarity = np.where(spread > 1, np.log1p((docs - spread + 0.5) / (spread + 0.5)), 0).astype(np.float32)
        self.mean = tokens / max(docs, 1)
        self.params = params

    def of(self, tokens: np.ndarray, times: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Of ``tokens`` that occur so many ``times`` in documents of these ``lengths``."""
        k1, b = self.params.k1, self.params.b
        return self.rarity[tokens] * times * (k1 + 1) / (times + k1 * (1 - b + b * lengths / self.mean))


def distinct_tokens(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens of documents that follow each other in ``ids``: document, token and
    how often it occurs there, by document, then token. No document is empty."""
    n, bits = len(starts) - 1, 8 * ids.itemsize
    wide = np.uint32 if bits == 16 and n <= 1 << 16 else np.uint64
    keys = np.repeat(np.arange(n, dtype=wide) << wide(bits), np.diff(starts)) | ids
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, times = keys[new], np.diff(np.append(new, len(keys)))
    return (keys >> wide(bits)).astype(np.int64), keys.astype(ids.dtype), times


class Index:
    """The inverted index of a shard, whose documents follow each other in ``ids``, and which
    of them are still unused."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, weights: Weights):
        docs, self.terms, times = distinct_tokens(ids, starts)
        self.term_weights = weights.of(self.terms, times, np.diff(starts)[docs])
        self.of = np.searchsorted(docs, np.arange(len(starts)))
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.weights = docs[order], self.term_weights[order]
        self.ends = np.cumsum(np.bincount(self.terms))
        self.unused = np.ones(len(starts) - 1, bool)
        self.next = 0
        self.params = weights.params

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share telling terms with ``seed``, best first."""
        own = slice(self.of[seed], self.of[seed + 1])
        terms, weights = self.terms[own].astype(np.int64), self.term_weights[own]
        starts, ends = np.where(terms > 0, self.ends[terms - 1], 0), self.ends[terms]
        # Terms that no other document of the shard has would find nothing.
        told = np.flatnonzero((ends - starts > 1) & (weights > 0))
        told = told[np.argsort(-weights[told], kind="stable")[: self.params.query_terms]]
        if not len(told):
            return told
        at = np.concatenate([np.arange(starts[t], ends[t]) for t in told])
        scores = np.bincount(self.docs[at], self.weights[at], len(self.unused)) * self.unused
        most = min(self.params.neighbours, len(scores))
        best = np.argpartition(-scores, most - 1)[:most]
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]

    def any_unused(self) -> int | None:
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.unused) else None


def reading_order(ids: np.ndarray, starts: np.ndarray, filled: int, weights: Weights) -> Iterator[int]:
    """The shard's documents in the order in which they fill windows, the first of which
    holds ``filled`` tokens already."""
    index, window = Index(ids, starts, weights), weights.params.window
    seed, ranked = None, iter(())
    for _ in range(len(starts) - 1):
        chosen = next(ranked, None)
        if chosen is None and seed is not None:
            ranked = iter(index.neighbours(seed))
            chosen = next(ranked, None)
        if chosen is None:
            chosen = index.any_unused()
        index.unused[chosen] = False
        yield int(chosen)
        filled += int(starts[chosen + 1] - starts[chosen])
        if seed is None or filled >= window:
            seed, ranked = chosen, iter(())
            filled %= window


def _encoder(definition: str, tokens: int, kind: np.dtype, params: PackParams):
    """Token ids of every document. The last row of a partition has no document but ``seen``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition)
        end = np.array([params.end_id], np.uint32)
        seen, row = np.zeros(tokens + 2, np.int64), None
        for batch in batches:
            at = 0
            if row is None and len(batch):
                row = batch.column(2)[0].as_py() << 33
            for first, last, _, _ in text_slices(batch.column(1), ENCODED_BYTES):
                n = last - first
                docs = encoder.encode(batch.column(1).slice(at, n))
                ids = np.concatenate([part for doc in docs for part in (doc, end)]).astype(kind)
                starts = np.cumsum([0, *(len(doc) + 1 for doc in docs)])
                seen[:-2] += np.bincount(distinct_tokens(ids, starts)[1], minlength=tokens)
                seen[-2:] += n, len(ids)
                offsets = (starts * kind.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n), pa.array(np.arange(row, row + n)),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                        pa.nulls(n, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "row", "ids", "seen"],
                )
                at, row = at + n, row + n
        if seen[-2]:
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": None, "row": None, "ids": None, "seen": seen}],
                pa.schema({"doc_id": pa.int64(), "row": pa.int64(), "ids": pa.binary(), "seen": pa.list_(pa.int64())}),
            )
        if not params.keep_words:
            encoder.forget()

    return encode


def _documents(column: pa.Array, kind: np.dtype, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A column of token ids in runs of rows of about ``size`` tokens: the first row of each,
    all its tokens, and where each row starts and the last one ends."""
    at = 0
    for first, last, data, starts in text_slices(column, size * kind.itemsize):
        yield at, data.view(kind), starts // kind.itemsize
        at += last - first


def _telling(weights: Weights, kind: np.dtype):
    """Adds the two terms of each document that weigh most, as ``first`` and ``second``."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = np.full((2, len(batch)), -1, np.int32)
            for at, ids, starts in _documents(batch.column(2), kind, weights.params.shard_tokens):
                docs, terms, times = distinct_tokens(ids, starts)
                weight = weights.of(terms, times, np.diff(starts)[docs])
                begin = np.searchsorted(docs, np.arange(len(starts) - 1))
                for row in most:
                    best = np.maximum.reduceat(weight, begin)
                    equal = np.flatnonzero(weight == best[docs])
                    chosen = equal[np.searchsorted(docs[equal], np.arange(len(begin)))]
                    row[at : at + len(begin)] = np.where(best > 0, terms[chosen].astype(np.int32), -1)
                    weight[chosen] = -1
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, most)], ["doc_id", "row", "ids", "first", "second"])

    return tell


def _packer(weights: Weights, kind: np.dtype):
    window = weights.params.window

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = None, 0
        for batch in batches:
            if sequence is None and len(batch):
                sequence = batch.column(2)[0].as_py() << 32
            for at, ids, starts in _documents(batch.column(1), kind, weights.params.shard_tokens):
                rows = []
                for i in reading_order(ids, starts, filled, weights):
                    start, own = 0, ids[starts[i] : starts[i + 1]].astype("<u4")
                    while start < len(own):
                        length = min(len(own) - start, window - filled)
                        rows.append((i, start, length, own[start : start + length].tobytes(), len(own), sequence, filled))
                        start, filled = start + length, filled + length
                        if filled == window:
                            sequence, filled = sequence + 1, 0
                which, *values = zip(*rows)
                types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(starts) - 1).take(pa.array(which)), *map(pa.array, values, types)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    return pack


def packed(docs: DataFrame, tokenizer: str, params: PackParams = PackParams()) -> DataFrame:
    """One row per piece of a document: its ``ids`` (unsigned 32-bit, little endian), the
    ``start`` and ``length`` in the document's ``doc_tokens``, and its ``offset`` in the
    sequence ``sequence_id``. ``tokenizer`` is the path of a ``tokenizers`` file whose
    tokens do not cross white space; it is read here and sent to the tasks."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    tokens = max(max(Tokenizer.from_str(definition).get_vocab().values()), params.end_id) + 1
    kind = np.dtype("<u2" if tokens <= 1 << 16 else "<u4")
    part = F.spark_partition_id().cast("long").alias("part")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")), part)
    encoded = stored(texts.mapInArrow(_encoder(definition, tokens, kind, params), "doc_id long, row long, ids binary, seen array<long>"))

    # One number per token of the vocabulary.
    totals = encoded.where("seen is not null").select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("docs"))
    seen = np.zeros(tokens + 2, np.int64)
    for pos, count in totals.where("docs > 0").collect():
        seen[pos] = count
    weights = Weights(seen, params)

    told = encoded.where("ids is not null").select("doc_id", "row", "ids").mapInArrow(
        _telling(weights, kind), "doc_id long, row long, ids binary, first int, second int"
    )
    order = ["first", "second", "row"]
    related = told.repartitionByRange(*order).sortWithinPartitions(*order)
    return related.select("doc_id", "ids", part).mapInArrow(_packer(weights, kind), PIECES)
