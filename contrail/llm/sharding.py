"""Shards of near equal bytes by Karmarkar-Karp differencing.

Documents with equal texts stay together, so the shards are made of indivisible groups.
Every group starts as a partial partition: all its bytes in one shard, none in the
others. Again and again the two partial partitions with the largest spread between their
fullest and emptiest shard are combined in opposite order, full on empty, until one is
left. That balances much better than dealing groups out by size.

Buckets of groups are differenced side by side, which leaves one partial partition each,
and those few are then differenced in turn.

Rules for odd input: a null text has no bytes; repeated rows are members of one group;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import numbered, stored

#: Groups differenced in one task.
PER_BUCKET = 50_000


def difference(partitions: Iterable[np.ndarray], shards: int) -> list[np.ndarray]:
    """For each partial partition, given as the bytes in each of its shards, the final
    shard of each of its shards."""
    heap, steps = [], []
    leaves = 0
    for sizes in partitions:
        order = np.argsort(-sizes, kind="stable")
        heap.append((-(sizes[order[0]] - sizes[order[-1]]), leaves, sizes[order]))
        steps.append(order)
        leaves += 1
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a, first), (_, b, second) = heapq.heappop(heap), heapq.heappop(heap)
        sizes = first + second[::-1]
        order = np.argsort(-sizes, kind="stable")
        heapq.heappush(heap, (-(sizes[order[0]] - sizes[order[-1]]), leaves + len(merges), sizes[order]))
        merges.append((a, b, order))
    # From the last merge back: where the places of each merged partition end up.
    places = {leaves + len(merges) - 1 if merges else 0: np.arange(shards)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        own = np.empty(shards, np.int64)
        own[order] = places.pop(leaves + k)
        places[a], places[b] = own, own[::-1]
    final = []
    for leaf, order in enumerate(steps):
        own = np.empty(shards, np.int64)
        own[order] = places[leaf]
        final.append(own)
    return final


def _bucket(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def divide(groups: pd.DataFrame) -> pd.DataFrame:
        alone = np.zeros((len(groups), shards), np.int64)
        alone[:, 0] = groups["bytes"]
        return groups.assign(part=[own[0] for own in difference(alone, shards)])

    return divide


def _buckets(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def divide(parts: pd.DataFrame) -> pd.DataFrame:
        table = parts.pivot(index="bucket", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0)
        final = difference(table.to_numpy(np.int64), shards)
        return pd.DataFrame(
            {"of_bucket": np.repeat(table.index, shards), "of_part": np.tile(np.arange(shards), len(table)), "shard": np.concatenate(final)}
        )

    return divide


def sharded(docs: DataFrame, shards: int, per_bucket: int = PER_BUCKET, overhead: int = 8) -> DataFrame:
    """One row per document with its ``size`` (bytes of text and ``overhead``), the text's
    ``text_crc32``, its ``shard`` and its place ``slot`` in it."""
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"),
        )
    )
    groups = sized.groupBy("one", "two").agg(F.sum("size").alias("bytes"))
    buckets = max(1, -(-sized.count() // per_bucket))
    parts = stored(
        groups.withColumn("bucket", F.pmod("one", F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandas(_bucket(shards), "one long, two long, bytes long, bucket long, part int")
    )
    final = (
        parts.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes"))
        .groupBy()
        .applyInPandas(_buckets(shards), "of_bucket long, of_part int, shard int")
    )
    of_group = parts.join(final, (F.col("bucket") == F.col("of_bucket")) & (F.col("part") == F.col("of_part")))
    placed = sized.join(of_group.select("one", "two", "shard"), ["one", "two"])
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", ["doc_id", "size", "text_crc32"], "slot")
