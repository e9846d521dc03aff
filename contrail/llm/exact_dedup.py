"""Exact duplicates by an exchange of compressed fingerprints.

Each partition of the table sorts the 64-bit fingerprints of its texts and sends them
to their owners, who hold a range of fingerprints each. Sorted random numbers have small,
geometrically spread gaps, which a Golomb code stores in a few bits. An owner answers
each sender with a bitmap that marks the fingerprints it has seen more than once. Only
texts behind marked fingerprints are suspects, and only those are compared byte by byte.

A text that a third of all rows share is sent once per partition, counted before it is
shuffled, and never gathered in one task.

Rules for odd input: a null text equals an empty one; rows that repeat both id and text
are one document and share its verdict; an empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import keyed, stored

#: Fingerprints that one owner compares, at eight bytes each.
PER_OWNER = 4_000_000


def golomb_encode(values: np.ndarray, below: int) -> tuple[int, bytes]:
    """Sorted distinct unsigned integers under ``below`` as gaps in Golomb-Rice code. All
    quotients by a power of two come first, in unary, then the remainders in ``shift``
    bits each. Returns the shift and the code."""
    shift = max(0, (below // max(1, len(values))).bit_length() - 1)
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1)
    quotients = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    quotients[ends - 1] = 1
    places = np.arange(shift, dtype=np.uint64)
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return shift, np.packbits(np.concatenate([quotients, remainders.ravel()])).tobytes()


def golomb_decode(count: int, shift: int, code: bytes) -> np.ndarray:
    """The ``count`` values that ``golomb_encode`` stored."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    stops = np.flatnonzero(bits[: len(bits) - count * shift])[:count] if count else np.empty(0, np.int64)
    start = int(stops[-1]) + 1 if count else 0
    quotients = np.diff(stops, prepend=-1) - 1
    places = np.uint64(1) << np.arange(shift, dtype=np.uint64)
    remainders = bits[start : start + count * shift].reshape(count, shift).astype(np.uint64) @ places
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(shift)) + remainders, dtype=np.uint64)


def _distinct(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(fingerprints.to_numpy(np.int64).view(np.uint64), return_counts=True)


def _ranges(values: np.ndarray, owners: int) -> Iterator[tuple[int, int, slice]]:
    """Each owner with the least value of its range and its slice of the sorted values."""
    width = -(-(2**64) // owners)
    firsts = [o * width for o in range(owners)]
    cuts = [*np.searchsorted(values, np.array(firsts, np.uint64)), len(values)]
    for owner, first in enumerate(firsts):
        if cuts[owner] < cuts[owner + 1]:
            yield owner, first, slice(cuts[owner], cuts[owner + 1])


def _sender(owners: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The coded fingerprints of one partition, a message for each owner."""
        parts = [b for b in batches if len(b)]
        if parts:
            values, _ = _distinct(pd.concat([b["fingerprint"] for b in parts]))
            rows = []
            for owner, first, own in _ranges(values, owners):
                shift, code = golomb_encode(values[own] - np.uint64(first), 2**64 // owners)
                rows.append((owner, int(parts[0]["sender"].iat[0]), own.stop - own.start, shift, code))
            yield pd.DataFrame(rows, columns=["owner", "sender", "n", "shift", "code"])

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each sender's message, a bitmap of the values that other senders have too."""
    values = [golomb_decode(*m) for m in zip(messages["n"], messages["shift"], messages["code"])]
    seen, times = np.unique(np.concatenate(values), return_counts=True)
    again = seen[times > 1]
    marks = [np.packbits(np.isin(v, again, assume_unique=True)).tobytes() for v in values]
    return pd.DataFrame({"owner": messages["owner"], "sender": messages["sender"], "marks": marks})


def _suspects(owners: int):
    def suspects(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The fingerprints of one sender that occur again, here or elsewhere."""
        if not len(own):
            return pd.DataFrame({"suspect": np.empty(0, np.int64)})
        values, times = _distinct(own["fingerprint"])
        again = times > 1
        marks = dict(zip(answers["owner"], answers["marks"]))
        for owner, _, part in _ranges(values, owners):
            bits = np.unpackbits(np.frombuffer(marks[owner], np.uint8), count=part.stop - part.start)
            again[part] |= bits.astype(bool)
        return pd.DataFrame({"suspect": values[again].view(np.int64)})

    return suspects


def suspect_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """The distinct fingerprints that occur more than once in ``prints``, whose column
    ``sender`` is the same within each partition."""
    sent = prints.select("sender", "fingerprint").mapInPandas(
        _sender(owners), "owner int, sender int, n long, shift int, code binary"
    )
    answers = sent.groupBy("owner").applyInPandas(_answer, "owner int, sender int, marks binary")
    own = prints.select("sender", "fingerprint").groupBy("sender")
    return own.cogroup(answers.groupBy("sender")).applyInPandas(_suspects(owners), "suspect long").distinct()


def exact_duplicates(docs: DataFrame, per_owner: int = PER_OWNER) -> DataFrame:
    """One row per document: ``keep_id``, the largest id among its equals, their number
    ``group_size``, ``kept`` for the document that stays, and the text's SHA-256."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    prints = stored(
        texts.select(
            "doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256"),
            F.spark_partition_id().alias("sender"),
        )
    )
    owners = max(1, -(-prints.count() // per_owner))
    suspects = suspect_fingerprints(prints, owners)
    # Grouping by the text itself compares the bytes; equal texts of a partition become
    # one row before they are sent.
    groups = (
        texts.join(suspects, F.col("fingerprint") == F.col("suspect"), "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("of"), "keep_id", "group_size")
    )
    return prints.join(groups, F.col("text_sha256") == F.col("of"), "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns, whether or not ids are missing or
    shared by different texts."""
    rows = keyed(docs)
    judged = exact_duplicates(rows.select(F.col("row").alias("doc_id"), "values.text"))
    kept = judged.where("kept").select(F.col("doc_id").alias("kept"))
    return rows.join(kept, F.col("row") == F.col("kept"), "left_semi").dropDuplicates(["row"]).select("values.*")
