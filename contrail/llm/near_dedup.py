"""Near duplicates by fast similarity sketches, bands and exact verification.

**Sketch.** In each round every shingle of a document is thrown into one of the bins,
which keep the smallest value; later rounds only reach bins that are still empty. After
as many rounds as there are bins, each further round fills one given bin. So every bin
ends up with a value, large sets need one or two rounds instead of one per bin, and the
share of equal bins stays as concentrated around the Jaccard similarity as independent
samples are.

**Bands.** Documents that agree in all values of a band share a bucket. At a similarity
of 0.8, 25 bands of five miss one pair in 20,000.

**Verification.** In a bucket, one member chosen at random by hash is the centre. Each
document is compared on its full shingle set with the centre it shares most buckets
with; this joins most of each group of copies without comparing all pairs. Then every
bucket that still holds several components compares the members outside its largest
component with all others, block by block. So each pair that shares a bucket ends up in one
component or has been compared.

Rules for odd input: a null text has no shingles, and neither has one without words; such
documents are linked with nothing. A text with fewer words than a shingle has one, all
its words. Documents with equal sets count as linked. Documents without an id stay, and
are linked with nothing. Very long texts are read in pieces, and their whole sets are
compared. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.storage import keyed, stored
from contrail.llm.text_arrays import distinct_in_rows, mix, shingles, text_slices, word_hashes


@dataclass(frozen=True)
class NearParams:
    """``width``: words in a shingle. ``percent``: least Jaccard similarity of a link.
    ``bands`` of ``band_size`` sketch values. ``block``: shingles in a block of documents,
    of which it holds about a thousand at most; one task compares two blocks at a time."""

    width: int = 5
    percent: int = 80
    bands: int = 25
    band_size: int = 5
    block: int = 400_000


def sketch(elements: np.ndarray, rows: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """One row of ``bins`` values per set, from the distinct ``elements`` of non-empty sets."""
    empty = np.uint64(2**64 - 1)
    values = np.full(n_rows * bins, empty, np.uint64)
    for turn in range(2 * bins):
        thrown = mix(elements ^ mix(np.array([turn + 1], np.uint64)))
        into = (thrown >> np.uint64(32)).astype(np.int64) % bins if turn < bins else turn - bins
        placed = (np.uint64(turn) << np.uint64(56)) | (mix(thrown) >> np.uint64(8))
        np.minimum.at(values, rows * bins + into, placed)
        open_rows = (values.reshape(n_rows, bins) == empty).any(axis=1)
        more = open_rows[rows]
        elements, rows = elements[more], rows[more]
        if not len(rows):
            break
    return values.reshape(n_rows, bins)


def _shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    for first, last, data, starts in text_slices(column):
        yield distinct_in_rows(*shingles(*word_hashes(data, starts), width), last - first)


def _sketches(params: NearParams):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in _shingle_sets(batch.column(1), params.width):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                elements = np.concatenate(sets)
                rows = np.repeat(np.arange(len(full)), sizes[full])
                values = sketch(elements, rows, len(full), params.bands * params.band_size)
                keys = np.broadcast_to(np.arange(params.bands, dtype=np.uint64), (len(full), params.bands))
                for k in range(params.band_size):
                    keys = mix(keys * np.uint64(31) + values[:, k :: params.band_size])
                bands: list = [None] * len(sets)
                names: list = [None] * len(sets)
                for i, row in zip(full, keys.view(np.int64)):
                    bands[i] = row
                    names[i] = mix(sets[i]).sum().tobytes() + mix(~sets[i]).sum().tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)), pa.array(sizes, pa.int64()),
                        pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_name", "bands"],
                )
                at += len(sets)

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in _shingle_sets(batch.column(1), width):
                ids = batch.column(0).slice(at, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"])
                at += len(sets)

    return run


def _numbers(ids: pa.ChunkedArray) -> np.ndarray:
    """A number for each distinct id; ids are integers or structs of integers."""
    if not pa.types.is_struct(ids.type):
        return ids.to_numpy().copy()
    fields = np.stack([field.to_numpy() for field in ids.combine_chunks().flatten()])
    return np.unique(fields, axis=1, return_inverse=True)[1].ravel()


def _similar(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        """Links from the probes of a group to each other label that a similar member has."""
        labels = _numbers(group["label"])
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
        found = [], []
        for p in np.flatnonzero(group["probe"].to_numpy()):
            low = np.searchsorted(values, sets[p], "left")
            many = np.searchsorted(values, sets[p], "right") - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            near = 100 * common >= percent * (sizes + sizes[p] - common)
            near &= labels != labels[p]
            # Members with one label are joined already, so one link reaches them all, and
            # from then on they share the probe's label.
            reached, one = np.unique(labels[near], return_index=True)
            found[0].append(np.flatnonzero(near)[one])
            found[1].append(np.full(len(one), p))
            labels[np.isin(labels, reached)] = labels[p]
        pairs = [np.concatenate(f) if f else np.empty(0, np.int64) for f in found]
        return pa.table({name: group["id"].take(pa.array(at)) for name, at in zip("ab", pairs)})

    return compare


def in_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deals ``members(group, member, label, probe, size)`` to cells ``(group, row, column)``
    of about two blocks with a total size of ``block`` each, so that every probe meets every
    other member of its group in some cell where one of the two is a probe.

    A row is a block of probes. Its columns are the blocks of other members, then the later
    blocks of probes, which are no probes there."""
    sizes = members.groupBy(F.col("group").alias("of")).agg(
        F.ceil(F.sum(F.when(F.col("probe"), F.col("size")).otherwise(0)) / block).cast("int").alias("rows"),
        F.greatest(F.ceil(F.sum(F.when(~F.col("probe"), F.col("size"))) / block), F.lit(1)).cast("int").alias("columns"),
    )

    def cell(row: Column, column: Column, probe: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), probe.alias("probe"))

    rows, columns = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("rows", "columns"))
    own = F.col("own")
    as_probe = F.concat(
        F.transform(columns, lambda c: cell(own, c, F.lit(True))),
        F.transform(
            F.filter(rows, lambda r: r != own),
            lambda r: cell(F.least(r, own), F.col("columns") + F.greatest(r, own), own < r),
        ),
    )
    return (
        members.join(sizes, F.col("group") == F.col("of"))
        .withColumn("own", F.pmod(F.hash("member"), F.when(F.col("probe"), F.col("rows")).otherwise(F.col("columns"))))
        .withColumn("cell", F.explode(F.when(F.col("probe"), as_probe).otherwise(F.transform(rows, lambda r: cell(r, own, F.lit(False))))))
        .select("group", "member", "label", "cell.*")
    )


def _links(members: DataFrame, sets: DataFrame, params: NearParams) -> DataFrame:
    """Links in groups of ``members(group, member, label, probe, size)``."""
    kind = dict(members.dtypes)["member"]
    weighed = members.withColumn("size", F.greatest("size", F.lit(params.block // 1000)))
    return (
        in_blocks(weighed, params.block).join(sets, F.col("member") == F.col("id"))
        .select("group", "row", "column", "id", "label", "probe", "shingles")
        .groupBy("group", "row", "column")
        .applyInArrow(_similar(params.percent), f"a {kind}, b {kind}")
    )


def near_duplicates(docs: DataFrame, params: NearParams = NearParams()) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id``, the smallest id it reaches
    over links, and ``kept`` for the document that has this id. Ids are integers, or structs
    of integers such as ``row_key``."""
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketches(params), f"doc_id {kind}, n_shingles long, set_name binary, bands array<long>")
    )
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("set_name").agg(
        F.min("doc_id").alias("member"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size")
    )
    entries = classes.select("member", "size", F.explode("bands").alias("bucket"))
    centres = (
        entries.groupBy(F.col("bucket").alias("of"))
        .agg(F.count("*").alias("sets"), F.min(F.struct(F.xxhash64("member", "bucket"), "member", "size")).alias("first"))
        .where("sets > 1")
        .select("of", F.col("first.member").alias("centre"), F.col("first.size").alias("centre_size"))
    )
    shared = stored(entries.join(centres, F.col("bucket") == F.col("of")).select("bucket", "member", "size", "centre", "centre_size"))

    wanted = shared.select(F.col("member").alias("wanted")).distinct()
    sets = stored(
        texts.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi").mapInArrow(
            _full_sets(params.width), f"id {kind}, shingles binary"
        )
    )
    closest = (
        shared.where("member != centre").groupBy("member", "size", "centre", "centre_size").count()
        .groupBy("member", "size").agg(F.max(F.struct("count", "centre", "centre_size")).alias("most"))
        .select("member", "size", F.col("most.centre").alias("group"), F.col("most.centre_size").alias("hub_size"))
    )
    attached = closest.select("group", "member", F.col("member").alias("label"), F.lit(False).alias("probe"), "size")
    hubs = closest.select(
        "group", F.col("group").alias("member"), F.col("group").alias("label"), F.lit(True).alias("probe"), F.col("hub_size").alias("size")
    ).distinct()
    links = stored(_links(attached.union(hubs), sets, params))

    joined = components(links)
    labelled = shared.join(joined, F.col("member") == F.col("node"), "left").select(
        F.col("bucket").alias("group"), "member", F.coalesce("component", "member").alias("label"), "size"
    )
    largest = (
        labelled.groupBy("group", "label").count()
        .groupBy(F.col("group").alias("in"))
        .agg(F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*").alias("labels"))
        .where("labels > 1")
    )
    mixed = labelled.join(largest, F.col("group") == F.col("in")).select(
        "group", "member", "label", (F.col("label") != F.col("largest")).alias("probe"), "size"
    )
    found = components(links.union(_links(mixed, sets, params)))

    return (
        sketches.join(classes.select(F.col("set_name").alias("name"), "member"), F.col("set_name") == F.col("name"), "left")
        .join(found, F.col("member") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "member", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, params: NearParams = NearParams()) -> DataFrame:
    """One document of each group of near duplicates, with all its columns. Rows that agree in
    all columns count as one document, others as several, also if they share an id; all rows
    without an id stay. The smallest id of a group stays."""
    rows = keyed(docs)
    known = rows.where("values.doc_id is not null")
    grouped = near_duplicates(known.select(F.col("row").alias("doc_id"), "values.text"), params)
    kept = grouped.where("kept").select(F.col("doc_id").alias("kept"))
    one = known.join(kept, F.col("row") == F.col("kept"), "left_semi").dropDuplicates(["row"])
    return one.union(rows.where("values.doc_id is null")).select("values.*")
