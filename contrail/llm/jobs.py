"""Ready-made jobs over a folder of corpus tables (``documents``, ``pages``, ``labels``).

Each function takes a ``SparkSession`` and the folder and works on the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    chat_format, conversation_repair, exact_dedup, language, main_text, mixing, near_dedup, packing, periodic_runs, preference,
    sharding,
)
from contrail.llm import quality_rules as rules
from contrail.llm import repeated_passages as repeats
from contrail.llm.storage import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return rules.quality_rules(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equals stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near duplicates by shingles of two words."""
    params = near_dedup.NearParams(width=2)
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), params)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it a mix by source weights takes."""
    return mixing.mixed(read_table(spark, folder, "documents"))


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum
    of its token ids."""
    pieces = packing.packed(read_table(spark, folder, "documents"), tokenizer or word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = preference.quality_scores(docs, labels, ~_held_out())
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    found = language.languages(read_table(spark, folder, "documents"), ~_held_out())
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The shard of every document, with near equal bytes in each."""
    placed = sharding.sharded(read_table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.main_texts(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of earlier ones."""
    return repeats.without_repeated_passages(read_table(spark, folder, "documents")).drop("kept")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats the chats of ``records`` and reads them back: for every conversation its
    turns, the text under its loss mask and its length, as counts and checksums."""
    chats = chat_format.formatted_chats(records).withColumns(
        {"turns": chat_format.read_turns(F.col("formatted")), "learned": F.array_join(chat_format.read_loss(F.col("formatted"), F.col("loss")), "")}
    )
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repair_digests(turns: DataFrame) -> DataFrame:
    """For every conversation of ``turns``, its faults by kind, the cost and letters of the
    edits that repair it, and a checksum of the repaired text."""
    edited = conversation_repair.repaired_turns(turns)
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    repaired = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    parts = edited.groupBy("conv_id").agg(
        F.sum("gap").alias("gaps"), *faults, F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("place", "edit", repaired.alias("said")))).alias("edits"),
    )
    return parts.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("edits.edit", "").alias("audit"), F.sha2(F.array_join("edits.said", "\n"), 256).alias("repaired_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document of ``docs``, its number of periodic runs, the one with the most
    periods, and checksums of all runs and of the text without the repeats."""
    found = periodic_runs.periodic_runs(docs)

    def better(a: Column, b: Column) -> Column:
        """Lengths over periods are compared crosswise, so exactly; runs come by start, then
        period, so the first of equals stays."""
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("most", F.aggregate("runs", none, better)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
