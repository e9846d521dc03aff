"""Quality rules whose limits follow the data.

Fixed cutoffs suit one kind of text and reject another: a share of symbols that is
odd in news is normal in code. Here each language and source gets its own limits,
read from mergeable quantile sketches of its distinct texts, and a document is rejected
when it lies far above what is usual for its own group. Usual is what the lower half of
the texts shows, so junk moves the limits little until it makes up half of them, and
copies of one text weigh no more than the text itself.

Everything runs in Spark's built-in functions.

Rules for odd input: a null text counts as an empty one, which has no words and fails
the base rule; null languages and sources form groups of their own; repeated rows are
judged one by one; an empty table gives an empty result. Columns of the input other
than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import WHITE_SPACE, keyed, stored

SYMBOLS = "[#*$%&|<>]+"
LOUD = "[A-Z!]+"
#: Words in a passage that counts as repeated when it occurs twice in a text.
PASSAGE = 5


@dataclass(frozen=True)
class RuleParams:
    """``min_words`` and ``max_repeated_percent``: the base rule.
    ``spreads``: how many interquartile ranges above the upper
    quartile a share may lie. ``slack_*``: the least distance above the upper quartile
    that counts as unusual, for groups whose documents are all alike. Both measures follow
    from the median and the lower quartile, as if shares spread evenly around the median.
    ``min_group``: with fewer distinct texts, a group's quantiles count by their share of
    this number, and those of its language make up the rest."""

    min_words: int = 10
    max_repeated_percent: int = 20
    spreads: float = 3.0
    slack_symbols: float = 0.02
    slack_loud: float = 0.2
    slack_dup_lines: float = 0.34
    min_group: int = 100


def _characters_in(runs: str) -> Column:
    return (F.length("text") - F.length(F.regexp_replace("text", runs, ""))).cast("long")


def _joined(first: str, second: str, later: int) -> Column:
    """The hashes of ``first``, each combined with the one of ``second`` that lies
    ``later`` words behind it."""
    return F.zip_with(first, F.slice(second, later + 1, F.size("words")), lambda a, b: F.xxhash64(a, b))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: words, code points in words, symbols, capitals and exclamation
    marks, repeated lines, and words inside passages that occur again in the text."""
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = (
        docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, "[ \t-\r]+", -1)))
        .withColumn("lines", lines)
        .select(
            "doc_id", "lang", "source", "words", F.xxhash64("text").alias("text_hash"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            _characters_in(SYMBOLS).alias("n_symbols"),
            _characters_in(LOUD).alias("n_loud"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
    )
    # Hashes of one word, then of 2, 4 and 5 neighbours. Each step is a column of its
    # own, so that it is computed once. The last four have no five words to cover.
    hashed = (
        counted.withColumn("one", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("two", _joined("one", "one", 1))
        .withColumn("four", _joined("two", "two", 2))
        .withColumn("five", _joined("four", "one", 4))
        .withColumn("passages", F.slice("five", 1, F.greatest(F.size("words") - (PASSAGE - 1), F.lit(0))))
        .drop("words", "one", "two", "four", "five")
    )
    # Sorted by hash, equal passages are neighbours. Most texts have none and skip this.
    ordered = hashed.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("passages")) < F.size("passages"),
            F.sort_array(F.transform("passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("passages")
    again = F.filter(
        "ordered",
        lambda x, i: F.coalesce(F.get("ordered", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("ordered", i + 1)["h"] == x["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(again, lambda x: x["i"]))
    # Each passage adds the words that the passage before it does not cover.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-PASSAGE).alias("last")),
        lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(PASSAGE), at - acc["last"])).alias("n"), at.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def _shares() -> dict[str, Column]:
    return {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "loud": F.col("n_loud") / F.greatest("word_chars", F.lit(1)),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def limits(counts: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """The highest usual share per language and source, from one quantile sketch per group
    of its distinct texts. The smaller a source is, the more it follows the sketch of its
    language's distinct texts. One row per group."""
    shares = counts.select("lang", "source", "text_hash", *[s.alias(name) for name, s in _shares().items()])
    texts = shares.distinct()
    sketches = texts.groupBy("lang", "source").agg(
        F.count("*").alias("size"), *[F.kll_sketch_agg_double(name).alias(name) for name in _shares()]
    )
    languages = texts.drop("source").distinct().groupBy("lang").agg(
        *[F.kll_sketch_agg_double(name).alias(f"all_{name}") for name in _shares()]
    )
    joined = sketches.withColumnRenamed("lang", "of").join(languages, F.col("of").eqNullSafe(F.col("lang")))

    def highest(name: str) -> Column:
        own = F.least(F.col("size") / params.min_group, F.lit(1.0))
        low, middle = (
            own * F.kll_sketch_get_quantile_double(name, F.lit(q))
            + (1 - own) * F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(q))
            for q in (0.25, 0.5)
        )
        high = 2 * middle - low
        slack = getattr(params, f"slack_{name}")
        return high + F.greatest(params.spreads * (high - low), F.lit(slack))

    return joined.select(
        F.col("of").alias("of_lang"), F.col("source").alias("of_source"),
        *[highest(name).alias(f"max_{name}") for name in _shares()],
    )


def quality_rules(docs: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """One row per document with its counts, ``base_failed`` (too few words, or too many
    inside repeated passages) and ``kept``: the base rule passed and every share within
    the limits of its language and source."""
    counts = stored(text_counts(docs))
    usual = F.lit(True)
    for name, share in _shares().items():
        usual = usual & (share <= F.col(f"max_{name}"))
    failed = (F.col("n_words") < params.min_words) | (
        100 * F.col("n_repeat_words") > params.max_repeated_percent * F.col("n_words")
    )
    return (
        counts.join(
            limits(counts, params),
            F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & usual)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "n_loud", "n_lines", *[f"max_{name}" for name in _shares()],
        )
    )


def without_rejected(docs: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """The documents that the rules keep, with all their columns. Each is judged by
    its own text, also if its id is missing or shared."""
    rows = keyed(docs)
    judged = quality_rules(rows.select(F.col("row").alias("doc_id"), "values.text", "values.lang", "values.source"), params)
    rejected = judged.where("not kept").select(F.col("doc_id").alias("rejected"))
    return rows.join(rejected, F.col("row") == F.col("rejected"), "left_anti").select("values.*")
