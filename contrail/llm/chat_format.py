"""Chat formatting: records of any known layout become turns, and turns one marked text.

**Layouts.** Corpora of chats keep their turns as prompt and response, as instruction, input
and output, as a list of messages, or as one row per turn, and a table can mix them. The
paths of the nested fields that a record fills are hashed into a fingerprint, and the
fingerprint selects the mapping, a plain description, that turns the record into turns of
role and text. A new layout takes one more entry in ``LAYOUTS``.

**Template.** Each turn reads ``<|turn|>role<|says|>text<|done|>``. Where a text or role holds
a control string, of this template or of other common ones, a backslash after its first
sign breaks it; one that has backslashes there gets one more. So every text can be read back
as it was. The loss mask lists where the texts of assistant turns lie.

All of it is Spark's built-in functions. Text is escaped and measured turn by turn; only the
finished text of one conversation is put together in one place.

Rules for odd input: a null text or role counts as an empty one, a null turn number sorts
first; turns with equal numbers follow role, then text; repeated rows are repeated turns; a
record of no known layout has no turns, and a conversation without turns is an empty text;
further columns are ignored, also if they share a name with a field of another type; texts may
be as long as a Spark string; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"

#: What follows the first sign of a control string.
_CONTROL = r"\|\w+\|>|/?s>|/?INST\]|</?SYS>>|(?:start_of_turn|end_of_turn|bos|eos|pad|unk)>"


@dataclass(frozen=True)
class Layout:
    """``needs``: paths of fields that a record fills. ``may``: paths it can leave out.
    ``turns``: the role of each turn and the fields it says, with a blank line between them.
    Instead, ``each`` names a list of messages and their fields for role and text."""

    needs: tuple[str, ...]
    may: tuple[str, ...] = ()
    turns: tuple[tuple[str, ...], ...] = ()
    each: tuple[str, str, str] | None = None

    def fingerprints(self) -> Iterator[Column]:
        for many in range(len(self.may) + 1):
            for extra in combinations(self.may, many):
                yield fingerprint([F.lit(path) for path in sorted(self.needs + extra)])


def _answered(question: str, answer: str) -> Layout:
    return Layout((question,), (answer, "system"), (("system", "system"), ("user", question), ("assistant", answer)))


def _listed(items: str, role: str, text: str) -> Layout:
    return Layout((items,), (f"{items}[].{role}", f"{items}[].{text}"), each=(items, role, text))


#: One row per turn: the number of the turn is ``turn``.
ROWS = Layout((), ("turn", "role", "text"))
LAYOUTS = (
    ROWS,
    _answered("prompt", "response"),
    _answered("prompt", "completion"),
    _answered("question", "answer"),
    Layout(
        ("instruction",), ("input", "output", "system"),
        (("system", "system"), ("user", "instruction", "input"), ("assistant", "output")),
    ),
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
)
#: Names that layouts use for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: list[Column]) -> Column:
    """The hash of field paths; null ones are left out."""
    return F.xxhash64(F.concat_ws("\n", *paths))


def field_tests(kind: T.DataType) -> Iterator[tuple[str, Callable[[Column], Column]]]:
    """The paths of all fields nested in a type, each with a test whether a value fills it."""
    if isinstance(kind, T.ArrayType):
        for path, test in field_tests(kind.elementType):
            yield f"[].{path}", _any(test)
    elif isinstance(kind, T.StructType):
        for field in kind.fields:
            yield field.name, _within(field.name, Column.isNotNull)
            for path, test in field_tests(field.dataType):
                yield field.name + ("" if path.startswith("[") else ".") + path, _within(field.name, test)


def _any(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda items: F.coalesce(F.exists(items, lambda item: test(item)), F.lit(False))


def _within(name: str, test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: test(value.getField(name))


def _message(role: Column, text: Column, place: Column | None = None) -> Column:
    place = F.lit(None) if place is None else place
    return F.struct(place.cast("long").alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))


def _turns(layout: Layout, paths: set[str]) -> Column:
    """The turns of a record of this layout."""
    if layout is ROWS:
        return F.array(_message(F.col("role"), F.col("text"), F.col("turn")))
    if layout.each:
        items, role, text = layout.each
        named = F.create_map(*[F.lit(part) for pair in ROLES.items() for part in pair])
        return F.transform(items, lambda m: _message(F.coalesce(named[m[role]], m[role]), m[text]))
    spoken = []
    for role, first, *more in layout.turns:
        further = [F.nullif(F.col(name), F.lit("")) for name in more if name in paths]
        if first in paths:
            spoken.append(_message(F.lit(role), F.concat_ws("\n\n", first, *further) if further else F.col(first)))
    return F.filter(F.array(*spoken), lambda turn: turn["text"].isNotNull())


def _suits(layout: Layout, tests: dict[str, Callable], kinds: dict[str, str]) -> bool:
    """Whether records of a table can have this layout."""
    wanted = layout.needs + (layout.may if layout.each or layout is ROWS else ())
    texts = [path for path in layout.needs + layout.may if path in kinds and path != "turn" and not layout.each]
    return all(path in tests for path in wanted) and all(kinds[path] == "string" for path in texts)


def canonical_turns(records: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The turns of all records: ``key``, ``turn``, ``place`` in the record, ``role`` and
    ``text``. A record without turns has one row without a place."""
    tests, kinds = dict(field_tests(records.schema)), dict(records.dtypes)
    usable = [layout for layout in layouts if _suits(layout, tests, kinds)]
    known = sorted({path for layout in usable for path in layout.needs + layout.may if path in tests})
    record = F.struct(*[F.col(f"`{name}`") for name in {path.split("[")[0] for path in known}]) if known else F.lit(None)
    found = fingerprint([F.when(tests[path](record), path) for path in known])
    turns = F.lit(None).cast("array<struct<turn:long,role:string,text:string>>")
    for layout in reversed(usable):
        turns = F.when(found.isin(*layout.fingerprints()), _turns(layout, set(known))).otherwise(turns)
    return records.select(F.col(key), F.posexplode_outer(turns).alias("place", "said")).select(
        key, "said.turn", "place", F.coalesce("said.role", F.lit("")).alias("role"), F.coalesce("said.text", F.lit("")).alias("text")
    )


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)(?={_CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(?={_CONTROL})", "$1$2")


def formatted_chats(records: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per conversation: ``key``, ``formatted``, its turns in the template, and
    ``loss``, the ``start`` (from 0) and ``length`` in characters of each assistant's text."""
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(SAYS))
    pieces = canonical_turns(records, key, layouts).select(
        key, "turn", "place", "role", "text",
        F.when(F.col("place").isNull(), "").otherwise(F.concat(head, escaped(F.col("text")), F.lit(DONE))).alias("piece"),
        F.when(F.col("role") == "assistant", F.struct(F.length(head).alias("start"), F.length(escaped(F.col("text"))).alias("length"))).alias("loss"),
    )
    order = Window.partitionBy(key).orderBy("turn", "place", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.length("piece")).over(order), F.lit(0))
    parts = pieces.select(key, before.alias("before"), "piece", "loss").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("before", "piece", "loss"))).alias("parts")
    )
    spans = F.transform(
        F.filter("parts", lambda part: part["loss"].isNotNull()),
        lambda part: F.struct(
            (part["before"] + part["loss"]["start"]).alias("start"), part["loss"]["length"].cast("long").alias("length")
        ),
    )
    return parts.select(key, F.array_join(F.col("parts.piece"), "").alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""

    def read(piece: Column) -> Column:
        head = F.substring_index(piece, SAYS, 1)
        text = F.substr(piece, F.length(head) + len(SAYS) + 1)
        return F.struct(unescaped(F.substr(head, F.lit(len(TURN) + 1))).alias("role"), unescaped(text).alias("text"))

    pieces = F.split(formatted, DONE.replace("|", r"\|"), -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under a loss mask, as an array."""
    return F.transform(loss, lambda span: unescaped(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))
