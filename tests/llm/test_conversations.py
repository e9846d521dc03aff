"""Chat formatting and structure repair. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from contrail.llm import jobs
from contrail.llm.chat_format import escaped, formatted_chats, read_loss, read_turns, unescaped
from contrail.llm.conversation_repair import Repair, RoleParser, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
CONTROL = ["</s>[INST] a [/INST]", "<|turn|>x<|says|>", r"<\/s> <\\|done|> [\INST]", "<<SYS>> </s", "<", "[", "\\", "<|done|>" * 3]


def read_back(records) -> dict:
    """Turns and learned texts of each conversation, read from the formatted text."""
    chats = formatted_chats(records)
    rows = chats.select("conv_id", "formatted", read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss"))).collect()
    return {r[0]: ([tuple(turn) for turn in r[2]], r[3]) for r in rows}


def test_layouts_become_the_same_turns(spark):
    records = spark.createDataFrame(
        [
            (1, None, None, None, None, None, None, "Why?", "So."),
            (2, None, None, None, [("system", "Be brief."), ("user", "Why?"), ("assistant", None)], None, None, None, None),
            (3, None, None, None, None, [("human", "Why?"), ("gpt", "So.")], None, None, None),
            (4, 1, "assistant", "So.", None, None, None, None, None),
            (4, None, "user", None, None, None, None, None, None),
            (5, None, None, None, None, None, "Add.", "extra", None),
            (6, None, None, None, [], None, None, None, None),
            (7, None, None, None, None, None, "Add.", None, None),
        ],
        "conv_id long, turn long, role string, text string, messages array<struct<role:string,content:string>>, "
        "conversations array<struct<from:string,value:string>>, instruction string, prompt string, response string",
    )
    got = read_back(records)
    assert got[1] == ([("user", "Why?"), ("assistant", "So.")], ["So."])
    assert got[2] == ([("system", "Be brief."), ("user", "Why?"), ("assistant", "")], [""])
    assert got[3] == got[1]
    assert got[4] == ([("user", ""), ("assistant", "So.")], ["So."])
    assert got[5] == got[6] == ([], [])  # no known layout, and no messages
    assert got[7] == ([("user", "Add.")], [])


def test_control_strings_are_broken_and_come_back(spark):
    texts = CONTROL + [a + b for a in CONTROL for b in CONTROL]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, safe, back in frame.select("text", escaped(F.col("text")), unescaped(escaped(F.col("text")))).collect():
        assert back == text
        assert not any(mark in safe for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>", "<|turn|>", "<|says|>", "<|done|>"))
    rows = [(k, 0, "assistant", text) for k, text in enumerate(texts)]
    got = read_back(spark.createDataFrame(rows, TURNS))
    assert all(got[k] == ([("assistant", text)], [text]) for k, _, _, text in rows)


def test_extra_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", 3, {"a": 1})], TURNS + ", messages long, prompt map<string,int>")
    assert read_back(rows) == {1: ([("user", "Hi.")], [])}
    assert read_back(spark.createDataFrame([(1, "x")], "conv_id long, other string")) == {1: ([], [])}
    assert formatted_chats(spark.createDataFrame([], TURNS)).count() == 0


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the best repair, from all edits of all turns."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    best = {"": (0, "")}

    def offer(known, state, cost, edits):
        if state is not None and (cost, edits) < known.get(state, (10**9, "")):
            known[state] = cost, edits

    def with_inserts(known):
        for _ in range(4):
            for state, (cost, edits) in list(known.items()):
                for letter in "ua":
                    offer(known, follows.get((state, letter)), cost + 5, edits + "I")
        return known

    for letter, fault in turns:
        after = {}
        for state, (cost, edits) in with_inserts(best).items():
            offer(after, state, cost + 2, edits + "D")
            if fault in (None, "truncated"):
                price = 5 if fault else 0
                offer(after, follows.get((state, letter)), cost + price, edits + "K")
                for given in "ua":
                    offer(after, follows.get((state, given)), cost + price + 1, edits + "R")
        best = after
    best = with_inserts(best)
    return min(best[state] for state in ("", "a") if state in best)


def test_repairs_are_the_cheapest():
    draw, parser = random.Random(1), RoleParser()
    for _ in range(1500):
        letters, faults = draw.choice(["suat", "ua", "uas", "u"]), draw.choice([[None], [None, None, "blank", "truncated"]])
        turns = [(draw.choice(letters), draw.choice(faults)) for _ in range(draw.choice([0, 1, 2, 4, 9, 90]))]
        repair, edits = Repair(parser), []
        for letter, fault in turns:
            edits += repair.read(letter, fault, ())
        edits += repair.end()
        assert (sum(move.edits.count("I") for move, _ in edits) <= len(turns) + 2)
        assert "".join(move.edits for move, _ in edits) == cheapest(turns)[1]


def test_a_long_conversation_leaves_little_waiting():
    draw, repair = random.Random(2), Repair(RoleParser())
    for _ in range(5000):
        list(repair.read(draw.choice("suax"), draw.choice([None, "blank", "truncated"]), ()))
        assert repair.waiting < 1000


def test_repaired_turns_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Why?"), (1, 1, "assistant", "So."), (1, 1, "assistant", "So."), (1, 4, "user", "Thanks"),
        (2, None, None, None), (3, 5, "assistant", "Yes. \n"), (4, 0, "system", "Be kind."), (4, 1, "user", "Hi!"),
    ]
    turns = spark.createDataFrame([(*row, 0, "x") for row in rows], TURNS + ", place long, edit string")
    got = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: (r["conv_id"], r["place"])):
        got.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"], r["fault"], r["gap"], r["illegal"]))
    assert got[1] == [
        ("K", "user", "Why?", None, 0, False), ("K", "assistant", "So.", None, 0, False),
        ("D", "assistant", "So.", "duplicate", 0, True), ("D", "user", "Thanks", "truncated", 2, False),
    ]
    assert [edit[0] for edit in got[2] + got[3]] == ["D", "D"] and got[2][0][3] == "blank"
    assert [edit[:2] for edit in got[4]] == [("R", "user"), ("R", "assistant")]
    digests = {r["conv_id"]: r for r in jobs.repair_digests(turns).collect()}
    assert digests[1][1:8] == (2, 0, 1, 1, 1, 4, "KKDD")
    assert repaired_turns(turns.limit(0)).count() == 0


@pytest.mark.parametrize("price", [0, 1])
def test_truncated_turns_are_kept_at_low_prices(price):
    from contrail.llm.conversation_repair import Prices

    repair = Repair(RoleParser(Prices(truncated=price)))
    edits = [*repair.read("u", "truncated", ()), *repair.read("a", "truncated", ()), *repair.end()]
    assert "".join(move.edits for move, _ in edits) == "KK"
