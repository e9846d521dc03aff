"""Periodic runs against plain searches, on made-up texts."""

import random

from contrail.llm import jobs
from contrail.llm.periodic_runs import RunParams, lyndon_lengths, periodic_runs, runs_of


def plain_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    """Every stretch that agrees with itself ``period`` words on, as far as it goes."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end < len(words) and words[end] == words[end - period]:
                continue
            length = end - start
            inside = any(s <= start and end <= s + n and period % p == 0 for s, n, p in found)
            if length >= max(least, times * period) and not inside:
                found.append((start, length, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths():
    draw = random.Random(1)
    for _ in range(400):
        word = "".join(draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(0, 12)))
        for i, length in enumerate(lyndon_lengths(word)):
            lyndon = [j for j in range(i + 1, len(word) + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j))]
            assert i + length == max(lyndon)


def test_runs_of_sequences():
    draw = random.Random(2)
    for _ in range(400):
        words = draw.choices("abc"[: draw.randint(1, 3)], k=draw.randint(0, 40))
        words += words[-draw.randint(1, 5) :] * draw.randint(0, 7)
        assert runs_of(words) == plain_runs(words, 6, 4)
        assert runs_of(words, RunParams(least=3, times=3)) == plain_runs(words, 3, 3)


def test_runs_of_documents(spark):
    draw = random.Random(3)
    common = "the of and to in".split()
    texts = []
    for _ in range(30):
        words = draw.choices([*common, *(f"w{k}" for k in range(50))], k=200)
        at, period = draw.randrange(190), draw.randint(1, 12)
        texts.append(" ".join(words[:at] + words[at : at + period] * draw.randint(1, 9) + words[at:]))
    texts += [None, "", " \n", "la " * 7, "la " * 7, "\tno\x0bno\x0cno no\r\nno no no no no", "é ü " * 4000]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words[:100] if k == len(texts) - 1 else words, 6, 4)
        if k == len(texts) - 1:
            runs = [(0, 8000, 2)]
        assert [tuple(run) for run in got[k]["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[k]["collapsed"].encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)
    longest = {r["doc_id"]: r for r in jobs.run_digests(docs).collect()}
    assert longest[33][1:6] == (1, 0, 7, 1, 7000) and longest[30][1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0
