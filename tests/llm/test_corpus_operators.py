"""Mixing, sharding, packing, models and main text, on small made-up corpora."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.language import ProfileParams, languages
from contrail.llm.labelled_pages import PAGES
from contrail.llm.main_text import MainTextModel, Tree, main_texts
from contrail.llm.mixing import mix, mixed
from contrail.llm.packing import PackParams, packed
from contrail.llm.preference import quality_scores
from contrail.llm.sharding import sharded

SCHEMA = "doc_id long, text string, lang string, source string, copies long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SYLLABLES = {"aa": "the ing er on an th".split(), "bb": "ung sch keit der ein zu".split()}


def corpus(n=150) -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for i in range(n):
        lang = "bb" if i % 3 == 0 else "aa"
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(20, 200))]
        rows.append((i, " ".join(words) + ("### $$$ " * 40 if i % 4 == 1 else "."), lang, f"s{i % 4}" if i % 9 else None, 1))
    odd = [None, "", "12 34 !", rows[4][1], rows[4][1], "Don't <|endoftext|> É. ü,"]
    return rows + [(n + k, text, None, "s9", 1) for k, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(2)


def test_mix_follows_targets(docs):
    rows = mixed(docs).collect()
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, (5, 2, 1) * 2))
    size = {s: sum(r["size"] for r in own) for s, own in by_source.items()}
    target, left, open_sources = {}, sum(size.values()), set(order)
    while open_sources:  # shares the excess until no source is above its ceiling
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 3 * size[s]}
        for s in full or open_sources:
            target[s] = 3 * size[s] if full else weights[s] * level
        left -= sum(3 * size[s] for s in full)
        open_sources = open_sources - full if full else set()
    for s, own in by_source.items():
        assert own[0]["target"] == pytest.approx(target[s])
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=max(r["size"] for r in own))
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(tuple, mixed(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mix(docs).count() == sum(r["copies"] for r in rows) and mix(docs).columns == docs.columns


def test_shards_are_balanced_and_keep_equal_texts_together(docs):
    rows = sharded(docs, shards=5, per_bucket=40).collect()
    sizes, shard_of, text = np.zeros(5), {}, {r[0]: r[1] or "" for r in corpus()}
    for r in rows:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 8
        assert shard_of.setdefault(text[r["doc_id"]], r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
    assert len(rows) == len(text) and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_packed_pieces_give_every_document_back(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packed(docs, TOKENIZER, PackParams(window=64, shard_tokens=5_000)).collect()
    for doc_id, text, *_ in corpus():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    fill = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill.get(p["sequence_id"], 0)
        fill[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(fill.values()) == 64 and sum(f < 64 for f in fill.values()) <= 2


def test_related_documents_of_far_partitions_share_windows(spark):
    """Ten subjects with made-up words of their own, each spread over all partitions."""
    draw = random.Random(3)
    subjects = [["".join(draw.choices("bdfgklmnprstvz", k=1)) + s + e for s in "aeiou" for e in (f"x{k}q", f"k{k}w")] for k in "abcdefghij"]
    common = SYLLABLES["aa"]
    rows = [(i, " ".join(draw.choices(subjects[i % 10], k=12) + draw.choices(common, k=20))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id")
    windows = {}
    for p in packed(docs, TOKENIZER, PackParams(window=512)).collect():
        windows.setdefault(p["sequence_id"], set()).add(p["doc_id"] % 10)
    assert sum(map(len, windows.values())) <= 2.5 * len(windows)


def test_held_out_documents_get_their_language(docs):
    got = {r["doc_id"]: r for r in languages(docs, F.col("doc_id") % 4 != 2, ProfileParams(length=50)).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, *_ in corpus() if lang and i % 4 == 2)
    assert [got[i]["lang_pred"] for i in (150, 151, 152)] == ["und"] * 3


def test_held_out_documents_get_their_quality(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 4 != 1)) for i in range(150)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_scores(docs, labels, F.col("doc_id") % 5 != 2).collect()}
    held = [i for i in range(150) if i % 5 == 2]
    assert sum(got[i]["predicted"] == int(i % 4 != 1) for i in held) >= 0.9 * len(held)
    assert len(got) == 156 and all(0 <= r["score"] <= 1 for r in got.values())


def test_main_text_of_pages(spark):
    pages = [
        (1, "u", "<html><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p><b>One <i>t</i>wo<br><p>three"
         "<script>var t='</p>';</script></article><div class='comments'><p>I disagree.</p></div><footer>End</footer>"),
        (2, None, None), (3, "u", ""), (4, "u", "<<<>"),
    ]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B One two three" and got[2] == got[3] == "" and got[4] is not None


def test_nothing_below_forms_and_fallbacks_is_text():
    model = MainTextModel(PAGES)
    inside = "".join(f"<{t}><div><p>no <b>no</b></p></div></{t}>" for t in ("form", "noscript", "template", "svg"))
    article = f"<article><h1>Rain</h1><p>It rained all day in the hills.</p>{inside}<p>Then it stopped.</p></article>"
    assert model.text(f"<body>{article}</body>") == "Rain It rained all day in the hills. Then it stopped."
    assert model.text(f"<body><form>{article}</form></body>").startswith("Rain It rained")


def test_broken_markup_is_passed_over_once():
    for part in ("<a ", "<a '", "<a '>'", '<a b="', "<!", "<!--", "</", "<p>", "<x>", "</x>"):
        assert Tree(part * (200_000 // len(part))).tags[0] == "#page"  # takes hours if it starts anew at each tag


def test_marginals_equal_a_sum_over_all_states():
    model = MainTextModel(PAGES)
    tree = Tree("<div class=menu><a>Home</a></div><article><p>Some text.<b>More</b></p></article>")
    looks = [list(enumerate(look)) for look in tree.looks()]
    total, main = 0.0, np.zeros(len(looks))
    for states in itertools.product((0, 1), repeat=len(looks)):
        score = sum(model.unary.get(key, 0.0) for state, look in zip(states, looks) for key in look if state)
        score += sum(model.pair[states[parent]][state] for state, parent in zip(states[1:], tree.parents[1:]))
        total += np.exp(score)
        main += np.exp(score) * np.array(states)
    assert model.marginals(tree) == pytest.approx(list(main / total))


def test_empty_tables_give_empty_results(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert mixed(none).count() == sharded(none, 4).count() == packed(none, TOKENIZER).count() == 0
    assert languages(none, F.lit(True)).count() == quality_scores(none, labels, F.lit(True)).count() == 0
