"""Text operators against brute force, on small made-up corpora with odd rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from contrail.llm.components import components
from contrail.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode, without_duplicates
from contrail.llm.mixing import mix
from contrail.llm.near_dedup import NearParams, in_blocks, near_duplicates, without_near_duplicates
from contrail.llm.quality_rules import quality_rules, without_rejected
from contrail.llm.repeated_passages import PASSAGE, without_repeated_passages
from contrail.llm.text_arrays import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, member long"


def corpus() -> list[tuple]:
    """Texts of random words with copies, near copies, a shared passage, and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 30, 80, 200]))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=25))
    texts += [texts[1], texts[1], texts[2], passage, f"x {passage} y", f"{texts[3]}\n{passage}", texts[5] + " Odd"]
    for _ in range(12):  # near copies, some of which are similar only to each other
        own = texts[6].split()
        for at in draw.sample(range(len(own)), max(1, len(own) // 20)):
            own[at] = draw.choice(words)
        texts.append(" ".join(own))
    texts += [None, "", " \n\t", "one", "one", "a\n\n b\nb\nb", "# $ % one two three", "word " * 300, "é" * 9000]
    return [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", 1, 2, 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def words_of(text):
    return (text or "").encode().split()


def test_golomb_code_round_trip():
    for n in (0, 1, 2, 500):
        values = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
        shift, code = golomb_encode(values, 2**63)
        assert (golomb_decode(len(values), shift, code) == values).all()


def test_exact_duplicates_keep_the_largest_id(docs):
    groups = {}
    for row in corpus():
        groups.setdefault(row[1] or "", []).append(row[0])
    got = {r["doc_id"]: r for r in exact_duplicates(docs, per_owner=10).collect()}
    assert len(got) == len(corpus())
    for text, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i])[1:] == want
    assert without_duplicates(docs.union(docs)).count() == len(groups)


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for row in corpus():
        words = words_of(row[1])
        words = [w.lower() for w in words]
        sets[row[0]] = {*zip(words, words[1:])} or {*words}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    got = near_duplicates(docs, NearParams(width=2, block=300)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == label
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}


def test_one_near_duplicate_stays_and_so_do_rows_without_id(spark):
    same = "one two three four five six seven eight"
    rows = [(2, same, "a"), (1, same, "b"), (None, same, "c"), (None, "", "d"), (3, None, "e"), (4, "nine", "f"), (4, "nine", "f")]
    got = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert sorted(r["label"] for r in got) == ["b", "c", "d", "e", "f"]


def test_probes_meet_all_members_in_small_blocks(spark):
    members = [(1, i, i, i % 4 > 0, 3) for i in range(400)] + [(2, 0, 0, True, 1), (2, 1, 1, False, 1), (3, 5, 5, True, 1), (3, 6, 6, True, 1)]
    cells = {}
    for r in in_blocks(spark.createDataFrame(members, "group long, member long, label long, probe boolean, size long"), 60).collect():
        cells.setdefault((r["group"], r["row"], r["column"]), []).append((r["member"], r["probe"]))
    assert max(map(len, cells.values())) < 100
    met = {(g, *sorted((a, b))) for (g, *_), own in cells.items() for a, probe in own if probe for b, _ in own if a != b}
    assert met == {
        (g, a, b) for g, a, _, p, _ in members for h, b, _, q, _ in members if g == h and a < b and (p or q)
    }


def test_no_text_is_lost_when_ids_are_missing_or_shared(spark):
    texts = [" ".join(f"{chr(97 + i)}{chr(97 + k)}" for k in range(20)) for i in range(6)]
    ids = [None, None, 7, 7, 7, 8]
    rows = [(i, t, "en", "web") for i, t in zip(ids, texts)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    junk = [(7, "too short", "en", "web"), (None, "short", "en", "web")]
    for operator, more in ((without_rejected, junk), (without_duplicates, rows[:3]), (without_near_duplicates, rows[2:4]), (mix, [])):
        assert sorted(r["text"] for r in operator(table(rows + more)).collect()) == texts, operator


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(31, 30), (30, 32), (32, 31), (40, 40)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 31: 30, 32: 30}


def test_repeated_passages_equal_brute_force(docs):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(corpus(), key=lambda r: r[0]):
        data = (text or "").encode()
        windows = [data[p : p + PASSAGE] for p in range(len(data) - PASSAGE + 1)]
        gone = bytearray(len(data))
        for p, window in enumerate(windows):
            if window in seen:
                gone[p : p + PASSAGE] = b"\1" * PASSAGE
        seen.update(windows)
        want[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    got = without_repeated_passages(docs, per_bucket=20_000).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in got)


def test_rule_counts_equal_brute_force(docs):
    got = {r["doc_id"]: r for r in quality_rules(docs).collect()}
    for doc_id, text, *_ in corpus():
        words = words_of(text)
        passages = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if passages[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
        row = got[doc_id]
        assert row["n_words"] == len(words) and row["n_repeat_words"] == len(covered)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_junk_does_not_raise_the_limits_of_its_group(spark):
    # Made-up adverts: two thirds of one source are copies of one, in the other source all differ.
    draw = random.Random(4)
    plain = [" ".join("".join(draw.choices("abcde", k=5)) for _ in range(30)) for _ in range(300)]
    rows = [(i, text, "en", "copies" if i % 2 else "varied") for i, text in enumerate(plain)]
    rows += [(1000 + i, "buy now $$$$ " + " ".join(f"{c}$$$$" for c in "abcdefghijkl"), "en", "copies") for i in range(300)]
    rows += [(2000 + i, " ".join(f"{w[:3]}$$$" for w in plain[i].split()), "en", "varied") for i in range(100)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows) and not any(r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if r["kept"]} == set(range(300))


def test_a_source_just_under_the_full_size_has_nearly_its_own_limits(spark):
    # Made-up texts: a small source of formulas in a language of plain prose.
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    rows = [(i, " ".join(words[(i * k) % 97] + "xy" for k in range(1, 21)), "en", "prose") for i in range(1, 400)]
    rows += [(1000 + i, f"n{i:03} " + " ".join(f"{w}$$" for w in words[:20]), "en", "formulas") for i in range(99)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sum(r["kept"] for r in got if r["doc_id"] >= 1000) == 99


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, near_duplicates, quality_rules, without_repeated_passages):
        assert operator(none).count() == 0


def test_stages_keep_columns_of_any_name(spark):
    names = ["row", "values", "kept", "copies", "taken", "rejected", "member", "_row", "_kept", "a.b"]
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(i, t, "en", "web", *range(len(names))) for i, t in enumerate([text, text, text + " more", text[::-1]])]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in names)
    docs = spark.createDataFrame(rows, schema)
    for stage, ids in ((without_rejected, [0, 1, 2, 3]), (without_duplicates, [1, 2, 3]), (without_near_duplicates, [0, 3]), (mix, [0, 1, 2, 3])):
        got = stage(docs)
        assert got.columns == docs.columns and sorted({r[0] for r in got.collect()}) == ids
        assert {tuple(r)[4:] for r in got.collect()} == {tuple(range(len(names)))}


def test_long_texts_are_hashed_in_pieces():
    draw = np.random.default_rng(4)
    data = draw.choice(np.frombuffer(b"abC \n", np.uint8), 5000)
    data[1000:1600] = ord("x")
    for starts in ([0, 5000], [0, 0, 10, 2500, 2501, 4999, 5000]):
        whole, cut = (word_hashes(data, np.array(starts), size=size) for size in (10_000, 100))
        assert (whole[0] == cut[0]).all() and (whole[1] == cut[1]).all()


def test_pipeline_runs_all_stages(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept, before = stage(spark, kept, small_folder), kept
        assert kept.columns == docs.columns
        assert kept.count() > 0 and kept.select("text").subtract(before.select("text")).count() == 0
    pieces = corpus_pipeline.run(spark, small_folder)
    assert pieces.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
