"""Cut texts, licence notices and the prefix trie against plain versions. All rows are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import fill_in_middle, license_scan, prefix_trie, scans
from starloom.llm.storage import Scratch

ODD_TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\nb\nc\n", "\n\n\n", "é😀\nü\n  x\r\ny", "has <S> in it", "<", "P>\nM>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("frame_chars", [3, 1 << 16])
def test_cut_texts_equal_plain_slices(spark, frame_chars):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab\né") for _ in range(rng.randint(1, 60))) for _ in range(60)] + ["long line\n" * 30_000 if frame_chars > 3 else "x\n"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    made = fill_in_middle.fill_in_middle(fill_in_middle.frame_texts(docs, frame_chars=frame_chars))
    digests = {r.doc_id: r for r in fill_in_middle.middle_digests(made).collect()}
    read = {r.doc_id: r for r in fill_in_middle.read_texts(made).collect()}
    forms = set()
    for i, text in enumerate(t or "" for t in texts):
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = sha(f"7:{i}")
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or "<S>" in text else "spm" if h[3] % 100 < 50 else "psm"
        expected = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        row = digests[i]
        assert (row.n, row.form, row.output_sha256, row.restored_sha256) == (len(units), form, sha(expected), sha(text)), text[:50]
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert (read[i].output, read[i].restored) == (expected, text)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"} and len(digests) == len(texts)
    assert fill_in_middle.middle_digests(fill_in_middle.fill_in_middle(fill_in_middle.frame_texts(docs.limit(0)))).count() == 0


def test_share_of_cut_texts_follows_the_rule(spark):
    docs = spark.createDataFrame([(i, "a\nb") for i in range(400)], "doc_id long, text string")
    rule = fill_in_middle.MiddleRule(percent=25, suffix_first=0)
    forms = fill_in_middle.fill_in_middle(fill_in_middle.frame_texts(docs, rule), rule).groupBy("form").count().collect()
    assert {r.form for r in forms} == {"plain", "psm"} and 60 < dict(map(tuple, forms))["psm"] < 140


def plain_notices(text):
    """All phrase places and all labels, by comparing every template with every block."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, phrases, labels, score = [], set(), set(), 0.0
    for t in license_scan.TEMPLATES:
        wording = t.text.split()
        width = 8
        while width < len(wording):
            width *= 2
        hits = [i for i in range(len(words)) if words[i : i + len(wording)] == wording]
        best = max([len(set(wording) & set(words[i : i + 2 * width])) / len(set(wording)) for i in range(0, len(words), width)], default=0)
        if t.phrase and hits:
            places += hits
            phrases.add(t.label)
        if hits if t.phrase else best * 100 >= 90 - 1e-9:
            labels.add(t.label)
            score = max(score, best)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(phrases)), ",".join(sorted(labels)), score


def test_license_notices_equal_all_comparisons(spark):
    rng = random.Random(2)
    vocabulary = sorted({w for t in license_scan.TEMPLATES for w in t.text.split()}) + ["other", "wörter", "2"]
    texts = [None, "", "...", "MIT", "Released under\nthe MIT License. Under the MIT-license!", "CC BY-NC 4.0 cc by nc", "under the K mit license", "Apache License, Version 2.0", "under theİmit license"]
    for t in license_scan.TEMPLATES:  # whole, shuffled, with a word less, far into a text
        words = t.text.split()
        texts += [t.text.upper(), " ".join(rng.sample(words, len(words))), " ".join(words[1:]), "filler " * rng.randint(1, 90) + t.text + " filler" * 5]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    texts += ["word " * 50_000 + "cc by nc " * 3_000, texts[4], texts[4]]
    docs = spark.createDataFrame([(min(i, len(texts) - 2), t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = [tuple(r) for r in license_scan.scan_licenses(docs).collect()]
    expected = [(min(i, len(texts) - 2), *plain_notices(t)) for i, t in enumerate(texts)]
    order = lambda rows: sorted(rows, key=str)
    assert order(found) == order(expected)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
    assert {tuple(r)[2:] for r in license_scan.scan_licenses(docs.limit(9), templates=()).collect()} == {(0, None, None, "", "", 0.0)}


def test_a_plan_without_python(spark):
    docs = spark.createDataFrame([(1, "under the mit license")], "doc_id long, text string")
    plan = license_scan.scan_licenses(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "MapIn" not in plan


def plain_trie(conversations):
    """conv_id -> list of (role, text); every figure by walking all prefixes."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = {}
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(node))))
        rows[min(members), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(members), sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha(ends),
        )
    return rows


@pytest.mark.parametrize("base", [4, 20_000])
def test_trie_equals_all_prefixes(spark, base):
    rng = random.Random(base)
    made = {c * 3: [(rng.choice(["user", "user", "a", ""]), rng.choice(["hi", "é", "", "x" * 9])) for _ in range(rng.randint(0, 6))] for c in range(70)}
    made |= {1000 + i: [("user", "same"), ("a", "same")] for i in range(40)} | {5000: [("user", str(i % 3)) for i in range(1500 if base > 4 else 5)]}
    rows = [(c, i, r or None, t or None, 7) for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    if base > 4:  # prefixes of the long conversation are too many for the plain version
        found = {(r.conv_id, r.depth): r for r in prefix_trie.prefix_trie(turns, every, base).collect()}
        assert found[5000, 1500].n_leaves == 1 and found[5000, 1500].parent_conv_id == 5000 and found[0, 0].n_convs == len(made)
        return
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.prefix_trie(turns, every, base).collect()}
    assert found == plain_trie(made)


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    one = prefix_trie.prefix_trie(turns, spark.createDataFrame([(8,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(5, 0, None, 2, 0, 1, 0, sha("5,8"))]


def test_turns_are_numbered_in_order(spark):
    rows = [(1, None, "b", "x"), (1, None, "a", None), (1, 5, None, "z"), (1, 5, None, "z"), (1, 2, "u", "y"), (2, 9, "u", "only")]
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = [(1, 0, "a", ""), (1, 1, "b", "x"), (1, 2, "u", "y"), (1, 3, "", "z"), (1, 4, "", "z"), (2, 0, "u", "only")]
    assert sorted(map(tuple, turns.collect())) == expected


def test_running_totals_cross_blocks(spark):
    rows = spark.range(5000).select(F.col("id").alias("at"), F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    found = scans.running(rows, "at", {"total": ("v", "sum"), "latest": ("v", "max")}, 5000).where("at in (3, 1023, 1024, 4999)").orderBy("at").collect()
    assert [(r.total, r.latest) for r in found] == [(sum(range(0, r.at + 1, 7)), r.at // 7 * 7) for r in found]


def test_ranks_of_a_shuffled_list(spark):
    order = list(range(1, 400))
    random.Random(5).shuffle(order)
    order = [0, *order]
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    assert {r.id: r["rank"] for r in scans.rank_list(links, 0, Scratch(spark), base=10).collect()} == {n: i for i, n in enumerate(order)}
