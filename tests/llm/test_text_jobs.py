"""Text operators against brute-force versions and exact round trips. All rows are made up for the tests."""

import gzip
import hashlib
import re
import time
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import chat, components, decontamination, embeddings, minhash, mixing, personal_data, quality, token_files, toxicity, web_archive
from starloom.llm.storage import Scratch

DOCS = "doc_id long, text string, source string, root string, n long"


def docs_of(spark, texts, source="s"):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, source, "clash", 1) for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=400):
    return [f"w{x}" for x in rng.integers(0, vocabulary, n)]


def roots_of(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (2, 1), (2, 1), (300, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark))
    expected = roots_of({x for link in links for x in link}, links)
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in expected.items() if n != r}
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark)).count() == 0


@pytest.mark.parametrize("block", [500, 7])
def test_near_duplicates_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    texts = [None, "", " \t", "One two", "one TWO", "one  two three", "É a b c d", "é a b c d"]
    for _ in range(6):  # groups of near copies, some beyond the threshold
        base = words(rng, 120)
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for at in rng.integers(0, 120, edits):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    letter = words(rng, 100)
    for size in rng.integers(10, 16, 40):  # form letters, most of them a little too different
        texts.append(" ".join(letter + words(rng, size, 5_000)))
    texts.append(" ".join(words(rng, 30_000)))
    rule = minhash.NearDuplicateRule(width=4, block=block)
    found = {r.doc_id: r for r in minhash.near_duplicates(docs_of(spark, texts), rule).collect()}

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = roots_of(range(len(texts)), links)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_confirming_links_stores_less_than_the_texts(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = [" ".join(words(rng, 2_000)) for _ in range(40)]  # made up for the test
    sizes, save = {}, Scratch.save

    def measured(scratch, frame, name):
        table = save(scratch, frame, name)
        sizes[name] = sum(f.stat().st_size for f in Path(f"{scratch.root}/{name}".removeprefix("file:")).glob("*.parquet"))
        return table

    monkeypatch.setattr(Scratch, "save", measured)
    pairs = spark.createDataFrame([(i, i + 40) for i in range(40)] + [(0, 1)], "a long, b long")
    links = minhash.confirmed_links(pairs, docs_of(spark, texts + texts), minhash.NearDuplicateRule(), Scratch(spark), "all")
    assert sorted(links.collect()) == [(i, i + 40) for i in range(40)]
    assert sum(sizes.values()) < sum(len(t) for t in texts + texts)


def test_odd_sketch_estimates_the_number_of_differing_samples():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**32, 192, dtype=np.uint32)
    b = a.copy()
    b[:30] = rng.integers(0, 2**32, 30, dtype=np.uint32)
    bits = sum(bin(int(x) & (2**64 - 1)).count("1") for x in minhash.odd_sketch(a) ^ minhash.odd_sketch(b))
    estimate = -minhash.SKETCH_BITS / 4 * np.log(1 - 2 * bits / minhash.SKETCH_BITS)
    assert abs(estimate - 30) < 8


def test_personal_data_equals_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    texts = [
        None, "", "a@b.com_c@d.com é😀 x@y.z.", "1.2.3.4.5.6.7.8 9.8-1.2.3.4 256.1.1.1 0255.1.1.1", "4111 1111 1111 1111 2",
        "4111-1111-1111-1111,4111111111111111 4111111111111112", "+1 (988) 555-2485 tel 988 555-2485", "+1+12345678901 5", "1" * 5000 + " " + "a" * 5000 + "@x.y",
    ]

    def valid(kind, hit):
        digits = re.sub(r"\D", "", hit)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {
            "email": True, "ip": kind == "ip" and max(map(int, hit.split("."))) <= 255, "phone": 10 <= len(digits) <= 15,
            "card": 14 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0,
        }[kind]

    found = personal_data.find_personal_data(docs_of(spark, texts))
    report = {r.doc_id: r for r in personal_data.span_report(found).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end()) for k, p in enumerate(plain.values()) for m in re.finditer(p, text or "") if valid(list(plain)[k], m[0]))
        told = ",".join(f"{list(plain)[k]}:{a}:{b}" for a, k, b in spans)
        assert report[i].base_sha256 == hashlib.sha256(told.encode()).hexdigest(), text
    clean = {r.doc_id: r.text for r in personal_data.redact(docs_of(spark, texts)).collect()}
    assert clean[0] is None and clean[2] == "[email][email] é😀 [email]." and clean[4] == texts[4]


def test_phone_numbers_grouped_in_twos(spark):
    docs = docs_of(spark, ["call +33 1 23 45 67 89 now", "+49 (30) 12-34-56"])  # made-up numbers
    assert [r.n_phone for r in personal_data.span_report(personal_data.find_personal_data(docs)).orderBy("doc_id").collect()] == [1, 1]
    assert [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()] == ["call [phone] now", "[phone]"]


def test_common_loose_forms_are_redacted(spark):
    # made-up addresses and numbers; most are written loosely
    strict = [f"mail ann{i}@host{i}.com or phone +1 (988) 555-{2000 + i}, card 4111 1111 1111 1111, ip 10.0.0.{i}" for i in range(60)]
    loose = [f"write to bob{i} (at) host (dot) com or phone 988 555-{3000 + i}, card 4111 1111 1111 1111 12/27" for i in range(200)]
    other = [f"buy {i} @ 4.50 with code 4111.1111.1111.1112 and part 088 555-{4000 + i}" for i in range(20)]
    clean = [r.text for r in personal_data.redact(docs_of(spark, [*strict, *loose, *other])).orderBy("doc_id").collect()]
    assert set(clean[60:260]) == {"write to [email] or phone [phone], card [card] 12/27"}
    assert clean[260:] == other


def test_context_decides_about_the_same_number(spark):
    # made-up numbers: phones follow "call", part numbers that no phone can have follow "part"
    rows = [f"please call +1 (988) 555-{2000 + i} today" for i in range(150)] + [f"use part 088 555-{4000 + i} here" for i in range(150)]
    asked = ["please call 988 555-7777 today", "use part 988 555-7777 here"]
    found = personal_data.find_personal_data(docs_of(spark, rows + asked)).where("doc_id >= 300").orderBy("doc_id").collect()
    assert [len(r.added) for r in found] == [1, 0]
    candidates = personal_data.candidate_spans(docs_of(spark, rows))
    model, _ = personal_data.train_span_model(personal_data._examples(candidates, personal_data._free_candidates(candidates)[1]))
    assert np.count_nonzero(model.featureImportances.toArray()) >= 2 and "sound" not in personal_data.FEATURES


def test_many_spans_in_one_text_take_linear_time(spark):
    text = "é a@b.co 😀 1.2.3.4 " * 6_000  # made up
    started = time.monotonic()
    clean = personal_data.redact(docs_of(spark, [text, "x"])).orderBy("doc_id").first().text
    assert clean == "é [email] 😀 [ip] " * 6_000 and time.monotonic() - started < 60


def test_toxicity_learns_words_and_knows_disguises(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join([*words(rng, 60), *(["grumfle"] if i % 4 == 0 else [])]) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs_of(spark, texts), labels)
    asked = [*texts[160:], None, "", "you 1d10t", "уou іdiоt", "put it in the trash can", "x " * 20_000]
    score = [r.score for r in toxicity.score_toxicity(docs_of(spark, asked), lexicon).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in score] == [i % 4 == 0 for i in range(160, 200)] + [False, False, True, True, False, False]


def test_scores_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    docs = docs_of(spark, ["an idiot", "a cat", None])
    assert [r.score >= 0.5 for r in toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, none)).orderBy("doc_id").collect()] == [True, False, False]
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, quality.train_quality(docs, none)).collect())


def test_quality_on_held_out_rows(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(words(rng, 80)) if i % 3 else "!! ".join(w.upper() for w in words(rng, 80)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    docs = docs_of(spark, texts)
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).where("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored]) > 0.95


def test_leaks_survive_edits_and_layout(spark):
    rng = np.random.default_rng(11)
    item = "".join(rng.choice(list("abcdefghijklmnop"), 240))
    edited = item[:60] + "zz" + item[61:]
    filler = " ".join(words(rng, 200))
    texts = [filler, f"{filler} {item} {filler}", f"{filler} {edited.upper()}", " ".join(re.findall(".{1,7}", item)), f"{filler} {item[:40]}", item[100:], None, ""]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "ab"), (8, item[::-1])], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 5), (2, 5), (3, 5), (5, 5)}
    blocks = decontamination.find_leaks(docs_of(spark, texts), benchmark, block_chars=250)
    assert {(r.doc_id, r.item_id) for r in blocks.collect()} == {(r.doc_id, r.item_id) for r in found}


def test_every_passage_of_a_window_is_a_leak():
    rng = np.random.default_rng(12)
    item, around = ("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n)) for n in (300, 400))
    index = decontamination.PassageIndex([(4, around[:50]), (5, item)], decontamination.LeakRule())
    for start in range(201):
        edited = list(item[start : start + 100])
        for i in range(6, 100, 12):  # eight letters, as many as may differ
            edited[i] = "0"
        for passage in (item[start : start + 100], "".join(edited)):
            found = decontamination.leaks_in(around[100:250] + passage + around[250:], index)
            assert set(found) == {5} and found[5][0] <= 150 + 16 and found[5][1] >= 250, start
        assert not decontamination.leaks_in(around[100:250] + item[start : start + 80] + around[250:], index)


def test_shared_instructions_and_repeats_take_linear_time():
    rng = np.random.default_rng(13)
    head, *tails = ("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 150)) for _ in range(401))
    index = decontamination.PassageIndex([(i, head + t) for i, t in enumerate(tails)], decontamination.LeakRule())
    start = time.monotonic()
    assert set(decontamination.leaks_in(head + "some more text", index)) == set(range(400))
    for unit in ("a", "ha", "twenty words or more, "):
        index = decontamination.PassageIndex([(1, unit * (40_000 // len(unit)))], decontamination.LeakRule())
        assert set(decontamination.leaks_in("before " + unit * (40_000 // len(unit)), index)) == {1}
    assert time.monotonic() - start < 30


def test_an_item_that_begins_within_repeats_is_found():
    rng = np.random.default_rng(14)
    tail = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 40))
    for unit in ("a", "haha", "say it again and again"):
        for skip in range(len(unit)):
            item = (unit * 3)[skip:] + tail
            index = decontamination.PassageIndex([(1, item)], decontamination.LeakRule())
            assert set(decontamination.leaks_in("before " + unit * 50 + tail + " after", index)) == {1}, (unit, skip)


def test_items_shorter_than_a_qgram_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Yes, 42"), (2, "?!"), (3, None)], "item_id long, text string")
    texts = ["so: YES 42!", "yes 421", "eyes 42", "yes", None, ""]
    found = decontamination.find_leaks(docs_of(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.start, r.stop, r.edits) for r in found] == [(0, 1, 4, 10, 0)]


def test_banded_alignment_equals_full_table():
    rng = np.random.default_rng(2)
    for _ in range(20):
        pattern, text = (rng.integers(0, 3, n).astype(np.uint32) for n in (12, 30))
        row = np.zeros(31, int)
        for i, char in enumerate(pattern):
            following = np.full(31, i + 1)
            for j in range(30):
                following[j + 1] = min(row[j] + (text[j] != char), row[j + 1] + 1, following[j] + 1)
            row = following
        assert decontamination.banded_edits(pattern, text, -12, 54) == row.min()


def test_chat_round_trip(spark):
    # made-up turns that hold the template's own control strings
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> <\\/s></s>"), (2, 1, "tool]", "[TURN:x] "), (2, None, None, None),
        (3, 0, "assistant", ""), (4, 0, "system", "a"), (4, 1, "user", "b "), (4, 2, "assistant", " c"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    back = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in (1, 2, 3, 4):
        told = sorted((-1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        assert [(t.role, t.text) for t in back[conv].turns] == [t[1:] for t in told]
        assert back[conv].trained == "".join(t[2] for t in told if t[1] == "assistant")
    assert {c: r.valid for c, r in back.items()} == {1: True, 2: False, 3: False, 4: True}
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, "a b " * (i % 7), None if i % 10 == 0 else f"s{i % 4}", "", 1) for i in range(2000)] + [(9999, None, "empty", "", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs).collect()
    sizes, targets, taken = {}, {}, {}
    for r in mixed:
        sizes[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 3 * r.size and r.size == 2 * (r.doc_id % 7) * (r.doc_id != 9999)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, want, open_ = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, set(order)
    while True:  # share, stop what is above three times its size, share again
        left = sum(sizes.values()) - sum(want.values())
        shares = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s for s in open_ if shares[s] > 3 * sizes[s]}
        if not above:
            break
        want |= {s: 3 * sizes[s] for s in above}
        open_ -= above
    assert targets == pytest.approx(want | shares)
    assert all(abs(taken[s] - targets[s]) <= 12 for s in order)
    copies = mixing.repeat_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in copies} == {r.doc_id: r.copies for r in mixed if r.copies}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.standard_normal(16) for _ in range(300)]
    vectors += [vectors[i % 5] + 0.08 * rng.standard_normal(16) for i in range(150)] + [vectors[0]] * 20
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0], []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame, embeddings.NeighbourSearch(block=16)).collect()}
    unit = [v / np.linalg.norm(v) for v in vectors]
    links = [(a, b) for a, b in combinations(range(len(unit)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    root = roots_of([r[0] for r in rows], links)
    for i in root:
        assert (found[i].n_links, found[i].component_id) == (sum(i in link for link in links), root[i])


def test_large_groups_of_near_copies_join(spark):
    rng = np.random.default_rng(8)
    axes = np.linalg.qr(rng.standard_normal((256, 2)))[0].T
    centres = [axes[0], 0.95 * axes[0] + np.sqrt(1 - 0.95**2) * axes[1], -axes[1]]
    vectors = [c + rng.standard_normal(256) * 0.1 / 16 for c in centres for _ in range(80)]  # 0.99 inside, 0.94 between the first two
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(rows, embeddings.NeighbourSearch(block=32)).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()
    assert [r.component_id for r in found] == [0] * 160 + [160] * 80
    with pytest.raises(RuntimeError):
        embeddings.near_duplicate_vectors(rows.limit(4), embeddings.NeighbourSearch(recall=1.1))


def test_token_documents_across_blocks(spark, tmp_path):
    lengths = {"a": [3, 0, 500, 1], "b": [], "c": [40]}
    for name, sizes in lengths.items():
        tokens = [t for n in sizes for t in [7] * n + [2]]
        (tmp_path / f"{name} x.bin").write_bytes(np.array(tokens[: -1 if name == "c" else None], "<u2").tobytes())
    files = token_files.token_files(spark, str(tmp_path))
    found = token_files.document_lengths(files, separator=2, block_bytes=64).orderBy("path", "document").collect()
    assert [(r.path[-7], r.document, r.n_tokens, r.ended) for r in found] == [
        (name, i, n, name != "c") for name, sizes in lengths.items() for i, n in enumerate(sizes)
    ]
    assert [r.first_token for r in found][:4] == [0, 4, 5, 506]


def test_web_records_link_to_their_response(spark):
    page = b"<html><script>var t='</p>';</script><p>Caf&eacute; <b>au</b> lait<!-- x --><p>two</html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=nonsense\r\n\r\n" + page
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n"
    other = b"WARC/1.1\r\nWARC-Type: request\r\n\r\n"
    rows = spark.createDataFrame([(bytearray(head.encode() + http + b"\r\n\r\n"),), (None,), (bytearray(other),)], "record binary")
    metadata, conversion = web_archive.derive_records(rows).orderBy(F.desc("record_type")).collect()
    assert conversion.text == "Café au lait\ntwo" and conversion.refers_to == metadata.refers_to == "<urn:uuid:1>"
    assert "source-payload-digest: sha1:ABC" in metadata.text and conversion.record_id in metadata.text
    _, headers, body = web_archive.split_headers(bytes(conversion.record))
    assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and body[: int(headers["Content-Length"])].decode() == conversion.text


def test_web_records_as_servers_send_them(spark):
    # made-up responses: lower-case and repeated headers, a chunked gzip body, a length that is no number
    packed = gzip.compress("<p>Grüße</p>".encode())
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html; charset=utf-8\r\nset-cookie: a\r\nSet-Cookie: b\r\ntransfer-encoding: chunked\r\ncontent-encoding: gzip\r\n\r\n"
    head = b"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:uuid:2>\r\ncontent-length: many\r\n\r\n"
    metadata, conversion = web_archive.derive_records(spark.createDataFrame([(bytearray(head + http + chunks),)], "record binary")).orderBy(F.desc("record_type")).collect()
    assert conversion.text == "Grüße" and conversion.refers_to == "<urn:uuid:2>"
    assert "source-set-cookie: a\r\nsource-set-cookie: b\r\n" in metadata.text


def test_hostile_texts_take_linear_time():
    started = time.monotonic()
    assert web_archive.plain_text("<a" * 200_000) == "<a" * 200_000  # tags that never end
    assert web_archive.plain_text("x<script>" + "</script " * 50_000) == "x"
    machine = toxicity.Lexicon().automaton()
    many = toxicity.fold("idiot trash can " * 20_000)
    assert toxicity.density(many, machine) == pytest.approx(3 * 20_000 / np.log2(2 + many.count(" ") / 50))
    assert time.monotonic() - started < 20


def test_empty_tables(spark):
    none = docs_of(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert minhash.near_duplicates(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontamination.find_leaks(docs_of(spark, ["x"]), benchmark).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
