"""Near duplicates, embeddings, pages, archives and token files against brute force and round trips."""

from __future__ import annotations

import hashlib
import io
import random
import struct
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (
    embedding_forest,
    jobs,
    main_text,
    near_duplicates,
    page_layouts,
    page_tree,
    shingles,
    token_files,
    web_archive,
)
from ledgerlens.llm.components import components


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(3, 3), (None, 2), (200, 5), (200, 5)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(6, 90), 200)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shingles_match_a_plain_count():
    texts = ["a b c d e f", "", None, "x y", "  a b\nc\td e f  ", "é ü ñ a b c"]
    hashes, bounds = shingles.shingle_hashes(pa.array(texts))
    assert np.diff(bounds).tolist() == [2, 0, 0, 1, 2, 2]
    assert hashes[bounds[0] : bounds[1]].tolist() == hashes[bounds[4] : bounds[5]].tolist()
    elements = shingles.occurrences(*shingles.shingle_hashes(pa.array(["a " * 9])))
    assert len(set(elements[:, 0].tolist())) == 5 and len(set(elements[:, 1].tolist())) == 1


def test_word_hashes_do_not_depend_on_segments(monkeypatch):
    rng = random.Random(9)
    texts = pa.array([" ".join(words(rng, 500)), "z" * 5000 + " end", ""])
    whole = shingles.word_hashes(texts)
    monkeypatch.setattr(shingles, "SEGMENT", 64)
    parts = shingles.word_hashes(texts)
    assert (whole[0] == parts[0]).all() and whole[1].tolist() == parts[1].tolist() == [0, 500, 502, 502]


def test_draws_agree_as_often_as_the_weighted_similarity():
    rng = random.Random(3)
    base = words(rng, 300)
    other = base[:240] + words(rng, 60)
    cells = 1 + np.random.default_rng(1).random(1 << near_duplicates.SKETCH_BITS).astype(np.float32)
    texts = pa.array([" ".join(base), " ".join(other)])
    draws = near_duplicates.Sampler(cells, 4000).sample(texts)
    elements, weights, bounds = near_duplicates.weigh(texts, cells)
    a, b = (dict(zip(elements[i:j].tolist(), weights[i:j].tolist(), strict=True)) for i, j in zip(bounds[:-1], bounds[1:], strict=True))
    exact = sum(min(a.get(k, 0), b.get(k, 0)) for k in a | b) / sum(max(a.get(k, 0), b.get(k, 0)) for k in a | b)
    assert (draws[0] == draws[1]).mean() == pytest.approx(exact, abs=0.04)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    docs = [None, "", "  ", "one two", "one two", None]
    for group in range(40):
        base = words(rng, rng.choice((30, 120, 400)))
        for _ in range(rng.choice((1, 2, 5))):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice((0, 0.004, 0.01, 0.1)))):
                copy[rng.randrange(len(copy))] = "edited"
            docs.append(" ".join(copy))
    order = list(range(len(docs)))
    rng.shuffle(order)
    texts = {i: docs[k] or "" for i, k in enumerate(order)}
    df = spark.createDataFrame([(i, t or None, "x") for i, t in texts.items()], "doc_id long, text string, band string")
    rows = near_duplicates.find_near_duplicates(df).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    got = {r.doc_id: r.component_id for r in rows}

    def bag(text):
        w = text.split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    bags = {i: bag(t) for i, t in texts.items()}
    similar = lambda a, b: sum((bags[a] & bags[b]).values()) / max(1, sum((bags[a] | bags[b]).values()))
    for a in texts:
        for b in texts:
            if a < b:
                if texts[a] == texts[b] or similar(a, b) >= 0.85:
                    assert got[a] == got[b], (a, b, similar(a, b))
    for i, component in got.items():
        assert component <= i
        if component != i:
            assert any(j != i and got[j] == component and (texts[i] == texts[j] or similar(i, j) >= 0.75) for j in texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", 8)
    rng = random.Random(7)
    base = words(rng, 300)
    rows = []
    for i in range(60):
        copy = list(base)
        copy[rng.randrange(300)] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_open_pairs_of_a_large_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_TEXTS", 6)
    rng = random.Random(5)
    group = {i: rng.choice((0, 0, 0, 1, 2, i)) for i in range(40)} | {0: 0, 1: 1, 2: 2}
    root = {i: rng.choice((g, i)) for i, g in group.items()}
    found = spark.createDataFrame([(9, i, root[i]) for i in group], "bucket long, doc_id long, root long")
    linked = spark.createDataFrame([(i, g) for i, g in group.items() if rng.random() < 0.9 or g != i], "node long, component long")
    parts = {}
    for r in near_duplicates.unsettled_parts(found, linked).collect():
        parts.setdefault(r.part, set()).add(r.doc_id)
    met = {(a, b) for part in parts.values() for a in part for b in part}
    for a in group:
        for b in group:
            if group[a] != group[b] and (root[a] != a or root[b] != b):
                assert (a, b) in met
    assert len(parts) > 10 and max(map(len, parts.values())) < 20


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_forest, "LEAF_ROWS", 60)
    monkeypatch.setattr(embedding_forest, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[100:240] = vectors[0] + 0.12 * rng.normal(size=(140, 16))
    vectors[240:260] = vectors[1]
    vectors[260:400] = vectors[260:400] * 0.2 + vectors[400:540]
    rows = [(i, v.tolist(), i % 7 // 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(600 + i, v, 0) for i, v in enumerate(odd)] + [(700, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_forest.link_embeddings(df).collect()}
    assert sorted(got) == sorted(r[0] for r in rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:600]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(600))
    assert 0.99 * near.sum() <= found <= near.sum()
    component = np.arange(600)
    while True:
        least = np.minimum(component, np.where(near, component[None], 10**6).min(axis=1))
        if (least == component).all():
            break
        component = least
    assert np.mean([got[i].component_id == component[i] for i in range(600)]) > 0.99
    assert [got[600 + i].n_links for i in range(8)] == [0] * 6 + [1, 1] and got[607].component_id == 606
    assert got[700].n_links == 0 and got[700].kept


def test_deep_trees_keep_dense_groups_together():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:6000] = vectors[0] + 0.034 * rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = embedding_forest.fit_forest(vectors, 2_000_000, 0.93)
    assert len(forest[0].cuts) == 11
    a, b = np.nonzero(np.triu((near := vectors[:1000] @ vectors[:1000].T) >= 0.93, 1) & (near < 0.94))
    assert len(a) > 1000
    met = np.zeros(len(a), bool)
    for tree in forest:
        rows, leaves = tree.leaves(vectors)
        assert len(rows) < 8 * len(vectors)
        held = [set() for _ in range(1000)]
        for row, leaf in zip(rows[rows < 1000].tolist(), leaves[rows < 1000].tolist(), strict=True):
            held[row].add(leaf)
        met |= [not held[i].isdisjoint(held[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
    assert met.mean() >= 0.99


def test_main_text_on_unseen_layouts():
    import pickle

    model = pickle.loads(main_text.fitted_model())
    right = 0
    for seed in range(50_000, 50_150):
        page = page_layouts.labelled_page(seed, main_text.MARK)
        runs = page_tree.parse(page)[1]
        expected = "\n".join(r for r in runs if main_text.MARK in r)
        right += main_text.extract([page], model)[0] == expected
    assert right >= 0.9 * 150


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One  two\n three<br>four<p>five <b>six</p></article>"
    page = f"<html><body><nav><ul><li><a href='/x'>Menu</a><li><a>More</a></ul></nav>{article}<footer>foot</footer>"
    rows = [(1, page), (2, None), (3, ""), (4, "<"), (5, "<!-- only"), (6, "<script>var a = '<p>x</p>';")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r[0]: r[1] for r in df.select("page_id", main_text.main_text("html")).collect()}
    assert got[1] == "A & B\nOne two three four\nfive six"
    assert [got[i] for i in (2, 3, 5, 6)] == [""] * 4


def test_stray_quotes_stay_inside_their_tag():
    """Deliberately sloppy markup that browsers accept."""
    for tag in ('<p title="5" tall">', "<p class=it's>", '<p title = "a > b">', "<p a='>' b>"):
        tokens = [m.group(0) for m in page_tree._TAG.finditer(f"<div>{tag}Second.</p></div>")]
        assert tokens == ["<div>", tag, "</p>", "</div>"]


def test_self_closed_svg_hides_nothing():
    for svg in ("<svg/>", "<svg class='icon' />", '<SVG viewBox="0 0 9 9"/>', "<svg><title>icon</title><path/></svg>"):
        page = f"<p>one {svg}two</p><p>three</p><svg><text>hidden</text></svg><p>four</p>"
        assert page_tree.parse(page)[1] == ["one two", "three", "four"], svg
    assert page_tree.parse("<p>one<script/>two</script><p>three")[1] == ["one", "three"]


def test_answers_never_contradict_their_ancestors():
    nodes = page_tree.parse("<div><section><p>a</p><p>b</p></section><aside><p>c</p></aside></div>")[0]
    odds = np.array([1.0, 1.0, 2.0, 3.0, -1.0, -9.0, 2.0])
    assert main_text.decide(nodes, odds) == [True, True, True, True, False, False, False]


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pages"))
    long, short = "<p>" + "long é " * 30, "<p>short"
    html = [long, short, None, "", long, short, "other " * 40, long]
    rows = [(i, None if i == 3 else f"http://a.example/é {i}\r\n", h, "x") for i, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string, original string").write.parquet(f"{path}/pages.parquet")
    return path, {r[0]: r for r in rows}


def test_archives_give_back_every_page(spark, pages):
    path, rows = pages
    got = {r.page_id: r for r in jobs.archive_records(spark, path).collect()}
    assert sorted(got) == sorted(rows)
    for i, row in got.items():
        payload = (rows[i][2] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {4: 0, 7: 0}
    marked = web_archive.mark_revisits(spark.read.parquet(f"{path}/pages.parquet"))
    records = {r.page_id: r for r in web_archive.read_archives(*web_archive.write_archives(marked)).collect()}
    assert all(records[i].url == rows[i][1] for i in rows)
    assert all(bytes(records[i].payload) == (rows[i][2] or "").encode() for i in rows if i not in (4, 7))


class Opened(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_package_reader_handles_zip64_comments_and_packed_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open(zipfile.ZipInfo("big"), "w", force_zip64=True) as member:
            member.write(b"0123456789" * 10)
        package.writestr("packed", "a" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"some comment"
    reader = web_archive.Package(Opened(out.getvalue()))
    assert reader.read("big", 5, 10) == b"5678901234" and "packed" not in reader.members
    # The same file with a ZIP64 directory: sizes and offsets moved to 64-bit fields.
    data = b"PK\x03\x04" + struct.pack("<5H3I2H", 45, 0, 0, 0, 0, 0, 5, 5, 1, 0) + b"m" + b"hello"
    extra = struct.pack("<2H3Q", 1, 24, 5, 5, 0)
    entry = b"PK\x01\x02" + struct.pack("<6H3I5H2I", 45, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, 1, len(extra), 0, 0, 0, 0, 2**32 - 1)
    entry += b"m" + extra
    end64 = b"PK\x06\x06" + struct.pack("<Q2H2I4Q", 44, 45, 45, 0, 0, 1, 1, len(entry), len(data))
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, len(data) + len(entry), 1)
    end = b"PK\x05\x06" + struct.pack("<4H2IH", 0, 0, 2**16 - 1, 2**16 - 1, 2**32 - 1, 2**32 - 1, 0)
    assert web_archive.Package(Opened(data + entry + end64 + locator + end)).read("m") == b"hello"


def test_grammar_files_decode_anywhere():
    rng = np.random.default_rng(4)
    phrase = rng.integers(0, 900, 50)
    tokens = np.concatenate([phrase if rng.random() < 0.7 else rng.integers(0, 900, 30) for _ in range(400)] + [np.zeros(99, int)])
    data = token_files.pack([7], [len(tokens)], tokens.astype(np.uint32), 1000)
    assert len(data) < 0.5 * 2 * len(tokens)
    opened = token_files.TokenFile(data)
    whole = tokens.astype("<u4").tobytes()
    assert opened.read(0, len(tokens)) == whole
    for a, b in rng.integers(0, len(tokens) + 1, (200, 2)).tolist():
        assert opened.read(a, b) == whole[4 * a : 4 * b]
    assert token_files.TokenFile(token_files.pack([1], [1], np.array([1], np.uint32), 1000)).read(0, 1) == b"\x01\0\0\0"


def test_token_files_hold_all_ids_in_order(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    texts = ["Hello, World! it's", "Été's !'s a²b½ x_1y ÀÉ,ß.Ǆ İi ŉ SS''LL", None, "", "ΣΑΣ ΟΔΟΣ. É é  x\x1cy\x85z <|endoftext|> 12 34", "a ́b " * 50] * 9
    rows = [(3 * i, t, 5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    start = 0
    got = {r.doc_id: r for r in jobs.token_file_digests(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(packed)), text
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    for name, columns in (
        ("documents", "doc_id long, text string"),
        ("pages", "page_id long, url string, html string"),
        ("embeddings", "vec_id long, embedding array<float>, label int"),
    ):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.near_duplicates, jobs.token_file_digests, jobs.archive_records, jobs.main_texts, jobs.embedding_duplicates):
        assert job(spark, str(tmp_path)).count() == 0
