"""Benchmark passages, collocations and token alignment against plain recomputation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from ledgerlens.llm import collocations, fm_index, jobs, token_alignment

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words long, items string, count long, a string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    """Made-up texts: null, empty, spaces of all kinds, other scripts, repeats, very long words and texts."""
    draw = random.Random(5)
    words = ["the", "The", "of", "sea", "blue-green", "état", "niño", "漢字", "x1", "don't", "🎉"]
    prose = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    passage = "Call me what you like, but the tide turns at nine and nobody waits for it here."
    return [
        None,
        "",
        " ",
        "   \t\n ",
        " leading and trailing  ",
        "double  spaces and \n new lines\r\n\x0band\x0cothers , odd ;; marks ",
        "no break 　wide  em \u0085 next\x1f unit\x00nul",
        "▁marks ▁ alone ▁",
        "<s> </s> <unk> <|endoftext|> <0x41>",
        "é combined ﬁ ligature \U0001f468‍\U0001f469‍\U0001f467 family",
        "y" * 30000,
        "the blue sea " * 4000,
        passage,
        "Before. " + passage.upper() + " After it, more words follow.",
        "tide turns at nine and nobody waits for it " * 2,
        *prose,
        *prose[:20],
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("phrases"))
    rows = [(i, t, [None, "en", "fr"][i % 3], "s", -1, "x", 7, "y") for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [
        (1, "Call me what you like, but the tide turns at nine and nobody waits for it here."),
        (2, "tide turns at nine and nobody waits for it"),
        (3, "tide turns at nine and nobody waits for it"),
        (10, "No such words, anywhere: zebra quagga okapi tapir."),
        (4, None),
        (5, " ... "),
        (6, "漢字"),
        (7, "the blue sea the blue sea the blue sea the blue sea the blue sea"),
    ]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for job in (jobs.benchmark_passages, jobs.collocated_phrases, jobs.aligned_tokens):
        assert job(spark, str(tmp_path)).count() == 0


def test_no_benchmark_leaves_all_documents_clean(spark, folder, tmp_path, documents):
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.benchmark_passages(spark, str(tmp_path))
    assert found.where("not contaminated and n_hit = 0 and n_items = 0").count() == len(documents)


@pytest.mark.parametrize("vocabulary", [1, 2, 30])
def test_index_finds_every_place_of_a_phrase(vocabulary):
    draw = np.random.default_rng(vocabulary)
    sizes = np.array([0, 1, 700, 0, 12, 700, 3, 0])
    ids = draw.integers(0, vocabulary, sizes.sum())
    ids[713:1413] = ids[1:701]  # a repeated document
    index = fm_index.FmIndex(ids, sizes, vocabulary, longest=6)
    document = np.repeat(np.arange(len(sizes)), sizes)
    for width in (1, 3, 6):
        phrases = np.concatenate([draw.integers(0, vocabulary, (20, width)), ids[5 : 5 + width][None], np.full((1, width), -1)])
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high, strict=True):
            places = {
                i
                for i in range(len(ids) - width + 1)
                if document[i] == document[i + width - 1] and (ids[i : i + width] == phrase).all()
            }
            assert set(index.locate(np.arange(a, b)).tolist()) == places


def test_benchmark_passages_equal_a_plain_search(spark, folder, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = word.findall((item["text"] or "").translate(LOWER))
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows[tuple(words[i : i + width])].add(item["item_id"])
    expected = []
    for row in documents:
        words = word.findall((row["text"] or "").translate(LOWER))
        hit, items = set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if found := windows.get(tuple(words[i : i + width])):
                    hit.update(range(i, i + width))
                    items |= found
        names = ",".join(sorted(map(str, items)))
        digest = hashlib.sha256(names.encode()).hexdigest()
        expected.append((row["doc_id"], len(words), len(hit), len(items), digest, bool(hit)))
    assert sum(e[5] for e in expected) > 5
    assert sorted(map(tuple, jobs.benchmark_passages(spark, folder).collect())) == sorted(expected)


def _plain_collocations(documents, least: int, covered: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for row in documents:
        lang = row["lang"] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        taken = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    taken[p[i : i + k]] = max(taken[p[i : i + k]], a)
        scored = []
        for p, a in phrases.items():
            if not taken[p] or 100 * taken[p] < covered * a:
                cuts = [(1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), " ".join(p), a, f[p[:k]], f[p[k:]], sizes[lang], score))
        rows += [(lang, i + 1, *s[3:]) for i, s in enumerate(sorted(scored)[:top])]
    return sorted(rows)


@pytest.mark.parametrize(("least", "covered", "top"), [(100, 100, 2000), (3, 100, 50), (5, 80, 2000)])
def test_collocations_equal_plain_counts(spark, folder, documents, least, covered, top):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = collocations.find_collocations(docs, top, least, covered).collect()
    assert found and sorted(map(tuple, found)) == _plain_collocations(documents, least, covered, top)


def test_very_common_prefixes_are_sliced_without_changing_counts(spark, folder, documents, monkeypatch):
    monkeypatch.setattr(collocations, "HOT_SHARE", 0.02)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = collocations.find_collocations(docs, 2000, 3).collect()
    assert sorted(map(tuple, found)) == _plain_collocations(documents, 3, 100, 2000)


@pytest.fixture(scope="module")
def tokenizer_pair():
    a = tokenizers.Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))


def _tokens(text: str, pair) -> tuple[list, list] | None:
    """Tokens of both tokenizers as (id, start, end) in bytes, from encoding the whole text at once."""
    a, b = pair
    letters = token_alignment._byte_letters()
    sides = [
        [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
        [
            (i, bytes([i - b.piece_to_id("<0x00>")]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ],
    ]
    placed = []
    for side in sides:
        if b"".join(data for _, data in side) != (" " + text).encode():
            return None
        ends = np.cumsum([len(data) for _, data in side]).tolist()
        placed.append([(i, end - len(data), end) for (i, data), end in zip(side, ends, strict=True)])
    return placed[0], placed[1]


def test_alignment_equals_whole_text_encoding(spark, folder, documents, tokenizer_pair):
    expected, links, documents_of = {}, {}, Counter()
    for row in documents:
        found = _tokens(row["text"], tokenizer_pair) if row["text"] else None
        if found is None:
            expected[row["doc_id"]] = (0, 0, 0, "")
            links[row["doc_id"]] = Counter()
            continue
        a, b = found
        ends = sorted({t[2] for t in a} & {t[2] for t in b})
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            for i, _, end in tokens:
                groups[next(e for e in ends if e >= end) if len(ends) < 50 else ends[np.searchsorted(ends, end)]][side].append(str(i))
        text = ";".join(",".join(g[0]) + "|" + ",".join(g[1]) for _, g in sorted(groups.items()))
        expected[row["doc_id"]] = (len(a), len(b), len(ends), hashlib.sha256(text.encode()).hexdigest())
        pairs, first = Counter(), 0
        for i, start, end in a:
            while b[first][2] <= start:
                first += 1
            k = first
            while k < len(b) and b[k][1] < end:
                pairs[i, b[k][0]] += 1
                k += 1
        links[row["doc_id"]] = pairs
        documents_of.update(pairs.keys())
    most = Counter()
    for (i, _), n in documents_of.items():
        most[i] = max(most[i], n)
    assert sum(e[0] == 0 for e in expected.values()) < 6
    for row in jobs.aligned_tokens(spark, folder).collect():
        pairs = links[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups_sha256"]) == expected[row["doc_id"]]
        assert row["n_links"] == sum(pairs.values())
        assert row["n_best"] == sum(n for p, n in pairs.items() if documents_of[p] == most[p[0]])
        assert row["count_sum"] == sum(n * documents_of[p] for p, n in pairs.items())


def test_reported_offsets_agree_with_decoded_bytes(tokenizer_pair):
    a, b = tokenizer_pair
    one = token_alignment.Aligner(a.to_str(), b.serialized_model_proto())
    cuts = pa.array([" plain", " tab\tand\nline", " don't", " x  y", " 漢 été"])
    sides, whole = one._encode(cuts)
    assert whole.all()
    for side, sizes in zip(sides, one._sizes, strict=True):
        starts = np.cumsum(side.counts) - side.counts
        for k in range(len(cuts)):
            of_cut = slice(starts[k], starts[k] + side.counts[k])
            assert side.ends[of_cut].tolist() == np.cumsum(sizes[side.ids[of_cut]]).tolist()


def test_forgotten_cuts_are_encoded_again(tokenizer_pair, monkeypatch):
    a, b = tokenizer_pair
    one = token_alignment.Aligner(a.to_str(), b.serialized_model_proto())
    texts = [pa.array(["one two three", "two"]), pa.array(["four two"]), pa.array(["one five six seven eight"])]
    fresh = [one.align(t) for t in texts]
    monkeypatch.setattr(token_alignment, "KEPT_CUTS", 4)
    assert [one.align(t) for t in texts] == fresh and len(one._cuts) <= 5


def test_alignment_of_a_single_text_reads_as_groups(tokenizer_pair):
    a, b = tokenizer_pair
    one = token_alignment.Aligner(a.to_str(), b.serialized_model_proto())
    row = pa.table(one.align(pa.array(["漢 ok"]))).to_pylist()[0]
    assert row["groups"].count(";") + 1 == row["n_groups"]
    assert len(re.findall(r"\d+", row["groups"])) == row["n_a"] + row["n_b"]
    assert sum(row["times"]) == row["n_links"]
