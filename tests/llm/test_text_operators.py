"""Text operators against brute-force versions; all texts are made up for the tests."""

import os
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickflow.llm import html_text, language_id, line_dedup, packing, sharding, shingle_join, source_mixing, suffix_tree_lm

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, words, n):
    return " ".join(rng.choice(words, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages, near and exact copies, a shared line, odd texts and a repeated row."""
    rng = np.random.default_rng(3)
    words = {"en": [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"], "de": [f"{a}{b}ung" for a in "klmnp" for b in "äöüei"]}
    texts = []
    for i in range(60):
        lang = "en" if i % 2 else "de"
        lines = [sentence(rng, words[lang], 30) for _ in range(4)]
        texts.append(("\n".join(lines), lang))
        if i % 5 == 0:
            near = lines[0].split(" ")
            near[3] = "changed"
            texts.append(("\n".join([" ".join(near), *lines[1:]]), lang))
            texts.append(("\n".join(lines), None))
        if i % 4 == 0:
            texts.append((sentence(rng, words[lang], 12) + "\nthe same closing line in many texts", lang))
    texts += [(None, None), ("", "en"), (" \t\n", None), ("12 34", "en"), ("one two", "en"), ("One two", "en"), ("x" * 3000, "en")]
    rows = [(i, t, lang, f"s{i % 3}" if i % 10 else None, len(t or "")) for i, (t, lang) in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(docs, width, percent):
    sets = {}
    for r in docs.collect():
        w = tokens(r.text)
        sets[r.doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    parent = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = root(parent, a), root(parent, b)
                parent[max(x, y)] = min(x, y)
    got = shingle_join.similar_groups(docs, width, percent).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), root(parent, d)) for d, s in sets.items()}
    assert any(r.doc_id != r.component_id for r in got)


def test_first_of_alike_lines_stays(docs):
    out = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    earlier = []
    for r in sorted(set(docs.collect()), key=lambda r: r.doc_id):
        kept = []
        for i, line in enumerate((r.text or "").split("\n")):
            runs = {line[k : k + 8] for k in range(len(line) - 7)} or {line}
            alike = bool(tokens(line)) and any(len(runs & e) >= 0.8 * len(runs | e) for e in earlier)
            assert (i in out[r.doc_id].removed_lines) == alike
            if tokens(line):
                earlier.append(runs)
            if not alike:
                kept.append(line)
        assert out[r.doc_id].text == (None if r.text is None else "\n".join(kept))


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    wide = "我们的网站使用饼干来改善您的浏览体验请点击同意"
    texts = [f"Read more\n\n{wide}\nOK", f"OK\n\nfirst\nRead more\n{wide}", "ok\nOK\n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert out == {0: (texts[0], []), 1: ("\nfirst", [0, 3, 4]), 2: ("ok\n \n", [1])}


def test_language_of_unseen_texts(spark, docs):
    model = language_id.train(docs.where("doc_id % 4 != 2"))
    rows = docs.where("doc_id % 4 = 2 and lang is not null and n_chars > 20").select("lang", language_id.predicted(model, F.col("text")).alias("p")).collect()
    assert rows and all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in rows if r.lang == "de")
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string").select(language_id.predicted(model, F.col("text")).alias("p")).collect()
    assert [(r.p.lang, r.p.score) for r in odd] == [("und", 0.0)] * 3
    assert language_id.in_known_language(docs, model).where("text is null or n_chars = 0").count() == 0


def test_base_scores_equal_their_definition(docs):
    train = docs.where("doc_id % 7 != 2")
    counts = Counter(w for r in train.collect() for w in [*tokens(r.text), "\n"])
    total = sum(counts.values())
    for r in suffix_tree_lm.score_documents(docs.select("doc_id", "text", F.col("text").alias("copy")), train).collect():
        w = [*tokens(r["copy"]), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w))
        assert r.score < 0


def test_scores_of_parts_equal_those_of_the_whole_tree(docs, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "PART_BYTES", 100_000)
    rule = F.col("doc_id") % 7 != 2
    # odd texts, made up for the test
    odd = docs.sparkSession.createDataFrame([(-1, None), (-2, ""), (-3, "\0" * 20), (-4, " a  B\n")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd)
    rows = docs.collect()
    grams, n = np.unique(suffix_tree_lm.grams_of(pa.array([r.text for r in rows if r.doc_id < 0 or r.doc_id % 7 != 2]))[0], return_counts=True)
    tree = suffix_tree_lm.Contexts(grams, n, 0, suffix_tree_lm.DEPTH)
    right = {i: np.log10(tree.chances(suffix_tree_lm.grams_of(pa.array([t], pa.string()))[0])[1]).sum() for i, t in {r.doc_id: r.text for r in rows}.items()}
    rule = rule | (F.col("doc_id") < 0)
    for training in (rule, docs.where(rule)):
        assert {r.doc_id: r.score for r in suffix_tree_lm.score_documents(docs, training).collect()} == pytest.approx(right, rel=1e-5)


def test_next_symbols_have_probability_one(docs):
    seen = np.unique(suffix_tree_lm.grams_of(pa.array([r.text for r in docs.collect()]))[0] >> np.uint64(8))[::7]
    every = (seen[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    order, names, begin = suffix_tree_lm.by_branch(every)
    asked = [(0, int(b), every[order[x:y]].view(np.int64).tolist()) for b, x, y in zip(names, begin, begin[1:])]
    asked = docs.sparkSession.createDataFrame(asked, "part int, branch int, grams array<long>")
    logs = np.empty(len(every))
    logs[order] = np.concatenate([r.logs for r in suffix_tree_lm.gram_logs(asked, suffix_tree_lm.grown_tree(docs)).orderBy("branch").collect()])
    share = (10.0**logs).reshape(-1, 256).sum(axis=1)
    assert share == pytest.approx(np.ones(len(share)), abs=1e-3) and len(share) > 10


def test_contexts_stay_in_the_tree_however_large_the_corpus():
    word, other = suffix_tree_lm.grams_of(pa.array(["abcdefgh"])), suffix_tree_lm.grams_of(pa.array(["zbcdefgi"]))
    grams = np.concatenate([word[0], other[0], np.arange(1000, dtype=np.uint64) << np.uint64(40) | np.uint64(0x2020202020)])
    counts = np.concatenate([np.full(len(word[0]) + len(other[0]), 50), np.full(1000, 10**9)])
    (grams, place) = np.unique(grams, return_inverse=True)
    counts = np.bincount(place, counts)
    tree = suffix_tree_lm.Contexts(grams, counts, 0, suffix_tree_lm.DEPTH)
    asked = word[0][7:8]  # only the seventh symbol before it tells "h" from "i"
    assert asked[0] & np.uint64(0xFF) == ord("h") and tree.chances(asked)[1][0] > 0.9


def test_mix_meets_its_targets(docs):
    sizes = docs.dropDuplicates(["doc_id"]).select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"), F.lit(None).cast("double").alias("quality"))
    rows = source_mixing.mix_sources(sizes).toPandas()
    assert len(rows) == sizes.count() and rows["times"].max() <= 2
    rows["taken"] = rows["times"] * rows["size"]
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    assert (by["target"] <= 2 * by["size"]).all() and ((by["taken"] - by["target"]).abs() <= 0.1 * by["target"]).all()


def test_shards_are_gapless_and_level(docs):
    rows = sharding.shard_by_bytes(docs, 5).toPandas()
    largest = rows["size"].max()
    by = rows.groupby("shard")
    assert len(rows) == docs.count() and ((by["size"].sum() - rows["size"].sum() / 5).abs() <= largest).all()
    assert all(sorted(s) == list(range(len(s))) for s in by["slot"].apply(list))
    assert {r.doc_id: zlib.crc32((r.text or "").encode()) for r in docs.collect()} == dict(zip(rows.doc_id, rows.text_crc32))


def test_packed_pieces_give_back_the_tokenized_texts(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a \t\n\n foo  bar　x", None, "", "  lead", "trail  ", "don't  's", "\x85a \x85 b   q", "é è  ê\r\n\r\n z", "word " * 3000, "same", "same"]
    texts += ["one<|endoftext|>two  <|endoftext|>\n\n<|endoftext|><|endoftext|> three", "<|endoftext|>", "<|endoftext |>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 256).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u2").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
    filled = pieces.groupby("sequence_id")["length"].sum().tolist()
    assert filled[:-1] == [256] * (len(filled) - 1)


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    along = grid[np.argsort(packing.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_main_text_of_pages(spark):
    menu = "<div>home about contact privacy terms help jobs press blog</div>"
    pages = [(i, f"http://a.example/{i}", f"<body>{menu}<div>only{i} page{i} says{i} &amp; this{i}</div>") for i in range(4)]
    marked = "<nav>menu</nav><article><h1>T&auml;g</h1><p class='ad'>buy<p>One <b>two</b>\n three<div id=comments><p>no</div><p>four</article><footer>f"
    pages += [(4, None, marked), (5, "x", None), (6, "", "<p"), (7, None, "<script>a<b</script>")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [f"only{i} page{i} says{i} & this{i}" for i in range(4)]
    assert got[4] == "Täg\nOne two three\nfour" and got[5] == got[7] == ""


def test_empty_tables(spark, empty):
    assert shingle_join.similar_groups(empty).count() == 0
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert suffix_tree_lm.score_documents(empty.select("doc_id", "text"), empty).count() == 0
    assert sharding.shard_by_bytes(empty, 4).count() == 0
    assert language_id.in_known_language(empty, language_id.train(empty)).count() == 0
    assert source_mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, size long, quality double")).count() == 0
