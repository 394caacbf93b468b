"""Tokenizing, word counts and the derived text statistics."""

import math

import pytest
from pyspark.sql import functions as F

from tickflow.operators import words as W
from tickflow.sources.text import read_counts, write_lines

# Lines made up for the test, with every kind of white space.
TOKEN_CASES = [
    ("a b", ["a", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("\t \r\n", []),
    ("a\x0bb", ["a", "b"]),
    ("a\x0cb\rc", ["a", "b", "c"]),
    ("a\xa0b", ["a\xa0b"]),
    ("a　b", ["a　b"]),
    ("Tea\ttea tea.", ["Tea", "tea", "tea."]),
    ("x  \t y", ["x", "y"]),
]


def lines_df(spark, values, path="p"):
    return spark.createDataFrame(
        [(i, path, i + 1, v) for i, v in enumerate(values)], "line_id bigint, path string, line_no bigint, value string"
    )


def test_tokens(spark):
    df = lines_df(spark, [v for v, _ in TOKEN_CASES])
    got = {}
    for r in W.line_tokens(df).collect():
        got.setdefault(r["line_id"], []).append((r["idx"], r["token"]))
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert [t for _, t in sorted(got.get(i, []))] == expected, repr(TOKEN_CASES[i][0])


def test_counts_add_up_and_sorted_output(spark, scratch_dir):
    df = lines_df(spark, [v for v, _ in TOKEN_CASES] * 3)
    counts = W.word_counts(df)
    total = sum(len(t) for _, t in TOKEN_CASES) * 3
    assert counts.agg(F.sum("n")).first()[0] == total
    out = scratch_dir + "/counts"
    write_lines(W.counts_as_lines(counts), out)
    write_lines(W.counts_as_lines(counts), out)  # a rerun replaces the output
    back = read_counts(spark, out).collect()
    assert sorted((r["word"], r["n"]) for r in back) == sorted((r["word"], r["n"]) for r in counts.collect())
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(__import__("glob").glob(out + "/part-*")))
    words = [line.split("\t")[0] for line in text.split("\n") if line]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_frequent_word_letters(spark):
    values = ["Java " * 50, "mapReduce " * 34, "MapReduce " * 31, "Spark Spark Hello World test", "file a"]
    got = {r["letter"]: r["n"] for r in W.frequent_word_letters(lines_df(spark, values), 4).collect()}
    expected = {"a": 165, "e": 130, "j": 50, "v": 50}
    expected.update({c: 65 for c in "cdmpru"})
    assert got == expected


def test_letters_are_unicode_letters_only(spark):
    # Dotted capital I lower-cases to two code points; the combining dot is a mark, not a letter.
    values = ["İx " * 4 + "ǅ9- " * 4 + "é " * 4]
    got = {r["letter"]: r["n"] for r in W.frequent_word_letters(lines_df(spark, values), 4).collect()}
    assert got == {"i": 4, "x": 4, "ǆ": 4, "e": 4}


def test_case_folding_law(spark):
    values = ["Tea tea TEA", "tEa"]
    folded = {r["word"]: r["n"] for r in W.case_folded_word_counts(lines_df(spark, values)).collect()}
    assert folded == {"tea": 4}


def test_top_words_ties_by_word(spark):
    values = ["b a c", "a b", "z"]
    rows = [tuple(r) for r in W.top_words(W.word_counts(lines_df(spark, values)), 3).collect()]
    assert rows == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_doc_frequency_and_line_quality(spark):
    df = lines_df(spark, ["a a", "", "  "], "f1").unionByName(lines_df(spark, ["a " + "x" * 10001], "f2"))
    freq = {r["word"]: (r["n_files"], r["n"]) for r in W.word_doc_frequency(df).collect()}
    assert freq["a"] == (2, 3) and freq[""] == (1, 1)
    q = {r["path"]: tuple(r)[1:] for r in W.text_line_quality(df).collect()}
    assert q["f1"] == (3, 1, 1, 0, 3) and q["f2"] == (1, 0, 0, 1, 10003)


def test_heavy_hitters_and_approx_distinct(spark):
    values = [" ".join(f"w{i}" for i in range(3000))] * 2 + ["hot " * 40]
    hh = {r["word"]: r["n_est"] for r in W.heavy_hitter_words(lines_df(spark, values), 0.001).collect()}
    assert hh == {"hot": 40}
    est = W.approx_distinct_words_per_file(lines_df(spark, values)).first()
    assert est["n_tokens"] == 6040 and abs(est["approx_distinct"] - 3001) <= 0.05 * 3001


@pytest.mark.parametrize("line", ["Tea\ttea tea.", " lead", "trail\x0b"])
def test_word_count_matches_python_split(spark, line):
    df = lines_df(spark, [line])
    got = sorted((r["word"], r["n"]) for r in W.word_counts(df).collect())
    import re

    ws = "[ \t\n\x0b\f\r]"
    toks = [] if re.fullmatch(ws + "+", line) else re.split(ws + "+", re.sub(ws + "+$", "", line))
    from collections import Counter

    assert got == sorted(Counter(toks).items())


def test_word_count_over_raw_files(spark, scratch_dir):
    from tickflow.plans.text import word_count_files

    src = scratch_dir + "/in"
    __import__("os").makedirs(src)
    with open(src + "/a.txt", "w", encoding="utf-8") as f:
        f.write("Tea tea\n tea.\n\n   \n")
    got = sorted(tuple(r) for r in word_count_files(spark, src, scratch_dir + "/out").collect())
    assert got == [("", 2), ("Tea", 1), ("tea", 1), ("tea.", 1)]


def test_single_file_counts(spark, scratch_dir):
    df = lines_df(spark, ["b a", "c"])
    write_lines(W.counts_as_lines(W.word_counts(df), single_file=True), scratch_dir + "/one")
    files = __import__("glob").glob(scratch_dir + "/one/part-*")
    assert len(files) == 1 and open(files[0]).read() == "a\t1\nb\t1\nc\t1\n"


def test_file_keywords_equal_brute_force(spark):
    # Made-up lines: a word in every file, ties, mixed case, an empty leading token and a file without words.
    rows = [("a", "x Common y y"), ("a", " x common"), ("b", "COMMON z z"), ("b", "y"), ("c", "common"), ("d", " ")]
    got = W.file_keywords(spark.createDataFrame(rows, "path string, value string"), k=2)
    words = {}
    for path, value in rows:
        for word in value.lower().split():
            words.setdefault(path, []).append(word)
    want = []
    for path, own in words.items():
        files = {w: sum(w in other for other in words.values()) for w in own}
        scores = sorted((-own.count(w) * math.log(4 / files[w]), w) for w in set(own))
        want += [(path, i + 1, w, own.count(w), files[w], pytest.approx(-s)) for i, (s, w) in enumerate(scores[:2])]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
