"""The stages of the corpus pipeline, each on its own; all texts are made up for the tests."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, of long, removed string, times int, taken_id long, component_id long, row string"
CLASHING = (1, "r", 2, 3, 4, "w")  # names that the stages use themselves


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stages"))
    rnd = random.Random(8)
    words = {lang: [a + b + end for a in "bcdfgh" for b in "aeiou"] for lang, end in (("en", "ing"), ("de", "ung"))}
    texts = [(" ".join(rnd.choice(words[lang]) for _ in range(80)), lang) for lang in ("en", "de") * 20]
    texts += [(texts[0][0] + " end", "en"), (texts[1][0], None), (None, "en"), ("", None), ("12 34", None), (texts[2][0][:200] + "\nshared line of text\n", "en"), ("more\nshared line of text", "en")]
    rows = [(i, t, lang, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), *CLASHING) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder, spark.read.parquet(folder + "/documents.parquet")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_each_stage_does_its_part(spark, documents):
    folder, docs = documents
    stages = [f for _, f in corpus_pipeline.STAGES]
    known, lines, copies, mixed = (f(spark, docs, folder) for f in stages[:4])
    assert all(df.columns == docs.columns for df in (known, lines, copies, mixed))
    assert by_id(known).keys() == by_id(docs).keys() - {42, 43, 44}
    cut = by_id(lines)
    assert cut[46].text == "more" and cut[46].n_chars == 4 and cut[41].text == "" and cut[42].text is None and cut[0] == by_id(docs)[0]
    assert by_id(copies).keys() == by_id(docs).keys() - {40, 41}
    taken = [r.doc_id for r in mixed.collect()]
    assert len(taken) > docs.count() and max(map(taken.count, set(taken))) <= 2


def test_stages_take_empty_tables(spark, documents):
    folder, docs = documents
    for name, stage in corpus_pipeline.STAGES:
        if name != "packing" or os.environ.get("TOKENIZER_DIR"):
            assert stage(spark, docs.limit(0), folder).count() == 0, name
