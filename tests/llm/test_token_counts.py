"""Spliced token counts against the tokenizers library; all texts are made up for the test."""

import os
import random

import pytest

from tickflow.llm import token_counts

SCHEMA = "doc_id long, text string, key string, n_tokens string"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def test_counts_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    random.seed(1)
    parts = ["word", " word", "  ", " ", "\n", "\n\n ", "'s", "'", "'ll", "!'", "123", " 45", "é", "我们的网站", "，", "<|endoftext|>", "<|endof", "text|>", "aaaa", "　", "🙂", "====", "s", "Tart"]
    texts = ["".join(random.choice(parts) for _ in range(random.randrange(400))) for _ in range(150)]
    texts += [None, "", "=" * 5000, " " * 3000 + "x", "ab" * 2000, "é" * 999, "我们" * 700, "<|endoftext|>" * 200, "x y" * 20_000]
    rows = [(i, t, "k", "n") for i, t in enumerate(texts + texts[:9])]
    for size, overlap in ((64, 16), (512, 64)):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(spark.createDataFrame(rows, SCHEMA), vocabulary, size, overlap).collect()}
        assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}


def test_empty_table(spark, vocabulary):
    assert token_counts.token_counts(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_chunks_cover_the_text_and_cut_no_character():
    text = ("aé我🙂" * 50).encode()
    found = token_counts.chunks(text, 33, 8)
    assert found[0][0] == 0 and found[-1][0] + len(found[-1][1]) == len(text)
    for (at, part), (following, _) in zip(found, found[1:]):
        assert part.decode() and text[at : at + len(part)] == part and following + 4 <= at + len(part)
