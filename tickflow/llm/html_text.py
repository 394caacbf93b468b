"""Main text of web pages.

The text inside a page's ``article`` or ``main`` element is its main text, save
what is marked as a menu, advert, comment or the like.  A page without such
an element is judged by its host: the token streams of the host's pages,
outside of articles, are searched for long substrings that recur on other
pages.  Blocks that these cover are boilerplate, and the rest stays.  Pages
of a host with the same text count as one, so a copied text is no boilerplate.

Each task puts the streams of its pages end to end and builds their suffix
array by prefix doubling.  To know which substrings of ``LENGTH`` tokens recur,
the order of suffixes is needed to that depth only.  What tasks find is
summed up by host and substring, so no host meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.html_blocks import blocks
from tickflow.llm.tables import store
from tickflow.llm.text_arrays import mix, powers, slices, span_hashes, words

LENGTH = 8
#: Different pages of a host that must share a substring.
LEAST_PAGES = 3


def heads(tokens: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` tokens from each position on, as far as there are so many."""
    n = max(0, len(tokens) - LENGTH + 1)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(0xD1342543DE82EF95, LENGTH)):
        total += tokens[k : k + n] * factor
    return mix(total)


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``LENGTH`` tokens, and the rank of each; equal beginnings share a rank."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while step < LENGTH:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1].astype(np.int64) + 1
        step *= 2
    return np.argsort(rank, kind="stable"), rank


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """host, head and number of pages for every substring of ``LENGTH`` tokens in the pages (host, text) of a task."""
    for batch in batches:
        hosts = batch.column(0).dictionary_encode()
        host_of = hosts.indices.to_numpy()
        for row, data, at in slices(batch.column(1), 8 << 20):
            start, end, first = words(data, at)
            if len(start) < LENGTH:
                continue
            page = np.repeat(np.arange(len(at) - 1), np.diff(first))
            tokens = span_hashes(data, start, end)
            order, rank = suffix_array(tokens)
            order = order[(order + LENGTH <= first[page[order] + 1])]  # substrings that stay in their page
            host = host_of[row + page[order]]
            keys = np.rec.fromarrays([rank[order], host, page[order]])
            new_page = np.ones(len(order), bool)
            by = np.lexsort((page[order], host, rank[order]))
            order, host, keys = order[by], host[by], keys[by]
            new_page[1:] = keys[1:] != keys[:-1]
            new_head = np.ones(len(order), bool)
            new_head[1:] = (rank[order[1:]] != rank[order[:-1]]) | (host[1:] != host[:-1])
            begin = np.flatnonzero(new_head)
            if len(begin):
                pages = np.add.reduceat(new_page.astype(np.int64), begin)
                yield pa.RecordBatch.from_arrays(
                    [hosts.dictionary.take(pa.array(host[begin])), pa.array(heads(tokens)[order[begin]].view(np.int64)), pa.array(pages)],
                    ["host", "head", "pages"],
                )


def _parsed(pages: pa.Array) -> pa.Array:
    out = []
    for page in pages:
        article, outside, marked = blocks(page.as_py() or "")
        out.append(("\n".join(article) if article else None, "\n".join(outside), marked))
    main, rest, marked = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(main, pa.string()), pa.array(rest, pa.string()), pa.array(marked, pa.list_(pa.bool_()))], ["main", "rest", "marked"]
    )


def _page_heads(text: pa.Array) -> pa.Array:
    out = []
    for _, data, at in slices(text):
        start, end, first = words(data, at)
        tokens = span_hashes(data, start, end)
        out.extend(heads(tokens[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:]))
    return pa.array(out, pa.list_(pa.int64()))


def _unique_runs(text: pa.Array, marked: pa.Array, repeats: pa.Array) -> pa.Array:
    """Blocks that aren't marked and of which recurring substrings, given by position, cover less than half."""
    out = []
    for whole, marks, starts in zip(text.to_pylist(), marked.to_pylist(), repeats.to_pylist()):
        lines = (whole or "").split("\n")
        sizes = [len(line.split(" ")) for line in lines]
        covered = np.zeros(sum(sizes) + LENGTH, bool)
        for k in range(LENGTH):
            covered[np.array(starts or [], int) + k] = True
        kept, at = [], 0
        for line, size, mark in zip(lines, sizes, marks or []):
            if not mark and 2 * covered[at : at + size].sum() < size:
                kept.append(line)
            at += size
        out.append("\n".join(kept))
    return pa.array(out, pa.string())


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of ``pages`` (page_id, url, html).

    A null page, or one without main text, gives an empty text.  Blocks are
    separated by a line feed.  Pages without a readable url count as one host.
    """
    parsed, page_heads, unique_runs = F.arrow_udf(_parsed, "main string, rest string, marked array<boolean>"), F.arrow_udf(_page_heads, "array<long>"), F.arrow_udf(_unique_runs, "string")
    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))
    read = store(
        pages.select("page_id", "url", host.alias("host"), F.monotonically_increasing_id().alias("row"), parsed("html").alias("p")).select("page_id", "url", "host", "row", "p.*"), "pages"
    )
    firsts = read.groupBy("host", F.xxhash64("main", "rest").alias("content")).agg(F.min("row").alias("row")).select("row")
    found = read.join(firsts, "row", "left_semi").select("host", "rest").mapInArrow(_recurring, "host string, head long, pages long")
    repeated = found.groupBy("host", "head").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    unclear = read.where("main is null")
    places = unclear.select("row", "host", F.posexplode(page_heads("rest")).alias("at", "head"))
    covered = places.join(repeated.select("host", "head"), ["host", "head"]).groupBy(F.col("row").alias("of")).agg(F.collect_list("at").alias("repeats"))
    judged = unclear.join(covered, F.col("row") == F.col("of"), "left").select("page_id", "url", unique_runs("rest", "marked", "repeats").alias("text"))
    return read.where("main is not null").select("page_id", "url", F.col("main").alias("text")).unionByName(judged)
