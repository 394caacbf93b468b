"""DuckDB statements of what the text jobs return (test oracles, not used by the jobs)."""

from __future__ import annotations

# Tokens of every line: six ASCII white-space characters, trailing ones dropped, runs split.
TOKENS_CTE = r"""
toks AS (
  SELECT line_id, path,
         CASE WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]+') THEN CAST([] AS VARCHAR[])
              ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS t
  FROM text_lines
), words AS (
  SELECT line_id, path, unnest(t) AS word FROM toks
)"""

WORD_COUNT_JOB_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY word"

LINE_TOKENS_SQL = f"""WITH {TOKENS_CTE}
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS idx, unnest(t) AS token FROM toks"""

TOP_WORDS_SQL = f"""WITH {TOKENS_CTE}, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
ORDER BY n DESC, word LIMIT 20"""

WORD_DOC_FREQUENCY_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(DISTINCT path) AS n_files, count(*) AS n FROM words GROUP BY word"""

TEXT_LINE_QUALITY_SQL = r"""
SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \t\n\x0B\f\r]+')) AS n_blank,
       count(*) FILTER (WHERE length(value) > 10000) AS n_long, CAST(max(length(value)) AS BIGINT) AS max_chars
FROM text_lines GROUP BY path"""

HEAVY_HITTER_WORDS_SQL = f"""WITH {TOKENS_CTE}, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT word, n AS n_est FROM c WHERE n > 0.001 * (SELECT sum(n) FROM c)"""

WORD_PHRASES_SQL = f"""WITH {TOKENS_CTE}, w AS (SELECT [lower(replace(x, 'İ', 'i̇')) FOR x IN t IF x <> ''] AS w FROM toks
), p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1
), c AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM p GROUP BY ALL
), s AS (
  SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b FROM c
)
SELECT first_word, second_word, n, n * ln(n * total / (a * b)) AS score FROM s WHERE n >= 5 AND n * total > a * b"""

ORACLES = {
    "word_phrases": WORD_PHRASES_SQL,
    "heavy_hitter_words": HEAVY_HITTER_WORDS_SQL,
    "word_count_job": WORD_COUNT_JOB_SQL,
    "line_tokens": LINE_TOKENS_SQL,
    "top_words": TOP_WORDS_SQL,
    "word_doc_frequency": WORD_DOC_FREQUENCY_SQL,
    "text_line_quality": TEXT_LINE_QUALITY_SQL,
}
