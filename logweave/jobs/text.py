"""Text statistics jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans import text as plan
from logweave.sources.files import read_text_lines, write_text_lines
from logweave.sources.tables import read_table
from logweave.workspace import fresh_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.document_lines(read_table(spark, tables_dir, "documents"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of space-separated words over all lines of all documents."""
    return plan.word_count(_lines(spark, tables_dir))


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with positions, most frequent first, ties by word."""
    return plan.sorted_word_count(_lines(spark, tables_dir))


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct line, blank lines included."""
    return plan.line_frequency(_lines(spark, tables_dir))


def character_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points over all lines (line ends excluded) and the number of lines."""
    return plan.character_total(_lines(spark, tables_dir))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its words in both split modes."""
    return plan.line_tokens(_lines(spark, tables_dir))


def lines_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, lines, words and distinct words per document language."""
    return plan.lines_by_language(read_table(spark, tables_dir, "documents"))


def word_count_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``word<TAB>count`` lines as a text folder (fails if it exists) and read them back."""
    out = out_dir or fresh_dir(spark, "word-count-text")
    counts = plan.word_count(_lines(spark, tables_dir))
    rendered = counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line"))
    write_text_lines(rendered, "line", out)
    return read_text_lines(spark, out)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs above.

DOCUMENT_LINES_SQL = """
WITH parts AS (SELECT doc_id, lang, string_split(text, chr(10)) AS p, ends_with(text, chr(10)) AS ends_in_newline
               FROM documents WHERE text IS NOT NULL),
     cut AS (SELECT doc_id, lang, CASE WHEN ends_in_newline THEN list_slice(p, 1, len(p) - 1) ELSE p END AS p FROM parts),
     lines AS (SELECT doc_id, lang, CAST(generate_subscripts(p, 1) AS INTEGER) AS line_no, unnest(p) AS line FROM cut),
     words AS (SELECT lang, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM lines)
"""

WORD_COUNT_SQL = DOCUMENT_LINES_SQL + "SELECT word, count(*) AS count FROM words GROUP BY word"

SORTED_WORD_COUNT_SQL = DOCUMENT_LINES_SQL + """
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count
FROM (SELECT word, count(*) AS count FROM words GROUP BY word) c
"""

LINE_FREQUENCY_SQL = DOCUMENT_LINES_SQL + "SELECT line, count(*) AS count FROM lines GROUP BY line"

CHARACTER_TOTAL_SQL = DOCUMENT_LINES_SQL + """
SELECT CAST(sum(length(line)) AS BIGINT) AS characters, count(*) AS lines FROM lines
"""

LINE_TOKENS_SQL = DOCUMENT_LINES_SQL + """
SELECT doc_id, line_no, line,
       list_filter(string_split(line, ' '), lambda x: x <> '') AS tokens,
       CASE WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ' '), ' ') END AS fields
FROM lines
"""

WORD_COUNT_TEXT_EXPORT_SQL = DOCUMENT_LINES_SQL + """
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM words GROUP BY word
"""

LINES_BY_LANGUAGE_SQL = DOCUMENT_LINES_SQL + """
, d AS (SELECT lang, count(*) AS documents FROM documents GROUP BY lang),
  l AS (SELECT lang, count(*) AS lines FROM lines GROUP BY lang),
  w AS (SELECT lang, count(*) AS words, count(DISTINCT word) AS distinct_words FROM words GROUP BY lang)
SELECT d.lang, d.documents, coalesce(l.lines, 0) AS lines, coalesce(w.words, 0) AS words,
       coalesce(w.distinct_words, 0) AS distinct_words
FROM d LEFT JOIN l ON d.lang IS NOT DISTINCT FROM l.lang LEFT JOIN w ON d.lang IS NOT DISTINCT FROM w.lang
"""
