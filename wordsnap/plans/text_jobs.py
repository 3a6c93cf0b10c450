"""Word-count jobs over the ``text_lines`` table (one row per line of a text file).

Each job takes a Spark session and the folder holding the input tables, and returns a lazy
DataFrame. Jobs that must leave files behind (a word-count output, a stored table) write them
under the session's work folder before returning a DataFrame that reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsnap.functions.text import fold_ascii_case, split_tokens, unicode_words, word_tokens
from wordsnap.operators.counting import (
    approx_distinct,
    explode_tokens,
    frequent_items,
    top_k,
    word_count as count_words,
)
from wordsnap.session import new_work_dir, settings
from wordsnap.sources.tables import broadcast_if_small, read_table, write_and_read
from wordsnap.sources.text import document_lines


def text_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``text_lines`` table, reading only ``columns``."""
    return read_table(spark, folder, "text_lines", columns or None)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all text lines: word, cnt."""
    return count_words(text_lines(spark, folder, "line"))


# DuckDB statement of word_count over the table text_lines. DuckDB's regex engine has no
# lookahead, so the leading empty token is added by a separate test of the line.
WORD_COUNT_SQL = """
WITH toks AS (
  SELECT unnest(list_concat(
           CASE WHEN line = '' OR regexp_matches(line, '^\\W+\\w') THEN [''] ELSE [] END,
           regexp_extract_all(line, '\\w+'))) AS word
  FROM text_lines WHERE line IS NOT NULL)
SELECT word, count(*) AS cnt FROM toks GROUP BY word
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's ordered token list: line_id, n_tokens, tokens."""
    tokens = split_tokens("line")
    return text_lines(spark, folder, "line_id", "line").select(
        "line_id", F.size(tokens).cast("int").alias("n_tokens"), tokens.alias("tokens"))


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token per file: file_name, word, cnt."""
    return count_words(text_lines(spark, folder, "file_name", "line"), by=["file_name"])


WORD_COUNT_PER_FILE_SQL = """
WITH toks AS (
  SELECT file_name, unnest(list_concat(
           CASE WHEN line = '' OR regexp_matches(line, '^\\W+\\w') THEN [''] ELSE [] END,
           regexp_extract_all(line, '\\w+'))) AS word
  FROM text_lines WHERE line IS NOT NULL)
SELECT file_name, word, count(*) AS cnt FROM toks GROUP BY file_name, word
"""


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, by count descending then word: rank, word, cnt."""
    counts = word_count(spark, folder)
    ranked = top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "cnt")


TOP_WORDS_SQL = """
WITH toks AS (
  SELECT unnest(list_concat(
           CASE WHEN line = '' OR regexp_matches(line, '^\\W+\\w') THEN [''] ELSE [] END,
           regexp_extract_all(line, '\\w+'))) AS word
  FROM text_lines WHERE line IS NOT NULL),
counts AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 100
"""


def word_count_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of Unicode-aware words (letters, marks, digits, connectors); no empty words."""
    return count_words(text_lines(spark, folder, "line"), tokenizer=unicode_words)


def word_count_case_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of ASCII word runs lower-cased, so case never splits a word; no empty words."""
    tokens = explode_tokens(text_lines(spark, folder, "line"), tokenizer=word_tokens)
    return tokens.groupBy(fold_ascii_case("word").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


WORD_COUNT_CASE_FOLDED_SQL = """
WITH toks AS (SELECT unnest(regexp_extract_all(line, '\\w+')) AS word FROM text_lines)
SELECT lower(word) AS word, count(*) AS cnt FROM toks GROUP BY 1
"""


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null line text with its row count and number of files holding it."""
    lines = read_table(spark, folder, "text_lines", ["line", "file_name"]).where(F.col("line").isNotNull())
    # Count files per line with two partial aggregations (line, file) then line, instead of a
    # distinct count that would keep a set of files per line in one task.
    per_file = lines.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("line").agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("n_files"))


LINE_FREQUENCY_SQL = """
SELECT line, count(*) AS cnt, count(DISTINCT file_name) AS n_files
FROM text_lines WHERE line IS NOT NULL GROUP BY line
"""


def word_weights_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each file apart: file_name, word, cnt, n_files, weight.

    ``weight`` is ``cnt * ln(N / n_files)``, where ``n_files`` of the ``N`` files with words hold the
    word. Words are ASCII word runs. The counts per file are written once, since the number of files,
    the files per word and the result all read them.
    """
    counts = count_words(text_lines(spark, folder, "file_name", "line"), tokenizer=word_tokens, by=["file_name"])
    counts = write_and_read(counts, new_work_dir(spark, "word_weights_per_file"))
    n_files = counts.select("file_name").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    weight = F.col("cnt") * F.log(F.lit(float(n_files)) / F.col("n_files"))
    return counts.join(spread, "word").select("file_name", "word", "cnt", "n_files", weight.alias("weight"))


WORD_WEIGHTS_PER_FILE_SQL = """
WITH toks AS (SELECT file_name, unnest(regexp_extract_all(line, '\\w+')) AS word FROM text_lines),
counts AS (SELECT file_name, word, count(*) AS cnt FROM toks GROUP BY ALL),
spread AS (SELECT word, count(*) AS n_files FROM counts GROUP BY word)
SELECT file_name, word, cnt, n_files,
       cnt * ln((SELECT count(DISTINCT file_name) FROM counts)::DOUBLE / n_files) AS weight
FROM counts JOIN spread USING (word)
"""


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of each file's vocabulary (ASCII word runs): file_name, est_distinct."""
    tokens = explode_tokens(text_lines(spark, folder, "file_name", "line"), keep=["file_name"],
                            tokenizer=word_tokens)
    return approx_distinct(tokens, ["file_name"], "word")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens holding at least 0.1% of all tokens, with their counts: word, est_cnt."""
    tokens = explode_tokens(text_lines(spark, folder, "line"))
    return frequent_items(tokens, "word", min_share=0.001)


def word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over the ``documents`` corpus, each text split into lines first."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return count_words(document_lines(docs))


WORD_COUNT_DOCUMENTS_SQL = """
WITH lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line
  FROM documents WHERE text IS NOT NULL AND text <> ''),
toks AS (
  SELECT unnest(list_concat(
           CASE WHEN line = '' OR regexp_matches(line, '^\\W+\\w') THEN [''] ELSE [] END,
           regexp_extract_all(line, '\\w+'))) AS word
  FROM lines)
SELECT word, count(*) AS cnt FROM toks GROUP BY word
"""


#: Distinct words whose counts are sent to every executor at most.
MAX_BROADCAST_WORDS = 1_000_000


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of words that follow each other in a line, and how much more often than by chance.

    Returns first, second, cnt, n_first (pairs starting with the first word), n_second (pairs ending with the second)
    and lift, which is cnt times all pairs over n_first times n_second.
    """
    words = text_lines(spark, folder, "line").select(word_tokens("line").alias("words"))
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = words.select(F.explode(F.arrays_zip(F.slice("words", 1, n).alias("first"), F.slice("words", 2, n).alias("second"))).alias("pair"))
    counts = pairs.groupBy(F.col("pair")["first"].alias("first"), F.col("pair")["second"].alias("second")).agg(F.count("*").alias("cnt"))
    counts = write_and_read(counts, new_work_dir(spark, "collocations"))
    total = counts.agg(F.sum("cnt")).first()[0] or 0

    def sums(word: str) -> DataFrame:
        return broadcast_if_small(counts.groupBy(word).agg(F.sum("cnt").alias(f"n_{word}")), MAX_BROADCAST_WORDS)

    lift = F.col("cnt").cast("double") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    return counts.join(sums("first"), "first").join(sums("second"), "second").select(
        "first", "second", "cnt", "n_first", "n_second", lift.alias("lift"))


# DuckDB statement of collocations over the table text_lines.
COLLOCATIONS_SQL = """
WITH words AS (SELECT regexp_extract_all(line, '\\w+') AS w FROM text_lines),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM words WHERE len(w) > 1),
counts AS (SELECT p[1] AS first, p[2] AS second, count(*) AS cnt FROM pairs GROUP BY ALL)
SELECT first, second, cnt, CAST(sum(cnt) OVER (PARTITION BY first) AS BIGINT) AS n_first,
       CAST(sum(cnt) OVER (PARTITION BY second) AS BIGINT) AS n_second,
       CAST(cnt AS DOUBLE) * (sum(cnt) OVER ()) / (CAST(n_first AS DOUBLE) * n_second) AS lift
FROM counts
"""


#: Characters of text whose words one task of the index sorts, about a million words, so that they fit its memory.
CHARS_PER_TASK = 8_000_000


def store_word_index(lines: DataFrame, path: str) -> None:
    """Write where every word stands in ``lines`` (line_id, file_name, line_no, line), replacing the table at ``path``.

    The rows are word, line_id, file_name, line_no and positions (from 1, ascending). They are sorted by word over all
    files, so that looking one up reads only the parts of the files that can hold it. A frequent word is dealt over several.
    """
    place = ["line_id", "file_name", "line_no"]
    words = lines.select(*place, F.posexplode(word_tokens("line")).alias("at", "word"))
    chars = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    # Grouping by the same columns moves nothing again.
    dealt = words.repartitionByRange(chars // CHARS_PER_TASK + 1, "word", "line_id")
    index = dealt.groupBy("word", "line_id").agg(F.first("file_name").alias("file_name"), F.first("line_no").alias("line_no"),
                                                 F.array_sort(F.collect_list(F.col("at") + 1)).alias("positions"))
    # Grouping sorted rows leaves them sorted, so each task sorts once; grouping by hash would sort three times.
    with settings(lines.sparkSession, {"spark.sql.execution.useObjectHashAggregateExec": "false"}):
        index.sortWithinPartitions("word", "line_id").write.mode("overwrite").parquet(path)


def find_phrase(spark: SparkSession, path: str, *words: str) -> DataFrame:
    """Where a word, or several in a row, stand by the index at ``path``: line_id, file_name, line_no, positions (of the first)."""
    index = spark.read.parquet(path)
    found = index.where(F.col("word") == words[0]).drop("word")
    for i, word in enumerate(words[1:], 1):
        later = index.where(F.col("word") == word).select("line_id", F.transform("positions", lambda p: p - F.lit(i)).alias("starts"))
        found = found.join(later, "line_id").withColumn("positions", F.array_intersect("positions", "starts")).drop("starts")
    return found.where(F.size("positions") > 0)


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index of all text lines: word, line_id, file_name, line_no, positions."""
    path = new_work_dir(spark, "word_index")
    store_word_index(text_lines(spark, folder, "line_id", "file_name", "line_no", "line"), path)
    return spark.read.parquet(path)
