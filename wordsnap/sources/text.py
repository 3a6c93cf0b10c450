"""Text files in and out: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsnap.functions.text import split_lines


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files at ``path`` (a file, folder or glob) as a ``line`` column.

    Lines end at LF, CRLF or CR; blank lines are kept; ``.gz`` files are decompressed.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into a folder of part files, replacing the folder whole."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def document_lines(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per line of each document, with the line's position (from 0) in ``line_no``."""
    return documents.select(*keep, F.posexplode(split_lines(text)).alias("line_no", "line"))
