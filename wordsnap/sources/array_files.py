"""JSON array files of any size, read element by element.

A file is read in pieces that end at commas, which Spark can split over many tasks. Whether a comma
stands between two elements depends on the quotes and brackets before it, so these are added up: within
each block of a file in the order of its pieces, and over the few blocks of a file on their totals. No
task holds more than one element, and none reads a whole file of several blocks.

The counting only decides which pieces belong together. A file is accepted if it starts and ends with
the array's brackets and every element is a JSON value by itself, so a miscount cannot let bad text pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordsnap.functions.json import parse_wrapped, unwrap
from wordsnap.session import new_work_dir
from wordsnap.sources.records import fenced
from wordsnap.sources.tables import broadcast_if_small, write_and_read

#: File blocks whose starting states are sent to every executor at most.
MAX_BROADCAST_BLOCKS = 1_000_000

_BLOCK = ["path", "block"]


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` stand in ``text``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _depth_change(text: Column, in_string: Column) -> Column:
    """Brackets opened less brackets closed in ``text``, without those in strings."""
    outside = F.regexp_replace(F.when(in_string, F.concat(F.lit('"'), text)).otherwise(text), r'"[^"]*("|\z)', "")
    return _count(outside, "[{") - _count(outside, "]}")


def _pieces(spark: SparkSession, path: str, labels: Sequence[str], where: Column | None) -> DataFrame:
    """The text between commas, numbered within its block, with running counts over the block.

    ``quotes`` counts the quotes up to the piece's end, and ``depth`` the brackets: its first number holds
    if the block starts outside a string, its second if the block starts inside one.
    """
    schema = StructType([StructField(name, StringType()) for name in ["value", *labels]])
    text = spark.read.schema(schema).option("lineSep", ",").text(path)
    text = (text if where is None else text.where(where)).select(
        *labels, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), F.monotonically_increasing_id().alias("id"), "value")
    in_order = Window.partitionBy(*_BLOCK).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    # Escaped characters decide nothing, an escaped quote above all.
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    counted = text.withColumn("quotes", F.sum(_count(plain, '"')).over(in_order))
    inside = (F.col("quotes") - _count(plain, '"')) % 2 == 1
    depths = [F.sum(_depth_change(plain, state)).over(in_order) for state in (inside, ~inside)]
    return counted.withColumn("depth", F.array(*depths))


def _before(totals: DataFrame, total: Column, name: str) -> DataFrame:
    """For each block, the sum of ``total`` over the earlier blocks of its file."""
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(name, F.coalesce(F.sum(total).over(earlier), F.lit(0)))


def _numbered(pieces: DataFrame) -> DataFrame:
    """Pieces with the position ``pos`` of their element, and with ``last`` and ``cut`` of their file.

    ``last`` is the position of the file's last element. ``cut`` is true if the file ends with a comma,
    which no piece shows: its bytes are then one more than those of the pieces and of the commas between.
    """
    blocks = pieces.groupBy(*_BLOCK).agg(F.max_by(F.struct("quotes", "depth"), "id").alias("end"))
    blocks = _before(blocks, F.col("end.quotes"), "quotes_before")
    starts_inside = (F.col("quotes_before") % 2).cast("int")
    blocks = _before(blocks, F.get("end.depth", starts_inside), "depth_before")
    starts = blocks.select(*_BLOCK, starts_inside.alias("starts_inside"), "quotes_before", "depth_before")
    ends = ((F.col("quotes_before") + F.col("quotes")) % 2 == 0) & \
        (F.col("depth_before") + F.get("depth", F.col("starts_inside")) == 1)
    placed = pieces.join(broadcast_if_small(starts, MAX_BROADCAST_BLOCKS), _BLOCK).withColumn("ends", ends.cast("int"))

    of_file = Window.partitionBy("path")
    counted = placed.groupBy(*_BLOCK).agg(F.sum("ends").alias("ended"), F.max("file_size").alias("file_size"),
                                          F.sum(F.octet_length("value") + 1).alias("bytes"))
    # Spark leaves out a byte-order mark of three bytes. The size of a compressed file tells nothing.
    missing = F.col("file_size") - F.sum("bytes").over(of_file)
    is_plain = ~F.col("path").rlike(r"\.(gz|bz2|deflate|snappy|lz4|zst)$")
    counted = _before(counted, F.col("ended"), "ended_before").select(
        *_BLOCK, "ended_before", F.sum("ended").over(of_file).alias("last"), (is_plain & missing.isin(0, 3)).alias("cut"))
    earlier = Window.partitionBy(*_BLOCK).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(broadcast_if_small(counted, MAX_BROADCAST_BLOCKS), _BLOCK).withColumn(
        "pos", F.col("ended_before") + F.coalesce(F.sum("ends").over(earlier), F.lit(0)))


def read_array_elements(spark: SparkSession, path: str, labels: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """The elements of the JSON array files at ``path``: path, pos (from 0), element (variant), malformed.

    ``path`` is a file, a folder or a pattern. A file that is not exactly one JSON array gives one row,
    with ``malformed`` true and no element; an empty array gives none, and neither does a file without a
    byte. In a compressed file a comma after the closing bracket goes unnoticed.

    ``labels`` names columns that the folder is partitioned by. They are returned first, as strings, and
    ``where`` may select files by them.
    """
    work = new_work_dir(spark, "array_files")
    pieces = write_and_read(_pieces(spark, path, labels, where), f"{work}/pieces")
    of_element = [*labels, "path", "pos", "last", "cut"]
    in_order = F.array_sort(F.collect_list(F.struct("block", "id", "value")))
    texts = _numbered(pieces).groupBy(*of_element).agg(
        F.array_join(F.transform(in_order, lambda piece: piece["value"]), ",").alias("text"))

    # The array's own brackets stand before its first element and after its last.
    text = F.btrim("text", F.lit(" \t\r\n"))
    first, last = F.col("pos") == 0, F.col("pos") == F.col("last")
    is_framed = (~first | text.startswith("[")) & (~last | text.endswith("]"))
    inner = F.substring(text, F.when(first, 2).otherwise(1), F.length(text) - first.cast("int") - last.cast("int"))
    is_empty = first & last & (F.btrim("inner", F.lit(" \t\r\n")) == "")
    framed = fenced(texts, of_element, inner=F.when(is_framed, inner))
    parsed = fenced(framed, [*of_element, "inner"], wrapped=parse_wrapped("inner"))
    elements = fenced(parsed, [*of_element, "inner"], element=unwrap(F.col("wrapped")))
    elements = elements.select(*of_element, "element", F.coalesce(is_empty, F.lit(False)).alias("is_empty"))
    elements = write_and_read(elements, f"{work}/elements")

    fails = F.max(F.col("cut") | (F.col("element").isNull() & ~F.col("is_empty"))) | (F.max("pos") < F.max("last"))
    failed = elements.groupBy(*labels, "path").agg(fails.alias("malformed")).where("malformed")
    sound = elements.where(~F.col("is_empty")).join(broadcast_if_small(failed.select("path"), MAX_BROADCAST_BLOCKS), "path", "left_anti")
    return sound.select(*labels, "path", F.col("pos").cast("int").alias("pos"), "element", F.lit(False).alias("malformed")).unionByName(
        failed, allowMissingColumns=True)
