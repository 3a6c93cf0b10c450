"""Jobs that bring inputs of several forms into one: metric records of every delivery format into one
snapshot table, and text files of any compression, encoding and line ends into clean text.
"""

from __future__ import annotations

import codecs
import gzip
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wordsnap.operators.rows import conform_rows, last_per_group, map_elements, union_all
from wordsnap.plans.metric_jobs import decoded_metrics, metric_lines
from wordsnap.session import new_work_dir
from wordsnap.sources.records import METRIC_FIELDS, decode_elements, fenced, pairs_to_rows, parse_array, stage_outcomes
from wordsnap.sources.tables import read_table

#: What every delivered record is bound to. ``id`` and ``pos`` say where in its source it stands, and
#: ``rank`` which source wins when two records were loaded at the same time.
DELIVERED_SCHEMA = ("source string, rank int, id bigint, pos int, loaded_at timestamp_ntz, reason string, "
                    "record struct<app_id string, order_num string, dau string, deal_user_cnt string, dt string>")


def delivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric record of ``metric_lines``, ``snapshot_arrays`` and ``pair_records`` in ``DELIVERED_SCHEMA``.

    A record conforms if it holds each of the five fields once, as a string; any other has a ``reason``.
    A snapshot file that is not one valid JSON array counts as one malformed record.
    """
    lines = metric_lines(spark, folder, columns=("rec_id", "dt", "json", "loaded_at"))
    lines = decoded_metrics(lines, keep=("rec_id", "loaded_at")).withColumnRenamed("rec_id", "id")

    files = read_table(spark, folder, "snapshot_arrays", ["doc_id", "written_at", "body"])
    place = [F.col("doc_id").alias("id"), F.col("written_at").alias("loaded_at")]
    parsed = fenced(files.select(*place, "body"), ["id", "loaded_at"], _elements=parse_array("body"))
    elements = parsed.select("id", "loaded_at", F.col("_elements").isNull().alias("_broken"), F.posexplode_outer("_elements").alias("pos", "element"))
    elements = elements.where(F.col("_broken") | F.col("pos").isNotNull())
    arrays = decode_elements(elements, METRIC_FIELDS, keep=["id", "pos", "loaded_at"])

    pairs = read_table(spark, folder, "pair_records", ["record_id", "loaded_at", "pairs"])
    pairs = pairs_to_rows(pairs, keep=("record_id", "loaded_at"), complete=True).withColumnRenamed("record_id", "id")

    def bound(rows: DataFrame, source: str, rank: int) -> DataFrame:
        named = rows.withColumns({"source": F.lit(source), "rank": F.lit(rank), "record": F.struct(*METRIC_FIELDS)})
        return conform_rows(named, DELIVERED_SCHEMA)

    return union_all([bound(lines, "metric_lines", 3), bound(arrays, "snapshot_arrays", 2), bound(pairs, "pair_records", 1)])


def consolidate_snapshot_sources(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One snapshot table out of all three delivery formats: the latest record of each day and app.

    Returns the five fields, the ``source`` of the winning record and its ``loaded_at``. Among records
    loaded at the same time metric lines win over snapshot files, and those over column/value pairs; within
    a source the greatest id wins, then the later element. Records that do not conform replace the
    Parquet table at ``quarantine``, with their source, place and reason.
    """
    accepted, _ = stage_outcomes(delivered_records(spark, folder), new_work_dir(spark, "delivered_records"), quarantine=quarantine)
    rows = accepted.select("source", "rank", "id", "pos", "loaded_at", "record.*")
    latest = last_per_group(rows, ["dt", "app_id"], ["loaded_at", "rank", "id", "pos"], ["order_num", "dau", "deal_user_cnt", "source"])
    return latest.select(*METRIC_FIELDS, "source", "loaded_at")


CLEAN_TEXT = "encoding string, n_lines bigint, text string"


def clean_text(file: Row) -> dict[str, object]:
    """The text of a file (``path``, ``content``) with its encoding and number of lines.

    Names in ``.gz`` are unpacked. A byte-order mark at the start is dropped. Bytes that are not UTF-8 are
    read as Latin-1. CRLF, LF and CR end a line, and each line comes out with one LF.
    """
    content = gzip.decompress(file.content) if file.path.endswith(".gz") else file.content
    content = bytes(content).removeprefix(codecs.BOM_UTF8)
    try:
        encoding, text = "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    if text and not text.endswith("\n"):
        text += "\n"
    return {"encoding": encoding, "n_lines": text.count("\n"), "text": text}


def normalize_text_files(spark: SparkSession, folder: str, convert: Callable[[Row], object] = clean_text,
                         result_type: DataType | str = CLEAN_TEXT) -> DataFrame:
    """Every file of ``text_files`` through a conversion function: path, and the fields of its result.

    ``convert`` takes a row of ``path`` and ``content`` and returns one struct of ``result_type``. By default
    files come out as clean UTF-8 text.
    """
    files = read_table(spark, folder, "text_files", ["path", "content"])
    converted = map_elements(files.select("path", F.struct("path", "content").alias("file")), "file", convert, result_type)
    return converted.select("path", "file.*")
