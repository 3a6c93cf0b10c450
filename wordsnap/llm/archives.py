"""Legacy web archives (ARC) converted to WARC, and WARC read back.

Archives are gzip files. Spark reads each in one task, as a stream of lines, so memory is bounded by
the largest record and any file system of Spark will do. Declared lengths, never the content, tell
where records end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsnap.llm.steps import staged
from wordsnap.sources.tables import broadcast_if_small

#: Fields of a record's header line, by the version that the archive's first record declares.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"],
}
ARC_SCHEMA = "file string, number long, url string, ip string, date string, mime string, complete boolean, http binary, payload binary"
WARC_SCHEMA = "record_id string, record_type string, refers_to_id string, url string, date string, digest string, complete boolean, http binary, payload binary"
#: An address and a date, which tell where the URL ends if it or the content type holds blanks.
ADDRESS, DATE = re.compile(rb"[0-9]+(\.[0-9]+){3}|[0-9A-Fa-f]*:[0-9A-Fa-f:.]+"), re.compile(rb"[0-9]{12,14}")
#: Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000
#: Rows of a few short strings that are sent to every executor at most.
BROADCAST_ROWS = 200_000
ROWS_PER_BATCH = 256


class Lines:
    """A file's lines, from which blocks of a given number of bytes can be taken."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.pushed = lines, None

    def line(self) -> bytes | None:
        """The next line without its line feed, or None at the end."""
        if self.pushed is not None:
            line, self.pushed = self.pushed, None
            return line
        return next(self.lines, None)

    def block(self, length: int) -> bytes:
        """The next ``length`` bytes, or fewer at the end of the file.

        Whether a file ends with a line feed is not known: one that just completes the block is taken as there.
        """
        parts, held = [], 0
        while held < length and (line := self.line()) is not None:
            parts.append(line)
            held += len(line) + 1
        data = b"".join(part + b"\n" for part in parts)
        if held > length:
            self.pushed = data[length:-1]
        return data[:length] if held >= length else data[:-1]


def read_archives(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """The records that ``parse(file, lines)`` yields as tuples, for each gzip file in ``path``."""
    names = [field.name for field in spark.createDataFrame([], schema).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (pair for batch in batches for pair in zip(batch.column("file").to_pylist(), batch.column("line").to_pylist()))
        rows: list[tuple] = []
        for file, own in groupby(lines, key=lambda pair: pair[0]):
            if not file.endswith(".gz"):
                raise ValueError(f"{file}: only gzip archives are read whole; others could be split within a record")
            for row in parse(file, Lines(line for _, line in own)):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield batch_of(rows)
                    rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(values), kinds[i]) for i, values in enumerate(zip(*rows))], names)

    kinds = [{"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[field.split()[1]]
             for field in schema.split(", ")]
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")).mapInArrow(run, schema)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header, with the empty line that ends it, and its body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [at + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    end = min(ends, default=len(block))
    return block[:end], block[end:]


def header_values(line: bytes, n_fields: int) -> list[bytes] | None:
    """URL, address, date, content type and length of a record's header line, or None if it is none."""
    values = line.split(b" ")
    if len(values) < n_fields or not values[-1].isdigit():
        return None
    behind, at = len(values) - (n_fields - 4), 1
    if len(values) > n_fields:
        places = range(1, behind - 2)
        at = next((i for i in places if ADDRESS.fullmatch(values[i]) and DATE.fullmatch(values[i + 1])), 0)
    return [b" ".join(values[:at]), *values[at:at + 2], b" ".join(values[at + 2:behind]), values[-1]] if at else None


def parse_arc(file: str, lines: Lines) -> Iterator[tuple]:
    """The records of an ARC file. Lines that are no header where one should stand are passed over."""
    fields, number = ARC_FIELDS[b"1"], 0
    while (line := lines.line()) is not None:
        # The first record's own line is alike in both versions.
        values = header_values(line.rstrip(b"\r"), len(ARC_FIELDS[b"1"] if line.startswith(b"filedesc:") else fields))
        if values is None:
            continue
        length = int(values[-1])
        block = lines.block(length)
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS.get(block[:1], fields)
        http, payload = split_http(block)
        yield (file, number, *(v.decode("utf-8", "replace") for v in values[:4]), len(block) == length, http, payload)
        number += 1


def parse_warc(file: str, lines: Lines) -> Iterator[tuple]:
    """The records of a WARC file, also those whose header or content is cut."""
    while (line := lines.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        header: dict[str, str] = {}
        while line := (lines.line() or b"").rstrip(b"\r"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        length = header.get("content-length", "")
        block = lines.block(int(length)) if length.isdigit() else b""
        complete = length == str(len(block)) and "warc-truncated" not in header
        yield (*map(header.get, ("warc-record-id", "warc-type", "warc-refers-to", "warc-target-uri", "warc-date")),
               header.get("warc-payload-digest", "").removeprefix("sha1:"), complete, *split_http(block))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in ``path``, of either version, with HTTP header and payload apart."""
    return read_archives(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``.

    The payload of a revisit is empty: the record named by ``refers_to_id`` has it. A record that ends
    early, or says that it was cut, is not ``complete``; fields that its header lacks are null.
    """
    return read_archives(spark, path, parse_warc, WARC_SCHEMA)


def payload_records(records: DataFrame, key: Column) -> DataFrame:
    """For each of the ``records`` of ``read_warc`` that holds a page: what its payload is and which record has it.

    Returns ``key`` (an expression that names a record), ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type``, and for revisits the key of the response they refer to as ``refers_to``.
    """
    sized = staged(records.where("record_type in ('response', 'revisit')").select(
        key.alias("key"), "record_id", "record_type", "refers_to_id", "digest", F.octet_length("payload").cast("long").alias("own_bytes")), "archives")
    responses = sized.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to"), F.col("own_bytes").alias("first_bytes"))
    return sized.join(responses, "refers_to_id", "left").select(
        "key", F.coalesce("first_bytes", "own_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, preferred: Column | None = None) -> None:
    """Write the records of the ARC files in ``arc_path`` as gzip WARC files into the new folder ``warc_path``.

    An archive's own description becomes a ``warcinfo`` record, everything else a ``response``. Of
    records with equal payloads of at least 1000 bytes, the one with the largest ``preferred`` (an
    expression over the columns of ``read_arc``; by default the date) keeps the payload, and the
    others are ``revisit`` records that refer to it. Record identifiers follow from file and position,
    so converting again gives the same ones. Dates that are no 14 digits become the epoch.
    """
    hashed = F.md5(F.concat_ws("\n", "file", "number").cast("binary"))
    record_id = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(hashed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    records = read_arc(spark, arc_path).withColumns({
        "record_id": record_id, "digest": F.sha1("payload"), "preferred": F.col("date") if preferred is None else preferred,
        "info": F.startswith("url", F.lit("filedesc:"))})
    records = staged(records, "archives")
    large = records.where(~F.col("info") & (F.octet_length("payload") >= LEAST_REVISIT_BYTES)).select("record_id", "digest", "preferred")
    first = large.groupBy("digest").agg(F.max(F.struct("preferred", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = staged(large.join(first, "digest").where("record_id != first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to")), "archives")
    typed = records.join(broadcast_if_small(revisits, BROADCAST_ROWS), "record_id", "left")
    digits = F.when(F.col("date").rlike("^[0-9]{14}$"), F.col("date")).otherwise("19700101000000")
    date = F.regexp_replace(digits, "^(.{4})(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    kind = F.when(F.col("info"), "warcinfo").when(revisit, "revisit").otherwise("response")
    content = F.when(F.octet_length("http") > 0, "application/http; msgtype=response").when(F.col("info"), "text/plain").otherwise(F.col("mime"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda when, *lines: F.when(when, F.concat(*lines)).otherwise("")
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", date),
        optional(~F.col("info"), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        optional(revisit, line("WARC-Refers-To", F.col("refers_to")),
                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        optional(~F.col("complete"), line("WARC-Truncated", F.lit("unspecified"))),
        line("Content-Type", content), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (typed.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path))
