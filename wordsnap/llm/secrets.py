"""Secrets in texts: one automaton reads every rule in one pass, then places are measured exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsnap.llm.automaton import Automaton
from wordsnap.llm.word_hashes import in_chunks, utf8_buffers


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``secret`` part is shorter than ``shortest`` are dropped.

    ``hint`` is the expression that the automaton reads; it matches within each match of ``pattern``
    that is long enough, and leaves counting to ``pattern``: counters of several rules would multiply
    the states. ``pattern`` has the secret in its last group, or is it as a whole.
    """

    kind: str
    hint: str
    pattern: str
    shortest: int
    ignore_case: bool = False


_NAMES = "(?:password|passwd|secret|token|api_?key)"
_GIVEN = r"[\"']?\x20*[:=]\x20*[\"']?"
RULES = [
    Rule("assign", _NAMES + _GIVEN + "[A-Za-z0-9+/_.=-]", f"(?i:{_NAMES}){_GIVEN}([A-Za-z0-9+/_.=-]+)", 12, True),
    Rule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16}", "[0-9a-f]+", 16),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abeprs]-[A-Za-z0-9]", "xox[abeprs]-[A-Za-z0-9][A-Za-z0-9-]*", 15),
    Rule("google", "AIza[A-Za-z0-9_-]", "AIza[A-Za-z0-9_-]+", 39),
    Rule("payment", "[rs]k_(?:live|test)_[A-Za-z0-9]", "[rs]k_(?:live|test)_[A-Za-z0-9]+", 24),
    Rule("jwt", r"\.eyJ[A-Za-z0-9_-]", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", "PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
]
BASE_KINDS = ("assign", "access", "hex")
SHORTEST = 8
FINDINGS = "array<struct<kind:string,start:int,end:int>>"


@cache
def compiled() -> tuple[Automaton, list[re.Pattern]]:
    """The automaton of all rules and their own expressions; built once in a process."""
    return Automaton([(r.hint, r.ignore_case) for r in RULES]), [re.compile(r.pattern.encode()) for r in RULES]


def scan_texts(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """The kind, start and end (in characters) of the secrets in each text, by start and rule."""
    automaton, patterns = compiled()
    data, offsets = utf8_buffers(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for start, end, rules in zip(*automaton.scan(data, offsets[:-1], SHORTEST)):
        doc = int(np.searchsorted(offsets, start, side="right")) - 1
        stretch = data[start:end].tobytes()
        for i, rule in enumerate(RULES):
            if rules >> i & 1:
                for match in patterns[i].finditer(stretch):
                    if len(match[match.re.groups]) >= rule.shortest:
                        found[doc].append((int(start) + match.start(), i, int(start) + match.end()))
    return [_in_characters(data, int(offsets[i]), spans) if spans else [] for i, spans in enumerate(found)]


def _in_characters(data: np.ndarray, begin: int, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    last = max(end for _, _, end in spans)
    before = np.append(0, np.cumsum((data[begin:last] & 0xC0) != 0x80))
    return [(RULES[i].kind, int(before[start - begin]), int(before[end - begin])) for start, i, end in sorted(spans)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` of each of ``docs``, which has ``doc_id`` and ``text``.

    ``findings`` lists ``kind``, ``start`` and ``end`` (characters from 0, end exclusive) by start,
    then in the order of the rules. Matches of one kind never overlap; a null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in in_chunks(batch):
                spans = [[dict(zip(("kind", "start", "end"), x)) for x in own] for own in scan_texts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, findings {FINDINGS}")


def secrets_in_documents(spark, sf_dir: str) -> DataFrame:
    """The secrets of each of the ``documents``: counts of the base kinds, and all places."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))
