"""File-name patterns and small scalar helpers shared by the jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_regex(pattern: str) -> str:
    """Java regex matching a whole file name: ``*`` is any run of non-``/`` characters, ``?`` one."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_literal_prefix(pattern: str) -> str:
    """The part of a pattern before its first wildcard."""
    cut = [i for i in (pattern.find("*"), pattern.find("?")) if i >= 0]
    return pattern[: min(cut)] if cut else pattern


def glob_filter(name: Column, pattern: str) -> Column:
    """Predicate for ``name`` matching ``pattern``, shaped so the parquet scan can use it.

    A pattern without wildcards becomes an equality and a pattern with a literal prefix adds a
    ``startswith``; both push down to the file scan, leaving the regex for the remaining rows.
    """
    prefix = glob_literal_prefix(pattern)
    if prefix == pattern:
        return name == F.lit(pattern)
    match = name.rlike(glob_to_regex(pattern))
    return name.startswith(prefix) & match if prefix else match


def glob_regex_column(pattern: Column) -> Column:
    """``glob_to_regex`` for a column of patterns, evaluated by Spark."""
    escaped = F.regexp_replace(pattern, r"([\\.\[\]{}()+^$|])", r"\\$1")
    return F.concat(F.lit("^"), F.replace(F.replace(escaped, F.lit("*"), F.lit("[^/]*")),
                                          F.lit("?"), F.lit("[^/]")), F.lit("$"))


def quoted(name: str) -> str:
    """A column name as Spark SQL reads it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def digits_to_long(value: Column | str) -> Column:
    """A string of ASCII digits that fits a signed 64-bit integer as a long, else null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.rlike(r"\A[0-9]+\z"), value.try_cast("bigint"))


def sample_index(key: Column, seed: int, width: int) -> Column:
    """Repeatable pseudo-random index in [0, width): first 8 hex digits of md5('seed|key') mod width."""
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(width)).cast("int")
