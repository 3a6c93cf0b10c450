"""Brute-force Python versions of the jobs, used as test oracles on small tables."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict

FIELDS = ("app_id", "order_num", "dau", "deal_user_cnt", "dt")


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def loads_strict(text):
    """Parse exactly one JSON value; duplicate keys and NaN/Infinity are errors."""
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)


def classify(text, names=FIELDS):
    """(reason, record) of one JSON text under the strict rules."""
    try:
        obj = loads_strict(text)
    except (ValueError, TypeError, RecursionError):
        return "malformed", None
    return classify_value(obj, names)


def classify_value(obj, names=FIELDS):
    if not isinstance(obj, dict):
        return "malformed", None
    if any(n not in obj for n in names):
        return "missing", None
    if any(obj[n] is None for n in names):
        return "null", None
    if any(not isinstance(obj[n], str) for n in names):
        return "not_string", None
    return None, {n: obj[n] for n in names}


def split_tokens(line):
    """Java's line.split("\\W+") with ASCII word characters."""
    if line is None:
        return []
    parts = re.split(r"[^A-Za-z0-9_]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line != "" else [""]


def word_count(lines):
    return Counter(t for line in lines for t in split_tokens(line))


def compare(current, base, names=FIELDS, key="app_id", prefix="base_"):
    by_key = defaultdict(list)
    for b in base:
        by_key[b[key]].append(b)
    out = []
    for c in current:
        if c[key] is None:
            continue
        for b in by_key.get(c[key], []):
            out.append(tuple(c[n] for n in names) + tuple(b[n] for n in names))
    return out


def sample_index(app_id, seed=42, width=10):
    return int(hashlib.md5(f"{seed}|{app_id}".encode()).hexdigest()[:8], 16) % width


def glob_match(pattern, name):
    rx = "".join("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch) for ch in pattern)
    return re.fullmatch(rx, name) is not None
