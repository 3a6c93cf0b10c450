"""Tokenizers and line splitting as JVM-side column expressions.

The default tokenizer reproduces Java's ``line.split("\\W+")``: ASCII word characters, case kept,
trailing empty pieces dropped, a leading empty piece when the line starts with a delimiter, and one
empty token for an empty line. It is expressed with ``regexp_extract_all`` because ``split`` keeps
trailing empty pieces and so over-counts the empty word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extraction pattern equivalent to splitting on the delimiter pattern \W+ (Java regex, ASCII \w):
# a zero-width match at the start of the line stands for the leading empty piece, which exists when
# the line is empty or starts with delimiters that are followed by a word; every \w+ run is a token.
SPLIT_TOKEN_PATTERN = r"\A(?=\W+\w|\z)|\w+"

# Maximal runs of ASCII word characters: the tokens above without the empty ones.
WORD_PATTERN = r"\w+"

# Unicode-aware words: letters, combining marks, decimal digits and connector punctuation.
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}\p{Pc}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str) -> Column:
    """Ordered tokens of a line as ``line.split("\\W+")`` gives them; null line gives []."""
    line = _col(line)
    tokens = F.regexp_extract_all(line, F.lit(SPLIT_TOKEN_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def word_tokens(line: Column | str) -> Column:
    """Maximal runs of ASCII letters, digits and underscore, case kept; null line gives []."""
    tokens = F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def unicode_words(line: Column | str) -> Column:
    """Maximal runs of Unicode word characters (L*, M*, Nd, Pc); null line gives []."""
    tokens = F.regexp_extract_all(_col(line), F.lit(UNICODE_WORD_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def fold_ascii_case(word: Column | str) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(_col(word), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_lines(text: Column | str) -> Column:
    """Lines of a document: each CRLF, CR or LF ends one line; nothing follows a final break."""
    text = _col(text)
    # Plain replacements and a one-character split are several times faster than a pattern of all breaks.
    unified = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    # A final break ends the last line rather than starting an empty one.
    body = F.when(unified.endswith("\n"), F.left(unified, F.length(unified) - 1)).otherwise(unified)
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
