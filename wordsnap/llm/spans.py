"""Column expressions for whole texts: word arrays, and where regular expressions match."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word of running text: anything between blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Steps of sums and searches over arrays of any length.
POWERS = [2 ** i for i in range(30)]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def match_spans(text: Column, pattern: Column) -> Column:
    """The leftmost matches that do not overlap: structs of ``start``, ``end`` and ``found``.

    Positions count characters from 0 and exclude the end. ``pattern`` must not match an empty
    string. Matches and the pieces between them are cut out by the same expression, so a match ends
    where the lengths of all pieces and matches up to it add up to.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.split(text, pattern, F.lit(-1))
    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), found.alias("found")), lambda x: x["found"].isNotNull())
    lengths = F.transform(pairs, lambda x: F.struct((F.char_length(x["piece"]) + F.char_length(x["found"])).alias("end"), x["found"].alias("found")))

    def add(spans: Column, step: Column) -> Column:
        """Each sum over the last ``step`` lengths becomes one over twice as many."""
        before = lambda i: F.coalesce(F.when(i >= step, F.get(spans, i - step)["end"]), F.lit(0))
        summed = F.transform(spans, lambda x, i: F.struct((x["end"] + before(i)).alias("end"), x["found"].alias("found")))
        return F.when(step < F.size(spans), summed).otherwise(spans)

    return F.aggregate(F.array(*map(F.lit, POWERS)), lengths, add, lambda spans: F.transform(spans, lambda x: F.struct(
        (x["end"] - F.char_length(x["found"])).alias("start"), x["end"].alias("end"), x["found"].alias("found"))))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is not computed again for each element of an array that ``use`` goes through."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_before(spans: Column, is_before: Callable[[Column], Column]) -> Column:
    """How many of the first ``spans`` are before some place, by binary search; none behind these may be."""
    return F.aggregate(F.array(*map(F.lit, reversed(POWERS))), F.lit(0), lambda n, step: F.when(
        (n + step <= F.size(spans)) & is_before(F.get(spans, n + step - 1)), n + step).otherwise(n))


class SetAside:
    """A table's columns under names that meet none of an operator's own, and the way back.

    An operator works on ``columns`` next to columns of its own and ends with ``restored``.
    """

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.columns = [F.col(f"`{name}`").alias(f"_given_{i}") for i, name in enumerate(df.columns)]

    def restored(self, *replaced: str) -> list[Column]:
        """The columns under their first names, without those that share a name, in any case, with ``replaced``."""
        gone = {name.lower() for name in replaced}
        return [F.col(f"_given_{i}").alias(name) for i, name in enumerate(self.names) if name.lower() not in gone]
