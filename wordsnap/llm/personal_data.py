"""Personal data in texts: fixed patterns, and contexts learned from what these find.

What the fixed patterns find seeds a graph of contexts and values. A context is made of the words before
and after a value; a value is any number or address. A context is trusted if enough seeds of one kind stand
in it and few values known to be anything else. Its other values become known too, and in turn support
further contexts. Values of trusted contexts are personal data that no fixed pattern describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsnap.llm.spans import ascii_lower, computed_once, count_before, match_spans
from wordsnap.llm.steps import staged
from wordsnap.sources.tables import broadcast_if_small

#: The kinds and their expressions. Each starts where a run of its first characters starts (or the
#: last match ended) and never gives a character back, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}"
#: Anything that contexts can tell about: addresses, also as "name (at) host", and numbers.
VALUE = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
         r"|(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])*+")
#: A word beside a value, with a mark that may follow it, and how many characters are searched for words.
BESIDE, REACH = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]++(?:\x20?[:=#])?", 60
DATE = r"^(?:[0-9]{4}[-./][0-9]{1,2}[-./][0-9]{1,2}|[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{4})$"
#: Shorter numbers and dates are known to be of no kind.
LEAST_DIGITS, OTHER = 6, len(PATTERNS)
#: Distinct seeds of a kind that a context needs, and their share of all its values of a known kind.
LEAST_SUPPORT, LEAST_SHARE = 5, 0.8
BROADCAST_ROWS = 100_000


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_valid(kind: str, found: Column) -> Column:
    n = F.char_length(digits(found))
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", digits(found))
    return n.between(9, 15)


def known_spans(text: Column) -> Column:
    """What the fixed patterns find: ``start``, ``rank`` (of the kind) and ``end``, by start and rank."""
    has_digit = text.rlike("[0-9]")
    may_hold = {"email": F.contains(text, F.lit("@")), "ip": has_digit, "card": has_digit, "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def spans(rank: int, kind: str) -> Column:
        right = F.filter(match_spans(text, F.lit(PATTERNS[kind])), lambda x: is_valid(kind, x["found"]))
        placed = F.transform(right, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end")))
        return F.when(may_hold[kind], placed).otherwise(none)

    return F.array_sort(F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS))))


def values_in_context(found: Column, pieces: Column) -> Column:
    """All numbers and addresses: ``value``, ``address`` (whether it is one), ``other``, ``contexts``, ``start`` and ``end``.

    ``found`` are the places of ``VALUE`` in a text, ``pieces`` the texts between them.
    """
    def beside(x: Column) -> Column:
        address = x["span"]["found"].rlike("[A-Za-z@]")
        value = F.when(address, ascii_lower(x["span"]["found"])).otherwise(digits(x["span"]["found"]))
        other = ~address & ((F.char_length(value) < LEAST_DIGITS) | x["span"]["found"].rlike(DATE))
        before = F.regexp_extract_all(ascii_lower(F.right(x["before"], F.lit(REACH))), F.lit(BESIDE), F.lit(0))
        after = F.regexp_extract_all(ascii_lower(F.left(x["after"], F.lit(REACH))), F.lit(BESIDE), F.lit(0))
        last, first = F.try_element_at(before, F.lit(-1)), F.get(after, F.lit(0))
        contexts = F.array(F.concat(last, F.lit(" _")), F.concat(F.try_element_at(before, F.lit(-2)), F.lit(" "), last, F.lit(" _")),
                           F.concat(last, F.lit(" _ "), first), F.concat(F.lit("_ "), first, F.lit(" "), F.get(after, F.lit(1))))
        return F.struct(value.alias("value"), address.alias("address"), other.alias("other"), F.array_compact(contexts).alias("contexts"),
                        x["span"]["start"].alias("start"), x["span"]["end"].alias("end"))

    following = F.slice(pieces, F.lit(2), F.size(pieces))
    zipped = F.arrays_zip(found.alias("span"), pieces.alias("before"), following.alias("after"))
    return F.transform(F.filter(zipped, lambda x: x["span"].isNotNull()), beside)


def known_kind(value: Column, by_kind: Column) -> Column:
    """The rank of the first of the known spans that ``value`` touches, or null.

    ``by_kind`` holds the spans of each kind. Spans of one kind do not overlap, so only the first that ends
    behind the start of ``value`` needs a look.
    """
    def first(spans: Column) -> Column:
        span = F.get(spans, count_before(spans, lambda x: x["end"] <= value["start"]))
        return F.when(span["start"] < value["end"], span)

    return F.array_min(F.transform(by_kind, first))["rank"]


def may_be(given: Column) -> Column:
    """Whether a ``value`` has the form of the kind with rank ``given``; every IP address is found by its own pattern."""
    n = F.char_length("value")
    return (F.when(given == KINDS.index("email"), F.col("address")).when(given == KINDS.index("card"), n.between(12, 19))
            .when(given == KINDS.index("phone"), n.between(LEAST_DIGITS, 15)).otherwise(False))


def trusted_contexts(values: DataFrame) -> DataFrame:
    """``context``, ``address``, ``given`` (the rank of a kind) and ``share`` of the contexts that stand for one kind.

    ``values`` has a row for each occurrence: ``context``, ``value``, ``address``, and ``rank`` of the kind
    it is known to be of, or null. Unknown values count neither for nor against a context. The search ends
    when trusted contexts hold no value that is still unknown.
    """
    graph = staged(values.groupBy("context", "address", "value").agg(F.min("rank").alias("rank")), "personal-data")
    while True:
        by_kind = [F.struct(F.count(F.when(F.col("rank") == i, 1)).alias("support"), F.lit(i).alias("given")) for i in range(len(KINDS))]
        scored = (graph.where("rank is not null").groupBy("context", "address")
                  .agg(F.greatest(*by_kind).alias("best"), F.count("*").alias("n"))
                  .select("context", "address", "best.*", (F.col("best.support") / F.col("n")).alias("share")))
        trusted = staged(scored.where((F.col("share") >= LEAST_SHARE) & (F.col("support") >= LEAST_SUPPORT)), "personal-data")
        unknown = graph.where("rank is null")
        reached = (unknown.join(broadcast_if_small(trusted, BROADCAST_ROWS), ["context", "address"]).where(may_be(F.col("given")))
                   .groupBy("value").agg(F.max(F.struct("share", "support", "given")).alias("best")).select("value", "best.given"))
        reached = staged(reached, "personal-data")
        if reached.isEmpty():
            return trusted
        now = unknown.join(reached, "value", "left").select("context", "address", "value", F.col("given").alias("rank"))
        graph = staged(graph.where("rank is not null").select("context", "address", "value", "rank").union(now), "personal-data")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``spans`` of each of ``docs``, which has ``doc_id`` and ``text``.

    Both are arrays of ``start``, ``rank`` (of the kind in ``KINDS``) and ``end``, in characters from
    0, end exclusive, and sorted. ``known`` is what the fixed patterns find; ``spans`` adds the values
    of trusted contexts that touch none of it. A null or empty text has neither. Rows that repeat a
    ``doc_id`` share the added spans.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", known_spans(text).alias("known"), match_spans(text, F.lit(VALUE)).alias("found"),
                          F.split(text, F.lit(VALUE), F.lit(-1)).alias("pieces"))
    scanned = staged(scanned.select("doc_id", "known", values_in_context(F.col("found"), F.col("pieces")).alias("values")), "personal-data")
    of_kind = lambda rank: F.filter("known", lambda x: x["rank"] == rank)
    by_kind = F.array(*map(of_kind, range(len(KINDS))))
    ranked = computed_once(by_kind, lambda spans: F.transform("values", lambda x: F.struct(
        x.alias("x"), F.coalesce(known_kind(x, spans), F.when(x["other"], OTHER)).alias("rank"))))
    each = scanned.select("doc_id", F.inline(ranked)).select("doc_id", "x.*", "rank")
    each = each.select("doc_id", "value", "address", "start", "end", "rank", F.explode("contexts").alias("context"))
    trusted = broadcast_if_small(trusted_contexts(each), BROADCAST_ROWS)
    added = (each.where("rank is null").join(trusted, ["context", "address"]).where(may_be(F.col("given")))
             .groupBy("doc_id", "start", "end").agg(F.max(F.struct("share", "support", "given")).alias("best"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", F.col("best.given").alias("rank"), "end")).alias("added")))
    every = F.concat("known", F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int>>")))
    return scanned.join(added, "doc_id", "left").select("doc_id", "known", F.array_sort(every).alias("spans"))


def personal_data_in_documents(spark, sf_dir: str) -> DataFrame:
    """The personal data in each of the ``documents``: counts by kind of the fixed patterns, and all places."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"])), ",")
    count = lambda rank: F.size(F.filter("known", lambda x: x["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
