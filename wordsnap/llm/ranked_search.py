"""Ranked word search over many documents by Block-Max MaxScore.

Documents are dealt into shards. In a shard every word has a list of the documents that hold it, in blocks of
packed numbers, and each block tells the best score it can give. A query takes its words by the most that each
can add. Words that together cannot lift a document over the query's worst result so far are not
essential: only documents of the other lists are candidates, and a candidate is dropped if the blocks where it
could stand in the remaining lists promise too little. Only blocks with candidates left are unpacked. Every
shard returns its best documents, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordsnap.llm.steps import map_groups, staged
from wordsnap.sources.tables import broadcast_if_small

#: ASCII letters and digits, and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Documents in a shard, about.
SHARD_DOCS = 1 << 15
#: Documents of one packed block of a list.
BLOCK_DOCS = 128
#: Documents that a query scores at once; its bar rises after each such part of a shard.
WINDOW_DOCS = 1 << 12
#: Queries that meet a shard in one task at most.
SHARD_QUERIES = 1 << 12
#: Query words sent to every executor at most.
MAX_BROADCAST_WORDS = 1_000_000

_PACKED = "shard int, word_id long, held int, first_doc long, last_doc long, most long, docs binary, scores binary"


def words_of(text: str) -> Column:
    """The words of a text column, with A-Z in lower case; none for a null text."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), 0), F.array().cast("array<string>"))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in the fewest bytes each that hold the largest."""
    kind = np.min_scalar_type(int(numbers.max()))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """What ``pack`` was given."""
    return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int64)


def build_index(postings: DataFrame) -> DataFrame:
    """Postings (shard, word_id, doc_id, score) as packed blocks, each with its documents' range and best score.

    A document that is in a list twice stands there once, with its better score.
    """
    lists = postings.groupBy("shard", "word_id").agg(F.array_sort(F.collect_list(F.struct("doc_id", "score"))).alias("held"))
    lists = lists.select("shard", "word_id", F.col("held.doc_id").alias("docs"), F.col("held.score").alias("scores"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, word_id, docs, scores in zip(*(batch.column(c) for c in ("shard", "word_id", "docs", "scores"))):
                docs, starts = np.unique(docs.values.to_numpy(), return_index=True)
                scores = np.maximum.reduceat(scores.values.to_numpy(), starts)
                cuts = range(0, len(docs), BLOCK_DOCS)
                blocks = [(docs[i:i + BLOCK_DOCS], scores[i:i + BLOCK_DOCS]) for i in cuts]
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(shard, len(blocks)), pa.repeat(word_id, len(blocks)), pa.array([len(d) for d, _ in blocks], pa.int32()),
                    pa.array([d[0] for d, _ in blocks]), pa.array([d[-1] for d, _ in blocks]), pa.array([s.max() for _, s in blocks]),
                    pa.array([pack(d - d[0]) for d, _ in blocks]), pa.array([pack(s) for _, s in blocks])],
                    names=["shard", "word_id", "held", "first_doc", "last_doc", "most", "docs", "scores"])

    return lists.mapInArrow(packed, _PACKED)


class PostingList:
    """The blocks of one word in a shard, in order of their documents."""

    def __init__(self, first: np.ndarray, last: np.ndarray, most: np.ndarray, docs: list[bytes], scores: list[bytes]) -> None:
        self.first, self.last, self.most, self.docs, self.scores = first, last, most, docs, scores
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their scores, unpacked when first needed."""
        if i not in self.unpacked:
            self.unpacked[i] = unpack(self.docs[i]) + self.first[i], unpack(self.scores[i])
        return self.unpacked[i]

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` to below ``high``, and their scores."""
        parts = [self.block(i) for i in range(np.searchsorted(self.last, low), np.searchsorted(self.first, high))]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = (np.concatenate(p) for p in zip(*parts))
        inside = slice(*np.searchsorted(docs, [low, high]))
        return docs[inside], scores[inside]

    def promised(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document, the block where it could stand (-1 if none), and the most that this block gives."""
        at = np.searchsorted(self.last, docs)
        held = at < len(self.last)
        held[held] = self.first[at[held]] <= docs[held]
        return np.where(held, at, -1), np.where(held, self.most[np.minimum(at, len(self.last) - 1)], 0)

    def scores_of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The score of each document, 0 where it is not in the list; ``blocks`` are those of ``promised``."""
        found = np.zeros(len(docs), np.int64)
        for i in np.unique(blocks[blocks >= 0]):
            mine = blocks == i
            held, scores = self.block(i)
            at = np.minimum(np.searchsorted(held, docs[mine]), len(held) - 1)
            found[mine] = np.where(held[at] == docs[mine], scores[at], 0)
        return found


def best_documents(lists: list[PostingList], weights: np.ndarray, limits: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest sums of weight times score above 0, best first, and the sums.

    ``limits`` holds the most that each list can add to any document. ``windows`` are document ids that cut the
    shard into parts, ascending, the last one beyond all.
    """
    order = np.argsort(limits, kind="stable")
    lists, weights, limits = [lists[i] for i in order], weights[order], limits[order]
    reach = np.cumsum(limits)
    docs, sums, bar = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for low, high in zip(windows[:-1], windows[1:]):
        # Equal sums go to earlier documents, so a later one has to beat the bar.
        essential = int(np.searchsorted(reach, bar, side="right"))
        if essential == len(lists):
            break
        parts = [lists[i].between(low, high) for i in range(essential, len(lists))]
        found, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        gained = np.zeros(len(found), np.int64)
        np.add.at(gained, where, np.concatenate([p[1] * w for p, w in zip(parts, weights[essential:])]))
        if essential and len(found):
            promises = [lists[i].promised(found) for i in range(essential)]
            # What the blocks of this list and of all before it could still add.
            left = np.cumsum([most * w for (_, most), w in zip(promises, weights)], axis=0)
            alive = np.arange(len(found))
            for i in reversed(range(essential)):
                alive = alive[gained[alive] + left[i][alive] > bar]
                gained[alive] += weights[i] * lists[i].scores_of(found[alive], promises[i][0][alive])
            found, gained = found[alive], gained[alive]
        better = gained > bar
        docs, sums = np.append(docs, found[better]), np.append(sums, gained[better])
        kept = np.lexsort((docs, -sums))[:k]
        docs, sums = docs[kept], sums[kept]
        bar = int(sums[-1]) if len(sums) == k else 0
    return docs, sums


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query over all shards of an index: item_id, rank, doc_id, score.

    ``queries`` has item_id and ``terms``, an array of word_id, weight and ``limit``: the most that the word adds to any
    document.
    """
    shards = staged(index.select("shard").distinct(), "search_shards")
    groups = max(-(-queries.count() // SHARD_QUERIES), 1)
    blocks = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int"))
    # Every shard answers every query: the shards' numbers are few, and go to each query as one list.
    asked = asked.withColumn("shard", F.explode(F.lit([r.shard for r in shards.collect()])))
    cells = blocks.unionByName(asked, allowMissingColumns=True)
    cells = cells.withColumn("cell", F.concat_ws(" ", "shard", "group")).drop("shard", "group", "held")

    def answer(cell: pa.Table) -> pa.Table | None:
        is_query = cell.column("item_id").is_valid()
        asked, blocks = cell.filter(is_query), cell.filter(pc.invert(is_query)).sort_by([("word_id", "ascending"), ("first_doc", "ascending")])
        if not len(asked) or not len(blocks):
            return None
        words, first, last, most = (blocks.column(c).to_numpy() for c in ("word_id", "first_doc", "last_doc", "most"))
        docs, scores = blocks.column("docs").to_pylist(), blocks.column("scores").to_pylist()
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        lists = {int(words[low]): PostingList(first[low:high], last[low:high], most[low:high], docs[low:high], scores[low:high])
                 for low, high in zip(starts, np.append(starts[1:], len(words)))}
        cuts = np.unique(first)
        windows = np.append(cuts[::-(-len(cuts) * WINDOW_DOCS // SHARD_DOCS)], last.max() + 1)
        found = []
        for item, terms in zip(asked.column("item_id").to_pylist(), asked.column("terms").to_pylist()):
            terms = [t for t in terms if t["word_id"] in lists]
            if terms:
                best, sums = best_documents([lists[t["word_id"]] for t in terms], np.array([t["weight"] for t in terms]),
                                            np.array([t["limit"] for t in terms]), windows, k)
                found.append(pa.table({"item_id": np.full(len(best), item), "doc_id": best, "score": sums}))
        return pa.concat_tables(found) if found else None

    best = map_groups(cells, "cell", answer, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query, the ``k`` documents that match its words best: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. With N documents that hold a word, L words in all and
    n in a document, a word found tf times there adds w * ((10**9 * tf) div (1000 * tf + 20 * m)), where m is
    100 - 50 + (50 * n * N) div L. Its weight w is floor(1000 * ln((2 * N + 2) / (2 * df + 1))) for df documents that
    hold it. A query's words count once each. Only scores above 0 are returned; equal ones go by the smaller doc_id.

    Null texts have no words, and queries without a word that occurs give no rows. Rows without an id are left
    out. Queries that repeat an id count as one with the words of all. Documents should not repeat one; where they do,
    the result holds the id once, with the better score for each word.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sizes = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    n_docs, n_words = docs.select(sizes.alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    asked = queries.where(F.col("item_id").isNotNull()).select("item_id", F.explode(words_of("text")).alias("word")).distinct()
    asked = staged(asked, "search_queries")
    ids = staged(asked.select("word").distinct().withColumn("word_id", F.monotonically_increasing_id()), "search_words")
    ids = broadcast_if_small(ids, MAX_BROADCAST_WORDS)

    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of("text").alias("words"))
    found = words.select("doc_id", "row", F.size("words").cast("bigint").alias("n"), F.explode("words").alias("word")).join(ids, "word")
    counts = found.groupBy("row", "doc_id", "n", "word_id").agg(F.count("*").alias("tf"))
    counts = counts.withColumn("m", F.lit(50) + F.expr(f"(50 * n * {n_docs}L) div {n_words}L"))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(-(-n_docs // SHARD_DOCS))).cast("int")
    postings = counts.select(shard.alias("shard"), "word_id", "doc_id", F.expr("(1000000000 * tf) div (1000 * tf + 20 * m)").alias("score"))
    index = staged(build_index(postings), "search_index")

    weight = F.floor(F.lit(1000.0) * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("held") + 1)))
    weights = index.groupBy("word_id").agg(weight.alias("weight"), F.max("most").alias("most"))
    terms = F.struct("word_id", "weight", (F.col("weight") * F.col("most")).alias("limit"))
    weighed = asked.join(ids, "word").join(weights, "word_id").where("weight > 0")
    return search_index(index, staged(weighed.groupBy("item_id").agg(F.collect_list(terms).alias("terms")), "search_terms"), k)


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each item of the table ``benchmark`` best."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return search(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), 50)
