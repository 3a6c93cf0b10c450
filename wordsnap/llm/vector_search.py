"""Exact search for the vectors with the largest inner product, by branch and bound over dimensions.

Queries and rows meet in cells: every cell holds one block of the queries and one slice of the rows, so
that any number of either fits. In a cell the rows lie dimension by dimension. Scores grow over one block
of dimensions after the other, and by the Cauchy-Schwarz inequality the mass that a query and a row have
left limits what the remaining ones can add. Pairs that cannot reach the query's best rows any more are
left behind, and once most are gone, only the surviving ones are carried on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordsnap.llm.steps import map_groups

#: Rows, and queries, that a cell holds about at most.
CELL_ROWS = 1 << 16
#: Rows of a cell that are scored at once; after each such chunk the bar for the next ones rises.
CHUNK_ROWS = 1 << 10
#: Queries that are scored at once.
CHUNK_QUERIES = 1 << 10
#: Dimensions added between two looks at the bounds.
BLOCK_DIMENSIONS = 16
#: Share of pairs below which only the surviving ones are carried on.
COMPACT_SHARE = 0.1

#: Whole numbers that floating-point sums hold exactly.
_EXACT = 2.0**53


def _masses(vectors: np.ndarray, bounds: list[int]) -> np.ndarray:
    """The length of what each vector has left from each of ``bounds`` on, one row for each bound."""
    squares = vectors.astype(np.float64) ** 2
    return np.sqrt(np.array([squares[:, b:].sum(axis=1) for b in bounds]))


def _survivors(queries: np.ndarray, rows: np.ndarray, bars: np.ndarray, bounds: list[int], query_mass: np.ndarray,
               row_mass: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, row) that score above the query's bar, with their scores. ``rows`` is dimensions by rows."""
    scores = np.zeros((len(queries), rows.shape[1]), queries.dtype)
    pairs = None
    for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:]), 1):
        if pairs is None:
            scores += queries[:, low:high] @ rows[low:high]
            # Scores are whole numbers, so half of one covers the rounding of the bound.
            alive = scores + query_mass[i][:, None] * row_mass[i] > bars[:, None] - 0.5
            if high == bounds[-1]:
                alive = scores > bars[:, None]
            elif np.count_nonzero(alive) > COMPACT_SHARE * alive.size:
                continue
            pairs = np.nonzero(alive)
            scores = scores[pairs]
        else:
            query, row = pairs
            scores = scores + np.einsum("ij,ji->i", queries[query, low:high], rows[low:high, row])
            alive = scores + query_mass[i][query] * row_mass[i][row] > bars[query] - 0.5
            if high == bounds[-1]:
                alive = scores > bars[query]
            pairs, scores = (query[alive], row[alive]), scores[alive]
    return *pairs, scores


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best pairs; equal scores go by the smaller row."""
    order = np.lexsort((row, -score, query))
    starts = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1]))
    within = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[within < k]


def search_cell(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of every query among ``rows``, but for rows of its own id: query id, row id, score."""
    order = np.argsort(row_ids, kind="stable")
    row_ids, rows = row_ids[order], rows[order]
    # Dimensions with the most mass come first: the less is left, the closer the bound.
    dimensions = np.argsort(-(rows**2).sum(axis=0), kind="stable")
    queries, rows = queries[:, dimensions], rows[:, dimensions]
    bounds = [*range(0, rows.shape[1], BLOCK_DIMENSIONS), rows.shape[1]]
    query_mass, row_mass = _masses(queries, bounds), _masses(rows, bounds)
    if query_mass[0].max() * row_mass[0].max() >= _EXACT:
        queries, rows = queries.astype(np.longdouble), rows.astype(np.longdouble)
    rows = np.ascontiguousarray(rows.T)
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, queries.dtype),)]
    for first in range(0, len(queries), CHUNK_QUERIES):
        some = slice(first, first + CHUNK_QUERIES)
        best = found[0]
        bars = np.full(len(queries[some]), -np.inf)
        for low in range(0, len(row_ids), CHUNK_ROWS):
            chunk = slice(low, low + CHUNK_ROWS)
            query, row, score = _survivors(queries[some], rows[:, chunk], bars, bounds, query_mass[:, some], row_mass[:, chunk])
            other = query_ids[some][query] != row_ids[chunk][row]
            merged = [np.concatenate(pair) for pair in zip(best, (query[other], row[other] + low, score[other]))]
            kept = _best(*merged, k)
            best = tuple(column[kept] for column in merged)
            # Later rows have larger ids, so they must beat a full list's last score, not equal it.
            full = np.bincount(best[0], minlength=len(bars)) == k
            last = np.searchsorted(best[0], np.arange(len(bars)), side="right") - 1
            bars[full] = best[2][last[full]]
        found.append((best[0] + first, *best[1:]))
    query, row, score = (np.concatenate(column) for column in zip(*found))
    return query_ids[query], row_ids[row], score


def largest_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (an array of numbers); every component x counts
    as floor(``scale`` * x). Returns query_id, rank (from 1), vec_id and score; equal scores go by the smaller
    vec_id. Vectors that are null, or hold a null or a number that is not finite, take no part, nor do
    rows without an id. Vectors meet only those of as many dimensions. A query's own id is never
    among its results. Rows that repeat an id are candidates each; of queries that do, one is taken. Scores
    beyond 64 bits count as the largest or smallest that fit.
    """
    value = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    is_sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
    rows = rows.where(is_sound).select("vec_id", value.alias("value"), F.size("embedding").alias("width"), is_query.alias("is_query"))
    n_rows, n_queries = vectors.select(F.count("*"), F.count_if(is_query)).first()
    slices = max(-(-n_rows // CELL_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = max(-(-n_queries // CELL_ROWS), 1)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.select("vec_id", "value", "width", F.lit(False).alias("asks"), numbers(blocks).alias("block"),
                        F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int").alias("slice"))
    queries = rows.where("is_query").groupBy("vec_id", "width").agg(F.min("value").alias("value"))
    queries = queries.select("vec_id", "value", "width", F.lit(True).alias("asks"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), numbers(slices).alias("slice"))
    cells = dealt.unionByName(queries).withColumn("cell", F.concat_ws(" ", "width", "block", "slice")).drop("width", "block", "slice")

    def search(cell: pa.Table) -> pa.Table | None:
        asks = cell.column("asks").to_numpy()
        if asks.all() or not asks.any():
            return None
        ids = cell.column("vec_id").to_numpy()
        values = cell.column("value").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        query, row, score = search_cell(ids[asks], values[asks], ids[~asks], values[~asks], k)
        fits = np.clip(score, np.iinfo(np.int64).min, np.nextafter(score.dtype.type(2**63), 0)).astype(np.int64)
        return pa.table({"query_id": query, "vec_id": row, "score": fits})

    found = map_groups(cells, "cell", search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector of the table ``embeddings``."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return largest_products(vectors, F.col("vec_id") % 50 == 0, 5)
