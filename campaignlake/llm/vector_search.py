"""Exact top-k search over vectors by an impact-ordered index.

Vectors are indexed in blocks. For each dimension, a block's index lists its
vectors in segments of nearly equal value. A query takes the segments by what
they can add to a score at most, largest first, and stops once the segments
that are left cannot lift any further vector into the best k. The vectors
that still can belong there are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, queries that a block meets at once, and segments between two looks at the bound.
BLOCK, QUERIES, LOOK = 4096, 256, 64
#: How many values wide a segment is: 2 to this power.
SEGMENT_BITS = 5


class ImpactIndex:
    """The segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        levels = vectors >> SEGMENT_BITS
        dims, lows, self.members = [], [], []
        for d in range(vectors.shape[1]):
            order = np.argsort(levels[:, d], kind="stable")
            found, starts = np.unique(levels[order, d], return_index=True)
            self.members += np.split(order, starts[1:])
            dims += [d] * len(found)
            lows += (found << SEGMENT_BITS).tolist()
        self.dims, self.lows = np.array(dims, np.int64), np.array(lows, np.int64)

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Vectors that may be among the ``k`` best for ``query``; the rest are proved not to be."""
        n = len(self.vectors)
        if n <= k:
            return np.arange(n)
        weight = query[self.dims]
        impact = np.maximum(weight * self.lows, weight * (self.lows + (1 << SEGMENT_BITS) - 1))
        order = np.argsort(-impact, kind="stable")
        order = order[: np.count_nonzero(impact > 0)]
        # What each dimension can still add once the segments before a look are done.
        gained, least = np.zeros(n, np.int64), None
        for start in range(0, len(order) + LOOK, LOOK):
            for s in order[start : start + LOOK].tolist():
                gained[self.members[s]] += impact[s]
            left = order[start + LOOK :]
            dims, first = np.unique(self.dims[left], return_index=True)
            ahead = impact[left[first]].sum() if len(dims) else 0
            best = np.argpartition(-gained, k - 1)[: 4 * k]
            scores = np.sort(self.vectors[best] @ query)[::-1]
            least = scores[k - 1] if least is None else max(least, scores[k - 1])
            possible = np.flatnonzero(gained + ahead >= least)
            if len(possible) <= 8 * k or not len(left):
                return possible
        return np.arange(n)


def best_in_block(index: ImpactIndex, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors other than ``own``; ties go to smaller ids."""
    # One more for each row of the query itself, which is left out.
    chosen = index.possible(query, k + int(np.count_nonzero(ids == own)))
    chosen = chosen[ids[chosen] != own]
    scores = index.vectors[chosen] @ query
    order = np.lexsort((ids[chosen], -scores))[:k]
    return ids[chosen][order], scores[order]


def _usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors each: ``ids`` and their integer ``values``, zeros after shorter vectors."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                rows = part.column(1).to_pylist()
                values = np.zeros((len(rows), max(map(len, rows))), np.float64)
                for i, row in enumerate(rows):
                    values[i, : len(row)] = row
                whole = np.floor(256 * values).astype("<i8")
                columns = [part.column(0).to_numpy().astype("<i8").tobytes()], [whole.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["ids", "values"])

    return vectors.mapInArrow(pack, "ids binary, values binary")


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; components count as
    ``floor(256 * x)``, and missing ones of shorter vectors as 0. Queries are
    the rows where ``is_query`` holds, candidates all rows with another id.
    Equal scores rank by id. Rows take no part if their id or vector is null
    or a component is null or not finite. A repeated row is a candidate, and
    perhaps a query, each time.

    Queries and vectors meet in blocks of bounded size, spread over all tasks.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable("embedding"))
    parts = vectors.sparkSession.sparkContext.defaultParallelism * 2
    asked = _blocks(usable.where(is_query).select("vec_id", "embedding").repartition(1 + usable.where(is_query).count() // (4 * QUERIES)), QUERIES)
    asked = asked.select(F.monotonically_increasing_id().alias("group"), F.col("ids").alias("query_ids"), F.col("values").alias("queries"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    blocks = _blocks(usable.select("vec_id", "embedding"), BLOCK).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, query_ids, queries, ids, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, own = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                block, asks = np.frombuffer(values, "<i8").reshape(len(names), -1), np.frombuffer(queries, "<i8").reshape(len(own), -1)
                shared = min(block.shape[1], asks.shape[1])
                index, found = ImpactIndex(np.ascontiguousarray(block[:, :shared])), []
                for i, query in enumerate(asks[:, :shared]):
                    best, scores = best_in_block(index, names, query, own[i], k)
                    found += [(group, i, int(own[i]), int(v), int(s)) for v, s in zip(best, scores, strict=True)]
                columns = list(zip(*found, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["group", "place", "query_id", "vec_id", "score"])

    met = asked.join(blocks, "part").select("group", "query_ids", "queries", "ids", "values")
    found = met.mapInArrow(search, "group long, place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("group", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
