"""Near-duplicate documents by weighted MinHash over their five-word shingles.

Signatures follow BagMinHash: every unit of a shingle's count is a Poisson
process whose points fall on the places of the signature, and each place
keeps its first point. Two documents agree at a place with a chance equal to
the weighted Jaccard similarity of their shingles. The units of a count are
drawn together, in intervals that double in width, and drawing stops once no
later point can be first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.llm.components import components
from campaignlake.llm.storage import releasing, stored

SHINGLE, BANDS, ROWS = 5, 32, 4
PLACES = BANDS * ROWS
#: Signed texts that a worker remembers before it starts over.
REMEMBERED = 200_000
#: Characters, and texts, in a block of texts that one task compares.
BLOCK, MOST_TEXTS = 500_000, 1_000
#: Shingles, and texts, that it looks at together.
COLUMNS, TOGETHER = 2_048, 256

_ODD, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _STEP
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the different shingles of a text, ascending, and how often each stands there.

    Words are split at white space and compared without case. A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = (text or "").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return hashes, np.zeros(0, np.int64)
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = joined * _ODD + hashes[i : i + len(joined)]
    return np.unique(_mixed(joined), return_counts=True)


def signature(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first point at each place, over all units of all ``elements``."""
    first = np.full(PLACES, np.inf)
    keys, widths, lows, most = [], [], [], []
    low, width = 0, 1
    while (there := counts > low).any():
        keys.append(_mixed(elements[there] ^ np.uint64(low)))
        widths.append(np.full(len(keys[-1]), float(width)))
        lows.append(np.full(len(keys[-1]), float(low)))
        most.append(counts[there])
        low, width = low + width, max(low + width, 1)
    key, width_, low_, count = map(np.concatenate, (keys, widths, lows, most))
    time, drawn = np.zeros(len(key)), 0
    while len(key):
        # About as many points as it takes to fill all places.
        ahead = int(np.clip(8 * PLACES // len(key), 1, 4 * PLACES))
        bits = _mixed(key[:, None] + np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * _ODD)
        gaps = -np.log(((bits >> np.uint64(24)).astype(np.float64) + 0.5) * 2.0**-40) / (PLACES * width_[:, None])
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        place = (bits & np.uint64(PLACES - 1)).astype(np.int64)
        unit = low_[:, None] + ((bits >> np.uint64(7)) & np.uint64(0x1FFFF)).astype(np.float64) * 2.0**-17 * width_[:, None]
        counted = unit < count[:, None]
        np.minimum.at(first, place[counted], times[counted])
        time, drawn = times[:, -1], drawn + ahead
        going = time < first.max()
        key, width_, low_, count, time = key[going], width_[going], low_[going], count[going], time[going]
    return first


def band_hashes(text: str | None) -> list[int] | None:
    """One hash for each band of a text's signature; null without words."""
    elements, counts = shingles(text)
    if not len(elements):
        return None
    rows = signature(elements, counts).astype("<f4").reshape(BANDS, ROWS)
    return [xxhash.xxh64_intdigest(row.tobytes(), seed=i) - (1 << 63) for i, row in enumerate(rows)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two results of ``shingles``."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def _signed(docs: DataFrame) -> DataFrame:
    """``node, size, bands`` for the texts of ``docs``; a copy that a worker has just seen is left out.

    The size is a text's share of a block: its characters, but so many at least that no block holds more than ``MOST_TEXTS``.
    """
    schema = "node binary, size long, bands array<long>"

    @releasing
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            rows = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if node not in seen:
                    seen.add(node)
                    words = text.as_py()
                    rows.append((node, max(BLOCK // MOST_TEXTS, len(words or "")), band_hashes(words)))
            if len(seen) > REMEMBERED:
                seen.clear()
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            kinds = (pa.binary(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "size", "bands"])

    return docs.select("node", "text").mapInArrow(sign, schema)


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose texts are at least ``least`` similar."""

    @releasing
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, its = None, None
        for batch in batches:
            alike = []
            for a, text_a, text_b in zip(batch.a, batch.text_a, batch.text_b, strict=True):
                if a != leader:
                    leader, its = a, shingles(text_a)
                alike.append(similarity(its, shingles(text_b)) >= least)
            yield batch.loc[alike, ["a", "b"]]

    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return both.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a binary, b binary")


def _shared_counts(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """How many shingles each two of ``bags`` have in common, repeated ones as often as both have them."""
    # The first, second, ... occurrence of a shingle are elements of their own, so that bags become sets.
    sizes = [int(counts.sum()) for _, counts in bags]
    owner = np.repeat(np.arange(len(bags)), sizes)
    element = np.concatenate([np.repeat(hashes, counts) for hashes, counts in bags])
    starts = np.concatenate([np.repeat(np.cumsum(counts) - counts, counts) for _, counts in bags])
    within = np.concatenate([np.arange(size) for size in sizes]) - starts
    _, column, found = np.unique(element + within.astype(np.uint64) * _ODD, return_inverse=True, return_counts=True)
    number = np.cumsum(found > 1) - 1
    common = found[column] > 1
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(bags), len(bags)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        i, j = np.searchsorted(column, (low, low + COLUMNS))
        has = np.zeros((len(bags), COLUMNS), np.float32)
        has[owner[i:j], column[i:j] - low] = 1
        shared += has @ has.T
    return shared


def links_between(texts: list[str], roots: list, blocks: list[int], least: float) -> list[tuple[int, int]]:
    """Places of similar ``texts`` that join different ``roots``, as few as join all that are linked.

    If the texts come from two blocks, only those of different blocks are compared.
    """
    bags = [shingles(text) for text in texts]
    sizes = np.array([counts.sum() for _, counts in bags], np.float64)
    shared = _shared_counts(bags)
    block = np.array(blocks)
    first = np.unique(np.array([bytes(root).hex() for root in roots]), return_inverse=True)[1]
    group, links = first.copy(), []
    for low in range(0, len(bags), TOGETHER):
        part = slice(low, low + TOGETHER)
        common = shared[part].astype(np.float64)
        alike = common / np.maximum(1, sizes[part, None] + sizes - common) >= least
        if block.min() < block.max():
            alike &= block[part, None] != block
        alike &= first[part, None] < first
        for i in np.flatnonzero(alike.any(axis=1)):
            while len(others := np.flatnonzero(alike[i] & (group != group[low + i]))):
                links.append((int(low + i), int(others[0])))
                group[group == group[others[0]]] = group[low + i]
    return links


def _rest_linked(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` between ``members`` (``band, node, size, root``) of one band and different roots.

    A band is cut into blocks of about ``BLOCK`` characters, and a task
    compares two blocks. The texts of a band's largest root are only compared
    with the others, not with each other.
    """
    parts = members.groupBy("band", "root").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"),
    )
    whole = parts.groupBy("band").agg(
        F.count("*").alias("roots"),
        F.sum("size").alias("size"),
        F.max(F.struct("size", "root")).alias("main"),
        *[F.bit_xor(c).alias(c) for c in ("x", "y")],
        F.sum("n").alias("n"),
    )
    # Bands with the same members need one comparison.
    once = whole.where("roots > 1").groupBy("n", "x", "y").agg(F.min(F.struct("band", "size", "main")).alias("of")).select("of.*")
    small = F.col("size") <= BLOCK
    cut = once.select(
        "band",
        F.when(~small, F.col("main.root")).alias("main"),
        F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("main.size")) / BLOCK)).cast("int").alias("others"),
        F.when(small, 0).otherwise(F.ceil(F.col("main.size") / BLOCK)).cast("int").alias("mains"),
    )
    others, mains = F.greatest("others", F.lit(1)), F.col("mains")
    in_main = F.coalesce(F.col("root") == F.col("main"), F.lit(False))
    spread = F.xxhash64("node", "band")
    block = F.when(in_main, others + F.pmod(spread, F.greatest(mains, F.lit(1)))).otherwise(F.pmod(spread, others)).cast("int")
    against = F.when(in_main, F.sequence(F.lit(0), others - 1)).otherwise(F.sequence(F.lit(0), others + mains - 1))
    placed = members.join(cut, "band").select("band", "node", "root", block.alias("block"), F.explode(against).alias("against"))
    tasks = placed.select(
        F.struct("band", F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high")).alias("task"), "node", "root", "block"
    )

    @releasing
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, group in groupby(rows, key=itemgetter(0)):
            _, nodes, roots, blocks, its = zip(*group, strict=True)
            links = links_between(its, roots, blocks, least)
            if links:
                yield pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"])

    full = tasks.join(texts, "node").select(F.to_json("task").alias("task"), "node", "root", "block", "text")
    return full.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "a binary, b binary")


def text_node() -> Column:
    """What stands for a text; null is the empty text."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``node, root`` for every different text of ``docs`` that has a near duplicate.

    A node is the MD5 of a text. Nodes whose texts are at least ``least``
    similar are linked, and the linked ones share a root. Two texts at the
    threshold fall in a common band with a chance of over 0.9999999. In each
    band, all texts are first compared with the one that shares most bands,
    which is most likely what they were made from. Only texts that this
    leaves unconnected are then compared with each other, in blocks. So a
    group of texts that are alike is never expanded into all its pairs, and
    no link between two groups is lost.
    """
    texts = docs.select(text_node(), "text", F.xxhash64("doc_id").alias("row"))
    bands = stored(_signed(texts), "signatures").select("node", "size", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n")).where("low < high")
    shared = stored(bands.join(sizes.select("band", "n"), "band").distinct(), "shared_bands")
    weighed = shared.join(shared.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    hubs = weighed.groupBy("band").agg(F.max(F.struct("weight", "node")).alias("hub")).select("band", F.col("hub.node").alias("hub"))
    waiting = stored(shared.join(hubs, "band").where("node != hub").select("band", "hub", "node", "size"), "waiting")
    # One row carries each text that is compared, however many copies it has.
    carriers = texts.groupBy("node").agg(F.min("row").alias("row")).join(shared.select("node").distinct(), "node", "left_semi")
    compared = stored(texts.join(carriers, ["node", "row"]).dropDuplicates(["node"]).select("node", "text"), "compared_texts")
    near_hubs = stored(_verified(waiting.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), compared, least), "links")
    rooted = waiting.join(components(near_hubs), "node", "left").select("band", "node", "size", F.coalesce("root", "node").alias("root"))
    others = stored(_rest_linked(stored(rooted, "rooted"), compared, least), "links")
    return components(near_hubs.union(others))


def duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id, first`` for every row of ``docs``.

    Rows of near-duplicate texts are in one class, and so are rows of equal
    texts, null and empty ones too. ``class_id`` is the smallest ``doc_id``
    of the class; ids that are null come last. ``first`` is the row the class
    is known by, as a struct of ``doc_id`` and ``node``.
    """
    rows = docs.select("doc_id", text_node())
    rooted = rows.join(near_duplicates(docs, least), "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")).alias("first")
    return rooted.join(rooted.groupBy("root").agg(first), "root").select("doc_id", F.col("first.doc_id").alias("class_id"), "first")


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, that of the smallest id."""
    first = stored(duplicate_classes(docs, least).select("first.doc_id", "first.node").distinct(), "first_of_each").withColumnsRenamed(
        {"doc_id": "first_id", "node": "first_node"}
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", text_node())
    kept = rows.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("node") == F.col("first_node")), "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", "node").orderBy("doc_id"))
    return kept.withColumn("copy", copy).where("copy = 1").select("doc.*")
