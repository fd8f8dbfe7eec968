"""Removing passages of 100 bytes or more that stand earlier in the corpus too.

Which strings are equal is found by bucket-pointer refinement, the way suffix
arrays are built: positions start in buckets by their first bytes, and a
bucket is split by the buckets of the positions further on, so that the depth
doubles each time. Only strings that may be repeated get that far. Every
100-byte string has an anchor, the smallest of the hashes of its 32-byte
parts, and equal strings have equal anchors; strings whose anchor stands only
once in the corpus are unique. Where very many passages share an anchor, as
around a common phrase, their strings are compared by MD5 instead, so that no
group has to hold all those passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlake.llm.storage import stored

LENGTH, PART = 100, 32
#: Bytes of text that are looked at together, and compressed bytes of the corpus for each group in which anchors or passages are compared.
BATCH, SHARE = 1 << 21, 2 << 20
#: Bytes of text whose anchors are looked for at once; places within them must fit into ``_PLACE``.
PIECE = 1 << 22
_PLACE = (1 << 24) - 1
#: An anchor is crowded if it counts more than ``CROWD`` times; each batch that has it counts once, and once more for every ``STEP`` passages.
CROWD, STEP = 512, 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PASSAGE = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("windows", "<i4"), ("before", "<i4")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])
_STRING = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8"), ("start", "<i8")])


class Passages(NamedTuple):
    """Runs of neighbouring 100-byte strings that share an anchor."""

    anchors: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    places: np.ndarray


def find_passages(data: np.ndarray, ends: np.ndarray) -> Passages:
    """All 100-byte strings of ``data`` within texts that end at ``ends``, by anchor.

    Pieces overlap by 99 bytes, so that each string is whole in one of them.
    """
    pieces = []
    for begin in range(0, max(len(data) - LENGTH + 1, 1), PIECE):
        found = _passages_of_piece(data[begin : begin + PIECE + LENGTH - 1], ends - begin)
        pieces.append((found.anchors, *(places + begin for places in found[1:])))
    return Passages(*map(np.concatenate, zip(*pieces, strict=True)))


def _passages_of_piece(data: np.ndarray, ends: np.ndarray) -> Passages:
    count = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if count < 1:
        return Passages(none.astype(np.uint64), none, none, none)
    hashes, size = (data.astype(np.uint64) + np.uint64(1)) * _ODD, 1
    while size < PART:
        left = hashes[:-size] * _ODD
        hashes = (left ^ (left >> np.uint64(29))) + hashes[size:]
        size *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD
    least = (hashes & ~np.uint64(_PLACE)) | np.arange(len(hashes), dtype=np.uint64)
    size, wanted = 1, LENGTH - PART + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    places = (least & np.uint64(_PLACE)).astype(np.int64)
    starts = np.arange(count)
    whole = starts + LENGTH <= ends[np.searchsorted(ends, starts, side="right")]
    starts, places = starts[whole], places[whole]
    new = np.ones(len(starts), bool)
    new[1:] = (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(starts)) - 1
    return Passages(hashes[places[firsts]], starts[firsts], starts[lasts], places[firsts])


def equal_strings(data: np.ndarray) -> np.ndarray:
    """For each position of ``data``, a number that positions with the same 100 bytes share.

    Positions less than 100 bytes before the end get numbers of no meaning.
    """
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)]).astype(np.uint64)
    codes = np.zeros(len(data) + LENGTH, np.uint64)
    for i in range(8):
        codes |= padded[i : i + len(codes)] << np.uint64(8 * i)
    _, bucket, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    depth = 8
    while depth < LENGTH:
        ahead = min(depth, LENGTH - depth)
        # Positions alone in their bucket are settled; the rest are split by the bucket further on.
        open_ = np.flatnonzero(sizes[bucket[: len(bucket) - ahead]] > 1)
        pairs = bucket[open_] * np.int64(len(sizes)) + bucket[open_ + ahead]
        _, split, split_sizes = np.unique(pairs, return_inverse=True, return_counts=True)
        bucket = bucket.copy()
        bucket[open_] = split + len(sizes)
        used, bucket = np.unique(bucket, return_inverse=True)
        sizes = np.bincount(bucket, minlength=len(used))
        depth += ahead
    return bucket[: len(data)]


def repeated_spans(passages: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Where strings in ``passages`` repeat earlier ones among them.

    Passages that are equal as a whole need no refinement, nor do those whose
    anchor no different passage has.
    """
    order = np.lexsort((passages["start"], passages["doc"]))
    passages, texts = passages[order], [texts[i] for i in order]
    first: dict[tuple[bytes, int], int] = {}
    whole = np.array([first.setdefault(k, i) != i for i, k in enumerate(zip(texts, passages["before"].tolist(), strict=True))])
    copies = passages[whole]
    spans = [(copies["doc"], copies["start"], copies["start"] + copies["windows"] - 1 + LENGTH)]
    anchors, times = np.unique(passages["anchor"][~whole], return_counts=True)
    mixed = np.flatnonzero(~whole & np.isin(passages["anchor"], anchors[times > 1]))
    if len(mixed):
        passages, texts = passages[mixed], [texts[i] for i in mixed]
        lengths = passages["windows"].astype(np.int64)
        begins = np.cumsum([0, *map(len, texts)])[:-1]
        number = equal_strings(np.frombuffer(b"".join(texts), np.uint8))
        owner = np.repeat(np.arange(len(passages)), lengths)
        shift = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        again = np.ones(len(owner), bool)
        again[np.unique(number[begins[owner] + shift], return_index=True)[1]] = False
        start = passages["start"][owner[again]] + shift[again]
        spans.append((passages["doc"][owner[again]], start, start + LENGTH))
    return joined_spans(*map(np.concatenate, zip(*spans, strict=True)))


def strings_of(passages: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Every 100-byte string of ``passages`` with its MD5."""
    lengths = passages["windows"].astype(np.int64)
    strings = np.zeros(lengths.sum(), _STRING)
    digests = b"".join(md5(t[i : i + LENGTH]).digest() for t, n in zip(texts, lengths.tolist(), strict=True) for i in range(n))
    strings["high"], strings["low"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    strings["doc"] = np.repeat(passages["doc"], lengths)
    strings["start"] = np.repeat(passages["start"] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(strings))
    return strings


def split_repeats(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each group of equal ``strings``, and the spans of the others."""
    strings = strings[np.lexsort((strings["start"], strings["doc"], strings["low"], strings["high"]))]
    first = np.ones(len(strings), bool)
    first[1:] = (strings["high"][1:] != strings["high"][:-1]) | (strings["low"][1:] != strings["low"][:-1])
    again = strings[~first]
    return strings[first], joined_spans(again["doc"], again["start"], again["start"] + LENGTH)


def joined_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans of equal length or sorted, with those that touch or overlap made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    spans = np.zeros(0, _SPAN)
    if len(doc):
        # Ends never fall back within a document once each is raised to the largest so far.
        base = np.concatenate([[0], np.cumsum(doc[1:] != doc[:-1])]) * (int(end.max()) + 1)
        reach = np.maximum.accumulate(end + base)
        new = np.concatenate([[True], start[1:] + base[1:] > reach[:-1]])
        last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
        spans = np.zeros(len(last), _SPAN)
        spans["doc"], spans["start"], spans["end"] = doc[new], start[new], (reach - base)[last]
    return spans


class Batch:
    """Some documents of a stored batch, ordered by id; ``doc`` numbers in spans are their order in the corpus."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes):
        self.ids, self.sizes = np.frombuffer(ids, "<i8"), np.frombuffer(sizes, "<i8")
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
        self.ends = np.cumsum(self.sizes)

    def passages(self) -> Passages:
        return find_passages(self.data, self.ends)


def _batches(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) in rows of about two megabytes of text."""

    def pack(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packed() -> pa.RecordBatch:
            waiting.sort(key=lambda d: d[0])
            ids, texts = zip(*waiting, strict=True)
            values = np.array(ids, "<i8").tobytes(), np.array([len(t) for t in texts], "<i8").tobytes(), zstandard.ZstdCompressor().compress(b"".join(texts))
            return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], ["ids", "sizes", "data"])

        for batch in rows:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py().encode()
                if waiting and size + len(text) > BATCH:
                    yield packed()
                    waiting, size = [], 0
                waiting.append((doc_id, text))
                size += len(text)
        if waiting:
            yield packed()

    packed = docs.select("doc_id", "text").mapInArrow(pack, "ids binary, sizes binary, data binary")
    return stored(packed.withColumn("batch", F.monotonically_increasing_id()), "text_batches")


def _by_share(anchors: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of ``anchors`` that go to each share."""
    share = (anchors >> np.uint64(24)) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    found, starts = np.unique(share[order], return_index=True)
    if len(found):
        yield from zip(found.tolist(), np.split(order, starts[1:]), strict=True)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def _common_anchors(batches: DataFrame, shares: int) -> DataFrame:
    """``batch, anchors, crowded``: the anchors of each batch that stand in another one too, and those that are crowded."""
    back = "batch long, anchors binary, crowded binary"
    out = "share long, batch long, anchors binary"

    def send(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for name, *batch in zip(*(c.to_pylist() for c in part.columns), strict=True):
                anchors, times = np.unique(Batch(*batch).passages().anchors, return_counts=True)
                anchors = np.repeat(anchors, 1 + times // STEP)
                yield _rows([(s, name, anchors[i].tobytes()) for s, i in _by_share(anchors, shares)], out)

    def compare(part: pa.Table) -> pa.Table:
        each = [np.frombuffer(a, "<u8") for a in part.column("anchors").to_pylist()]
        _, place, times = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
        counts = np.split(times[place], np.cumsum([len(a) for a in each])[:-1])
        rows = [(b, a[n > 1].tobytes(), a[n > CROWD].tobytes()) for b, a, n in zip(part.column("batch").to_pylist(), each, counts, strict=True)]
        return pa.Table.from_batches([_rows([r for r in rows if r[1]], back)])

    sent = batches.select("batch", "ids", "sizes", "data").mapInArrow(send, out)
    return sent.groupBy("share").applyInArrow(compare, back)


def _candidates(batches: DataFrame, common: DataFrame, shares: int) -> DataFrame:
    """``share, passages, texts``: passages with repeated anchors, each text once a batch.

    Share -1 holds spans already known to repeat, and shares below it the
    strings of passages with crowded anchors, each once a batch.
    """
    out = "share long, passages binary, texts binary"

    def send(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for ids, sizes, data, anchors, crowded in zip(*(c.to_pylist() for c in part.columns), strict=True):
                batch = Batch(ids, sizes, data)
                found = batch.passages()
                known, times = np.unique(found.anchors, return_counts=True)
                known = np.union1d(known[times > 1], np.frombuffer(b"".join(anchors or []), "<u8"))
                raw, first, again, texts = batch.data.tobytes(), {}, [], []
                chosen = np.flatnonzero(np.isin(found.anchors, known))
                doc = np.searchsorted(batch.ends, found.firsts[chosen], side="right")
                begin = (batch.ends - batch.sizes)[doc]
                for i, (a, b, p) in enumerate(zip(found.firsts[chosen].tolist(), found.lasts[chosen].tolist(), found.places[chosen].tolist(), strict=True)):
                    text = raw[a : b + LENGTH]
                    if first.setdefault((text, p - a), i) == i:
                        texts.append(text)
                    else:
                        again.append(i)
                passages = np.zeros(len(chosen), _PASSAGE)
                passages["anchor"], passages["doc"] = found.anchors[chosen], batch.ids[doc]
                passages["start"], passages["before"] = found.firsts[chosen] - begin, found.places[chosen] - found.firsts[chosen]
                passages["windows"] = found.lasts[chosen] - found.firsts[chosen] + 1
                once = passages[list(first.values())]
                many = np.isin(once["anchor"], np.frombuffer(b"".join(crowded or []), "<u8"))
                few = np.flatnonzero(~many)
                rows_out = [(s, once[few[i]].tobytes(), b"".join(texts[j] for j in few[i])) for s, i in _by_share(once["anchor"][few], shares)]
                strings, repeats = split_repeats(strings_of(once[many], [texts[j] for j in np.flatnonzero(many)]))
                rows_out += [(-2 - s, strings[i].tobytes(), b"") for s, i in _by_share(strings["high"], shares)]
                copies = passages[again]
                spans = joined_spans(copies["doc"], copies["start"], copies["start"] + copies["windows"] - 1 + LENGTH)
                yield _rows([*rows_out, (-1, spans.tobytes() + repeats.tobytes(), b"")], out)

    replies = common.groupBy("batch").agg(F.collect_list("anchors").alias("anchors"), F.collect_list("crowded").alias("crowded"))
    return stored(batches.join(replies, "batch", "left").select("ids", "sizes", "data", "anchors", "crowded").mapInArrow(send, out), "repeated_candidates")


def _compared(candidates: DataFrame) -> DataFrame:
    """``doc_id, start, end`` of the spans that repeat earlier text."""
    out = T.StructType([T.StructField(n, T.LongType()) for n in ("doc_id", "start", "end")])

    def spans(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[n]) for n in ("doc", "start", "end")], out.names)

    def compare(part: pa.Table) -> pa.Table:
        passages = np.concatenate([np.frombuffer(p, _PASSAGE) for p in part.column("passages").to_pylist()])
        data, at, texts = b"".join(part.column("texts").to_pylist()), 0, []
        for windows in passages["windows"].tolist():
            texts.append(data[at : at + windows - 1 + LENGTH])
            at += windows - 1 + LENGTH
        return pa.Table.from_batches([spans(repeated_spans(passages, texts))])

    def compare_strings(part: pa.Table) -> pa.Table:
        strings = np.concatenate([np.frombuffer(p, _STRING) for p in part.column("passages").to_pylist()])
        return pa.Table.from_batches([spans(split_repeats(strings)[1])])

    def known(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for found in part.column(0).to_pylist():
                yield spans(np.frombuffer(found, _SPAN))

    compared = candidates.where("share >= 0").groupBy("share").applyInArrow(compare, out)
    strings = candidates.where("share < -1").select("share", "passages").groupBy("share").applyInArrow(compare_strings, out)
    return compared.union(strings).union(candidates.where("share = -1").select("passages").mapInArrow(known, out))


def _cut(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, text, found``) without the spans in ``found``."""
    out = T.StructType(
        [rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
         T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
         T.StructField("kept", T.BinaryType())]
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data, at, parts = text.as_py().encode(), 0, []
                pairs = np.array([(s["start"], s["end"]) for s in found or []], np.int64).reshape(-1, 2)
                spans = joined_spans(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
                for start, end in zip(spans["start"].tolist(), spans["end"].tolist(), strict=True):
                    parts.append(data[at:start])
                    at = end
                sizes.append(len(data))
                removed.append([{"start": int(s["start"]), "end": int(s["end"])} for s in spans])
                kept.append(b"".join([*parts, data[at:]]))
            kinds = pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()
            columns = [batch.column(0), *[pa.array(c, k) for c, k in zip((sizes, removed, kept), kinds, strict=True)]]
            yield pa.RecordBatch.from_arrays(columns, out.names)

    return rows.select("doc_id", "text", "found").mapInArrow(cut, out)


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without the bytes that repeat earlier ones.

    A byte goes if a string of 100 bytes around it also starts earlier: in a
    document with a smaller ``doc_id``, or before in the same one. Strings
    are judged on the whole input, within one document each. Returns
    ``doc_id, n_bytes, spans`` (the ``start`` and ``end`` of each removed
    stretch) and ``kept``, the bytes that stay; these may end within a
    character. Null texts are empty. Rows that repeat both id and text are one
    document and have the same result. Different texts with the same id are
    ordered by their MD5, and those without an id come last.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("node", F.unhex(F.md5("text")))
    narrow = rows.select("place", "node", F.octet_length("text").cast("long").alias("end"))
    # Copies of a text of 100 bytes or more repeat the first one throughout.
    large = narrow.where(F.col("end") >= LENGTH)
    first = large.groupBy("node").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    copies = large.join(first, "node").where("place > first").select("place", "node", F.lit(0).cast("long").alias("start"), "end").distinct()

    texts = rows.where(F.octet_length("text") >= LENGTH).groupBy("node").agg(F.min("place").alias("place"), F.first("text").alias("text"))
    # Ids number the texts in their order, unless some texts share one.
    numbers = large.groupBy("node").agg(F.min("place").alias("place")).withColumn("number", F.col("place"))
    if (numbers.groupBy("place").count().agg(F.max("count")).first()[0] or 0) > 1:
        numbers = stored(numbers.orderBy("place", "node").withColumn("number", F.monotonically_increasing_id()), "text_order")
        texts = texts.join(numbers.select("node", "number"), "node")
    else:
        texts = texts.withColumn("number", F.col("place"))
    batches = _batches(texts.select(F.col("number").alias("doc_id"), "text"))
    size = batches.agg(F.sum(F.length("data"))).first()[0] or 0
    shares = max(8, size // SHARE)
    found = _compared(_candidates(batches, _common_anchors(batches, shares), shares))
    spans = (
        numbers.join(found.withColumnRenamed("doc_id", "number"), "number").select("place", "node", "start", "end").unionByName(copies)
        .groupBy("place", "node").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    )
    return _cut(rows.join(stored(spans, "repeated_spans"), ["place", "node"], "left"))
