"""Packing documents into fixed windows of tokens, in order and with little padding.

The tokens of a partition form one stream. Windows are cut where a document
or a sentence ends. Dynamic programming picks the cuts that minimise padding
plus a penalty for each cut inside a document; the best start of a window
comes from a monotone queue, so the work grows with the number of places
where a cut may fall.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from campaignlake.llm.pretokens import Vocabulary, encoder_of, vocabulary
from campaignlake.llm.storage import releasing

#: What a cut costs, in tokens of padding, where a sentence ends and in its midst.
SENTENCE_CUT, HARD_CUT = 4, 32
#: What a sequence shorter than a window costs on top of its padding.
SHORT = 16
#: Sentences of more tokens may be cut after every so many.
LONG_SENTENCE = 128
#: Tokens that are planned together; windows never wait for more than this.
BLOCK = 1 << 20
END_OF_DOCUMENT = 0


def sentence_ends(vocab: Vocabulary) -> np.ndarray:
    """For each token id, whether a sentence or line may end with it."""
    ends = np.zeros(max([*vocab.ranks.values(), *vocab.special.values()]) + 1, dtype=bool)
    for raw, token in vocab.ranks.items():
        ends[token] = b"\n" in raw or raw.rstrip(b"\"')]").endswith((b".", b"!", b"?"))
    return ends


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cheapest way to cut the tokens up to ``places[-1]`` into windows.

    ``places`` are ascending positions after which a cut may fall, none more
    than ``window`` after the one before; ``penalties`` are the costs of
    cutting there. A window is padded to ``window`` tokens unless its length
    is a power of two. Returns the chosen positions, the last place included.
    """
    at = np.concatenate([[0], places])
    exact: dict[int, list[int]] = {}
    for k in range(window.bit_length()):
        if 1 << k < window:
            starts = np.minimum(np.searchsorted(at, at - (1 << k)), len(at) - 1)
            for i in np.flatnonzero(at[starts] == at - (1 << k)).tolist():
                exact.setdefault(i, []).append(int(starts[i]))
    position, penalty = at.tolist(), [0, *penalties.tolist()]
    cost, start = [0] * len(position), [0] * len(position)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost of starting here, index), costs ascending
    for i in range(1, len(position)):
        end = position[i]
        while position[queue[0][1]] < end - window:
            queue.popleft()
        best, start[i] = queue[0][0] + window - end, queue[0][1]
        for j in exact.get(i, ()):
            if cost[j] + SHORT < best:
                best, start[i] = cost[j] + SHORT, j
        cost[i] = best + penalty[i]
        key = cost[i] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [], len(position) - 1
    while i:
        cuts.append(position[i])
        i = start[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, document_ends: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``ids`` may be cut, and at what cost; inside a sentence only after every ``longest`` tokens."""
    soft = np.flatnonzero(ends[ids]) + 1
    places = np.union1d(soft, document_ends)
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > longest)
    hard = [np.arange(places[i] - gaps[i] + longest, places[i], longest) for i in wide]
    places = np.union1d(places, np.concatenate(hard)) if hard else places
    penalties = np.full(len(places), HARD_CUT)
    penalties[np.isin(places, soft)] = SENTENCE_CUT
    penalties[np.isin(places, document_ends)] = 0
    return places, penalties


class Packer:
    """Takes documents in order and gives the pieces of full windows as soon as a block is planned."""

    def __init__(self, ends: np.ndarray, window: int, first_sequence: int):
        self.ends, self.window, self.sequence = ends, window, first_sequence
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens of the document, token ids
        self.tokens = 0

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)
        if self.tokens >= BLOCK:
            yield from self.plan(last=False)

    def plan(self, last: bool = True) -> Iterator[tuple]:
        """Pieces of all windows; unless ``last``, the final two windows wait for what follows them."""
        if not self.waiting:
            return
        documents = np.cumsum([len(w[3]) for w in self.waiting])
        ids = np.concatenate([w[3] for w in self.waiting])
        cuts = choose_cuts(*cut_places(ids, documents, self.ends, min(self.window, LONG_SENTENCE)), self.window)
        cuts = cuts if last else cuts[:-2]
        waiting, self.waiting = deque(self.waiting), []
        begin = 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc_id, start, total, rest = waiting.popleft()
                length = min(len(rest), cut - begin)
                yield doc_id, start, length, rest[:length].tobytes(), total, self.sequence, offset
                if length < len(rest):
                    waiting.appendleft((doc_id, start + length, total, rest[length:]))
                begin, offset = begin + length, offset + length
            self.sequence += 1
        self.waiting, self.tokens = list(waiting), len(ids) - begin


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``window`` tokens.

    A document's tokens are those of its whole text by the byte-level BPE
    file ``tokenizer``, then id 0; a null or empty text has only that. One row
    per piece: ``doc_id, start`` (tokens of the document before it),
    ``length, token_ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens, sequence_id, offset`` (place in the sequence). Documents
    keep the order they have in their partition, and nothing is shuffled.
    Repeated rows and null ids are packed like any others; an empty table
    gives no rows.
    """
    vocab = vocabulary(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    ends = sentence_ends(vocab)
    schema = T.StructType(
        [docs.select("doc_id").schema[0]]
        + [T.StructField(n, T.BinaryType() if n == "token_ids" else T.LongType()) for n in
           ("start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")]
    )

    @releasing
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared)
        packer = Packer(ends, window, TaskContext.get().partitionId() << 33)
        last = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        id_type = None

        def rows(pieces: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            if columns := list(zip(*pieces, strict=True)):
                types = [id_type, *[pa.binary() if n == "token_ids" else pa.int64() for n in schema.names[1:]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield from rows(packer.add(doc_id, np.frombuffer(encoder.ids(text.as_py()) + last, "<u4")))
        yield from rows(packer.plan())

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
