"""Packing of tokenised documents into as few training sequences as possible.

Documents become pieces of at most ``capacity`` tokens. Pieces above a third of the capacity
fit a sequence at most twice, so they are matched greedily: the largest left with the largest
partner that still fits. Smaller pieces then go, largest first, to the tightest gap.

The plan needs only how many pieces there are of each length, never more rows than the
capacity: it gives out runs of places, and each piece takes the place of its rank among
pieces of its length. Tokenising and placing run in tasks.

Defined cases: a null text is empty and is a piece of its end token alone; repeated rows and
rows without an id are packed like others; an empty table gives no pieces; further columns are
ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidings.llm.tables import small_batches, stored
from tidings.llm.words import NOT_SPACE, SAME, word_blocks

_MOST_KNOWN = 400_000
_CHUNKS_AT_A_TIME = 300
_BLOCK_BYTES = 1 << 20  # each different chunk is looked up once a block


class ChunkCoder:
    """Token ids of texts, put together from those of the chunks between white space.

    For tokenizers that split at white space and drop it. Each different chunk is tokenised
    once, in a line with other new ones, and remembered, up to a bound at which remembering
    starts afresh.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.starts, self.sizes = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.end = np.zeros(4096, np.uint32), 0

    def _learn(self, hashes: list[int], chunks: list[str]) -> None:
        coded, counted = [], []
        for start in range(0, len(chunks), _CHUNKS_AT_A_TIME):
            some = chunks[start: start + _CHUNKS_AT_A_TIME]
            line = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(chunk) + 1 for chunk in some])
            begins = np.array(line.offsets, np.int64).reshape(-1, 2)[:, 0]
            coded.append(np.array(line.ids, np.uint32))
            counted.append(np.bincount(np.searchsorted(starts, begins, "right") - 1, minlength=len(some)))
        ids, sizes = np.concatenate(coded), np.concatenate(counted)
        first, count = len(self.places), len(hashes)
        self.starts, self.sizes = _room(self.starts, first + count), _room(self.sizes, first + count)
        self.ids = _room(self.ids, self.end + len(ids))
        self.starts[first: first + count] = self.end + np.cumsum(sizes) - sizes
        self.sizes[first: first + count] = sizes
        self.ids[self.end: self.end + len(ids)] = ids
        self.end += len(ids)
        self.places.update(zip(hashes, range(first, first + count)))

    def encode(self, texts: pa.Array):
        """Yield the token ids of each text, in order."""
        for words in word_blocks(texts, NOT_SPACE, SAME, _BLOCK_BYTES):
            hashes, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.places) > _MOST_KNOWN:
                self._forget()
            keys = hashes.tolist()
            new = [i for i, key in enumerate(keys) if key not in self.places]
            if new:
                data = words.data.tobytes()
                spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
                self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in spans])
            place = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))[back]
            sizes = self.sizes[place]
            before = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.starts[place] - before[:-1], sizes) + np.arange(before[-1])]
            bounds = before[words.bounds]
            for start, end in zip(bounds[:-1], bounds[1:]):
                yield ids[start:end]


@lru_cache(maxsize=1)
def _coder(path: str) -> ChunkCoder:
    """The coder of this Python worker, kept from task to task."""
    return ChunkCoder(path)


def _room(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


def token_pieces(documents: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", capacity: int = 4096,
                 end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Return (doc_id, piece, start, length, ids_crc32[, ids]): each document's tokens and an end token, cut at the capacity.

    ``tokenizer`` is the path of the tokenizer's file, which every executor can read.
    """
    texts = small_batches(documents).select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()

    def cut(batches):
        coder = _coder(tokenizer)
        for batch in batches:
            rows, piece, start, length, crc, tokens = [], [], [], [], [], []
            for row, ids in enumerate(coder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), capacity):
                    own = ids[at: at + capacity]
                    rows.append(row)
                    piece.append(at // capacity)
                    start.append(at)
                    length.append(len(own))
                    crc.append(zlib.crc32(own))
                    if with_ids:
                        tokens.append(own)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(tokens, pa.list_(pa.uint32())).cast(pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    shape = f"doc {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return texts.mapInArrow(cut, shape).withColumnRenamed("doc", doc_id)


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of places (length, first rank, how many, first sequence, offset) for so many pieces of each length.

    The i-th piece of a run goes to the i-th sequence from the first on.
    """
    left = {length: n for length, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    runs, gaps, open_gaps, sequences = [], {}, [], 0

    def place(length, n, sequence, offset):
        runs.append((length, rank[length], n, sequence, offset))
        rank[length] += n
        left[length] -= n

    def leave(gap, sequence, n):
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partner = bisect_left(large, capacity - length + 1) - 1
        if partner < 0:
            n, used = left[length], length
            place(length, n, sequences, 0)
        else:
            other = large[partner]
            n = min(left[length], left[other]) if other != length else left[length] // 2
            if n:
                used = length + other
                place(length, n, sequences, 0)
                place(other, n, sequences, length)
            else:  # the last of a length that pairs with itself
                n, used = 1, length
                smaller = large[partner - 1] if partner else None
                place(length, 1, sequences, 0)
                if smaller is not None:
                    place(smaller, 1, sequences, length)
                    used += smaller
        leave(capacity - used, sequences, n)
        sequences += n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                gap, first = capacity, sequences
                bins = -(-left[length] // (capacity // length))
                sequences += bins
            else:
                gap = open_gaps[at]
                first, bins = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            fit = gap // length
            full = min(bins, left[length] // fit)
            for layer in range(fit if full else 0):
                place(length, full, first, capacity - gap + layer * length)
            leave(gap - fit * length, first, full)
            if full < bins:
                some = min(left[length], fit)
                for layer in range(some):
                    place(length, 1, first + full, capacity - gap + layer * length)
                leave(gap - some * length, first + full, 1)
                leave(gap, first + full + 1, bins - full - 1)
    return runs


def pack(pieces: DataFrame, capacity: int = 4096, *, length: str = "length") -> DataFrame:
    """Return the pieces with sequence_id and offset; sequences are gapless from 0.

    Pieces that carry their token ids are packed without them, and get them back at the end.
    """
    if "ids" in pieces.columns:
        whole = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "tokens")
        placed = pack(whole.drop("ids"), capacity, length=length)
        return whole.select("_piece", "ids").join(placed, "_piece").select(*pieces.columns, "sequence_id", "offset")
    parts = F.pmod(F.xxhash64(*pieces.columns), F.lit(64))
    dealt = stored(pieces.select(F.struct("*").alias("row"), F.col(length).alias("size"), parts.alias("part")), "pieces")
    counts = dealt.groupBy("size", "part").count()
    before = counts.withColumn("before", F.coalesce(
        F.sum("count").over(W.partitionBy("size").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    totals = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(plan_places(totals, capacity)), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    def seat(batches):
        runs = shared.value
        keys = runs[:, 0] << 40 | runs[:, 1]
        for batch in batches:
            sizes, ranks = (batch.column(i).to_numpy() for i in (1, 2))
            at = np.searchsorted(keys, sizes << 40 | ranks, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs[at, 3] + ranks - runs[at, 1]), pa.array(runs[at, 4])], ["row", "sequence_id", "offset"])

    rank = F.row_number().over(W.partitionBy("size", "part").orderBy("row")) - 1
    ranked = (dealt.withColumn("rank", rank).join(F.broadcast(before.drop("count")), ["size", "part"])
              .select("row", "size", (F.col("rank") + F.col("before")).alias("rank")))
    kind = ranked.schema["row"].dataType.simpleString()
    return ranked.mapInArrow(seat, f"row {kind}, sequence_id bigint, offset bigint").select("row.*", "sequence_id", "offset")
