"""Benchmark decontamination: find test passages in training documents by winnowing.

A benchmark item's windows are its runs of ``window`` consecutive words; an item with
fewer words is one window. Both sides are fingerprinted alike: of every ``window - gram +
1`` consecutive word k-grams the one with the smallest hash is kept, so a document and an
item that share a whole window always share a fingerprint. Where fingerprints meet, the hit
is extended to the windows around it, and every document word inside an occurring window
counts as hit.

The benchmark is a stated query set: it is read in blocks of bounded size, each held by the
tasks that scan the documents, so the documents are never shuffled. Windows are compared by
64-bit hashes.

Defined cases: null or wordless texts have no words and no hits; items without words or
without an id match nothing; repeated items and documents each count as they stand; further
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import Words, spread, windows_around, winnow, word_blocks

#: Benchmark text held by a task at a time, in bytes; a larger benchmark takes several scans.
ITEM_BLOCK_BYTES = 16 << 20
_SPANS = "array<struct<start:bigint,end:bigint>>"


class ItemIndex:
    """Fingerprints and windows of a block of benchmark items, as sorted arrays."""

    def __init__(self, items: list[tuple[str, str]], window: int, gram: int):
        self.window, self.gram, self.names = window, gram, [name for name, _ in items]
        prints, pairs = [], []
        for words in word_blocks(pa.array([text for _, text in items], pa.string())):
            counts = np.diff(words.bounds)
            prints.append(words.ngrams(gram)[0][winnow(*words.ngrams(gram), window - gram + 1)])
            for size in np.unique(np.minimum(counts[counts > 0], window)):
                hashes, whole = words.ngrams(size)
                if size < window:
                    whole = whole & np.repeat(counts == size, counts)
                at = np.flatnonzero(whole)
                pairs.append((np.full(len(at), size), hashes[at], words.rows[at] + words.first_row))
        sizes, hashes, owners = (np.concatenate(x) for x in zip(*pairs)) if pairs else [np.zeros(0, np.uint64)] * 3
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        self.windows = {}
        for size in np.unique(sizes):
            own = sizes == size
            order = np.argsort(hashes[own], kind="stable")
            self.windows[int(size)] = hashes[own][order], owners[own][order].astype(np.int64)

    def candidates(self, words: Words) -> np.ndarray:
        """Starts of the document windows around shared fingerprints."""
        grams, whole = words.ngrams(self.gram)
        at = winnow(grams, whole, self.window - self.gram + 1)
        at = at[_found(self.prints, grams[at])]
        return windows_around(at, self.window - self.gram + 1)

    def hits(self, words: Words) -> tuple[np.ndarray, list[tuple[int, str]]]:
        """Which words are hit, and the (row, item) pairs that share a window."""
        hit, pairs = np.zeros(len(words.hashes), bool), set()
        rows = words.rows
        for size, (known, owners) in self.windows.items():
            grams, whole = words.ngrams(size)
            at = self.candidates(words) if size == self.window else np.arange(len(grams))
            at = at[whole[at]]
            at = at[_found(known, grams[at])]
            hit |= spread(at, size, len(hit))
            places = np.unique(np.stack([rows[at].astype(np.uint64), grams[at]]), axis=1)
            for row, gram in zip(*places):
                own = owners[np.searchsorted(known, gram, "left"): np.searchsorted(known, gram, "right")]
                pairs.update((int(row), self.names[i]) for i in own)
        return hit, sorted(pairs)


def _found(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """Stream the items through the driver in blocks of at most ``limit`` characters, or one longer item."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).dropna()
    for name, body in rows.toLocalIterator():
        if block and size + len(body) > limit:
            yield block
            block, size = [], 0
        block.append((name, body))
        size += len(body)
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13, gram: int = 5,
                       item_block: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Return per document: its id, n_words, hit_spans (word ranges, end exclusive) and items (sorted ids).

    One row comes back for each document row. Spans are maximal runs of hit words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    shape = f"doc {kind}, version bigint, n_words bigint, hit_spans {_SPANS}, items array<string>"
    blocks = []
    for items in _item_blocks(benchmark, item_id, item_text, item_block):
        index = spark.sparkContext.broadcast(ItemIndex(items, window, gram))
        blocks.append(texts.mapInArrow(_scanner(index), shape))
    found = blocks[0] if len(blocks) == 1 else _merged(blocks)
    return found.select(F.col("doc").alias(doc_id), "n_words", "hit_spans", "items")


def _scanner(index):
    """The task that holds each batch of documents against one block of items."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            counts, spans, names = [np.zeros(0, np.int64)], [], []
            for words in word_blocks(batch.column(2)):
                hit, pairs = index.value.hits(words)
                counts.append(np.diff(words.bounds))
                own = [[] for _ in counts[-1]]
                for row, name in pairs:
                    own[row].append(name)
                names += own
                for row, found in enumerate(own):
                    flags = hit[words.bounds[row]: words.bounds[row + 1]] if found else hit[:0]
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(counts)), pa.array(spans, spans_type),
                 pa.array(names, pa.list_(pa.string()))], ["doc", "version", "n_words", "hit_spans", "items"])

    return scan


def _merged(blocks: list[DataFrame]) -> DataFrame:
    """Put together what several blocks of items found; repeated rows are restored."""
    parts = blocks[0]
    for block in blocks[1:]:
        parts = parts.unionByName(block)
    joined = parts.groupBy("doc", "version").agg(
        F.first("n_words").alias("n_words"), F.count("*").alias("copies"),
        F.array_sort(F.flatten(F.collect_set("hit_spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    last = "element_at(a, -1)"
    spans = F.expr(f"""aggregate(spans, cast(array() as {_SPANS}), (a, s) -> if(
        size(a) > 0 and {last}.end >= s.start,
        concat(slice(a, 1, size(a) - 1),
               array(named_struct('start', {last}.start, 'end', greatest({last}.end, s.end)))),
        concat(a, array(s))))""")
    return joined.select("doc", "n_words", spans.alias("hit_spans"), "items",
                         F.explode(F.expr(f"sequence(1, copies div {len(blocks)})")))
