"""Removal of passages that repeat across documents.

Every word of the corpus starts a suffix; a window of ``window`` words that occurs in two
documents is a node at that depth of the suffix tree of the corpus. The tree is built from
the root down, one table for each depth, and only below prefixes that more than one document
has:

1. Suffixes are first split by short prefixes of ``gram`` words. Only sampled ones take part,
   by a rule that looks at the words alone and picks at least one in every window.
2. Below the prefixes that several documents share, suffixes are split by all ``window``
   words. Each node keeps the smallest document id below it.

So a node is one aggregated row, whatever the number of copies, and no subtree must fit a
task. Windows are compared by 64-bit hashes of their words.

Defined cases: a null text has no words; rows without an id lose nothing and cost no other
row anything; rows with the same id don't repeat each other; further columns are ignored.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import stored
from tidings.llm.words import NOT_SPACE, SAME, spread, windows_around, winnow, word_blocks


def _emit(batch, rows: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each document and different hash."""
    rows, hashes = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, hashes))
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(hashes)], ["doc", "node"])


def _distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order].view(np.int64)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _prefixes(window: int, gram: int):
    """Sampled short prefixes of the documents that have a window at all."""

    def emit(batches):
        for batch in batches:
            rows, hashes = [], []
            for words in word_blocks(batch.column(1), NOT_SPACE, SAME):
                grams, whole = words.ngrams(gram)
                long = np.repeat(np.diff(words.bounds) >= window, np.diff(words.bounds))
                at = winnow(grams, whole & long, window - gram + 1)
                own, found = _distinct(words.rows[at], grams[at])
                rows.append(own + words.first_row)
                hashes.append(found)
            yield _emit(batch, rows, hashes)

    return emit


def _windows(window: int, gram: int):
    """All windows of the documents around the short prefixes that they share with others."""

    def emit(batches):
        for batch in batches:
            rows, hashes = [], []
            for words in word_blocks(batch.column(1), NOT_SPACE, SAME):
                grams, _ = words.ngrams(gram)
                whole_hashes, whole = words.ngrams(window)
                at = windows_around(_listed(words, grams, batch.column(2)), window - gram + 1)
                at = at[whole[at]]
                own, found = _distinct(words.rows[at], whole_hashes[at])
                rows.append(own + words.first_row)
                hashes.append(found)
            yield _emit(batch, rows, hashes)

    return emit


def _listed(words, hashes: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Positions whose hash stands in the list of their own row."""
    found = [np.zeros(0, np.int64)]
    for row in range(len(words.bounds) - 1):
        own = lists[words.first_row + row].values
        if own is not None and len(own):
            start, end = words.bounds[row: row + 2]
            found.append(start + np.flatnonzero(np.isin(hashes[start:end], own.to_numpy().view(np.uint64))))
    return np.concatenate(found)


def _remover(window: int):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches):
        for batch in batches:
            counts, spans, kept = [np.zeros(0, np.int64)], [], []
            for words in word_blocks(batch.column(1), NOT_SPACE, SAME):
                hashes, whole = words.ngrams(window)
                at = _listed(words, hashes, batch.column(2))
                gone = spread(at[whole[at]], window, len(hashes))
                counts.append(np.diff(words.bounds))
                for row in range(len(words.bounds) - 1):
                    start, end = words.bounds[row: row + 2]
                    if start == end:
                        kept.append("")
                        spans.append([])
                        continue
                    body = words.data[words.starts[start]: words.ends[end - 1]].tobytes().split()
                    flags = gone[start:end]
                    if flags.any():
                        body = compress(body, ~flags)
                    kept.append(b" ".join(body).decode())
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(counts)), pa.array(spans, spans_type),
                 pa.array(kept, pa.string())], ["doc", "n_words", "removed", "kept"])

    return remove


def _shared(nodes: DataFrame) -> DataFrame:
    """Nodes that more than one document has, with the smallest of their ids."""
    return nodes.groupBy("node").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")


def remove_repeated_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 50,
                             gram: int = 8) -> DataFrame:
    """Return per row: its id, n_words, removed (spans of words, end exclusive) and text (kept words, one space apart).

    Words are what stands between blanks, tabs and line ends. A word goes if a window around
    it also occurs in a document with a smaller id.
    """
    texts = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    known = texts.where("doc is not null")
    kind = texts.schema["doc"].dataType.simpleString()
    prefixes = stored(known.mapInArrow(_prefixes(window, gram), f"doc {kind}, node bigint"), "prefixes")
    below = (prefixes.join(_shared(prefixes), "node").groupBy("doc").agg(F.collect_set("node").alias("nodes")))
    deep = stored(known.join(stored(below, "branches"), "doc").select("doc", "text", "nodes")
                  .mapInArrow(_windows(window, gram), f"doc {kind}, node bigint"), "windows")
    repeats = (deep.join(_shared(deep), "node").where("doc > first")
               .groupBy("doc").agg(F.collect_set("node").alias("nodes")))
    return (texts.join(stored(repeats, "repeats"), "doc", "left").select("doc", "text", "nodes")
            .mapInArrow(_remover(window), f"doc {kind}, n_words bigint, "
                                          "removed array<struct<start:bigint,end:bigint>>, kept string")
            .select(F.col("doc").alias(doc_id), "n_words", "removed", F.col("kept").alias("text")))
