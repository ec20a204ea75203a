"""The main text of web pages: boosted trees over the nodes of the page's tree.

Every block element is judged by the text and tags below it, its links, place, depth and
siblings, and by the names in its attributes and those of the elements around it. The answers
are then decoded down the tree: of all choices in which nothing is kept below a dropped
element, the likeliest one is taken. The trees learn from invented layouts.

Defined cases: a null or blank page, or one without an article, has an empty text; pages may be
cut off or wrongly nested; repeated rows give the same text; further columns stay.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.boosting import BoostedTrees
from tidings.llm.dom import Page, parse_page
from tidings.llm.layouts import MAIN, training_page

_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PAGES_AT_A_TIME = 256


class PageModel:
    """How likely each element of a page belongs to its main text."""

    def __init__(self, pages: int = 2000, seed: int = 8):
        rng = random.Random(seed)
        parsed = [parse_page(training_page(rng)) for _ in range(pages)]
        marks = [self._holds_main(page) for page in parsed]
        votes = defaultdict(lambda: [1.0, 1.0])
        for page, own in zip(parsed, marks):
            for node, main in zip(page.nodes, own):
                for name in {f"<{node.tag}>", *node.names}:
                    votes[name][int(main)] += 1
        self.names = {name: float(np.log(yes / no)) for name, (no, yes) in votes.items() if yes + no > 12}
        self.trees = BoostedTrees(np.concatenate([self.features(p) for p in parsed]), np.concatenate(marks).astype(float))

    @staticmethod
    def _holds_main(page: Page) -> np.ndarray:
        own = np.zeros(len(page.nodes), bool)
        for node, text in page.blocks:
            while text[0] == MAIN and node >= 0 and not own[node]:
                own[node] = True
                node = page.nodes[node].parent
        return own

    def features(self, page: Page) -> np.ndarray:
        """A row for each element; parents come before their children."""
        n = len(page.nodes)
        chars, blocks, ends, first = [0] * n, [0] * n, [0] * n, [None] * n
        passed = 0
        for node, text in page.blocks:
            chars[node] += len(text)
            blocks[node] += 1
            ends[node] += text[-1] in ".!?"
            first[node] = passed if first[node] is None else first[node]
            passed += len(text)
        direct, tags, links = list(chars), [1 + x.inline_tags for x in page.nodes], [x.link_chars for x in page.nodes]
        heads = [x.tag == "h1" for x in page.nodes]
        children, same, largest = [0] * n, defaultdict(int), [0] * n
        for i in range(n - 1, 0, -1):
            up = page.nodes[i].parent
            for values in (chars, blocks, ends, tags, links, heads):
                values[up] += values[i]
            if first[i] is not None:
                first[up] = first[i] if first[up] is None else min(first[up], first[i])
            children[up] += 1
            same[up, page.nodes[i].tag] += 1
            largest[up] = max(largest[up], chars[i])
        rows, around, placed = [], [(0.0, 0.0)] * n, [0] * n
        for i, node in enumerate(page.nodes):
            up = max(node.parent, 0)
            own = [self.names.get(x, 0.0) for x in node.names]
            tag = self.names.get(f"<{node.tag}>", 0.0)
            low, high = around[up]
            around[i] = min([low, tag, *own]), max([high, tag, *own])
            rows.append((chars[i], tags[i], chars[i] / tags[i], links[i] / (chars[i] + 1), chars[i] / (passed + 1),
                         (first[i] or 0) / (passed + 1), node.depth, placed[up] / max(children[up], 1), children[up],
                         same[up, node.tag], sum(own), min(own, default=0), tag, low, high, ends[i] / (blocks[i] + 1),
                         chars[i] / (blocks[i] + 1), heads[i], direct[i] / (chars[i] + 1), node.tag in _HEADINGS,
                         chars[i] / (largest[up] + 1), children[i]))
            placed[up] += 1
        return np.array(rows, float)

    def texts(self, pages: list[str]) -> list[str]:
        parsed = [parse_page(page) for page in pages]
        if not parsed:
            return []
        odds = self.trees.log_odds(np.concatenate([self.features(page) for page in parsed]))
        out, at = [], 0
        for page in parsed:
            keep = _decoded(page, odds[at: at + len(page.nodes)])
            at += len(page.nodes)
            out.append("\n".join(text for node, text in page.blocks if keep[node]))
        return out


def _decoded(page: Page, odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements to keep in which a dropped element holds no kept one."""
    filled = [False] * len(page.nodes)
    for node, _ in page.blocks:
        while node >= 0 and not filled[node]:
            filled[node] = True
            node = page.nodes[node].parent
    kept = np.where(filled, -np.logaddexp(0, -odds), 0).tolist()
    dropped = np.where(filled, -np.logaddexp(0, odds), 0).tolist()
    for i in range(len(page.nodes) - 1, 0, -1):
        up = page.nodes[i].parent
        kept[up] += max(kept[i], dropped[i])
        dropped[up] += dropped[i]
    keep = []
    for i, node in enumerate(page.nodes):
        keep.append(kept[i] > dropped[i] and (node.parent < 0 or keep[node.parent]))
    return keep


def main_text(pages: DataFrame, html: str = "html", model: PageModel | None = None) -> Column:
    """A column with the main text of each page, its blocks in order and one line each."""
    shared = pages.sparkSession.sparkContext.broadcast(model or PageModel())

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(column), _PAGES_AT_A_TIME):
            texts += shared.value.texts([x or "" for x in column.iloc[start: start + _PAGES_AT_A_TIME]])
        return pd.Series(texts, dtype=object)

    return extracted(F.col(html))
