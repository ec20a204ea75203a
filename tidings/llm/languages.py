"""Language of whole texts by a string kernel.

A text is the set of its runs of one to three letters, in classes of bytes; the kernel of two
texts is the number of runs that both have, scaled by the sizes of the sets. Ridge regression,
one language against the rest, is solved over a few hundred landmark texts (Nyström). As the
kernel is a product of presence vectors, landmarks and weights fold into one matrix, and texts
are scored in batches by a single product with it.

Learning takes a bounded sample (``per_language``, ``longest``); every whole text is scored.
Defined cases: null texts and texts without a letter are ``und`` with a score of 0, as is
everything when there is nothing to learn from; repeated rows and rows without an id are
scored like others; further columns stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.samples import in_training_part, labelled_texts
from tidings.llm.words import text_blocks

#: Class of each byte: 0 for what is no letter, 1 to 26 for a to z, the rest shared by bytes of other letters.
_CLASSES = np.zeros(256, np.int32)
_CLASSES[65:91] = _CLASSES[97:123] = np.arange(1, 27)
_CLASSES[128:] = 27 + np.arange(128) % 37
_FIRST = (0, 64, 64 + 64**2, 64 + 64**2 + 64**3)
_ROWS = 256


def presence(texts: pa.Array, slots: np.ndarray, width: int):
    """Yield (first row, matrix) with a 1 for each run of letters that a text holds, by its slot."""
    for first, offsets, data in text_blocks(texts):
        letters = _CLASSES[data]
        for start in range(0, len(offsets) - 1, _ROWS):
            bounds = offsets[start: start + _ROWS + 1]
            own = letters[bounds[0]: bounds[-1]]
            bounds = bounds - bounds[0]
            rows = np.repeat(np.arange(len(bounds) - 1) * width, np.diff(bounds))
            out = np.zeros((len(bounds) - 1) * width, np.uint8)
            codes = np.zeros(len(own), np.int32)
            for n in (1, 2, 3):
                codes = codes[: len(own) - n + 1] * 64 + own[n - 1:]
                inside = rows[: len(codes)] == rows[n - 1:]
                out[(rows[: len(codes)] + slots[codes + _FIRST[n - 1]])[inside]] = 1
            yield first + start, out.reshape(-1, width)


class LanguageModel:
    """Weights of each run of letters for each language."""

    def __init__(self, texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 0.1):
        self.names = sorted(set(languages))
        column = pa.array(texts, pa.string())
        every = np.arange(_FIRST[3])
        seen = np.zeros(_FIRST[3], np.int64)
        for _, block in presence(column, every, _FIRST[3]):
            seen += block.sum(axis=0, dtype=np.int64)
        kept = np.flatnonzero(seen >= 2)
        self.slots = np.full(_FIRST[3], len(kept))
        self.slots[kept] = np.arange(len(kept))
        x = np.concatenate([self._scaled(block) for _, block in presence(column, self.slots, len(kept) + 1)])
        own = np.random.default_rng(3).permutation(len(x))[:landmarks]
        values, axes = np.linalg.eigh(x[own] @ x[own].T)
        strong = values > 1e-6 * values.max()
        root = axes[:, strong] / np.sqrt(values[strong])
        z = x @ x[own].T @ root
        wanted = np.array([[1.0 if name == language else -1.0 for name in self.names] for language in languages])
        solved = np.linalg.solve(z.T @ z + ridge * np.eye(z.shape[1]), z.T @ wanted)
        self.weights = (x[own].T @ (root @ solved)).astype(np.float32)

    @staticmethod
    def _scaled(block: np.ndarray) -> np.ndarray:
        known = block[:, :-1].astype(np.float32)
        return known / np.sqrt(np.maximum(known.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its score, from 0 to 1."""
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        for first, block in presence(texts, self.slots, self.weights.shape[0] + 1):
            values = self._scaled(block) @ self.weights
            rows = slice(first, first + len(block))
            names[rows] = np.array(self.names, object)[values.argmax(axis=1)]
            scores[rows] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        return names, scores


def _lettered(texts: pa.Array) -> np.ndarray:
    """Whether a text holds a letter of any script."""
    out = np.zeros(len(texts), bool)
    for first, offsets, data in text_blocks(texts):
        sums = np.concatenate([[0], np.cumsum((_CLASSES[data] > 0) & (data < 128))])
        out[first: first + len(offsets) - 1] = np.diff(sums[offsets]) > 0
    for row in np.flatnonzero(~out):
        out[row] = any(map(str.isalpha, texts[row].as_py() or ""))
    return out


def fit_languages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 500, longest: int = 50_000) -> LanguageModel | None:
    """Learn from the training part's rows with a language; None if there are none."""
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("label")).where(in_training_part("id"))
    texts, languages = labelled_texts(rows.select("id", "text"), rows.select("id", "label"), per_language, longest)
    return LanguageModel(texts, languages) if texts else None


def language_of(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """A struct column (lang, score) for each row of the documents."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.string(), from_pandas=True)
        names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        if shared.value is not None:
            known = _lettered(column)
            own, sure = shared.value.predict(column)
            names[known], scores[known] = own[known], sure[known]
        return pd.DataFrame({"lang": names, "score": scores})

    return predicted(F.col(text))
