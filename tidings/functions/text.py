"""Headline expressions, kept JVM-side so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of characters that is not a Unicode letter, a Unicode number or an underscore.
# Combining marks are neither, so they split words (Devanagari vowel signs included).
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def normalize_headline(text: Column) -> Column:
    """Normalise a headline for grouping and matching.

    Null becomes the empty string; every run of punctuation, symbols, emoji, white space
    or combining marks becomes one space; the ends are trimmed and the text is
    lower-cased with full Unicode rules (final sigma, dotted capital I). No Unicode
    normal form is applied.
    """
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), NON_WORD_RUN, " ")
    return F.lower(F.trim(spaced))


def choose_headline(en_title: Column, title: Column) -> Column:
    """Pick the English title when it is not null, else the original title.

    Only null falls back: an empty English title wins, and the row is later dropped as
    an empty headline.
    """
    return F.coalesce(en_title, title)


def code_point_length(text: Column) -> Column:
    """Number of Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(text)
