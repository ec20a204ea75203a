"""A small tree of a page's block elements, with their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

#: Elements that run inside a line of text, and those that have no content.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rt rp s samp "
                   "small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style title textarea template noscript iframe svg math object select canvas".split())
#: Open elements that the start of another one ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_KEEPS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)["']?>?|<[!?][^>]*>?|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What follows these in a name tells an element's state, such as has-sidebar, and not what it is.
_STATES = frozenset("has have with without no not is are hide show".split())


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    depth: int = 0
    inline_tags: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Block elements in page order, parents first, and the blocks of text as (node, text)."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def _names(attributes: str) -> list[str]:
    """The words in an element's classes, id and labels, up to a word that begins a state."""
    names = []
    for value in _ATTRIBUTE.finditer(attributes):
        for token in (value[1] or value[2] or value[3] or "").split():
            words = [word.lower() for word in _NAME.findall(token)]
            names += takewhile(lambda word: word not in _STATES, words)
    return names


def parse_page(html: str) -> Page:
    """Read a page, however broken. White space within a block becomes one space; empty blocks are left out."""
    nodes, blocks = [Node("html", -1)], []
    stack: list[tuple[str, int]] = [("html", 0)]
    pieces, links = [], 0
    at, end = 0, len(html)

    def flush():
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append((stack[-1][1], text))
            pieces.clear()

    while at < end:
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                pieces.append(text)
                if links:
                    nodes[stack[-1][1]].link_chars += len(text)
            continue
        tag = tag.lower()
        if token[1]:
            if tag == "a":
                links = 0
            if tag in INLINE or all(name != tag for name, _ in stack[1:]):
                if tag == "p":
                    flush()
                continue
            flush()
            while stack.pop()[0] != tag:
                pass
            links = 0
        elif tag in SILENT:
            close = re.compile(f"</{tag}(?=[\\s/>]|$)", re.I).search(html, at)
            at = close.start() if close else end
        elif tag in VOID:
            if tag == "hr":
                flush()
            pieces.append(" ")
        elif tag in INLINE:
            links = 1 if tag == "a" else links
            nodes[stack[-1][1]].inline_tags += 1
        elif tag not in ("html", "body"):
            flush()
            links = 0
            ended, kept = _ENDS.get(tag, ()), _KEEPS.get(tag, ())
            if stack[-1][0] == "p":
                stack.pop()
            for place in range(len(stack) - 1, 0, -1):
                if stack[place][0] in kept:
                    break
                if stack[place][0] in ended:
                    del stack[place:]
                    break
            nodes.append(Node(tag, stack[-1][1], _names(token[3]), len(stack)))
            stack.append((tag, len(nodes) - 1))
    flush()
    return Page(nodes, blocks)
