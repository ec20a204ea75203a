"""Invented page layouts with a known main text, to train the extraction of articles."""

from __future__ import annotations

import random

#: Names that page authors give to the parts around an article, and to the article.
PARTS = {
    "header": ("header", "header masthead top banner site branding logo"),
    "menu": ("nav", "nav navbar menu navigation breadcrumb breadcrumbs links topbar"),
    "notice": ("div", "cookie consent notice alert gdpr popup modal privacy message"),
    "advert": ("div", "ad ads advert advertisement sponsor sponsored promo promotion banner adsense"),
    "sidebar": ("aside", "sidebar aside widget related recommended popular trending rail more"),
    "share": ("div", "share social sharing follow buttons toolbar"),
    "form": ("form", "form newsletter subscribe signup search login contact"),
    "comments": ("section", "comments comment discussion replies responses reader disqus thread"),
    "footer": ("footer", "footer bottom copyright legal colophon imprint"),
}
#: Stands before every block of main text.
MAIN = "\ue000"
ARTICLE = ("article", "article content post entry main story body text page")


def _say(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(words))
    return text.capitalize() + rng.choice([".", ".", ".", "", "!"])


def _open(rng: random.Random, tag: str, names: str, named: float) -> tuple[str, str]:
    tag = tag if rng.random() < 0.5 else rng.choice(["div", "div", "section"])
    own = rng.sample(names.split(), rng.choice([1, 1, 2])) if tag in ("div", "section") or rng.random() < named else []
    return f'<{tag} {rng.choice(["class", "class", "id"])}="{"-".join(own)}">' if own else f"<{tag}>", f"</{tag}>"


def _layout(rng: random.Random, start: str) -> str:
    """Some elements around an article are also named after what stands beside it, such as sidebar-right."""
    if rng.random() < 0.85:
        return start
    beside = rng.choice(rng.choice([names for _, names in PARTS.values()]).split())
    name = rng.choice([f"{beside}-{rng.choice(['left', 'right', 'page', 'layout'])}", f"{rng.choice(['layout', 'page', 'single'])}-{beside}"])
    return start.replace('="', f'="{name} ', 1) if '="' in start else f'{start[:-1]} class="{name}">'


def _around(rng: random.Random, part: str) -> str:
    start, end = _open(rng, *PARTS[part], 0.5)
    links = "".join(f'<li><a href="/x">{_say(rng, rng.randrange(1, 5))}</a></li>' for _ in range(rng.randrange(2, 9)))
    plain = _say(rng, rng.choice([3, 10, 30]))
    inside = {
        "header": lambda: f"<div>{_say(rng, 2)}</div><p>{_say(rng, 5)}</p>",
        "menu": lambda: f"<ul>{links}</ul>",
        "sidebar": lambda: rng.choice([f"<h3>{_say(rng, 2)}</h3><ul>{links}</ul>", f"<h3>{_say(rng, 3)}</h3><p>{plain}</p>"]),
        "share": lambda: "".join(f"<a href='#'>{_say(rng, 1)}</a> " for _ in range(4)),
        "form": lambda: f"<p>{_say(rng, 8)}</p><label>{_say(rng, 1)}</label><input><button>{_say(rng, 1)}</button>",
        "comments": lambda: f"<h3>{_say(rng, 2)}</h3>" + "".join(
            f'<div class="{rng.choice(["comment", "reply", "item"])}"><b>{_say(rng, 1)}</b><p>{_say(rng, rng.randrange(3, 50))}</p></div>'
            for _ in range(rng.randrange(1, 6))),
        "footer": lambda: rng.choice([f"&copy; {plain}", f"<p>{plain}</p><ul>{links}</ul>"]),
    }.get(part, lambda: rng.choice([plain, f"<p>{plain}</p>", f"<p>{plain}</p><button>{_say(rng, 1)}</button>"]))
    return start + inside() + end


def _article(rng: random.Random) -> str:
    say = lambda words: MAIN + _say(rng, words)
    parts = [f"<h1>{say(rng.randrange(2, 14))}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 2, 4, 8, 15])):
        body = say(rng.choice([1, 3, 10, 40, 90]))
        parts.append(rng.choices([
            f"<p>{body}</p>", f"<p><b>{body}<br>", f"<h2>{say(4)}</h2><p>{body}</p>", f"<blockquote><p>{body}</p></blockquote>",
            f"<ul><li>{body}</li><li>{say(6)}</li></ul>", f"<p>{body} <a href='/y'>{say(2)}</a></p>",
            f"<div>{body}</div>", f"<table><tr><td>{say(2)}</td><td>{say(2)}</td></tr></table>",
            f"<pre>{body}</pre>"], [12, 3, 2, 1, 1, 2, 1, 1, 1])[0])
    for part in ("advert", "share", "form", "sidebar"):
        if rng.random() < 0.12:
            parts.insert(rng.randrange(len(parts) + 1), _around(rng, part))
    start, end = _open(rng, *ARTICLE, 0.3)
    if rng.random() < 0.1:
        start, end = "<main>", "</main>"
    return f"{_layout(rng, start)}{''.join(parts)}{end}"


def training_page(rng: random.Random) -> str:
    """A page whose blocks of main text begin with the mark ``MAIN``."""
    before = [_around(rng, p) for p in ("header", "menu", "notice", "advert") if rng.random() < 0.5]
    after = [_around(rng, p) for p in ("share", "sidebar", "advert", "comments", "form", "notice", "footer") if rng.random() < 0.45]
    if rng.random() < 0.3:
        before.append(_around(rng, "sidebar"))
    rng.shuffle(after)
    article = _article(rng) if rng.random() < 0.97 else ""
    if rng.random() < 0.1:  # columns of a table, as old pages have them
        links = rng.choice(["<br>", " | ", "<p>"]).join(f"<a href=/z>{_say(rng, rng.randrange(1, 4))}</a>" for _ in range(rng.randrange(2, 12)))
        cells = [f"<td>{links}</td>", f"<td>{article}</td>"]
        article = f"<table><tr>{''.join(cells if rng.random() < 0.7 else reversed(cells))}</tr></table>"
    body = "".join(before) + article + "".join(after)
    if rng.random() < 0.4:
        start = f'<div class="{rng.choice(["wrapper", "container", "page", "site", "content", "main", "post"])}">'
        body = f"{_layout(rng, start)}{body}</div>"
    return f"<html><head><title>{_say(rng, 5)}</title></head><body>{body}</body></html>"
