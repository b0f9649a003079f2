"""Labelled web pages to learn main text from.

Pages are put together from the ways sites mark their parts: by elements, or by
words in classes and ids. Their texts are meaningless; the first letter of each tells
whether it belongs to the main text.
"""

from __future__ import annotations

import random

#: Words that sites use for the parts of a page that hold the article.
MAIN = "article post entry content story main body text page prose markdown single blog news".split()
#: Words for everything around it.
AROUND = (
    "nav navigation menu header footer sidebar side aside widget ad ads advert advertisement banner sponsor sponsored promo promotion cookie "
    "cookies consent notice alert popup modal newsletter subscribe signup login search share social related recommended trending popular "
    "breadcrumb breadcrumbs toolbar tags meta comment comments reply replies discussion respond disqus copyright legal hidden pagination pager"
).split()
_PLAIN = "wrap container row col inner box block left right top outer grid".split()


def _text(rng: random.Random, main: bool, longest: int) -> str:
    words = ["m" if main else "x"] + ["".join(rng.choices("abcdefg", k=rng.randint(1, 9))) for _ in range(rng.randint(1, longest))]
    return " ".join(words) + rng.choice(["", ".", ".", "!"])


def _named(rng: random.Random, words: list[str]) -> str:
    name = rng.choice(["", "", "site-", "main-" if words is MAIN else "page-"]) + rng.choice(words) + rng.choice(["", "", "-" + rng.choice(_PLAIN)])
    return f' {rng.choice(["class", "class", "id"])}="{name}"'


def _around(rng: random.Random) -> str:
    """A part that is not main text, as links, short or long texts."""
    kind = rng.random()
    if kind < 0.4:
        inner = "<ul>" + "".join(f'<li><a href="/">{_text(rng, False, 4)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
    elif kind < 0.7:
        inner = _text(rng, False, 25)
    else:
        inner = "".join(f"<{t}>{_text(rng, False, 60)}</{t}>" for t in rng.choices(["p", "p", "div", "h3", "li", "span"], k=rng.randint(1, 4)))
    if rng.random() < 0.5:
        tag = rng.choice(["nav", "aside", "header", "footer", "form", "nav", "footer", "dialog"])
        return f"<{tag}{_named(rng, AROUND) if rng.random() < 0.3 else ''}>{inner}</{tag}>"
    return f"<{rng.choice(['div', 'div', 'section', 'ul', 'p'])}{_named(rng, AROUND)}>{inner}</div>"


def _main(rng: random.Random) -> str:
    parts = [f"<h1>{_text(rng, True, 12)}</h1>"]
    if rng.random() < 0.2:
        parts = [f"<header>{parts[0]}</header>"]
    for _ in range(rng.randint(1, 8)):
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption", "dd"])
        text = _text(rng, True, rng.choice([3, 15, 60, 120]))
        parts.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
        if rng.random() < 0.25:
            parts.append(_around(rng))
    inner = "".join(parts)
    style = rng.random()
    if style < 0.45:
        return f"<article>{inner}</article>"
    if style < 0.6:
        return f"<main>{inner}</main>"
    if style < 0.95:
        return f"<div{_named(rng, MAIN)}>{inner}</div>"
    return inner


def labelled_page(rng: random.Random) -> str:
    """One page; each text's first letter is ``m`` in the main text and ``x`` elsewhere."""
    before = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
    after = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
    body = before + _main(rng) + after
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(_PLAIN)}">{body}</div>'
    return f"<html><head><title>{_text(rng, False, 9)}</title></head><body>{body}</body></html>"
