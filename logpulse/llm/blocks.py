"""Leaf blocks of a web page: runs of text between the starts and ends of block elements."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"  # browsers read these as raw text
    r"""|<(/?)([a-z][a-z0-9-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*>)"""
    r"|<[!?][^>]*>",
    re.S | re.I,
)
#: Ends of other elements whose content is no text of the page.
_SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("template", "select", "svg")}
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""\bhidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements that end the text before them and begin a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_VOID = frozenset(["hr"])
#: Elements whose start ends an open one of the same kind.
_ALIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """A block's text and the elements it lies in, outermost first, each with words of its class, id and role."""

    text: str
    within: tuple[tuple[str, tuple[str, ...]], ...] = ()
    linked: int = 0
    features: list[str] = field(default_factory=list)


def leaf_blocks(html: str) -> list[Block]:
    """All non-empty blocks in page order; scripts, styles and comments are left out."""
    blocks: list[Block] = []
    within: tuple = ()
    pieces: list[str] = []
    linked = 0
    in_link = False
    unclosed: set[str] = set()
    at = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, within, min(linked, len(text))))
            pieces.clear()
        linked = 0

    while m := _MARKUP.search(html, at):
        if m.start() > at:
            pieces.append(html[at : m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag in ("br", "img"):
            pieces.append(" ")
        elif tag in _SKIPPED:
            if not m[2] and tag not in unclosed and not (tag == "svg" and m[4].endswith("/>")):
                if end := _SKIPPED[tag].search(html, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
        elif tag in BLOCK_TAGS:
            end_block()
            in_link = False
            if m[2]:
                for i in range(len(within) - 1, -1, -1):
                    if within[i][0] == tag:
                        within = within[:i]
                        break
            elif tag not in _VOID:
                if within and (within[-1][0] == "p" or within[-1][0] in _ALIKE.get(tag, ())):
                    within = within[:-1]
                if tag == "body" and within and within[-1][0] == "head":
                    within = within[:-1]
                hints = tuple(w.lower() for value in _HINT.findall(m[4]) for w in _HINT_WORD.findall(value)) if "=" in m[4] else ()
                if _HIDDEN.search(m[4]):
                    hints += ("hidden",)
                within += ((tag, hints),)
    if at < len(html):
        pieces.append(html[at:])
    end_block()
    return blocks
