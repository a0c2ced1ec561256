"""Leaf text blocks of HTML pages, with the tags they stand in."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

#: Elements whose content is never shown as text.
UNSEEN = "script|style|title|noscript|template|textarea|select|svg|annotation|annotation-xml|iframe|object|canvas"
#: Elements that run on inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr "
    "math semantics maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
#: Block elements without content.
VOID = frozenset("area base col embed hr link meta param source track".split())

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?:svg|annotation|annotation-xml)(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
    |({UNSEEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |[a-z/!?][^>]*>)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """A piece of text between block tags: its path, its text, and how many of its characters are links."""

    path: tuple[str, ...]
    text: str
    linked: int


@lru_cache(maxsize=4096)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """An element as path words: the tag, then the words of its class, id and role."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    return (tag, *("." + word for word in _WORD.findall(names.lower())))


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order.

    Comments, scripts and other unseen content are dropped, formulas are text, character
    references decoded, and white space inside a block becomes one blank.
    Unclosed and stray tags are taken as browsers take them: a paragraph ends
    where the next block starts, a list item where the next one does.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(tuple(word for element in stack for word in element), text, linked))
            parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if (start := found.start()) > at:
            parts.append(page[at:start])
            if in_link:
                linked += start - at
        at = found.end()
        if not (tag := found[3]):
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if found[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if stack and (stack[-1][0] == "p" or (tag == "li" and stack[-1][0] == "li")):
                stack.pop()
            if tag == "li" and stack and stack[-1][0] == "li":
                stack.pop()
            stack.append(_element(tag, found[4]))
    if at < len(page):
        parts.append(page[at:])
    close()
    return blocks
