"""Text blocks of web pages in page order, each with the elements around it.

Markup is read leniently: unclosed and crossed elements, stray end tags and
pages cut off anywhere still give all their text.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that end a block of text; all others belong to the line they stand in.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre
section select summary table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag closes an open element of these kinds up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table select".split())
# The content of these is not shown as text, if they are closed.
HIDDEN = frozenset("iframe noscript svg template".split())
# Comments, scripts and styles, and tags.  In a tag, a quote opens a value only behind an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
    |<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL | re.VERBOSE | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PARTS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


class Block(NamedTuple):
    path: tuple[str, ...]  # element names around the text, and the words of their class, id and role
    text: str
    link_share: float


def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    words = (w.lower() for m in NAMES.finditer(attributes) for w in PARTS.findall("".join(filter(None, m.groups()))))
    return (f"<{tag}>", *words)


def hidden_ends(markup: list[re.Match[str]]) -> dict[int, int]:
    """Where each closed hidden element ends, by its start.

    An end tag closes the latest open element of its name, so one left open before it hides nothing.
    """
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in HIDDEN}
    for found in markup:
        if (tag := (found[3] or "").lower()) in HIDDEN:
            if not found[2]:
                # Only graphics can be closed by their start tag.
                if tag != "svg" or not found[4].endswith("/"):
                    opened[tag].append(found.start())
            elif opened[tag]:
                ends[opened[tag].pop()] = found.end()
    return ends


def split_blocks(page: str | None) -> list[Block]:
    """All blocks with text; white space inside a block is one space, character references are decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, end = 0, False, 0
    page = page or ""

    def flush() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(tuple(n for _, names in stack for n in names), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    markup = list(MARKUP.finditer(page))
    ends = hidden_ends(markup)
    for found in markup:
        if found.start() < end:  # inside a hidden element
            continue
        if found.start() > end:
            parts.append(page[end:found.start()])
            linked += in_link * (found.start() - end)
        end = ends.get(found.start(), found.end())
        closing, tag = found[2], (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS:
            flush()
            in_link = False
            if closing:
                if any(tag == name for name, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            else:
                if stack and stack[-1][0] == "p":
                    stack.pop()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in CONTAINERS:
                        break
                    if stack[i][0] in CLOSES.get(tag, ()):
                        del stack[i:]
                        break
                if tag not in VOID:
                    stack.append((tag, element_names(tag, found[4] or "")))
    parts.append(page[end:])
    flush()
    return blocks
