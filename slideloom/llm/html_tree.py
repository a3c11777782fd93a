"""Parse an HTML page into text blocks and a tree of hashed elements. Accepts any string and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_CHILDLESS_TAGS = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Maps a start tag to the open tags it implicitly closes when their end tag is omitted.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles, and words in class names and ids, that sites use to mark boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
# Generic words that say nothing about content. A name with any other word, such as "related-work", is only a hint.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content form global icons inner item
    items js left link links list main media page panel post posts primary reader right section site slot stories text
    thread top unit user widget wrap wrapper""".split()
)
# Names with one of these words, such as "has-sidebar" or "tag-cookies", are modifiers and do not identify the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?:\s[^<>]*+)?(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's text blocks from index `first` up to, but excluding, `end`.

    `key` hashes the tags and text of the subtree. It excludes attributes, which vary between pages of one template.
    `role` is inferred from the markup: "article", "main", "header", "furniture" (boilerplate), "likely furniture",
    "hinted" (a class name or id only hints at boilerplate) or None.
    """

    tag: str
    role: str | None
    parent: Element | None
    first: int
    end: int = 0
    key: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page: text `blocks` in document order, the parallel lists `link_chars` and `owners`, and `elements`.

    Elements are listed in pre-order. Inline elements are omitted unless their markup gives them a role.
    Keys are below 2 ** 63 and depend on `seed`, so pages with different seeds share no keys.
    """

    def __init__(self, html: str, seed: int = 0) -> None:
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.owners: list[Element] = []
        self.elements = [Element("", None, None, 0)]
        self._seed, self._open, self._open_tags = seed, self.elements[:], Counter()
        self._pending = []
        self._pending_link_chars = 0
        self._link_depth = 0
        tokens = _MARKUP.split(html.removeprefix("﻿"))
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5], strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        self._pending.append(unescape(text))
        if self._link_depth:
            self._pending_link_chars += len(self._pending[-1].strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(text)
            self.link_chars.append(min(self._pending_link_chars, len(text)))
            self.owners.append(self._open[-1])
            self._open[-1].parts.append(text)
        self._pending, self._pending_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        if (
            tag in _BREAK_TAGS
            or tag in _CHILDLESS_TAGS
            or (tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/"))
        ):
            return
        role = None if self._open_tags["pre"] else _infer_role(tag, attributes)
        while tag in _BLOCK_TAGS and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLICIT_CLOSE_RULES.get(tag, ())
        ):
            self._close()
        if tag in _BLOCK_TAGS or role or self._open_tags[tag]:
            self._end_block()
            self.elements.append(Element(tag, role, self._open[-1], len(self.blocks)))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1
        if tag == "a":
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        element.end = len(self.blocks)
        if element.parts:
            element.key = (
                xxh3_64_intdigest(
                    "\n".join([element.tag, *element.parts]).encode(), self._seed
                )
                >> 1
            )
            if element.parent:
                element.parent.parts.append(f"\t{element.key}")
        return element.tag


def _infer_role(tag: str, attributes: str) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
        if tag != "body"
    }
    aria_role = attrs.get("role", "").lower()
    words = set()
    has_boilerplate_name = False
    for (
        name
    ) in f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}".split():
        if _MODIFIER_WORDS.isdisjoint(
            name_words := [word.lower() for word in _NAME_WORD.findall(name)]
        ):
            words.update(name_words)
            has_boilerplate_name |= (
                set() < set(name_words) - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
            )
    if (
        aria_role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return "furniture"
    if "main" in (tag, aria_role):
        return "main"
    if tag == "form" or has_boilerplate_name:
        return "likely furniture"
    if "article" in (tag, aria_role):
        return "article"
    if not words.isdisjoint(_BOILERPLATE_WORDS):
        return "hinted"
    return (
        "header"
        if tag == "header" or ("header" in words and tag not in HEADING_TAGS)
        else None
    )
