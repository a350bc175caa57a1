"""Reading web pages as blocks of text and the containers that hold them.

Made for real pages: tags may be left open, closed twice or cut off at the end of the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements whose content is no text of the page.
UNREAD = set("script style noscript template svg iframe object textarea select button title".split())
# Elements that begin and end a block of text, and those of them that hold the layout of a page.
CONTAINERS = set("html head body main article section div header footer nav aside form dialog menu table ul ol dl fieldset".split())
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre hr figure figcaption address details summary option legend center".split()
)
ARTICLE = {"article", "main"}
SIDE_ELEMENTS = set("head nav footer aside form dialog menu".split())
# Words in classes and ids of what surrounds an article.
SIDE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promoted banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs header masthead footer comment comments disqus reply replies respond cookie cookies consent gdpr notice "
    "notices newsletter subscribe popup modal overlay social share sharing related recommended widget login signup search".split()
)
STATES = re.compile(r"^(has|with|no|is)[-_]|[-_](open|closed|enabled|disabled)$")  # "has-sidebar" is no sidebar

_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>=]|=)*+)(>|\Z)|[!?/][^>]*(?:>|\Z))""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Container:
    """An open element that may hold blocks, with its place in the layout."""

    element: str
    path: tuple[str, ...]
    in_article: bool
    aside: bool


@dataclass
class Block:
    """A run of text between two block boundaries."""

    container: Container
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def blocks(page: str) -> tuple[list[Container], list[Block]]:
    """All containers and all blocks with text, in page order."""
    top = Container("", (), False, False)
    opened, stack, found, block, links = [], [top], [], Block(top), 0
    position = 0

    def end_block() -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            found.append(block)
        block = Block(stack[-1])

    def add(text: str) -> None:
        if text:
            block.parts.append(html.unescape(text))
            block.linked += len(text.strip()) if links else 0

    while match := _TAG.search(page, position):
        add(page[position : match.start()])
        position = match.end()
        closing, element, attributes = match[1], (match[2] or "").lower(), match[3]
        if not element or not match[4]:
            continue
        if element in UNREAD and not closing:
            end = re.compile(rf"</{re.escape(element)}(?=[\s/>])[^>]*>?", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif element == "br":
            add(" ")
        elif element == "a":
            links = 0 if closing else 1
        elif element in CONTAINERS:
            if closing:
                if any(c.element == element for c in stack[1:]):
                    while stack.pop().element != element:
                        pass
                    links = 0
            else:
                stack.append(_inside(stack[-1], element, attributes))
                opened.append(stack[-1])
            end_block()
        elif element in BLOCKS:
            end_block()
    add(page[position:])
    end_block()
    return opened, found


def _inside(outer: Container, element: str, attributes: str) -> Container:
    names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(attributes)).lower().split()
    names = [re.sub(r"\d+", "", name) for name in names]
    article = element in ARTICLE or "main" in names
    aside = outer.aside or element in SIDE_ELEMENTS or (element == "header" and not outer.in_article)
    if article or element in ("html", "body"):
        aside = aside or "comment" in names
    else:
        aside = aside or any(SIDE_WORDS & set(re.split(r"[^a-z]+", name)) for name in names if not STATES.search(name))
    return Container(element, (*outer.path, ".".join([element, *names])), outer.in_article or article, aside)
