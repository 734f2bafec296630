"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with its tag path: the elements from the root
down to the block, without those that only format words.  Text length and
punctuation are summed up per path and divided by its number of blocks.  Long,
punctuated blocks mark the article; so that its short blocks count too, each
block's ratios are smoothed over its neighbours on the page, the more the longer
the part of the path they share.  Both ratios are fused, blocks above a threshold are
content, and the article is the deepest element that holds most of the content,
with all its text, so that no short block of it is lost.

Elements that never hold an article's text (menus, footers, forms, scripts,
adverts, notices, reader comments) are known by their tag, role or class and left
out from the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never shown as text.
HIDDEN_TAGS = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "audio", "video"}
#: Menus, side matter and the controls of forms.
SIDE_TAGS = {"nav", "aside", "footer", "menu", "dialog", "button", "select", "textarea", "datalist", "label", "legend"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "form"}
#: Words that name side matter in a class or id, alone, first ("comment-list") or last ("site-footer").
SIDE_WORDS = (
    "ads? adverts? advertisements? advertising sponsors? sponsored promos? banner comments? disqus sidebar menu nav navbar navigation "
    "breadcrumbs? footer cookies? consent gdpr notices? popup modal overlay social share sharing related newsletter subscribe pagination pager widget"
)
#: Elements that only format or link words; they neither end a block nor stand in a path.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content or end tag.
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: A starting element of the first kind ends an open one of the second.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An open element is not ended from inside one of these.
SCOPES = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "body", "blockquote"}
CELLS = {"td", "th"}

_ANY = "|".join(SIDE_WORDS.split())
_SIDE_NAME = re.compile(rf"(?:{_ANY})(?:[-_].*)?|(?!has|with|no|without).*[-_](?:{_ANY})", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")
#: A comment, an element of raw text, a tag (end, name, attributes) or a declaration; one that is cut off reaches to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

#: Elements that hold a piece of an article, never a whole one.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd pre blockquote table figure figcaption address details".split())

#: Elements nested deeper count as part of the one around them.
DEEPEST = 100

#: Neighbours on each side over which ratios are smoothed, and the spread of their weights.
REACH, SPREAD = 3, 1.5
#: Content has at least this share of the page's mean score, weighted by text length.
THRESHOLD = 0.2
#: The article's element holds this share of the content's text.
MOST = 0.8


class _Page:
    """Blocks of text in page order: (text, numbers and tags of the elements it stands in, in a form?)."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[str, tuple[int, ...], tuple[str, ...], bool]] = []
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, element number, side matter?, in a form?
        self.count = 0
        self.parts: list[str] = []
        at = 0
        for token in _MARKUP.finditer(html):
            self.add_text(html[at : token.start()])
            at = token.end()
            if tag := token[3]:
                (self.end_tag if token[2] else self.start_tag)(tag.lower(), token[4])
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, text: str) -> None:
        if text and not (self.open and self.open[-1][2]):
            self.parts.append(text)

    def end_block(self) -> None:
        if self.parts:
            text = "".join(self.parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            self.parts.clear()
            if text:
                self.blocks.append((text, tuple([e[1] for e in self.open]), tuple([e[0] for e in self.open]), bool(self.open) and self.open[-1][3]))

    def close_last(self, tags: set[str], scopes: set[str]) -> None:
        """Close the innermost open element among ``tags``, unless one of ``scopes`` stands in between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in scopes:
                return

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        is_side = _is_side(tag, attributes)
        if tag in INLINE_TAGS:
            if not is_side:
                return
        elif tag in CELLS:
            self.parts.append(" ")
        else:
            self.end_block()
            self.close_last({"p"}, SCOPES)
        if tag in ENDS_OPEN:
            self.close_last(ENDS_OPEN[tag], SCOPES)
        elif tag == "body":
            self.close_last({"head"}, set())
        elif tag in ("article", "main"):  # a menu before it was never closed
            self.close_last({"nav"}, {"article", "main", "aside"})
        side, form = self.open[-1][2:] if self.open else (False, False)
        if tag == "header" and not any(e[0] in ("article", "main") for e in self.open):
            side = True
        if len(self.open) == DEEPEST:
            return
        self.count += 1
        self.open.append((tag, self.count, side or is_side, form or tag == "form"))

    def end_tag(self, tag: str, _: str) -> None:
        if tag in CELLS:
            self.parts.append(" ")
        elif tag not in INLINE_TAGS:
            self.end_block()
        self.close_last({tag}, SCOPES - {tag} if tag in TEXT_TAGS or tag in INLINE_TAGS else set())


def _is_side(tag: str, attributes: str) -> bool:
    if tag in HIDDEN_TAGS or tag in SIDE_TAGS:
        return True
    if not attributes:
        return False
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    if names.get("role") in SIDE_ROLES or "hidden" in names:
        return True
    words = f"{names.get('class', '')} {names.get('id', '')}".split()
    if tag in ("html", "body", "main", "article"):  # these tell what else is on the page, unless they are a comment themselves
        words = [word for word in words if word.startswith("comment")]
    return any(_SIDE_NAME.fullmatch(word) for word in words)


def path_scores(texts: list[str], paths: list[tuple[str, ...]]) -> np.ndarray:
    """Fused, smoothed ratios of text length and punctuation of each block (see the module)."""
    numbers: dict[tuple[str, ...], int] = {}
    path = np.array([numbers.setdefault(p, len(numbers)) for p in paths])
    kinds, blocks = list(numbers), np.bincount(path)
    amounts = np.array([[len(text) for text in texts], [1 + len(_PUNCTUATION.findall(text)) for text in texts]], float)
    ratios = np.array([np.bincount(path, amount) / blocks for amount in amounts])[:, path]
    total, weights = ratios.copy(), np.ones(len(texts))
    alike: dict[tuple[int, int], float] = {}
    for step in range(1, min(REACH, len(texts) - 1) + 1):
        pairs = list(zip(path[:-step].tolist(), path[step:].tolist()))
        for a, b in set(pairs) - alike.keys():
            alike[a, b] = _alike(kinds[a], kinds[b])
        near = np.exp(-(step**2) / (2 * SPREAD**2)) * np.array([alike[pair] for pair in pairs])
        total[:, :-step] += near * ratios[:, step:]
        total[:, step:] += near * ratios[:, :-step]
        weights[:-step] += near
        weights[step:] += near
    return np.sqrt((total / weights).prod(axis=0))


def _alike(a: tuple[str, ...], b: tuple[str, ...]) -> float:
    """Weight of one path for another: halved by every element that they do not share."""
    shared = 0
    for x, y in zip(a, b):
        if x != y:
            break
        shared += 1
    return 0.5 ** (max(len(a), len(b)) - shared)


def article_text(html: str | None) -> str:
    """Text of the article of one page; blocks are separated by an empty line."""
    if not html:
        return ""
    blocks = _Page(html).blocks
    # A form around the whole page is no form of the article.
    in_forms = sum(len(text) for text, _, _, form in blocks if form)
    if in_forms * 2 < sum(len(text) for text, *_ in blocks):
        blocks = [block for block in blocks if not block[3]]
    if not blocks:
        return ""
    texts, places, paths, _ = zip(*blocks)
    lengths = np.array([len(t) for t in texts])
    scores = path_scores(texts, paths)
    content = np.flatnonzero(scores >= THRESHOLD * (scores * lengths).sum() / lengths.sum())
    article = _article_element(lengths, content, places, paths)
    return "\n\n".join(text for text, place in zip(texts, places) if article is None or article in place)


def _article_element(lengths: np.ndarray, content: np.ndarray, places: tuple, paths: tuple) -> int | None:
    """Number of the element whose whole text is the article; None for the whole page."""
    total, held, parent, names = {}, {}, {}, {}
    chosen = set(content.tolist())
    for i, (place, path) in enumerate(zip(places, paths)):
        above = None
        for element, name in zip(place, path):
            if name in TEXT_TAGS:
                break
            parent[element], names[element], above = above, name, element
            total[element] = total.get(element, 0) + int(lengths[i])
            held[element] = held.get(element, 0) + (int(lengths[i]) if i in chosen else 0)
    enough = [e for e, n in held.items() if n >= MOST * lengths[content].sum()]
    marked = [e for e in enough if names[e] in ("article", "main")]
    if marked or not enough:
        return max(marked, default=None)
    # Elements are numbered in page order, so the last one is the deepest; what encloses it closely may hold the title.
    element = max(enough)
    while (above := parent[element]) and names[above] not in ("body", "html") and total[above] * MOST <= total[element]:
        element = above
    return element


def main_text(html: Column) -> Column:
    """Text of each page's article; empty for null and for pages without text."""

    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for page in pages:
            yield page.map(article_text, na_action=None).astype(object)

    return F.pandas_udf(extract, "string")(html)
