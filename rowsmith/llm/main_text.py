"""Main text of web pages by the best-scoring contiguous region.

A page is read as one sequence of tags and words.  Words score by where they stand: above
zero in running text, below zero in menus, adverts, comments and the like; tags score below
zero.  One linear scan finds the contiguous region with the largest sum, which is the
article.  Blocks of the region that stand in a menu, advert or other such zone are left out;
inside the article they cost nothing, so that a long one does not cut off what lies behind it.

The weights come from labelled pages: ``LABELLED_PAGES`` holds small invented layouts with
their main blocks, and ``fit_weights`` learns from any other list of the same form.

Null, empty and text-free pages give an empty text.  Broken markup (unclosed or stray tags,
a page cut off inside a tag or script) is read as browsers do in spirit: a closing tag
closes what it can, and the end of the page closes the rest.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.custom import ship_package
from rowsmith.sources.tables import read_table

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|annotation-xml|annotation|object|canvas|video|audio|select|title)(?![\w:-]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>\"']+|\"[^\"<>]*\"|'[^'<>]*'|[\"'])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
_UNSEEN = re.compile(r"""aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]*[a-z0-9]+|[A-Z]+")

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
_CONTAINERS = _BLOCKS - {"p", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd", "option"} | {"a", "button", "label"}
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where the next one of their name begins.
_REPEATED = frozenset("li option td th tr".split())
_ZONE_OF_TAG = {"nav": "menu", "menu": "menu", "header": "header", "footer": "footer", "aside": "aside",
                "form": "form", "button": "form", "label": "form", "fieldset": "form", "dialog": "notice",
                "head": "header"}
# Words that name a zone where a class or role begins or ends with them.
_ZONE_OF_WORD = {word: zone for zone, words in {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs toolbar skip",
    "header": "masthead banner topbar",
    "footer": "footer copyright contentinfo colophon",
    "aside": "sidebar aside widget widgets related recommended trending complementary share sharing social tags",
    "form": "form search signup login subscribe newsletter",
    "notice": "notice notices cookie cookies consent gdpr popup modal alert overlay paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion adsense adsbygoogle",
    "comments": "comment comments disqus respond reply replies discussion",
}.items() for word in words.split()}
# Words for boxes, which may follow the word that names a zone.
_BOXES = frozenset("area bar block box container holder inner outer panel section slot unit wrap wrapper".split())
# Whole ids that name a zone outside of articles; within them ids are targets of links.
_ZONE_OF_ID = {"nav": "menu", "navbar": "menu", "navigation": "menu", "menu": "menu", "masthead": "header",
               "footer": "footer", "sidebar": "aside", "comments": "comments", "disqus_thread": "comments"}
# Zones that headings and elements within a line can be; a class may call other parts of running text a comment or a menu.
_ZONES_IN_TEXT = ("advert", "notice", "aside", "footer")
_MAIN = ("article", "main")

# Invented layouts, each with the blocks that make up its main text.
LABELLED_PAGES = [
    ("<html><body><header>Daily Paper</header><nav><ul><li><a href=/a>World</a></li><li><a href=/b>Sport</a></li></ul>"
     "</nav><div class=ad>Buy now, two for one</div><article><h1>River floods the valley</h1><p>The river rose by two "
     "metres last night and <a href=/c>several villages</a> were cut off.</p><aside>Read also: storms ahead</aside>"
     "<p>Rain is expected to ease tomorrow, and roads may open by noon.</p></article><div class=comments><p>First! What "
     "a mess this is.</p></div><footer>All rights reserved</footer></body></html>",
     {"River floods the valley", "The river rose by two metres last night and several villages were cut off.",
      "Rain is expected to ease tomorrow, and roads may open by noon."}),
    ("<body><div id=menu><a href=/>Home</a> <a href=/blog>Blog</a></div><div class=notice>We use cookies</div>"
     "<div id=content><h2>How I bake bread</h2><p>Mix flour, water and salt, then wait for an hour before you fold "
     "the dough.</p><p>Bake it hot for forty minutes and let it cool on a rack.</p></div><form>Your mail <input>"
     "<button>Join</button></form><div class=sidebar><a href=/x>Old posts</a></div><div class=footer>Imprint</div>",
     {"How I bake bread", "Mix flour, water and salt, then wait for an hour before you fold the dough.",
      "Bake it hot for forty minutes and let it cool on a rack."}),
    ("<main><p>A short guide to tying knots that hold when wet and open when dry.</p></main><p>Site map and contact</p>"
     "<div hidden>Loading</div>",
     {"A short guide to tying knots that hold when wet and open when dry."}),
    ("<body><div class=topbar>Call us</div><div class=breadcrumbs><a href=/>Home</a> <a href=/soup>Soups</a></div><div "
     "class=recipe><h1>Leek soup</h1><p class=advert>Pans at half price</p><p>Wash the leeks well and cut them into thin "
     "rings.</p><ul><li>Three leeks<li>One potato</ul><p>Simmer for twenty minutes, then blend until smooth.</p></div>"
     "<div class=relatedPosts><p>Carrot soup</p><p>Onion tart</p></div><div class=comment-list><p>Lovely with cream, "
     "thank you so much for this.</p></div><div class=site-footer>Kitchen notes, since last year</div>",
     {"Leek soup", "Wash the leeks well and cut them into thin rings.", "Three leeks", "One potato",
      "Simmer for twenty minutes, then blend until smooth."}),
    ("<body><nav>Guide Reference</nav><main><h1>Install the tool</h1><p>Download the package and run the installer as an "
     "ordinary user.</p><pre>run setup</pre><table><tr><td>Linux<td>yes<tr><td>Windows<td>no</table></main><div "
     "class=cookie-notice><p>This site stores cookies to remember you.</p></div><div class=toc><a href=#a>Install</a></div>",
     {"Install the tool", "Download the package and run the installer as an ordinary user.", "run setup", "Linux", "yes",
      "Windows", "no"}),
]


@dataclass(eq=False)
class _Part:
    """An element that holds others: its steps, the words of running text in it, and those close to it."""

    tag: str
    start: int
    end: int | None = None
    words: int = 0
    close_words: float = 0.0


def read_page(page: str) -> list[tuple[str, int, list[str], str]]:
    """The page as steps: (tag name, 0, [], within) for a tag, (zone, words, [text], within) for
    a run of text, and ("", 0, [], "") where a block ends.

    ``within`` is the zone around a step of the main region, and empty outside of it.  The main
    region is what the page marks as such, or else the element whose paragraphs have most words.
    """
    steps: list[tuple[str, int, list[str], str]] = []
    parts = [_Part("", 0)]
    open_tags = [("", "text", parts[0])]  # containers with the zone that holds around them
    marked: list[_Part] = []  # outermost main elements
    open_names: Counter[str] = Counter()
    zone, in_main, outside = "text", 0, 0

    def close_last() -> str:
        nonlocal zone, in_main
        name, zone, part = open_tags.pop()
        part.end = len(steps)
        open_names[name] -= 1
        in_main -= name in _MAIN
        return name

    for token in _TOKENS.finditer(page):
        text = token["text"]
        if text is not None:
            text = html.unescape(text)
            n = len(text.split())
            steps.append((zone if in_main or zone != "text" else "beside", n, [text], zone))
            if zone == "text":
                if in_main:
                    marked[-1].words += n
                else:
                    outside += n
                # Paragraphs may each have an element of their own, so the one around it gets half.
                open_tags[-1][2].close_words += n
                open_tags[-2 if len(open_tags) > 1 else -1][2].close_words += n / 2
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if not token["close"] and (open_tags[-1][0] == "p" and tag in _BLOCKS
                                   or open_tags[-1][0] == tag and tag in _REPEATED):
            close_last()
        if tag in _BLOCKS:
            steps.append(("", 0, [], ""))
        elif tag == "br":
            steps.append((zone, 0, [" "], zone))
        if not token["close"] and tag not in _EMPTY and not token["attributes"].endswith("/"):
            inner = zone
            if zone == "text" and (tag in _CONTAINERS or token["attributes"] and not open_names["pre"]):
                inner = _zone(tag, token["attributes"], in_main)
            # Other elements matter only where they are a zone, or stand in one of their own name.
            if tag in _CONTAINERS or inner != zone or open_names[tag]:
                part = _Part(tag, len(steps))
                open_tags.append((tag, zone, part))
                open_names[tag] += 1
                if tag in _CONTAINERS:
                    parts.append(part)
                if tag in _MAIN:
                    if not in_main:
                        marked.append(part)
                    in_main += 1
                zone = inner
        steps.append((tag, 0, [], zone))
        if token["close"] and open_names[tag]:
            while close_last() != tag:
                pass
    # Comments and teasers are often marked as articles too; one with less text than stands outside is no main region.
    proven = any(part.words and (part.tag == "main" or part.words >= outside) for part in marked)
    if proven:  # from the first part of the article to the last
        told = [part for part in marked if part.words]
        region = range(told[0].start, len(steps) if told[-1].end is None else told[-1].end)
    else:
        part = max(parts, key=lambda part: part.close_words)
        region = range(part.start, len(steps) if part.end is None else part.end)
    return [("text" if name == "beside" and not proven else name, n, text, within if k in region else "")
            for k, (name, n, text, within) in enumerate(steps)]


def _zone(tag: str, attributes: str, in_main: int) -> str:
    if tag in _ZONE_OF_TAG and not (tag == "header" and in_main):
        return _ZONE_OF_TAG[tag]
    if not attributes or tag in (*_MAIN, "body", "html"):
        return "text"
    if _HIDDEN.search(_QUOTED.sub('""', attributes)) or _UNSEEN.search(attributes):
        return "notice"
    for kind, *values in _NAMES.findall(attributes):
        value = "".join(values)
        if kind.lower() == "id":
            zones = [_ZONE_OF_ID.get(value.strip().lower(), "text")] if tag in _CONTAINERS and not in_main else []
        else:
            zones = [_named_zone(name) for name in value.split()]
        for zone in zones:
            if zone in _ZONES_IN_TEXT or zone != "text" and (tag in _CONTAINERS or tag == "p"):
                return zone
    return "text"


@lru_cache(maxsize=10_000)
def _named_zone(name: str) -> str:
    """The zone that a class or role names with its first word, or with its last one before words for boxes."""
    words = [word.lower() for word in _WORD.findall(name)]
    while len(words) > 1 and words[-1] in _BOXES:
        words.pop()
    return next((_ZONE_OF_WORD[word] for word in (*words[:1], *words[-1:]) if word in _ZONE_OF_WORD), "text")


def _blocks(steps: list[tuple[str, int, list[str], str]], keep=lambda zone: True) -> list[str]:
    blocks: list[list[str]] = [[]]
    for name, _, text, _ in steps:
        if not name:
            blocks.append([])
        elif text and keep(name):
            blocks[-1] += text
    joined = (" ".join("".join(parts).split()) for parts in blocks)
    return [block for block in joined if block]


def fit_weights(labelled: list[tuple[str, set[str]]]) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of a word by zone and of a tag by name, from pages with their main blocks.

    A word weighs the log-odds that words of its zone are main text; a tag weighs less
    than zero, the more so the more often it stands outside the main text.
    """
    words: dict[str, list[float]] = defaultdict(lambda: [0.5, 0.5])
    tags: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for page, main in labelled:
        block: list[tuple[str, int, list[str], str]] = []
        for step in [*read_page(page), ("", 0, [], "")]:
            if step[0]:
                block.append(step)
                continue
            inside = bool(set(_blocks(block)) & main)
            for name, n, text, _ in block:
                (words if text else tags)[name][inside] += n if text else 1
            block = []
    return ({zone: math.log(inside / outside) for zone, (outside, inside) in words.items()},
            {tag: -0.1 - max(0.0, math.log(outside / inside)) / 4 for tag, (outside, inside) in tags.items()})


@lru_cache(maxsize=1)
def default_weights() -> tuple[dict[str, float], dict[str, float]]:
    return fit_weights(LABELLED_PAGES)


def main_text(page: str | None, weights: tuple[dict[str, float], dict[str, float]] | None = None) -> str:
    """The main text of one page: blocks in page order, joined by an empty line."""
    if not page:
        return ""
    words, tags = weights or default_weights()
    steps = read_page(page)
    best = total = 0.0
    start = first = last = 0
    for k, (name, n, text, within) in enumerate(steps):
        if within and words.get(within, -1.0) <= 0:
            continue  # left out below, however long it is
        total += n * words.get(name, -1.0) if text else tags.get(name, -0.1) if name else 0.0
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, first, last = total, start, k + 1
    return "\n\n".join(_blocks(steps[first:last], lambda zone: words.get(zone, -1.0) > 0))


def extract_main_text(pages: DataFrame, column: str = "html", text_column: str = "text",
                      weights: tuple[dict[str, float], dict[str, float]] | None = None) -> DataFrame:
    """Replace ``column`` (markup) with ``text_column`` (main text); other columns stay."""
    ship_package(pages)

    @F.pandas_udf("string")
    def extract(markup: pd.Series) -> pd.Series:
        return markup.map(lambda page: main_text(page if isinstance(page, str) else None, weights))

    kept = [c for c in pages.columns if c not in (column, text_column)]
    return pages.select(*kept, extract(column).alias(text_column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
