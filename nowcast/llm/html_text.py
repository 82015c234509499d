"""Main text of web pages by the distribution of text over lines.

Menus, adverts, comments and other blocks beside the article are told by their element or name, and
left out unless they hold nearly all of the page's text: then they are wrappers around the article.
The rest is stripped to lines, one per block element, and text lengths are summed over sliding windows
of lines. Text is kept from where a window sum surges to where it dives to nothing. In an article or
main element all text counts; elsewhere links don't, so that lists of links have no length.

Defined results: a null or empty page has an empty text; repeated rows give repeated rows; an
empty table gives an empty result; other columns are ignored. Broken markup is read as browsers do:
an element that is never closed ends with the one around it.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines in a window, which is centred on the line it judges.
WINDOW = 5
#: Characters of a window that make a surge; on a page that never has so many, its highest sum does.
SURGE = 80
#: A block is left out only if all that stands beside such blocks has this share of its length.
LEAST_BESIDE = 0.1

# No alternative reads past another "<" outside quotes, so broken markup costs no more than other text.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements that give a text its form; what stands in them belongs to the element around them.
FLOW = set(
    "blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: Elements that never hold article text.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"}
#: Those that never stand around an article, not even by mistake.
NEVER_AROUND = {"button", "footer", "select"}
#: Words in an element's class, id or role that say the same.
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)
#: Words that say only which part or form of a thing is meant: the word before them tells.
PART_WORDS = set(
    "area articles bar block bottom box button buttons container content form icons inline item items left link links list "
    "posts right section signup slot stories top unit widget wrap wrapper".split()
)
#: Words that turn the next one into a property of what is named.
PROPERTY_WORDS = {"has", "hide", "no", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN = {"article", "main"}
INLINE = set(
    "a abbr b bdi bdo br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small source span "
    "strong sub sup td th time u var wbr".split()
)
#: Inline elements that part words.
SPACED = {"br", "td", "th"}
VOID = {"br", "hr", "img", "input", "link", "meta", "source", "wbr"}
#: Elements that end where the next one of their kind begins.
SELF_ENDING = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}


def _names_clutter(name: str) -> bool:
    """Whether the telling word of a name is one for clutter: comments in ``post-comments``, ad in ``ad-300x250``."""
    words = [word for word in re.split(r"[-_:]+", name.lower()) if word.isalpha()]
    while len(words) > 1 and words[-1] in PART_WORDS:
        words.pop()
    return bool(words) and words[-1] in ASIDE_WORDS and not PROPERTY_WORDS & set(words[-2:-1])


def _is_aside(name: str, attributes: str, in_main: bool) -> bool:
    if name in ASIDE or name == "header" and not in_main:
        return True
    if name in MAIN or name in {"html", "body"} or "=" not in attributes:
        return False
    for attribute, value in ATTRIBUTE.findall(attributes):
        # Ids of headings, their inline parts and sections come from the heading's words.
        titled = attribute.lower() == "id" and (name in HEADINGS or name in INLINE or name == "section")
        if not (titled and (in_main or name != "section")) and any(map(_names_clutter, value.strip("\"'").split())):
            return True
    return False


def _raw_end(html: str, name: str, at: int) -> int:
    end = re.compile(rf"</{name}\b[^<>]*>?", re.I).search(html, at)
    return end.end() if end else len(html)


def clutter_blocks(html: str) -> dict[int, int]:
    """Start and end in the page of each outermost block that is left out."""
    # Open elements: name, start, text before it (in all and in articles), if it looks like clutter and is in an article.
    around: list[tuple[str, int, int, int, bool, bool]] = []
    opened: Counter[str] = Counter()
    # Start, end, text, text in articles, and whether the block can stand around the page's article.
    blocks: list[tuple[int, int, int, int, bool | None]] = []
    at = length = in_articles = 0

    def leave(end: int) -> str:
        name, start, before, article_before, aside, in_main = around.pop()
        opened[name] -= 1
        if aside:
            blocks.append((start, end, length - before, in_articles - article_before, None if name in NEVER_AROUND else in_main))
        return name

    while tag := TAG.search(html, at):
        text = 0 if opened["a"] else len(html[at : tag.start()].strip())
        in_main = any(opened[main] for main in MAIN)
        length, in_articles, at = length + text, in_articles + text * in_main, tag.end()
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if closing:
            while opened[name] and leave(at if around[-1][0] == name else tag.start()) != name:
                pass
        elif name in RAW:
            at = _raw_end(html, name, at)
        elif name and name not in VOID:
            if around and around[-1][0] == name and name in SELF_ENDING:
                leave(tag.start())
            around.append((name, tag.start(), length, in_articles, _is_aside(name, tag[3], in_main), in_main))
            opened[name] += 1
    text = len(html[at:].strip())
    length, in_articles = length + text, in_articles + text * any(opened[main] for main in MAIN)
    while around:
        leave(len(html))

    blocks.sort(key=lambda block: (block[0], -block[1]))
    inner: dict[int, list[int]] = {-1: []}
    holders = [-1]
    for i, block in enumerate(blocks):
        while holders[-1] >= 0 and blocks[holders[-1]][1] <= block[0]:
            holders.pop()
        inner[holders[-1]].append(i)
        inner[i] = []
        holders.append(i)

    # From the outermost blocks on, the largest first, one that holds nearly all text is opened: only the
    # blocks in it are left out. One outside the articles needs no opening if text stands in those.
    left_out: dict[int, int] = {}

    def leave_out(parts: list[int], sign: int) -> None:
        nonlocal length, in_articles
        for part in parts:
            length -= sign * blocks[part][2]
            in_articles -= sign * blocks[part][3]

    leave_out(inner[-1], 1)
    waiting = [(-blocks[i][2], i) for i in inner[-1]]
    heapq.heapify(waiting)
    while waiting:
        _, i = heapq.heappop(waiting)
        start, end, size, _, in_main = blocks[i]
        if in_main is None or length >= LEAST_BESIDE * size or in_articles and not in_main:
            left_out[start] = end
            continue
        leave_out([i], -1)
        leave_out(inner[i], 1)
        for part in inner[i]:
            heapq.heappush(waiting, (-blocks[part][2], part))
    return left_out


def page_lines(html: str) -> list[tuple[str, int, bool, set[int]]]:
    """A page as lines: text, length of the text outside links, whether an article holds it, and its parents.

    Parents are numbers of elements that a line, or the excluded block of an empty line, stands
    in directly; a text right in a ``div`` also counts as standing in the element around that.
    """
    gap = [("", 0, False, set())] * WINDOW
    lines: list[tuple[str, int, bool, set[int]]] = []
    # Open elements around texts: name, number, and how many texts came before.
    around = [("", 0, 0)]
    opened: Counter[str] = Counter()
    number = texts = 0
    in_flow = False
    #: Elements that hold nothing but excluded blocks, with the element around each.
    hollow: dict[int, int] = {}
    parts: list[str] = []
    unlinked = main = links = at = 0
    clutter = clutter_blocks(html)

    def end_line():
        nonlocal unlinked, texts
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, unlinked, main > 0, {place[1] for place in around[-1 if in_flow else -2 :]}))
            texts += 1
        parts.clear()
        unlinked = 0

    def enter_or_leave(name, closing):
        nonlocal number, in_flow
        in_flow = name in FLOW and not closing and name not in VOID
        if name in FLOW:
            return
        if not closing:
            number += 1
            around.append((name, number, texts))
            opened[name] += 1
        while closing and opened[name]:
            last, inner, before = around.pop()
            opened[last] -= 1
            if texts == before:
                hollow[inner] = around[-1][1]
            if last == name:
                break

    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        parts.append(text)
        unlinked += 0 if links else len(text.strip())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            at = _raw_end(html, name, at)
            continue
        if tag.start() in clutter:
            end_line()
            lines += [("", 0, False, {around[-1][1]})] * WINDOW
            at = clutter[tag.start()]
            continue
        if name in MAIN:
            end_line()
            lines += gap
            main = max(0, main + (-1 if closing else 1))
            enter_or_leave(name, closing)
        elif name not in INLINE:
            end_line()
            enter_or_leave(name, closing)
        elif name == "a":
            links = 0 if closing else 1
        elif name in SPACED:
            parts.append(" ")
    end_line()
    for inner in sorted(hollow):
        hollow[inner] = hollow.get(hollow[inner], hollow[inner])
    return [line if line[0] else (*line[:3], {hollow.get(parent, parent) for parent in line[3]}) for line in lines]


def _joined(runs: list[list[tuple]], between: list[list[tuple]]) -> list[list[tuple]]:
    """Runs of lines, made one where only excluded blocks of an element that both stand in part them."""
    joined: list[list[tuple]] = []
    before: set[int] = set()
    for run, parting in zip(runs, between):
        parents = set().union(*(line[3] for line in run))
        if joined and all(not line[0] and line[3] & before & parents for line in parting):
            joined[-1] += run
            before |= parents
        else:
            joined.append(list(run))
            before = parents
    return joined


def main_text(html: str | None) -> str:
    """Text between surges and dives of the window sums; an empty line parts lines."""
    lines = page_lines(html or "")
    surge = SURGE
    in_article = sum(line[1] for line in lines if line[2])
    if any(line[2] for line in lines) and in_article >= sum(line[1] for line in lines) / 2:
        surge = 1  # whatever stands in an article belongs to it
        lines = [(line[0], len(line[0]), *line[2:]) if line[2] else ("", 0, *line[2:]) for line in lines]
    windows = [sum(line[1] for line in lines[max(0, i - WINDOW // 2) : i + WINDOW // 2 + 1]) for i in range(len(lines))]
    runs: list[list[tuple]] = []
    between: list[list[tuple]] = [[]]
    dived = True
    for line, window in zip(lines, windows):
        if window and dived:
            runs.append([])
            between.append([])
        dived = not window
        if dived:
            between[-1].append(line)
        elif line[0]:
            runs[-1].append(line)
    surge = min(surge, max(windows, default=0))
    kept = [run for run in _joined(runs, between) if sum(line[1] for line in run) >= surge]
    return "\n\n".join(line[0] for run in kept for line in run)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_of(F.col(html_col)).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
