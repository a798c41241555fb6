"""Main text of web pages by composite text density.

Each page becomes a tree of its elements. An element's density is its number of
characters per tag, lowered where many of the characters stand in links. The densities of an element's
children are summed, and the element with the greatest sum holds the main text. Inside it, the parts
that are marked as something else (menus, adverts, notices, forms, comments of readers ...) are left out.
The least density on the way from that element up to the body is the threshold that other parts
of the page must reach to be content as well, whatever their tags. Headings beside the main text always belong to it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S)
ROLE = re.compile(r"(?:^|\s)(?:class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
# Elements that never hold main text.
NOISE = frozenset("head nav header footer aside form button select menu dialog script style textarea title noscript template iframe svg".split())
# Words in class, id, role or label that mark a part as no main text.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar "
    "header masthead footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup "
    "comment comments disqus respond replies share sharing social related recommended widget search login toolbar".split())
BLOCK = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary hr nav header footer aside form fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are made for the main text; their classes only say what else they hold or where they lie.
CONTENT = frozenset(["article", "main"])
# Before a marking word, these say that the element is laid out with or without such a part: "with-sidebar".
BESIDE = re.compile(r"\b(?:with|without|has|no)[-_]?[a-z]+")
# Elements without text, or with nothing but links, have no density and are never content of their own.
LEAST_DENSITY = 1e-9
# A start tag here closes an open element of the named kinds first.
CLOSES = {name: frozenset(["p"]) for name in BLOCK - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "caption"}}
CLOSES |= {"li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
           "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"])}
# ... but not beyond one of these.
SCOPES = frozenset("html body div article section main table ul ol dl blockquote nav header footer aside form td th".split())


class Node:
    __slots__ = ("tag", "parent", "children", "noise", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, noise: bool):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def is_noise(tag: str, attributes: str) -> bool:
    if tag in NOISE:
        return True
    if not attributes or tag in ("body", "html"):
        return False
    if HIDDEN.search(attributes):
        return True
    words = " ".join(a or b or c for a, b, c in ROLE.findall(attributes)).lower()
    return tag not in CONTENT and not NOISE_WORDS.isdisjoint(re.split(r"[^a-z]+", BESIDE.sub(" ", words)))


def tree(page: str) -> Node:
    """Element tree of a page; unclosed and misplaced tags are tolerated as browsers do."""
    root = node = Node("html", None, False)
    open_tags: Counter[str] = Counter()
    skip_to = 0
    for token in TOKEN.finditer(page):
        if token.start() < skip_to:
            continue
        text, name = token[0], token[2]
        if not name:
            if not text.startswith(("<!", "<?")):
                node.children.append(text)
            continue
        name = name.lower()
        if token[1]:
            if open_tags[name]:
                while node.tag != name:
                    open_tags[node.tag] -= 1
                    node = node.parent
                open_tags[name] -= 1
                node = node.parent
            continue
        closes = CLOSES.get(name)
        if closes and any(open_tags[tag] for tag in closes):
            above = node
            while above.tag not in closes and above.tag not in SCOPES:
                above = above.parent
            while above.tag in closes:
                above = above.parent
                while node is not above:
                    open_tags[node.tag] -= 1
                    node = node.parent
        if name == "html" and node is root:
            continue
        child = Node(name, node, is_noise(name, token[3]))
        node.children.append(child)
        if name in RAW and not token[3].endswith("/"):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, token.end())
            skip_to = end.end() if end else len(page)
        elif name not in VOID and not token[3].endswith("/"):
            node = child
            open_tags[name] += 1
    return root


def release_wrappers(root: Node) -> None:
    """Take the mark from elements around the page's text: they hold most of it, and its article, main part or title."""
    order = [root]
    for node in order:
        order.extend(child for child in node.children if isinstance(child, Node))
    sizes, titled = {}, set()
    for node in reversed(order):
        children = [child for child in node.children if isinstance(child, Node)]
        sizes[node] = sum(sizes[child] for child in children) + (0 if node.tag in RAW else sum(
            len(text.strip()) for text in node.children if isinstance(text, str)))
        if node.tag in ("article", "main", "h1") or not titled.isdisjoint(children):
            titled.add(node)
    for node in order:
        if node.noise and node in titled and 2 * sizes[node] > sizes[root]:
            node.noise = False


def measure(root: Node) -> list[Node]:
    """Fill in counts and densities; all elements, parents first."""
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        order.append(node)
        if not node.noise:
            waiting.extend(c for c in reversed(node.children) if isinstance(c, Node))
    for node in reversed(order):
        if node.noise:
            continue
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ") - child.count("\n")
            else:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(1, root.chars)
    for node in order:
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            links, tags, link_tags = max(1, node.link_chars), max(1, node.tags), max(1, node.link_tags)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            # characters per tag, times the logarithm of how free of links the element is
            node.density = node.chars / tags * max(0.0, math.log(max(1.0, node.chars / links * tags / link_tags)) / base)
        if node.parent is not None:
            node.parent.total += node.density
    return order


def blocks(node: Node) -> list[str]:
    """Texts of the block elements below ``node`` in page order, noise left out."""
    found: list[list[str]] = [[]]
    waiting: list[Node | str | None] = [node]
    while waiting:
        item = waiting.pop()
        if item is None:
            found.append([])
        elif isinstance(item, str):
            found[-1].append(item)
        elif not item.noise:
            breaks = item.tag in BLOCK
            if breaks:
                found.append([])
                waiting.append(None)
            elif item.tag == "br":
                found[-1].append(" ")
            waiting.extend(reversed(item.children))
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in found if parts)
    return [text for text in texts if text]


def main_text(page: str | None) -> str:
    """The main text: one line per block, entities decoded, runs of white space made one space."""
    if not page:
        return ""
    root = tree(page)
    release_wrappers(root)
    order = measure(root)
    best = max((n for n in order if not n.noise), key=lambda n: n.total)
    if best.total == 0:
        return "\n".join(blocks(root))
    # the article as a whole, if the densest part is only a section of it
    above = best
    while above is not None and above.tag not in ("article", "main"):
        above = above.parent
    best = above or best
    threshold, above, around = math.inf, best, set()
    while above is not None:
        if above.tag != "html":
            threshold = min(threshold, above.density)
        around.add(above)
        above = above.parent
    inside, chosen = {best}, []
    for node in order:
        if node.parent in inside and node is not best:
            inside.add(node)
        elif node is best or (not node.noise and node not in around and (
                node.density >= max(threshold, LEAST_DENSITY) or (node.tag in HEADINGS and node.parent is best.parent))):
            inside.add(node)
            chosen.append(node)
    return "\n".join(text for node in chosen for text in blocks(node))


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (code points). Null and empty pages have an empty text; repeated rows give repeated rows."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) if isinstance(page, str) else "" for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(compute, "page_id bigint, url string, text string, n_chars bigint")
