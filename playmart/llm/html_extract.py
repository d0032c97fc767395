"""Main text of web pages from a tree-structured graphical model over their elements.

Every element that forms a block is a node that is either content or not. A node's own
evidence is its shape (tag, length, punctuation, share of links, blocks inside) and, if
it has any, the names in its tag, class, id and role. Parent and child tend to agree.
Messages passed from the leaves to the root and back give each node's exact probability,
and the text of likely nodes is the page's main text.

How shapes speak is learned from pages that mark their article, with all names hidden, so
that pages without such names are judged as well. Names with a settled meaning add to
that; words inside longer names ("related-work") only hint and give way to the shape.

Rules: a null or empty page, or one without content, gives an empty text; unclosed and
stray tags are tolerated, and a tag that never ends takes the rest of the page, as in
browsers; repeated rows give repeated results.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main nav ol p pre section table ul".split())
# Names of elements, classes, ids and roles with a settled meaning.
CONTENT_NAMES = frozenset("article main content post entry story articlebody".split())
OTHER_NAMES = frozenset(
    "nav navigation menu navbar breadcrumb breadcrumbs header masthead footer aside sidebar widget ad ads advert "
    "adverts advertisement banner promo promotion sponsored sponsor cookie cookies consent notice alert gdpr popup "
    "modal overlay form search login signup subscribe newsletter comment comments respond replies discussion disqus "
    "share sharing social related recommended pagination pager contentinfo complementary toolbar button select "
    "copyright legal".split())
# Words that mean something else in many longer names: "related-work", "post-footer", "legal-history".
VAGUE = CONTENT_NAMES | frozenset("header banner notice alert form search share related recommended legal select "
                                  "discussion promotion social".split())
# Log odds of a settled name, and of a vague word within a longer one.
SETTLED, HINT = 8.0, 1.5
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]+|<",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"[.!?…。！？](?:\s|$)")


def name_odds(tag: str, names: list[str]) -> float:
    """What the names of an element say for (above 0) or against its being content."""
    odds = {}
    # The header of an article holds its title, that of a page does not: the surroundings decide.
    if tag in CONTENT_NAMES or tag in OTHER_NAMES:
        odds[tag] = SETTLED if tag in CONTENT_NAMES else -SETTLED / 2 if tag == "header" else -SETTLED
    for name in names:
        words = [name.lower()] if name.lower() in CONTENT_NAMES | OTHER_NAMES else [w.lower() for w in _WORD.findall(name)]
        for word in words:
            size = HINT if word in VAGUE and len(words) > 1 else SETTLED
            if word in CONTENT_NAMES:
                odds[word] = max(size, odds.get(word, size))
            elif word in OTHER_NAMES:
                odds[word] = min(-size, odds.get(word, -size))
    return max(-SETTLED, min(SETTLED, sum(odds.values())))


class Page:
    """The block elements of a page, parents first, and its runs of text in page order."""

    def __init__(self, source: str):
        self.parent, self.tags, self.names, self.runs = [-1], ["root"], [0.0], []
        linked = [0]
        stack, blocks, places = [("root", 0)], [0], defaultdict(list)
        links, pending = 0, []

        def flush():
            if pending:
                text = "".join(pending)
                text = " ".join((html.unescape(text) if "&" in text else text).split())
                if text:
                    self.runs.append((stack[-1][1], text))
                pending.clear()

        def open_element(name: str, node: int):
            places[name].append(len(stack))
            stack.append((name, node))

        def close(at: int):
            if blocks[-1] >= at:
                flush()
            while blocks[-1] >= at:
                blocks.pop()
            for name, _ in stack[at:]:
                places[name].pop()
            del stack[at:]

        for m in _TOKEN.finditer(source):
            token = m[0]
            if m[3] is None:
                if m[1] is None and (token[0] != "<" or token == "<"):
                    pending.append(token)
                    linked[stack[-1][1]] += len(token.strip()) if links else 0
                continue
            name = m[3].lower()
            if m[2]:
                if name == "a":
                    links = 0
                # The end of an inline element does not end the block that it stands in.
                if places[name] and (name not in INLINE or places[name][-1] > blocks[-1]):
                    close(places[name][-1])
                continue
            if name == "a":
                links = 1
            if name in INLINE:
                if name == "br":
                    pending.append(" ")
                elif name not in VOID:
                    open_element(name, stack[-1][1])
                continue
            if stack[blocks[-1]][0] in CLOSES.get(name, ()) or name in ENDS_P and stack[blocks[-1]][0] == "p":
                close(blocks[-1])
            flush()
            if name in VOID:
                continue
            names = [n for found in _NAMES.findall(m[4]) for n in "".join(found).split()] if m[4] else []
            self.parent.append(stack[-1][1])
            self.tags.append(name)
            self.names.append(name_odds(name, names))
            linked.append(0)
            blocks.append(len(stack))
            open_element(name, len(self.parent) - 1)
        flush()
        self.shapes = self._shapes(linked)

    def _shapes(self, linked: list[int]) -> list[tuple[str, str]]:
        """Each node's shape with its tag, and without; neither tells its names."""
        n = len(self.parent)
        own, sentences, inside = [0] * n, [0] * n, [False] * n
        for node, text in self.runs:
            own[node] += len(text)
            sentences[node] += len(_SENTENCE.findall(text))
        total = own[:]
        for node in range(n - 1, 0, -1):
            total[self.parent[node]] += total[node]
            linked[self.parent[node]] += linked[node]
            inside[self.parent[node]] = True
        shapes = []
        for node, tag in enumerate(self.tags):
            length = sum(own[node] > limit for limit in (0, 25, 150))
            form = (f"{length} {min(sentences[node], 2)} {'links' if 2 * linked[node] > total[node] else 'prose'} "
                    f"{'blocks' if inside[node] else 'leaf'}")
            shapes.append((f"{'div' if tag in CONTENT_NAMES or tag in OTHER_NAMES or tag == 'section' else tag} {form}", form))
        return shapes

    def own_labels(self) -> list[int] | None:
        """Content or not, by the page's own marking of its article; None if it marks none."""
        labels = [0]
        for node in range(1, len(self.parent)):
            opens = self.tags[node] in ("article", "main")
            labels.append(int((opens or labels[self.parent[node]] == 1) and self.names[node] >= -SETTLED / 2))
        return labels if any(tag in ("article", "main") for tag in self.tags) else None


class TreeModel:
    """Log potentials of shapes and of parent-child pairs, from counts (other, content) over labelled nodes."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        other, content = (n + 1 for n in counts.get("node", (0, 0)))
        self.shapes = {}
        for shape, (a, b) in counts.items():
            if shape != "node" and not shape.startswith("pair:"):
                odds = math.log((b + 1) / content) - math.log((a + 1) / other)
                # Shapes may be habits of the labelled pages: settled names and the surroundings can outweigh them.
                self.shapes[shape] = max(-2.0, min(2.0, odds))
        # pairs[a][b]: how likely a child is b under a parent that is a. Most of it is assumed, so that
        # forms or comments within an article stay possible where the labelled pages have none.
        self.pairs = []
        for a, assumed in enumerate(((0.98, 0.02), (0.2, 0.8))):
            seen = [n + share for n, share in zip(counts.get(f"pair:{a}", (0, 0)), assumed)]
            self.pairs.append([n / sum(seen) / 4 + share * 3 / 4 for n, share in zip(seen, assumed)])

    def odds(self, page: Page, node: int) -> float:
        """Log odds of a node to be content by its own evidence; a shape not seen with its tag counts without it."""
        tagged, form = page.shapes[node]
        return page.names[node] + self.shapes.get(tagged, self.shapes.get(form, 0.0) / 2)

    def marginals(self, page: Page) -> list[float]:
        """The probability of each node to be content, by sum-product messages up and down the tree."""
        n, p = len(page.parent), self.pairs
        up = []
        for node in range(n):
            content = 1 / (1 + math.exp(-self.odds(page, node)))
            up.append([1 - content, content])
        sent = [(1.0, 1.0)] * n
        for node in range(n - 1, 0, -1):
            a, b = up[node]
            sent[node] = (p[0][0] * a + p[0][1] * b, p[1][0] * a + p[1][1] * b)
            over = up[page.parent[node]]
            x, y = over[0] * sent[node][0], over[1] * sent[node][1]
            over[0], over[1] = x / (x + y), y / (x + y)
        belief = [up[0]]
        for node in range(1, n):
            # What the parent believes without this child's own message.
            x, y = (belief[page.parent[node]][k] / sent[node][k] for k in (0, 1))
            a = up[node][0] * (x * p[0][0] + y * p[1][0])
            b = up[node][1] * (x * p[0][1] + y * p[1][1])
            belief.append([a / (a + b), b / (a + b)])
        return [b[1] for b in belief]

    def main_text(self, source: str | None) -> str:
        page = Page(source or "")
        if not page.runs:
            return ""
        content = self.marginals(page)
        return "\n".join(text for node, text in page.runs if content[node] > 0.5)


def count_labels(sources: Iterator[str]) -> Counter:
    """How often each shape, and each pair of parent and child, is content (1) or not (0) on pages that mark their article."""
    seen = Counter()
    for source in sources:
        page = Page(source)
        labels = page.own_labels()
        for node, label in enumerate(labels or ()):
            seen.update((shape, label) for shape in ("node", *page.shapes[node]))
            if node:
                seen[f"pair:{labels[page.parent[node]]}", label] += 1
    return seen


def fit(pages: DataFrame, max_pages: int = 2_000, id_col: str = "page_id", html_col: str = "html") -> TreeModel:
    """Learn from pages that mark their article, among the ``max_pages`` ids that come first by hash.

    The ids are chosen before any page is read; pages are counted where they lie.
    """
    place = F.xxhash64(id_col)
    first = pages.where(F.col(id_col).isNotNull()).select(place.alias("h")).distinct().orderBy("h").limit(max_pages)
    last = first.agg(F.max("h")).first()[0]
    sample = pages.where(F.col(id_col).isNotNull() & (place <= F.lit(last)) & F.col(html_col).isNotNull())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = count_labels(source for batch in batches for source in batch["html"])
        yield pd.DataFrame([(m, b, n) for (m, b), n in seen.items()], columns=["mark", "label", "n"])

    counted = (sample.select(F.col(html_col).alias("html")).mapInPandas(count, "mark string, label int, n long")
               .groupBy("mark").agg(F.sum(F.expr("if(label = 0, n, 0)")).alias("other"),
                                    F.sum(F.expr("if(label = 1, n, 0)")).alias("content")))
    # Invented tags could make any number of shapes; those seen once or twice carry nothing.
    return TreeModel({r.mark: (r.other, r.content) for r in counted.where("other + content > 2").collect()})


def main_text(pages: DataFrame, model: TreeModel, source: Column) -> Column:
    """The main text of a page's html."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield sources.map(shared.value.main_text)
    return extract(source)
