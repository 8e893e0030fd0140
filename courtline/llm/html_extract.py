"""Main text of web pages: site templates found by counting, and marked boilerplate, are removed.

Pages of one host share menus, banners and footers down to the byte. Every
element outside the running text is hashed with all it contains, Spark counts
on how many pages of the host each hash occurs, and subtrees that recur on a
good part of them are deleted. Elements that say themselves that they are no
article text (by tag, role or class) go on every page, so that hosts with few
pages are clean too; where a page marks its article, text outside it goes.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import scratch_table
from courtline.session import ship_code

# A subtree belongs to the template if it is on this many pages of its host and this share of them.
MIN_PAGES = 10
MIN_SHARE = 0.25

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?>(?:[^>"']|"[^"]*+"|'[^']*+')*+)|[^>]*+)>
    |<[!?][^>]*+>""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
# Names of elements that are no article text, and words that only say where or how such an element stands.
BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent
    notice notices alert newsletter subscribe subscription sidebar complementary menu nav navbar navigation breadcrumb
    breadcrumbs comment comments respond reply replies share sharing social related footer contentinfo search popup modal
    widget widgets""".split()
)
PLACE_WORDS = set(
    """site page global main primary secondary top bottom left right header inner outer area bar box block container
    wrapper wrap section list item items row group panel slot unit form field button buttons link links icon icons title
    post posts article articles story stories media""".split()
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NOT_TEXT = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "object", "dialog", "menu", "header"}
ARTICLE = {"article", "main"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "td", "th", "tr"}
BLOCK = PROSE | NOT_TEXT | ARTICLE | {
    "html", "body", "div", "section", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "caption", "figure",
    "figcaption", "address", "fieldset", "hr", "hgroup", "details", "summary", "center",
}
VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}


def is_boilerplate_name(name: str) -> bool:
    """Whether a class, id or role means an element beside the article: ``site-footer``
    does, while ``has-sidebar`` and ``share-price`` are about something else."""
    parts = {part.lower() for part in NAME_PART.findall(name)}
    return not parts.isdisjoint(BOILERPLATE_NAMES) and parts <= BOILERPLATE_NAMES | PLACE_WORDS


def is_set_aside(attributes: str) -> bool:
    """Whether an element's attributes hide it or name it as boilerplate."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if name in ("class", "id", "role") and any(map(is_boilerplate_name, value.split())):
            return True
    return False


class Page:
    """The elements of one page and the pieces of text they own, from tolerant parsing."""

    def __init__(self, html: str):
        self.html = html
        self.tags, self.parents, self.starts, self.ends = ["#page"], [0], [0], [len(html)]
        # Whether an element is set aside by its attributes; filled in below for its contents too.
        self.aside = [False]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        open_, at = [0], 0

        def close(depth: int, end: int) -> None:
            while len(open_) > depth:
                self.ends[open_.pop()] = end

        for token in TOKEN.finditer(html):
            if token.start() > at:
                self.blocks[-1].append((open_[-1], html[at : token.start()]))
            at = token.end()
            if not token["tag"]:
                continue
            tag = token["tag"].lower()
            if tag in BLOCK:
                self.blocks.append([])
            elif tag == "br":
                self.blocks[-1].append((open_[-1], " "))
            if token["end"]:
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tags[open_[depth]] == tag:
                        close(depth, at)
                        break
            elif tag not in VOID:
                if tag in BLOCK:  # a block ends an open paragraph; an item ends the item before it
                    for depth in range(len(open_) - 1, 0, -1):
                        above = self.tags[open_[depth]]
                        if above == "p" or (above == tag and tag in PROSE):
                            close(depth, token.start())
                            break
                        if above in BLOCK:
                            break
                attributes = token["attributes"]
                self.aside.append(tag not in ("html", "body") and bool(attributes) and is_set_aside(attributes))
                parent = open_[-1]
                open_.append(len(self.tags))
                self.tags.append(tag)
                self.parents.append(parent)
                self.starts.append(token.start())
                self.ends.append(len(html))
        if at < len(html):
            self.blocks[-1].append((open_[-1], html[at:]))
        self._settle(set())
        articles = [i for i, tag in enumerate(self.tags) if tag in ARTICLE]
        if articles and not any(self.in_article):
            # Nothing that holds the page's only articles is boilerplate.
            holders = set()
            for i in articles:
                while i and i not in holders:
                    holders.add(i)
                    i = self.parents[i]
            self._settle(holders)

    def _settle(self, holders: set[int]) -> None:
        """Say of every element whether it is dropped and whether it is in an article; ``holders`` stay."""
        self.dropped, self.in_article = [False], [False]
        for i in range(1, len(self.tags)):
            tag, parent = self.tags[i], self.parents[i]
            inside = self.in_article[parent]
            no_text = tag in NOT_TEXT and not (tag == "header" and inside)
            self.dropped.append(self.dropped[parent] or (i not in holders and (no_text or self.aside[i])))
            self.in_article.append(inside or (tag in ARTICLE and not self.dropped[-1]))

    def subtrees(self) -> dict[int, int]:
        """Hash of each element that may be part of a template, by element."""
        return {
            i: xxhash.xxh3_64_intdigest(self.html[self.starts[i] : self.ends[i]].encode()) - (1 << 63)
            for i, tag in enumerate(self.tags)
            if tag in BLOCK
            and tag not in ARTICLE
            and tag not in ("html", "body")
            and not (tag in PROSE and self.in_article[i])
        }

    def text(self, template: set[int]) -> str:
        """The text that is left without boilerplate and the template's subtrees."""
        gone = list(self.dropped)
        hashes = self.subtrees() if template else {}
        for i in range(1, len(gone)):
            gone[i] = gone[i] or gone[self.parents[i]] or hashes.get(i) in template
        marked = any(inside and not gone[i] for i, inside in enumerate(self.in_article))
        lines = []
        for block in self.blocks:
            kept = "".join(text for i, text in block if not gone[i] and (self.in_article[i] or not marked))
            lines.append(" ".join(unescape(kept).split()))
        return "\n".join(line for line in lines if line)


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the hashes of subtrees that recur across many pages of a host.

    A host's list is short by construction: each entry is on at least MIN_SHARE of its pages.
    """

    def run(batches):
        for batch in batches:
            host, subtree = [], []
            for name, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                found = set(Page(html).subtrees().values())
                host += [name] * len(found)
                subtree += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(host, pa.string()), pa.array(subtree, pa.int64())], names=["host", "subtree"]
            )

    known = pages.where("host is not null and html is not null").select("host", "html")
    totals = known.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    counts = known.mapInArrow(run, "host string, subtree long").groupBy("host", "subtree").agg(F.count("*").alias("n"))
    return (
        counts.where(F.col("n") >= MIN_PAGES)
        .join(totals, "host")
        .where(F.col("n") >= MIN_SHARE * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_set("subtree").alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    NULL html gives an empty text. Pages without a readable host are cleaned by
    their own markup alone. Repeated rows are kept; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    ship_code(pages.sparkSession)
    # Written first, so that Spark knows the size of the lists and need not move the pages when they are small.
    templates = scratch_table(site_templates(pages), "site-templates")

    def run(batches):
        for batch in batches:
            rows = zip(batch["html"].to_pylist(), batch["template"].to_pylist())
            texts = [Page(html).text(set(template or ())) if html else "" for html, template in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    extracted = pages.join(templates, "host", "left").mapInArrow(run, "page_id long, url string, text string")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
