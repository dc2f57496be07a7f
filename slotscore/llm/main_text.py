"""Extract the main text of web pages with gradient-boosted trees.

Every block element of a page is scored from its features by boosted trees.
The scores are then decoded over the whole page at once: an element is either
dropped with everything inside it or kept, and only inside a kept one is its
content judged further, so that no choice contradicts one above it.

The trees learn from pages that mark their article themselves.  Such pages
are rare in kind, so each example page is also re-dressed: its elements get
other names and typical sections (comments, sidebars, forms, notices) are
added around and inside the article, filled with text of the page.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscore.llm.page_tree import LABEL, PageTree
from slotscore.session import new_work_dir

# Pages the trees learn from, on average, and re-dressed copies of each.
SAMPLE_PAGES = 200
VARIANTS = 3
TREES = 12
DEPTH = 5
SEED = 1

ARTICLE_NAMES = ("content", "article-body", "post", "entry-content", "main", "story", "text", "page-content")
SECTION_NAMES = {
    "div": (
        "menu", "navbar", "breadcrumbs", "header", "masthead", "footer", "sidebar", "widget", "related", "share social",
        "cookie notice", "consent banner", "newsletter subscribe", "ad", "ads", "advert", "advertisement", "sponsored promo",
        "comments", "comment-list", "reader-comments", "comment reply", "login", "search", "copyright", "notice", "alert",
    ),
    "section": ("comments", "related", "newsletter", "responses", "discussion"),
    "aside": ("", "sidebar", "related", "ad"),
    "nav": ("", "menu", "pagination"),
    "header": ("", "site-header"),
    "footer": ("", "site-footer"),
    "form": ("", "search", "login", "subscribe", "contact"),
    "ul": ("menu", "comments", "share", "tags"),
}
_ARTICLE = re.compile(r"(?is)<(article|main)\b[^>]*>(.*)</\1\s*>")


def _section(rng: random.Random, words: list[str]) -> str:
    tag = rng.choice(list(SECTION_NAMES))
    name = rng.choice(SECTION_NAMES[tag])
    parts = []
    for _ in range(rng.randint(1, 4)):
        at = rng.randrange(len(words))
        text = " ".join(words[at : at + rng.choice((1, 3, 12, 40))])
        inner = "li" if tag == "ul" else rng.choice(("p", "div", "span", "h3"))
        parts.append(f"<{inner}>{text}</{inner}>" if rng.random() < 0.6 else f'<{inner}><a href="#">{text}</a></{inner}>')
    return f'<{tag} class="{name}" {LABEL}="no">{"".join(parts)}</{tag}>'


def example_pages(html: str, variants: int, seed: int) -> list[str]:
    """The page with its article labelled, and re-dressed copies; none if the
    page marks no article."""
    found = _ARTICLE.search(html)
    if not found:
        return []
    tag, body = found.groups()
    before, after = html[: found.start()], html[found.end() :]
    examples = [f'{before}<{tag} {LABEL}="yes">{body}</{tag}>{after}']
    rng = random.Random(seed)
    words = re.sub(r"<[^>]*>?", " ", body).split() or ["text"]
    for _ in range(variants):
        tag = rng.choice(("article", "main", "div", "div", "section"))
        name = rng.choice(ARTICLE_NAMES)
        paragraphs = re.split(r"(?i)(?=<p\b|<h[1-6]\b|<ul\b|<table\b)", body)
        for _ in range(rng.randint(0, 2)):
            paragraphs.insert(rng.choice((1, len(paragraphs))), _section(rng, words))
        top, end = ("".join(_section(rng, words) for _ in range(rng.randint(0, 3))) for _ in range(2))
        examples.append(f'{before}{top}<{tag} class="{name}" {LABEL}="yes">{"".join(paragraphs)}</{tag}>{end}{after}')
    return examples


def _labels(tree: PageTree) -> np.ndarray:
    """1 for blocks inside the labelled article or around it, else 0."""
    inside = np.zeros(len(tree.blocks), np.int8)
    for i, block in enumerate(tree.blocks):
        inside[i] = block.label == "yes" or (block.parent >= 0 and inside[block.parent] == 1 and block.label != "no")
    for i in range(len(tree.blocks) - 1, 0, -1):
        if inside[i] and tree.blocks[i].label == "yes":
            above = tree.blocks[i].parent
            while above >= 0:
                inside[above] = 2
                above = tree.blocks[above].parent
    return (inside > 0).astype(float)


def _training_rows(variants: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                for page in example_pages(html, variants, seed + len(html)):
                    tree = PageTree(page)
                    rows = pa.array(list(tree.features().astype(float)), pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([pa.array(_labels(tree)), rows], ["label", "values"])

    return run


@dataclass
class BoostedTrees:
    """Trees as flat arrays; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Above 0 where a row is more likely main text than not."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return total


def fit_trees(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, variants: int = VARIANTS, trees: int = TREES, depth: int = DEPTH
) -> BoostedTrees:
    """Learn from about ``sample_pages`` pages of ``pages`` (``html``) that
    mark their article.  Where none does, every block counts as main text."""
    spark = pages.sparkSession
    marked = pages.select("html").where(F.col("html").rlike(r"(?i)</(article|main)\s*>") & F.col("html").rlike(_ARTICLE.pattern))
    fraction = min(1.0, sample_pages / max(1, marked.count()))
    rows = marked.sample(fraction, SEED).mapInArrow(_training_rows(variants, SEED), "label double, values array<double>")
    rows = rows.select("label", array_to_vector("values").alias("features")).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            leaf = np.zeros(1, np.int64)
            return BoostedTrees(leaf, leaf, np.zeros(1), leaf, leaf, np.ones(1), depth)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=SEED, stepSize=0.3).fit(rows)
    finally:
        rows.unpersist()
    path = new_work_dir(spark, "page-trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    weights = model.treeWeights
    base, start = {}, 0
    for n in nodes:
        if n["treeID"] not in base:
            base[n["treeID"]] = start
        start += 1
    leaf = [n["leftChild"] < 0 for n in nodes]
    at = range(len(nodes))
    return BoostedTrees(
        roots=np.array(sorted(base.values())),
        feature=np.array([0 if e else n["split"]["featureIndex"] for n, e in zip(nodes, leaf, strict=True)]),
        threshold=np.array([0.0 if e else n["split"]["leftCategoriesOrThreshold"][0] for n, e in zip(nodes, leaf, strict=True)]),
        left=np.array([i if e else base[n["treeID"]] + n["leftChild"] for i, n, e in zip(at, nodes, leaf, strict=True)]),
        right=np.array([i if e else base[n["treeID"]] + n["rightChild"] for i, n, e in zip(at, nodes, leaf, strict=True)]),
        value=np.array([n["prediction"] * weights[n["treeID"]] for n in nodes]),
        depth=depth,
    )


def decode(tree: PageTree, margins: np.ndarray) -> str:
    """The page's text under the best consistent choice of blocks.

    A block's worth is its own margin plus what its children are worth when
    kept; it is kept if that is above 0 and the block around it is kept.
    """
    worth = margins.astype(float).copy()
    for i in range(len(tree.blocks) - 1, 0, -1):
        if worth[i] > 0:
            worth[tree.blocks[i].parent] += worth[i]
    kept = np.zeros(len(worth), bool)
    texts = []
    for i, block in enumerate(tree.blocks):
        kept[i] = worth[i] > 0 and (block.parent < 0 or kept[block.parent])
        if kept[i] and margins[i] > 0:
            texts.extend(block.own)
    return " ".join(tree.texts[i] for i in sorted(texts))


def _extracted(trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                pages = [PageTree(html or "") for html in part.column("html").to_pylist()]
                rows = [p.features() for p in pages]
                margins = np.split(trees.value.margins(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts = pa.array([decode(p, m) for p, m in zip(pages, margins, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    return run


def main_texts(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """The main text of every page (``page_id``, ``url``, ``html``).

    Returns page_id, url, text and n_chars.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined in
    page order by one space.  A null or empty page has an empty text.
    """
    trees = pages.sparkSession.sparkContext.broadcast(fit_trees(pages, sample_pages))
    source = pages.select("page_id", "url", "html")
    schema = source.select("page_id", "url").schema.add("text", "string")
    texts = source.mapInArrow(_extracted(trees), schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
