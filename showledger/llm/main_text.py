"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's blocks share a few tag paths, which contain long, punctuated text. Scoring paths rather
than individual blocks keeps a two-word paragraph and drops a long teaser.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showledger.llm.batches import Columns, map_text_slices
from showledger.llm.page_outline import Block, PageOutline, TagPath

Ratios = dict[TagPath, float]

_PUNCTUATION = re.compile(r"[.,;:!?…،؟।、。！，：；？]")
# The fraction of a ratio propagated to sibling paths, and the fraction kept per ancestor level.
_SIBLING_SHARE, _OUTWARD_SHARE = 0.7, 0.25
# Weights for text outside the main content, when that is an article element or only inferred.
_OUTSIDE_ARTICLE, _OUTSIDE_GUESS = 0.1, 0.3


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` (in code points).

    A path counts as content if its combined ratio is at least ``threshold`` times the page maximum.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Each input row produces one output row, regardless of its id or page length.
    Null HTML or a page with only boilerplate yields an empty text. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string"))

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html or "", threshold)
            for html in batch["html"].to_pylist()
        ]
        lengths = [len(text) for text in texts]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": lengths,
        }

    schema = (
        StructType(pages.schema.fields[:2]).add("text", "string").add("n_chars", "long")
    )
    return map_text_slices(pages, extract_batch, schema, column="html")


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    page = PageOutline(html)
    boilerplate = _find_boilerplate_paths(page)
    blocks = [block for block in page.blocks if block.path not in boilerplate]
    raw_ratios = _path_ratios(blocks)
    weights = _article_weights(page.paths, raw_ratios[0])
    lengths, punctuation = (
        _smooth_ratios(
            page.paths, {path: weights[path] * ratio for path, ratio in ratios.items()}
        )
        for ratios in raw_ratios
    )
    combined_ratios = {
        path: math.sqrt(lengths[path] * punctuation[path]) for path in lengths
    }
    cutoff = threshold * max(combined_ratios.values(), default=0)
    content_paths = {path for path, ratio in combined_ratios.items() if ratio >= cutoff}
    return "\n\n".join(block.text for block in blocks if block.path in content_paths)


def _find_boilerplate_paths(page: PageOutline) -> set[TagPath]:
    """Return the paths at or under elements marked as boilerplate, such as menus, ads or comments.

    The marker is ignored on layout wrappers such as ``<div class="sidebar-layout">``. A wrapper is
    an element enclosing the headline, or a form enclosing the menu or article, that has more body
    text than the unmarked part of the page.
    """
    region: dict[TagPath | None, TagPath | None] = {None: None}
    for path in page.paths:
        region[path] = path if path.is_marked else region[path.parent]
    body_chars: Counter[TagPath | None] = Counter()
    for block in page.blocks:
        body_chars[region[block.path]] += (block.path.tag != "h1") * (
            len(block.text) - block.link_chars
        )

    wrappers = set()
    for path in page.paths:
        parent_region = region[path.parent]
        in_page_form = (
            path.tag in ("article", "nav")
            and parent_region
            and parent_region.tag == "form"
        )
        ancestor = parent_region if in_page_form else region[path]
        if (
            (in_page_form or path.tag in ("h1", "main"))
            and ancestor
            and body_chars[ancestor] > body_chars[None]
        ):
            while ancestor and ancestor.tag != "header" and ancestor not in wrappers:
                wrappers.add(ancestor)
                ancestor = region[ancestor.parent]

    boilerplate: set[TagPath] = set()
    for path in page.paths:
        if path.parent in boilerplate or (path.is_marked and path not in wrappers):
            boilerplate.add(path)
    return boilerplate


def _path_ratios(blocks: list[Block]) -> tuple[Ratios, Ratios]:
    """Compute text length and punctuation ratios per path, skipping those with high link density.

    Dividing by the square root of the block count rewards both a large total and long blocks.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    lengths, punctuation = {}, {}
    for path, path_blocks in blocks_by_path.items():
        text = "".join(b.text for b in path_blocks)
        link_chars = sum(b.link_chars for b in path_blocks)
        if link_chars <= 0.7 * len(text) or (path.tag == "h1" and path.in_article):
            lengths[path] = (len(text) - link_chars) / math.sqrt(len(path_blocks))
            punctuation[path] = (1 + len(_PUNCTUATION.findall(text))) / math.sqrt(
                len(path_blocks)
            )
    return lengths, punctuation


def _article_weights(paths: list[TagPath], lengths: Ratios) -> Ratios:
    """Downweight paths outside the main content, such as unmarked comments that would outscore it.

    The content root is the article element if it contains the headline or a significant share of
    the text. Otherwise it is the headline's nearest ancestor that contains such a share.
    """
    min_length = _OUTSIDE_GUESS * max(lengths.values(), default=0)
    headlines = [path for path in lengths if path.tag == "h1"]
    candidates = {
        path for path, n in lengths.items() if n >= min_length and path.tag != "h1"
    }
    if any(path.in_article for path in (*headlines, *candidates)):
        return {path: 1 if path.in_article else _OUTSIDE_ARTICLE for path in lengths}

    for path in reversed(paths):
        if path in candidates:
            candidates.add(path.parent)
    content_root = headlines[-1] if headlines else paths[0]
    while content_root.parent and content_root not in candidates:
        content_root = content_root.parent
    weights = {}
    for path in paths:
        weights[path] = (
            1 if path is content_root else weights.get(path.parent, _OUTSIDE_GUESS)
        )
    return weights


def _smooth_ratios(paths: list[TagPath], ratios: Ratios) -> Ratios:
    """Raise each ratio toward those of neighboring paths to boost headings, lists and quotes."""

    def get_decay_factor(path: TagPath) -> float:
        if path.parent.in_article:
            return 1
        is_paragraph = (
            path in ratios and not path.children and path.tag not in ("div", "td")
        )
        return 1 if is_paragraph else _OUTWARD_SHARE

    propagated = defaultdict(float, ratios)
    for path in reversed(paths[1:]):
        propagated[path.parent] = max(
            propagated[path.parent], get_decay_factor(path) * propagated[path]
        )
    for path in paths[1:]:
        # A headline is usually one level above its body text, so cancel one level of decay.
        boost = 1 / _OUTWARD_SHARE if path.tag == "h1" else 1
        propagated[path] = max(propagated[path], boost * propagated[path.parent])
    max_ratio = max(ratios.values(), default=0)
    return {
        p: max(ratio, _SIBLING_SHARE * min(propagated[p], max_ratio))
        for p, ratio in ratios.items()
    }
