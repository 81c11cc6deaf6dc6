"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

As in Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), a block is
classified by its own and its neighbours' word count and link density. These features cannot
distinguish a long user comment from a paragraph, so the tree also uses the enclosing markup.

A boilerplate-like class or id is only a hint, since sites also use such names on the article and
its wrappers. It is weighed against the content the tree finds inside and outside that element.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from importlib import resources
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.llm.batches import with_text_results
from linepulse.llm.decision_tree import Split, fit_tree, predict
from linepulse.llm.html_blocks import CHROME, CONTENT, Block, extract_text_blocks

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "in_content",
    "beside_content",
)
# Shorter text may be just a byline or tagline that precedes the article.
_PARAGRAPH_WORDS = 15


def extract_main_text(
    pages: DataFrame, tree: Split | bool | None = None, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the blocks classified as content, in order and one per line.

    Also adds ``n_blocks`` and ``n_main_blocks``. ``tree`` defaults to ``default_block_tree``.
    Null or empty pages, and pages with no main text, yield an empty string. Malformed HTML is
    parsed leniently, and pages are never truncated. Rows are processed independently, regardless of
    ids or duplicates, and all other columns are preserved. Empty input returns no rows.
    """
    tree = default_block_tree() if tree is None else tree

    def extract_page(html: str | None) -> tuple[str, int, int]:
        blocks = extract_text_blocks(html or "")
        lines = [
            block.text
            for block in _filter_content_blocks(_mark_boilerplate(blocks, tree), tree)
        ]
        return "\n".join(lines), len(blocks), len(lines)

    def extract_batch(batch: pa.Array) -> Iterator[tuple]:
        return zip(*map(extract_page, batch.to_pylist()))

    output_schema = "text string, n_blocks int, n_main_blocks int"
    return with_text_results(pages, html_column, lambda: extract_batch, output_schema)


def train_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 7,
    min_leaf: int = 2,
) -> Split | bool:
    """Fit a tree on up to ``max_blocks`` rows with the schema of ``labelled_blocks.csv``.

    Expects ``page``, ``position``, the ``Block`` fields ``words``, ``link_words``, ``heading`` and
    ``region``, and the label ``main``. Rows with nulls in these columns are dropped. With no
    training rows, the tree classifies every block as content.
    """
    block_columns = ("words", "link_words", "heading", "region")
    rows = labelled_df.select("page", "position", *block_columns, "main").dropna()
    rows = rows.orderBy("page", "position").limit(max_blocks).collect()
    return _fit(rows, max_depth, min_leaf)


def default_block_tree() -> Split | bool:
    """Fit a tree on the bundled training data, a handcrafted set of typical page layouts."""
    csv_path = resources.files(__package__).joinpath("labelled_blocks.csv")
    return _fit(csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines()))


def block_features(blocks: Sequence[Block]) -> list[list[float]]:
    """Compute ``FEATURES`` for each block of a page, zero-padding the neighbours at both ends.

    ``beside_content`` is set if the markup marks a block as boilerplate, or only others as content.
    """
    stats = [
        (0, 0.0),
        *((b.words, b.link_words / max(b.words, 1)) for b in blocks),
        (0, 0.0),
    ]
    has_content_region = any(block.region == CONTENT for block in blocks)
    return [
        [
            *current,
            *previous,
            *following,
            block.heading,
            block.region == CONTENT,
            block.region != CONTENT if has_content_region else block.region == CHROME,
        ]
        for block, previous, current, following in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]


def _filter_content_blocks(blocks: Sequence[Block], tree: Split | bool) -> list[Block]:
    blocks_with_features = zip(blocks, block_features(blocks), strict=True)
    return [
        block for block, features in blocks_with_features if predict(tree, features)
    ]


def _mark_boilerplate(blocks: Sequence[Block], tree: Split | bool) -> list[Block]:
    """Mark blocks as boilerplate if they have a hint that the article does not share."""
    article_hints = _article_hints(blocks, tree)
    return [
        b if b.hints <= article_hints else b._replace(region=CHROME) for b in blocks
    ]


def _article_hints(blocks: Sequence[Block], tree: Split | bool) -> frozenset[str]:
    """Find the article's hints by grouping blocks by hint set and classifying each group.

    The article is the group with the most content words, excluding links and headings. Comments
    can be longer than the article, so a group with no ``vouched`` block is outranked by a sibling
    group that has one, and by earlier text in an enclosing group.
    """
    groups = defaultdict(list)
    for block in blocks:
        groups[block.hints].append(block)
    positions = {id(block): position for position, block in enumerate(blocks)}
    word_counts = {}
    starts = {}
    single_block_groups = set()
    vouched_groups = set()
    for hints, group in groups.items():
        content_blocks = _filter_content_blocks(group, tree)
        if body := [block for block in content_blocks if not block.heading]:
            word_counts[hints] = sum(block.words - block.link_words for block in body)
            starts[hints] = positions[id(body[0])]
            if len(body) == 1:
                single_block_groups.add(hints)
            if any(block.vouched for block in content_blocks):
                vouched_groups.add(hints)

    def is_outranked(hints: frozenset[str], other: frozenset[str]) -> bool:
        if not other < hints:
            return other in vouched_groups and not hints < other
        other_has_priority = other in vouched_groups or starts[other] < starts[hints]
        if word_counts[other] >= _PARAGRAPH_WORDS:
            return other_has_priority or hints in single_block_groups
        return other in vouched_groups and hints in single_block_groups

    for hints in sorted(word_counts, key=word_counts.get, reverse=True):
        if hints in vouched_groups or not any(
            is_outranked(hints, other) for other in word_counts
        ):
            return hints
    return frozenset()


def _fit(
    rows: Iterable[Mapping], max_depth: int = 7, min_leaf: int = 2
) -> Split | bool:
    features, labels = [], []
    for _, page_rows in groupby(rows, lambda row: row["page"]):
        blocks = []
        for row in page_rows:
            counts = (int(row[name]) for name in ("words", "link_words", "heading"))
            blocks.append(Block("", *counts, row["region"]))
            labels.append(int(row["main"]))
        features += block_features(blocks)
    # Split on region first: with little data, rules for unmarked pages would leak into marked ones.
    regions = [FEATURES.index("in_content"), FEATURES.index("beside_content")]
    return fit_tree(
        np.array(features, float), np.array(labels), max_depth, min_leaf, first=regions
    )
