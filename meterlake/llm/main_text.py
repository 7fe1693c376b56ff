"""Main content extraction from web pages by text block classification.

The features follow Kohlschütter, Fankhauser and Nejdl ("Boilerplate Detection using Shallow
Text Features", 2010): the word count and link density of a block and its two neighbours, here
combined with markup features. A decision tree is trained on labelled pages and compiled to a column
expression, so pages are classified map-side, without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.expressions import let, or_empty
from meterlake.llm.frames import wrap_row_in_struct, checkpoint_and_release
from meterlake.llm.html_blocks import extract_text_blocks

BLOCK_SEPARATOR = "\n\n"
_NEIGHBOUR_OFFSETS = {"previous_": -1, "": 0, "next_": 1}
_MARKUP_FEATURES = ("prose", "in_chrome", "in_article", "bare_links", "mass")
FEATURES = (
    *(
        prefix + name
        for prefix in _NEIGHBOUR_OFFSETS
        for name in ("words", "link_density")
    ),
    *_MARKUP_FEATURES,
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are bools: True if the block is article content."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return the original ``row`` and the main ``text`` of its ``html`` for each row of ``pages``.

    The text joins the content blocks in page order, separated by blank lines. It is empty if the
    html is null, empty or has no article. Malformed markup is parsed on a best-effort basis. Only
    the html is read, so other columns may have any name or be null. Duplicate rows get the same text.
    """
    parsed_pages = wrap_row_in_struct(pages, blocks=extract_text_blocks("html"))
    content_blocks = F.filter(
        extract_block_features(F.col("blocks")),
        lambda block: _evaluate_tree(tree, block),
    )
    return parsed_pages.select(
        "row", F.array_join(content_blocks["text"], BLOCK_SEPARATOR).alias("text")
    )


def extract_block_features(blocks: Column) -> Column:
    """Return each block's text and ``FEATURES``. Features of missing neighbours default to zero."""

    def build_features(block: Column, index: Column) -> Column:
        fields = [block[name].alias(name) for name in ("text", *_MARKUP_FEATURES)]
        for prefix, offset in _NEIGHBOUR_OFFSETS.items():
            neighbour = F.get(blocks, index + offset)
            link_density = neighbour["link_words"] / neighbour["words"]
            fields.append(
                F.coalesce(neighbour["words"], F.lit(0)).alias(f"{prefix}words")
            )
            fields.append(
                F.coalesce(link_density, F.lit(0.0)).alias(f"{prefix}link_density")
            )
        return F.struct(*fields)

    return F.transform(blocks, build_features)


def train_tree(
    examples: DataFrame,
    max_depth: int = 12,
    min_leaf_blocks: int = 8,
    max_pages: int = 5_000,
) -> Split | bool:
    """Fit a decision tree on up to ``max_pages`` pages of ``html`` and ground-truth ``main_text``.

    A block is labelled as content if it appears in the main text. With no training blocks, the tree
    rejects everything. Pages with explicit article markup get a separate subtree, so they are not
    affected by the heuristics learned for pages without it.
    """

    def label_blocks(expected_texts: Column) -> Column:
        return F.transform(
            extract_block_features(F.col("blocks")),
            lambda block: block.withField(
                "label", F.array_contains(expected_texts, block["text"])
            ),
        )

    blocks = (
        examples.orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
        .withColumn("blocks", extract_text_blocks("html"))
        .select(
            F.inline(let(F.split(or_empty("main_text"), BLOCK_SEPARATOR), label_blocks))
        )
        .select(*FEATURES, F.col("label").cast("double").alias("label"))
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training_df = checkpoint_and_release(assembler.transform(blocks))
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_blocks,
        impurity="entropy",
        seed=0,
    )
    subsets = [
        training_df.filter("in_article != 0"),
        training_df.filter("in_article = 0"),
    ]
    models = [classifier.fit(subset) for subset in subsets if not subset.isEmpty()]
    trees = [
        _parse_tree(iter(model.toDebugString.splitlines()[1:])) for model in models
    ]
    if len(trees) < 2:
        return trees[0] if trees else False
    markup_tree, fallback_tree = trees
    return Split(
        "in_article",
        -0.5,
        markup_tree,
        Split("in_article", 0.5, fallback_tree, markup_tree),
    )


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse a tree from a fitted model's ``toDebugString``, which is how PySpark exposes nodes."""
    line = next(lines)
    if not (split_match := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return float(line.rpartition(":")[2]) == 1
    left_subtree = _parse_tree(lines)
    next(lines)
    return Split(
        FEATURES[int(split_match[1])],
        float(split_match[2]),
        left_subtree,
        _parse_tree(lines),
    )


def _evaluate_tree(tree: Split | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    within_threshold = block[tree.feature] <= tree.threshold
    return F.when(within_threshold, _evaluate_tree(tree.at_most, block)).otherwise(
        _evaluate_tree(tree.above, block)
    )
