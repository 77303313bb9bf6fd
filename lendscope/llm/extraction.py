"""Main-text extraction from web pages using a decision tree on shallow text features (Kohlschütter et al., 2010).

Each block's features are its word count and link density, those of its two neighbours, and the type of its enclosing
element. The tree is trained with MLlib and then applied as a single expression to each page's array of blocks, so
extraction never explodes or shuffles pages.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.llm.arrays import bind
from lendscope.llm.frames import stash_columns, restore_columns
from lendscope.llm.html_blocks import Block, extract_text_blocks
from lendscope.sources.filesystem import join_path
from lendscope.sources.scratch import materialize, new_scratch_path

_BLOCK_TYPES = (
    pa.string(),
    pa.int32(),
    pa.float64(),
    pa.bool_(),
    pa.bool_(),
    pa.int32(),
)
_BLOCKS = pa.list_(pa.struct(zip(Block._fields, _BLOCK_TYPES)))


@dataclass(frozen=True)
class MainTextModel:
    """A trained decision tree, stored as a mapping from node id to node."""

    nodes: Mapping[int, Row]

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_depth: int = 8) -> MainTextModel:
        """Train on ``labelled_df(html, main_blocks)``, which lists the text of each page's main-content blocks."""

        def build_example(block: Column, features: list[Column]) -> Column:
            label = F.coalesce(
                F.array_contains("main_blocks", block["text"]), F.lit(False)
            )
            return F.struct(
                F.array(*features).alias("values"), label.cast("double").alias("label")
            )

        pages = labelled_df.select(
            "main_blocks", _parse_blocks(F.col("html")).alias("blocks")
        )
        examples = materialize(
            pages.select(F.inline(_transform_blocks(F.col("blocks"), build_example)))
        )
        if examples.isEmpty():
            raise ValueError("The labelled pages hold no text to learn from.")
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, minInstancesPerNode=3, seed=0
        )
        tree = classifier.fit(
            examples.withColumn("features", array_to_vector("values"))
        )
        # Saving the model is the only public way to access the tree's nodes.
        model_path = new_scratch_path(labelled_df.sparkSession)
        tree.save(model_path)
        return cls(
            {
                node.id: node
                for node in labelled_df.sparkSession.read.parquet(
                    join_path(model_path, "data")
                ).collect()
            }
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column to ``pages(html)`` with all main-content blocks in order, joined by single spaces.

        The text is empty if the HTML is null, empty or only boilerplate. Malformed markup is parsed on a best-effort
        basis and nothing is truncated. Each input row produces one output row, including duplicates. An existing
        ``text`` column is replaced.
        """
        parsed_df = stash_columns(pages, blocks=_parse_blocks(F.col("html")))
        main_texts = _transform_blocks(
            F.col("blocks"),
            lambda block, features: F.when(self._decision(0, features), block["text"]),
        )
        return restore_columns(
            parsed_df.withColumn("text", F.array_join(main_texts, " ")), pages, "text"
        )

    def _decision(self, node_id: int, features: list[Column]) -> Column:
        node = self.nodes[node_id]
        if node.leftChild < 0:
            return F.lit(node.prediction == 1)
        goes_left = (
            features[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
        left, right = (
            self._decision(child, features)
            for child in (node.leftChild, node.rightChild)
        )
        return F.when(goes_left, left).otherwise(right)


def _parse_blocks(html: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_BLOCKS))
    def parse_html_batch(batch: pa.Array) -> pa.Array:
        return pa.array([extract_text_blocks(page.as_py()) for page in batch], _BLOCKS)

    return parse_html_batch(html)


def _transform_blocks(
    blocks: Column, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``func(block, features)`` to each block of a page and return the results as an array.

    The features are the word count and link density of the block and its neighbours, its structural context, and
    whether another block on the page is more strongly marked as content.
    """

    def build_features(
        block: Column, index: Column, max_enclosure: Column
    ) -> list[Column]:
        neighbourhood = (block, F.get(blocks, index - 1), F.get(blocks, index + 1))
        text_features = [
            F.coalesce(b[field], F.lit(0))
            for b in neighbourhood
            for field in ("words", "link_density")
        ]
        structural_features = [
            block["heading"],
            block["furniture"],
            block["enclosure"],
            block["enclosure"] < max_enclosure,
        ]
        return [
            feature.cast("double") for feature in text_features + structural_features
        ]

    enclosures = F.transform(
        blocks,
        lambda block: F.when(block["furniture"], 0).otherwise(block["enclosure"]),
    )
    return bind(
        F.array_max(enclosures),
        lambda max_enclosure: F.transform(
            blocks,
            lambda block, i: func(block, build_features(block, i, max_enclosure)),
        ),
    )
