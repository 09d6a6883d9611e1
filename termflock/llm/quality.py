"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64

from termflock.llm.kernels.arrays import pack, unpack
from termflock.llm.kernels.boosting import (
    BoostingParams,
    BoostedTrees,
    fit_boosted_trees,
)
from termflock.llm.kernels.statistics import STATISTICS, text_statistics
from termflock.sources.files import read_metadata, write_note

MAX_TRAINING_ROWS = 50_000


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier small enough (a few kilobytes) to be serialized in task closures."""

    forest: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

        At most ``max_rows`` documents are sampled, by lowest id hash. Only their features, not their
        texts, are collected to the driver. Rows with a null id or label are ignored, duplicate rows
        count once, and an id with both labels counts for both classes. With no training examples,
        all scores are 0.5.
        """
        id_hash = xxhash64("doc_id")
        valid_labels = (
            labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
        )
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(id_hash, "doc_id", "quality").limit(
            max_rows
        )
        statistics = arrow_udf(_packed_statistics, "binary")("text").alias("statistics")
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "quality", statistics)
            .distinct()
            .orderBy(id_hash, "doc_id", "quality", "statistics")
            .limit(max_rows)
            .toArrow()
        )
        features = unpack(examples["statistics"], np.float64)[0].reshape(
            -1, len(STATISTICS)
        )
        return cls(
            fit_boosted_trees(features, examples["quality"].to_numpy(), boosting_params)
        )

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, based on the text alone.

        Long texts are not truncated. A null text is scored as an empty string.
        """
        forest = self.forest

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(forest.predict(text_statistics(texts)))

        return arrow_udf(predict, "double")(text_col)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged and without a shuffle."""
        return docs.where(self.score() >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        forest = {
            name: np.asarray(value).tolist()
            for name, value in asdict(self.forest).items()
        }
        write_note(spark, path, {"statistics": STATISTICS, "forest": forest})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        metadata = read_metadata(spark, path)
        if tuple(metadata["statistics"]) != STATISTICS:
            raise ValueError(f"{path} was fitted on other statistics")
        return cls(
            BoostedTrees(
                **{name: np.array(value) for name, value in metadata["forest"].items()}
            )
        )


def _packed_statistics(texts: pa.Array) -> pa.Array:
    return pack(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )
