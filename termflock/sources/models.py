"""Fitted models and their persistence as Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termflock.functions.numeric import denoised
from termflock.operators.features import Weighting
from termflock.operators.kmeans import descend
from termflock.operators.scoring import Scorer
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup
from termflock.plans.layout import create_df_from_rows
from termflock.sources.files import overwrite_table

# The fields of Weighting, in order; idf flags whether the model has an IDF table.
WEIGHTING_SCHEMA = (
    "n_buckets int, by_length boolean, idf boolean, unseen_idf double, unit boolean"
)
NO_IDF_SCHEMA = "feature string, idf double"


def write_centres(centres: Vectors, path: str) -> Vectors:
    """Write centres as one table, overwriting any previous output, and read them back.

    Each centre gets an extra row with a null feature so that all-zero centres are preserved.
    """
    return Vectors.from_padded(overwrite_table(centres.padded(), path))


@contextmanager
def publishing(
    spark: SparkSession, folder: str, weighting: Weighting
) -> Iterator[None]:
    """Wrap an overwrite of a model's tables, writing ``idf`` and ``weighting`` on success.

    The single ``weighting`` row is the commit marker. It is cleared first and written last, so an
    interrupted write cannot leave a loadable mix of old and new tables.
    """
    overwrite_table(
        create_df_from_rows(spark, [], WEIGHTING_SCHEMA), f"{folder}/weighting"
    )
    yield
    idf = weighting.idf
    overwrite_table(
        idf.table if idf else create_df_from_rows(spark, [], NO_IDF_SCHEMA),
        f"{folder}/idf",
    )
    settings = vars(weighting) | {"idf": idf is not None}
    overwrite_table(
        create_df_from_rows(spark, [settings.values()], WEIGHTING_SCHEMA),
        f"{folder}/weighting",
    )


def load_weighting(spark: SparkSession, folder: str) -> Weighting:
    """Load a published model's weighting. Raises ``ValueError`` if publishing did not finish."""
    settings = (
        spark.read.schema(WEIGHTING_SCHEMA).parquet(f"{folder}/weighting").first()
    )
    if settings is None:
        raise ValueError(f"the model in {folder} is unfinished; publish it again")
    idf = (
        Lookup(spark.read.parquet(f"{folder}/idf"), "feature") if settings.idf else None
    )
    return Weighting(**settings.asDict() | {"idf": idf})


@dataclass(frozen=True)
class Model:
    """A fitted model: the feature weighting and cluster centres used to label new documents."""

    weighting: Weighting
    centres: Vectors

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(self.centres)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace each document's ``text`` with its ``cluster`` and ``sq_dist``."""
        vectors = self.weighting.transform(docs)
        if "path" in self.centres.keys:
            labels = descend(vectors, self.centres, self._scorer)
        else:
            labels = self._scorer.assign(vectors)
        return labels.select(*vectors.keys, "cluster", denoised("sq_dist"))

    def predicts_in_place(self, docs: DataFrame) -> bool:
        """Return whether :meth:`predict` is map-only.

        If it is not, the non-text columns become part of the key of every vector cell.
        """
        is_map_only = (
            self._scorer.can_list
            if "path" in self.centres.keys
            else self._scorer.can_map
        )
        return is_map_only(self.weighting.transform(docs))

    def save(self, folder: str, **extra_tables: DataFrame) -> None:
        """Overwrite the ``centres``, ``idf`` and ``weighting`` tables and any ``extra_tables``."""
        with publishing(self.centres.rows.sparkSession, folder, self.weighting):
            write_centres(self.centres, f"{folder}/centres")
            for name, table in extra_tables.items():
                overwrite_table(table, f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        """Load a model written by :meth:`save`. The save must have completed."""
        weighting = load_weighting(spark, folder)
        return cls(
            weighting, Vectors.from_padded(spark.read.parquet(f"{folder}/centres"))
        )
