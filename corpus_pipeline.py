"""Turn raw documents into a filtered, deduplicated, decontaminated, mixed and sharded corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and preserves its input columns; the last stage adds ``shard`` and ``slot``. Every stage accepts
nulls in any column, texts of any length, duplicate rows and an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from termflock.llm.decontamination import drop_contaminated
from termflock.llm.jaccard import JaccardJoin
from termflock.llm.mixing import mix_sources
from termflock.llm.prefixes import JaccardSimilarity
from termflock.llm.quality import QualityModel, is_held_out
from termflock.llm.queries import BENCHMARK_WINDOW, MIN_QUALITY, MIX_CONFIG, N_SHARDS
from termflock.llm.sharding import shard_documents
from termflock.llm.tables import read_table
from termflock.plans.checkpoints import scratch_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    Null text is scored as empty text. If no documents are labelled, all are kept.
    """
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return QualityModel.fit(docs, labels).keep_good(docs, MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard threshold 0.8, five-word shingles).

    Duplicate rows are kept once. Texts that are null or have no words never match and are all kept.
    """
    return JaccardJoin(
        docs, JaccardSimilarity(width=5, threshold=0.8)
    ).keep_one_per_group()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with ``benchmark``; null and empty texts are kept.

    The whole document is dropped because a quoted question often appears next to its answer.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Copies keep their id."""
    return mix_sources(docs, **MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``(shard, slot)`` pair to every row, including duplicates."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
