"""From raw documents to shuffled training shards, in five saved stages.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one adds each row's shard and place.  Stages are
written as Parquet to the session's shared checkpoint folder, so a stopped run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstats.llm.decontamination import without_benchmark_passages
from playstats.llm.mixing import mixed
from playstats.llm.quality import keep_good_documents
from playstats.llm.sharding import shuffle_into_shards
from playstats.llm.simhash import keep_first_of_groups
from playstats.llm.storage import saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all rows into eight shards of equal size."""
    return shuffle_into_shards(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
