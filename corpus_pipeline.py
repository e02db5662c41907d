"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output, and the table directory. All but the last
return a subset of the input rows with the schema unchanged. See each operator's docstring for how
it handles nulls, empty texts, ties and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.corpus import read_corpus, checkpoint_to_parquet
from feedloom.llm.decontamination import drop_contaminated
from feedloom.llm.exact_dedup import drop_exact_duplicates
from feedloom.llm.jaccard_join import drop_near_duplicates
from feedloom.llm.language_id import filter_by_language
from feedloom.llm.language_model import train_language_model
from feedloom.llm.mixing import assign_cyclic_weights, plan_mixture


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or not confidently identified as one of the corpus languages."""
    return filter_by_language(
        docs, train_language_model(read_corpus(spark, sf_dir, "documents"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its shard, epoch and the words to take."""
    return plan_mixture(docs, assign_cyclic_weights(docs)).apply(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
