"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
session's shared scratch directory, so losing an executor recomputes at most the current stage.
All stages except the last preserve their input columns, including any extra ones, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import queries
from footfall.llm.boilerplate import trim_boilerplate
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.toxicity import drop_toxic
from footfall.sources.parquet import overwrite_table
from footfall.sources.scratch import new_scratch_dir


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `sf_dir`. Keep null and empty texts."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXIC_SCORE
    )


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and update `n_chars`. No rows are dropped.

    Null and empty texts are unchanged. Documents made up entirely of shared lines are also left
    unchanged: they are duplicates, which the next stage deduplicates.
    """
    return trim_boilerplate(docs)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Null texts, empty texts and rows without an id are not clustered. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Keep null and empty texts."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a sequence. Null text is treated as empty."""
    return pack_documents(docs, queries.get_tokenizer_path(queries.PACKING_TOKENIZER))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedupe_lines),
    ("minhash_near_dedup", dedupe_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    df = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        df = overwrite_table(stage(spark, df, sf_dir), f"{scratch_dir}/{name}")
    return df
