"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage is a function of `(spark, docs, sf_dir)`. It receives the previous stage's output and
reads the `labels` and `benchmark` tables from `sf_dir` as needed. Null and empty texts pass
through every stage and produce no tokens; duplicate rows are reduced to one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillroll.llm.bpe import BytePairCodec, encode_documents
from tillroll.llm.credentials import redact_secrets
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.queries import RANKS_FILE, train_toxicity_model, get_vocabulary_path
from tillroll.sources.scratch import stage_result
from tillroll.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxic examples and drop the documents it flags."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated logins and hosts, and update `n_chars`."""
    return redact_secrets(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, returning `doc_id`, `ids` and `n_tokens`."""
    encoded_df = encode_documents(
        docs, BytePairCodec.load(get_vocabulary_path(RANKS_FILE))
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
