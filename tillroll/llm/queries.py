"""Table-level queries for each operator in this package, as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
Vocabulary files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillroll.llm.bpe import BytePairCodec, pack_ids, round_trip_documents
from tillroll.llm.credentials import STRONG_RULES, scan_secrets
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.embedding_dedup import link_embeddings
from tillroll.llm.jaccard_join import jaccard_join
from tillroll.llm.licences import load_common_licences, scan_licences
from tillroll.llm.page_archive import archive_pages, list_pages
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.token_store import TokenStore
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.load(get_vocabulary_path(RANKS_FILE, tokenizer_dir))
    return round_trip_documents(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables)


def orc_token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    tokenizer_path = get_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    store.write(read_table(spark, data_dir, "documents"), tokenizer_path, EOS_TOKEN_ID)
    checksum = crc32(arrow_udf(pack_ids, "binary")("ids")).alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, then read back each page's record type, payload size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_pages(spark, archive_dir)


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(page_id < original, 'revisit', 'response') AS record_type,
    nullif(original, page_id) AS refers_to, coalesce(nullif(url, ''), 'about:blank') AS url
FROM (
    SELECT *,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), NULL) AS original
    FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages))"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component per label, at cosine >= 0.98."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


VECTOR_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = read_table(spark, data_dir, "documents")
    scores_df = train_toxicity_model(docs_df, data_dir).score(docs_df)
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs_df`, excluding examples and labels in a 25% holdout set."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_toxicity(docs_df, labels_df, held_out=_is_held_out())


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common licences in each document, as full licence texts or declarations."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), load_common_licences(spark)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong-rule matches, plus all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    strong_kinds = [rule.kind for rule in STRONG_RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and its deduplicated text's digest."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed),
judged AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS late FROM runs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remains
    FROM (FROM judged QUALIFY NOT bool_or(late) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remains, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
