"""Detect licences by hashing normalised text, using only built-in Spark functions.

Normalisation follows the SPDX matching guidelines. It ignores case, whitespace, punctuation,
comment markers, list numbers, copyright lines and spelling variants. All other text must match.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from tillroll.llm.documents import select_key_and_text, sanitize_text, join_findings
from tillroll.llm.licence_catalogue import LicenceVariant, build_common_variants
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage

# Maps variant word stems to the canonical spelling used for licence matching.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Matches the start of a line, including indentation and comment markers.
_LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n(©]*+"
_YEAR_PATTERN = r"(?:\d{4}|[<\[{](?:year|yyyy))"
# Matches "Copyright (c)", "(c) 2024", etc., but not a wrapped line starting "copyright notice".
_COPYRIGHT_LINE_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}(?:copyright[ :]*+(?:\(c\)|©|{_YEAR_PATTERN})|©|\(c\) *+{_YEAR_PATTERN}).{{0,200}}$"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)
_LIST_NUMBER_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}\(?(?:\d{{1,2}}|[a-h]|i{{1,3}}|iv)[.)](?=[ \t])"
)
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"


def load_common_licences(spark: SparkSession) -> DataFrame:
    """Return the `licence` and `text` of common short licences, file headers and notices."""
    return spark.createDataFrame(
        pa.table(dict(zip(LicenceVariant._fields, zip(*build_common_variants()))))
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in `directory` (e.g. SPDX's `Apache-2.0.txt`) as a `licence`, `text` row."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence")
    return spark.read.text(directory, wholetext=True).select(
        licence_id, col("value").alias("text")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, full-text match (`licence`) and all matches (`licences`).

    `catalogue` has one `licence`, `text` row per variant. A variant must match the full text, a
    full paragraph or a full line; substring matches do not count. `licences` is sorted. `licence`
    is null if the full text has no match, or the first in sort order if it has several. Texts with
    no alphanumeric characters and variants with a null licence never match.
    """
    variants = catalogue.select(
        "licence",
        _hash_normalized_text(_strip_boilerplate(sanitize_text())).alias("digest"),
    )
    digests = stage(
        variants.filter(col("digest") != _hash_normalized_text(lit("")))
        .dropna()
        .distinct()
    )

    texts = select_key_and_text(docs).withColumn(
        "text", _strip_boilerplate(col("text"))
    )
    segments = concat(
        array("text"), split("text", _BLANK_LINE_PATTERN), split("text", "\n")
    )
    segment_digests = posexplode(
        transform(array_distinct(segments), _hash_normalized_text)
    ).alias("unit", "digest")
    findings = (
        texts.select("key", segment_digests)
        .join(broadcast_if_small(digests), "digest")
        .groupBy("key")
        .agg(
            F.min(when(col("unit") == 0, col("licence"))).alias("licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
    )
    return join_findings(docs, findings).select(
        col("key.id").alias("doc_id"),
        "licence",
        coalesce("licences", array()).alias("licences"),
    )


def _strip_boilerplate(text: Column) -> Column:
    """Normalise case, line endings and ampersands, then strip copyright lines and list numbers."""
    lines = replace(lower(text), lit("\r\n"), lit("\n"))
    lines = replace(lines, lit("&"), lit("and"))
    return regexp_replace(
        lines, f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN}", ""
    )


def _hash_normalized_text(lines: Column) -> Column:
    """Return the SHA-256 digest after removing non-alphanumerics and normalising spellings."""

    def replace_spelling(text: Column, pair: tuple[str, str]) -> Column:
        return replace(text, *(lit(spelling.replace(" ", "")) for spelling in pair))

    alphanumerics = regexp_replace(replace(lines, lit(" ")), r"[^\p{L}\p{N}]+", "")
    return unhex(
        sha2(reduce(replace_spelling, EQUIVALENT_SPELLINGS.items(), alphanumerics), 256)
    )
