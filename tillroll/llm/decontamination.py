"""Detect benchmark items in a corpus, including variants with different numbers, names or units."""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillroll.llm.arrays import Batches, Ragged, slice_text_batches, to_numpy
from tillroll.llm.documents import (
    KEY_TYPE,
    select_key_and_text,
    build_row_key,
    sanitize_text,
    join_findings,
)
from tillroll.llm.templates import SlotType, tokenize_texts
from tillroll.llm.words import hash_windows
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import stage

_WINDOW_SCHEMA = (
    f"key {KEY_TYPE}, n_terms long, hash long, is_template boolean, place long, "
    "first_term long, last_term long, slots array<tinyint>, fillers array<long>"
)

# Cap the Bloom filter at 32 MB. A larger benchmark only sends more false positives to the join.
_MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_WINDOW = 64
_PROBE_SHIFTS = (0, 12, 24, 36)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """Return each document's `doc_id`, a `contaminated` flag and the matching `item_ids`.

    `benchmark` has `item_id` and `text` columns. N-grams of `window` tokens are joined by hash, both
    verbatim and as templates, ignoring punctuation. At least half of a template's tokens must be
    words, and slot substitutions must be consistent: a value repeated in the item always maps to
    the same replacement, and distinct names never map to the same name.

    A document is contaminated if its matches cover at least `min_words` words of an item, or all of
    a shorter item. `matched_words` is the maximum coverage among those items, and
    `n_reparameterised` counts the items detected only by template matching. Items shorter than a
    window must match in full. Items that are null, empty or shorter than half a window never match.
    """
    return join_findings(
        docs, _find_contaminated_documents(docs, benchmark, window, min_words)
    ).select(
        col("key.id").alias("doc_id"),
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(
            zeroifnull(name).alias(name)
            for name in ("matched_words", "n_reparameterised")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    contaminated_keys = _find_contaminated_documents(
        docs, benchmark, window, min_words
    ).select("key")
    return join_findings(docs, contaminated_keys, "left_anti").select("row.*")


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    if window < 2:
        raise ValueError("window must be at least 2")
    items = benchmark.select(
        build_row_key("item_id", "text"), sanitize_text()
    ).distinct()
    word_count = size(F.filter("slots", lambda slot: slot == SlotType.WORD.value))
    is_informative = ~col("is_template") | (2 * word_count >= window) & (
        word_count < size("slots")
    )
    benchmark_windows = stage(
        items.mapInArrow(
            partial(_extract_benchmark_windows, window=window), _WINDOW_SCHEMA
        ).filter(is_informative)
    )

    # Safe to collect: at most one row per width up to `window`.
    counts_by_width = dict(benchmark_windows.groupBy(size("slots")).count().collect())
    bloom = _build_bloom_filter(benchmark_windows, sum(counts_by_width.values()))
    extract_candidates = partial(
        _extract_document_windows, widths=sorted(counts_by_width), bloom=bloom
    )
    candidates = select_key_and_text(docs).mapInArrow(
        extract_candidates, _WINDOW_SCHEMA
    )
    candidates = stage(candidates.select("key", "hash", "place", "fillers"))

    benchmark_windows = benchmark_windows.withColumnsRenamed(
        {"key": "item", "place": "item_place", "fillers": "originals"}
    )
    matched_windows = stage(
        benchmark_windows.join(candidates.groupBy("hash").count(), "hash")
    )
    matches = salted_join(
        candidates, matched_windows, ["hash"], "count", spread_by=["key", "place"]
    )
    min_coverage = least("n_terms", lit(min_words))
    return (
        _compute_coverage(matches)
        .filter(col("covered") >= min_coverage)
        .groupBy("key")
        .agg(
            array_distinct(sort_array(collect_list("item"))["id"]).alias("item_ids"),
            F.max("covered").cast("long").alias("matched_words"),
            count_if(col("verbatim") < min_coverage).alias("n_reparameterised"),
        )
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Count the item words matched per document-item pair, in total (`covered`) and `verbatim`."""

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def is_unique_by(substitutions: Column, field: str) -> Column:
        return size(array_distinct(substitutions[field])) == size(substitutions)

    # Windows with the same relative offset form one occurrence, so item length bounds group size.
    pair_columns = ["key", "item", "n_terms"]
    offset = col("place") - col("item_place")
    occurrences = matches.groupBy(*pair_columns, "is_template", offset).agg(
        collect_union(sequence("first_term", "last_term")).alias("terms"),
        collect_union(
            F.filter(
                arrays_zip("slots", "originals", "fillers"),
                lambda substitution: substitution["slots"] != SlotType.WORD.value,
            )
        ).alias("swaps"),
    )
    name_substitutions = F.filter(
        "swaps", lambda substitution: substitution["slots"] == SlotType.NAME.value
    )
    return (
        occurrences.filter(
            is_unique_by(col("swaps"), "originals")
            & is_unique_by(name_substitutions, "fillers")
        )
        .groupBy(*pair_columns)
        .agg(
            size(collect_union(col("terms"))).alias("covered"),
            size(collect_union(when(~col("is_template"), col("terms")))).alias(
                "verbatim"
            ),
        )
    )


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> Broadcast:
    """Broadcast a Bloom filter of the benchmark window hashes, packed into 64-bit words."""
    num_bits = min(
        _FILTER_BITS_PER_WINDOW << num_windows.bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    word_indices, words = (
        windows.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[to_numpy(word_indices)] = to_numpy(words)
    return windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _extract_benchmark_windows(batches: Batches, window: int) -> Batches:
    def select_windows(windows: Ragged, width: int) -> np.ndarray:
        is_whole_item = windows.lengths() == 1
        return np.flatnonzero(is_whole_item[windows.owners()] | (width == window))

    return _extract_windows(batches, range(-(-window // 2), window + 1), select_windows)


def _extract_document_windows(
    batches: Batches, widths: list[int], bloom: Broadcast
) -> Batches:
    def select_windows(windows: Ragged, width: int) -> np.ndarray:
        bitmap = bloom.value
        hashes = windows.values
        window_indices = np.arange(len(windows.values))
        for shift in _PROBE_SHIFTS:
            bit_indices = hashes >> shift & (len(bitmap) * 64 - 1)
            hits = np.flatnonzero(
                bitmap[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63) & 1
            )
            hashes = hashes[hits]
            window_indices = window_indices[hits]
        return window_indices

    return _extract_windows(batches, widths, select_windows)


def _extract_windows(
    batches: Batches,
    widths: Iterable[int],
    select_windows: Callable[[Ragged, int], np.ndarray],
) -> Batches:
    """Yield the verbatim and template windows of each width that pass `select_windows`."""
    for batch in slice_text_batches(batches):
        verbatim, template = tokenize_texts(batch["text"])
        for tokens in (verbatim, template):
            for width in widths:
                windows = hash_windows(tokens.shapes, width)
                window_indices = select_windows(windows, width)
                rows = np.searchsorted(windows.bounds, window_indices, "right") - 1
                positions = window_indices - windows.bounds[rows]
                starts = tokens.shapes.bounds[rows] + positions
                doc_offsets = verbatim.shapes.bounds[rows]
                token_indices = (starts[:, None] + np.arange(width)).ravel()
                bounds = np.arange(len(rows) + 1) * width
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "n_terms": verbatim.shapes.lengths()[rows],
                        "hash": windows.values[window_indices].view(np.int64),
                        "is_template": np.full(len(rows), tokens is template),
                        "place": positions,
                        "first_term": tokens.first_terms[starts] - doc_offsets,
                        "last_term": tokens.first_terms[starts + width]
                        - doc_offsets
                        - 1,
                        "slots": Ragged(tokens.slots[token_indices], bounds).to_arrow(),
                        "fillers": Ragged(
                            tokens.values[token_indices].view(np.int64), bounds
                        ).to_arrow(),
                    }
                )
