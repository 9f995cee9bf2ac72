"""Score toxicity with a classifier trained on confirmed toxic documents and unlabelled text.

Word prefixes are used as additional features. This pools the evidence from inflected forms that are
individually too rare to learn from, in any language that inflects with suffixes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, lit, pmod, struct, xxhash64

from tillroll.llm.arrays import (
    Batches,
    Ragged,
    lengths_to_offsets,
    binary_to_ragged,
    slice_text_batches,
    to_numpy,
)
from tillroll.llm.documents import select_id_and_text, sanitize_text
from tillroll.llm.pu_learning import LinearModel, fit_non_negative_pu
from tillroll.llm.words import split_terms
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage

DEFAULT_THRESHOLD = 0.3

# Feature selection thresholds: a word's estimated precision (the toxic fraction of the documents
# that contain it) and its log-likelihood ratio against an uninformative word.
_MIN_PRECISION = 0.5
_MIN_EVIDENCE = 5.0
_CANDIDATES_PER_FEATURE = 16
_STEM_LETTERS = range(4, 9)
_HASHED_POSITIONS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over discriminative words, indexed by the sorted hashes in `words`."""

    words: np.ndarray
    classifier: LinearModel

    def score(
        self, docs_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if `score` >= `threshold`).

        The score depends only on the set of lowercased words in the full text. Null or empty text
        scores the same as any text with no discriminative words. No shuffle is required.
        """
        scored_df = self._scored(select_id_and_text(docs_df))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        scored_df = self._scored(
            docs_df.select(struct("*").alias("row"), sanitize_text())
        )
        return scored_df.filter(col("score") < threshold).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        """Replace the `text` column with its `score`."""
        word_hashes = self.words
        classifier = self.classifier

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            scores = [
                classifier.scores(_extract_features(batch["text"], word_hashes))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return df.withColumn("score", score("text")).drop("text")


def fit_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    held_out: Column | None = None,
    max_positives: int = 20_000,
    max_unlabelled: int = 400_000,
    max_features: int = 2**14,
) -> ToxicityModel:
    """Fit a toxicity classifier using positive-unlabelled (PU) learning.

    Documents with any `toxic` = 1 row in `labels` are positives; all documents count as unlabelled.

    `prior` is the fraction of toxic documents in the corpus. It defaults to the toxic fraction of
    documents with a non-null label, which suits randomly sampled labels. Negative labels are used
    only for this estimate.

    Document frequencies are computed over all documents. The classifier is fitted on at most
    `max_positives` and `max_unlabelled` examples, sampled by hash, using the `max_features` most
    discriminative words. With no positive examples, every score equals the prior.

    `held_out` is a predicate on `doc_id`. Matching documents contribute neither labels nor training
    examples, so they can be used to evaluate the model.
    """
    is_train = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    train_labels = (
        labels.filter(is_train).dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    )
    train_labels = train_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    if prior is None:
        prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")

    texts_df = select_id_and_text(docs_df)
    positive_ids_df = train_labels.filter(col("toxic") == 1).select("doc_id")
    positive_ids_df = positive_ids_df.join(
        texts_df.select("doc_id").distinct(), "doc_id"
    )
    sampled_ids_df = stage(
        positive_ids_df.orderBy(xxhash64("doc_id")).limit(max_positives)
    )
    positives_df = stage(
        texts_df.join(broadcast_if_small(sampled_ids_df), "doc_id").distinct()
    )

    word_hashes = _select_discriminative_words(
        positives_df, texts_df, prior, max_features
    )
    positive_features = _sample_features(positives_df, word_hashes, max_positives)
    unlabelled_features = _sample_features(
        texts_df.filter(is_train), word_hashes, max_unlabelled
    )
    return ToxicityModel(
        word_hashes,
        fit_non_negative_pu(
            positive_features, unlabelled_features, prior, len(word_hashes)
        ),
    )


def _select_discriminative_words(
    positives_df: DataFrame, texts_df: DataFrame, prior: float, max_features: int
) -> np.ndarray:
    """Return sorted hashes of the words most significantly overrepresented in toxic documents."""

    def count_docs_per_word(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes, codes = _hash_words(batch["text"])
            doc_words = codes.expand(hashes).distinct()
            yield pa.record_batch(
                [*np.unique(doc_words.values, return_counts=True)], ["word", "n"]
            )

    frequent_words_df = (
        positives_df.select("text")
        .mapInArrow(count_docs_per_word, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 1)
        .orderBy(desc("n"), "word")
        .limit(max_features * _CANDIDATES_PER_FEATURE)
    )
    candidates, observed = map(
        to_numpy, frequent_words_df.toArrow().sort_by("word").columns
    )
    expected = (
        _compute_document_frequencies(texts_df, candidates) * positives_df.count()
    )
    llr = observed * np.log(observed / expected) - (observed - expected)
    is_discriminative = (prior * observed / expected >= _MIN_PRECISION) & (
        observed > expected
    )
    eligible = np.flatnonzero(is_discriminative & (llr >= _MIN_EVIDENCE))
    return np.sort(
        candidates[eligible[np.argsort(-llr[eligible], kind="stable")[:max_features]]]
    )


def _compute_document_frequencies(
    texts_df: DataFrame, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the fraction of documents that contain each word."""

    def count_docs_per_word(batches: Batches) -> Batches:
        # The extra counter at the end holds the total document count.
        counts = np.zeros(len(word_hashes) + 1, np.int64)
        for batch in slice_text_batches(batches):
            counts[:-1] += np.bincount(
                _extract_features(batch["text"], word_hashes).values,
                None,
                len(word_hashes),
            )
            counts[-1] += len(batch)
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_docs_per_word, "word long, n long"
    )
    indices, totals = map(
        to_numpy, partial_counts_df.groupBy("word").sum("n").toArrow().columns
    )
    counts = np.bincount(indices, totals, len(word_hashes) + 1)
    return counts[:-1] / max(counts[-1], 1)


def _sample_features(
    texts_df: DataFrame, word_hashes: np.ndarray, limit: int
) -> Ragged:
    """Collect the features of all documents, sampling up to `limit` of them if there are more."""

    def featurize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            features = _extract_features(batch["text"], word_hashes).to_arrow()
            yield pa.record_batch({"draw": batch["draw"], "features": features})

    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53
    sampled_df = texts_df.select(sample_key.alias("draw"), "text").filter(
        col("draw") * texts_df.count() < limit
    )
    features_df = sampled_df.mapInArrow(featurize, "draw double, features array<int>")
    return Ragged.from_arrow(
        features_df.orderBy("draw").limit(limit).toArrow()["features"]
    )


def _extract_features(texts: pa.Array, word_hashes: np.ndarray) -> Ragged:
    """Return the distinct features of each text as indices into `word_hashes`."""
    hashes, codes = _hash_words(texts)
    indices = to_numpy(pc.index_in(hashes.values, pa.array(word_hashes)).fill_null(-1))
    return codes.expand(Ragged(indices, hashes.bounds).keep(indices >= 0)).distinct()


def _hash_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the hashes of each distinct word and its prefixes, and the word codes of each text.

    Uses additive tabulation hashing: a hash is the sum of one random value per (position, byte)
    pair, so a single cumulative sum yields all hashes.
    """
    vocabulary, codes = split_terms(texts)
    data, offsets = binary_to_ragged(pc.utf8_lower(vocabulary))
    positions = (
        np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
    ) % _HASHED_POSITIONS
    lookup = np.random.RandomState(0).randint(
        2**63, size=_HASHED_POSITIONS * 256, dtype=np.int64
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    prefix_sums = lengths_to_offsets(lookup[positions * 256 + data])[char_offsets]

    word_starts = np.searchsorted(char_offsets, offsets)
    is_longer = np.diff(word_starts)[:, None] > [0, *_STEM_LETTERS]
    ends = np.column_stack([word_starts[1:], word_starts[:-1, None] + _STEM_LETTERS])
    hashes = prefix_sums.take(ends, mode="clip") - prefix_sums[word_starts[:-1], None]
    # Invert whole-word hashes so that a word does not collide with an identical prefix.
    hashes[:, 0] = ~hashes[:, 0]
    return Ragged(hashes[is_longer], lengths_to_offsets(is_longer.sum(axis=1))), codes
