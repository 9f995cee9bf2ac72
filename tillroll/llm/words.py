"""Word tokenization and n-gram hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from tillroll.llm.arrays import (
    Ragged,
    ragged_to_binary,
    lengths_to_offsets,
    binary_to_ragged,
    to_numpy,
)

# Matches a run of letters, a number with separators, or a currency, percent or degree symbol.
_TERM_PATTERN = regex.compile(r"[\p{L}\p{M}]+|\p{N}+(?:[.,/:]\p{N}+)*|[\p{Sc}%°]")
_PUNCTUATION = ".,;:!?\"'()"

# Bytes that can start a UTF-8 whitespace character: ASCII 0x00-0x20 and four multi-byte lead bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Dictionary-encoded words of each text: `codes` are indices into a shared `vocabulary`.

    Context-independent work therefore runs only once per distinct word in a batch.
    """

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode a column containing one list of words per text."""
        encoded = pc.list_flatten(word_lists).dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists))
        return cls(encoded.dictionary, Ragged(to_numpy(encoded.indices), offsets))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    vocabulary, codes = Words.from_lists(pc.ascii_split_whitespace(texts))
    return Words(
        vocabulary, codes.keep(codes.values != pc.index(vocabulary, "").as_py())
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into words, numbers and symbols like `$`, keeping case and dropping punctuation."""
    vocabulary, codes = split_words(texts)
    trimmed = pc.ascii_trim(vocabulary, _PUNCTUATION).cast(pa.string())
    is_alpha = to_numpy(pc.utf8_is_alpha(trimmed))
    alpha_terms = pa.ListArray.from_arrays(
        np.arange(len(trimmed) + 1, dtype=np.int32), trimmed
    )
    regex_terms = pa.array(
        map(_TERM_PATTERN.findall, to_numpy(trimmed.filter(~is_alpha))),
        alpha_terms.type,
    )
    indices = np.where(
        is_alpha,
        np.arange(len(alpha_terms)),
        len(alpha_terms) + np.cumsum(~is_alpha) - 1,
    )
    terms = Words.from_lists(pa.concat_arrays([alpha_terms, regex_terms]).take(indices))
    return Words(terms.vocabulary, codes.expand(terms.codes))


def split_before_spaces(texts: pa.Array) -> Words:
    """Split texts losslessly, only before a space that is followed by non-whitespace.

    GPT-2 style pre-tokens never span such a boundary or depend on the text beyond it.
    """
    data, offsets = binary_to_ragged(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_offsets] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]
    # Do not split before a trailing space: the byte after it belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = ragged_to_binary(Ragged(data, boundaries)).dictionary_encode()
    codes = Ragged(to_numpy(encoded.indices), np.searchsorted(boundaries, offsets))
    return Words(encoded.dictionary.cast(pa.string()), codes)


def merge_pieces(pieces: pa.Array, max_pieces: int) -> pa.Array:
    """Concatenate up to `max_pieces` adjacent pieces where `split_before_spaces` would re-split."""
    data, offsets = binary_to_ragged(pieces)
    starts = offsets[:-1]
    has_second_byte = np.diff(offsets) > 1
    can_merge = np.zeros(len(offsets), bool)
    first_byte = data[starts[has_second_byte]]
    second_byte = data[starts[has_second_byte] + 1]
    can_merge[:-1][has_second_byte] = (
        first_byte == ord(" ")
    ) & ~_IS_WHITESPACE_LEAD_BYTE[second_byte]
    can_merge[::max_pieces] = False
    return ragged_to_binary(Ragged(data, offsets[~can_merge])).cast(pa.string())


def hash_pairs(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string, as an array of shape (2, n)."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, to_numpy(strings.cast(pa.large_binary())))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return hash_pairs(strings)[0]


def hash_windows(hashes: Ragged, window_size: int) -> Ragged:
    """Hash every sliding window of `window_size` values in each list of 64-bit hashes, in order."""
    values, span = hashes.values, 1
    while span < window_size:
        step = min(span, window_size - span)
        values = values[:-step] * _GOLDEN_RATIO_64 + values[step:]
        values ^= values >> 32
        values *= _MIX_MULTIPLIER
        values ^= values >> 29
        span += step
    window_counts = np.maximum(hashes.lengths() - window_size + 1, 0)
    return Ragged(
        values[window_start_mask(hashes, window_size)[: len(values)]],
        lengths_to_offsets(window_counts),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    vocabulary, codes = split_words(texts)
    lengths = codes.lengths()
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    hashes = np.insert(
        hash_strings(vocabulary)[codes.values], codes.bounds[1:].repeat(padding), 0
    )
    return hash_windows(
        Ragged(hashes, lengths_to_offsets(lengths + padding)), shingle_words
    ).distinct()


def window_start_mask(lists: Ragged, window_size: int) -> np.ndarray:
    """Return a mask of the values that start a full window of `window_size` within their list."""
    tail_lengths = np.minimum(lists.lengths(), window_size - 1)
    run_lengths = np.column_stack([lists.lengths() - tail_lengths, tail_lengths])
    return np.repeat(np.tile([True, False], len(run_lengths)), run_lengths.ravel())
