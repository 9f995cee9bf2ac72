"""Tokenize texts into templates with typed placeholders for numbers, names and units.

Word types are context-independent, so a passage yields the same template wherever it appears.
"""

from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import Ragged, to_numpy
from tillroll.llm.words import hash_strings, split_terms

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()

# Singular units of length, mass, volume, time and currency, followed by symbols and abbreviations.
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee degree
""".split()
_UNIT_SYMBOLS = """
    inch inches foot feet yen percent mm cm m km ft yd mi mg g kg oz lb lbs ml l mph kph sec min hr
    hrs $ € £ ¥ ₹ % °
""".split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS]

# Common sentence-initial English words, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all also an and answer are as assume at because before both but by calculate can
    compute determine did do does during each every explain find first for from given he her his
    how i if in is it its last later let my next no not now of on or our question she since so solve
    some suppose that the their then there these they this those to today was we were what when
    where which while who why with write yesterday you your
""".split()


class SlotType(IntEnum):
    """The type of a template token."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class Tokens(NamedTuple):
    """A tokenized batch of texts. All arrays have one entry per token."""

    shapes: Ragged
    """Hash of the lowercased word, or of the placeholder that replaces it."""
    slots: np.ndarray
    values: np.ndarray
    """Hash of the token's text before placeholder substitution."""
    first_terms: np.ndarray
    """Index of the token's first term in the batch, plus an end offset for the last token."""


def tokenize_texts(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the verbatim and template tokens of `texts`, ignoring punctuation and whitespace.

    A name is a capitalised word that is not a number, unit or common sentence opener. Consecutive
    placeholders of the same type, such as `Mary Ann` or `twenty five`, are merged into one token.
    """
    vocabulary, (codes, offsets) = split_terms(texts)
    lowercased = pc.utf8_lower(vocabulary)
    initials = pc.utf8_slice_codeunits(vocabulary, 0, 1)

    def is_in(words: list[str]) -> np.ndarray:
        return to_numpy(pc.is_in(lowercased, pa.array(words)))

    masks = {
        SlotType.NUMBER: to_numpy(pc.utf8_is_numeric(initials)) | is_in(NUMBER_WORDS),
        SlotType.UNIT: is_in(UNITS),
        SlotType.NAME: to_numpy(pc.utf8_is_upper(initials)) & ~is_in(SENTENCE_OPENERS),
    }
    slots = np.select(list(masks.values()), list(masks), SlotType.WORD).astype(np.int8)[
        codes
    ]
    hashes = hash_strings(lowercased)[codes]
    term_offsets = np.arange(len(codes) + 1)
    verbatim = Tokens(
        Ragged(hashes, offsets), np.zeros_like(slots), hashes, term_offsets
    )

    is_token_start = np.ones(len(term_offsets), bool)
    is_token_start[1:-1] = (slots[1:] == SlotType.WORD) | (slots[1:] != slots[:-1])
    is_token_start[offsets] = True
    starts = np.flatnonzero(is_token_start)
    slots = slots[starts[:-1]]
    hashes = np.add.reduceat(hashes, starts[:-1])
    # Invert the word hashes so that template windows do not collide with verbatim windows.
    shapes = np.where(slots == SlotType.WORD, ~hashes, slots.astype(np.uint64))
    return verbatim, Tokens(
        Ragged(shapes, np.searchsorted(starts, offsets)), slots, hashes, starts
    )
