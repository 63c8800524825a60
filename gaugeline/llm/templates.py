"""Tokenise texts both literally and as templates with typed placeholders for numbers, units and names.

A token is a word, a number, a unit sign, or one character of a script without spaces. Case, punctuation and
whitespace are ignored. "Mary Ann buys 2.5 kg" and "Tom buys twenty-one pounds" both become NAME buys NUMBER UNIT.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from gaugeline.llm.characters import CharacterBuffer, SpanHasher, Stretch, lower_point
from gaugeline.llm.tasks import offsets

GAP, LETTER, DIGIT, SIGN, IDEOGRAPH = range(5)
WORDING, NUMBER, UNIT, NAME = range(4)

# English number words, units of measure, and function words, which are not names even at the start of a sentence.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half""".split()
UNIT_SIGNS = "%‰°"
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg lb lbs oz ml l ms sec min h hr hrs mph kph kw kwh hz usd eur gbp".split()
UNIT_NOUNS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne pound ounce milliliter millilitre liter litre gallon pint cup
    second minute hour day week month year dollar euro cent degree watt volt joule calorie""".split()
IRREGULAR_UNITS = "inch inches foot feet percent yen celsius fahrenheit kelvin".split()
FUNCTION_WORDS = """a an the this that these those each every all some any no i you he she it we they his her its their
    my your our what which who whom whose how why when where if then and or but so as at by for from in into of on to
    with after before while there is are was were do does did has have had can could will would should not""".split()
WORD_TYPES = {
    **dict.fromkeys(FUNCTION_WORDS, WORDING),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [
            *UNIT_SYMBOLS,
            *UNIT_NOUNS,
            *(f"{noun}s" for noun in UNIT_NOUNS),
            *IRREGULAR_UNITS,
        ],
        UNIT,
    ),
}


class Tokens(NamedTuple):
    """Parallel arrays of each token's span in the concatenated texts, source text index, type and content hash."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    types: np.ndarray
    values: np.ndarray

    def windows(
        self, widths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start indices and hashes of all token windows that lie within a single text."""
        hasher = SpanHasher(np.where(self.types != WORDING, self.types, self.values))
        for width in widths:
            num_windows = max(len(self.types) - width + 1, 0)
            window_starts = np.flatnonzero(
                self.owners[:num_windows] == self.owners[width - 1 :]
            )
            yield width, window_starts, hasher.of(window_starts, window_starts + width)


def tokenise(characters: CharacterBuffer) -> tuple[Tokens, Tokens]:
    """Return the literal tokens, which have no placeholders, and the template tokens."""
    char_classes = _classify_characters(characters)
    boundaries = (
        np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == IDEOGRAPH)
        )
        + 1
    )
    start_indices = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    hasher = SpanHasher(characters.mapped(lower_point, np.uint32))
    literal = Tokens(
        starts,
        ends,
        characters.owners(starts),
        np.zeros(len(starts), np.uint8),
        hasher.of(starts, ends),
    )

    types = _classify_tokens(characters, literal, char_classes[starts])
    same_type = np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != WORDING))
    gaps = ends[same_type]
    mergeable = same_type[
        (starts[same_type + 1] == gaps + 1)
        & np.isin(characters.points[gaps], list(b" -"))
    ]
    starts = np.delete(starts, mergeable + 1)
    ends = np.delete(ends, mergeable)
    text_indices = np.delete(literal.owners, mergeable + 1)
    types = np.delete(types, mergeable + 1)
    return literal, Tokens(starts, ends, text_indices, types, hasher.of(starts, ends))


def tokenise_chunks(characters: CharacterBuffer, overlap: int) -> Iterator[Tokens]:
    """Apply `tokenise` in overlapping chunks. Every window of up to `overlap` tokens fits in at least one chunk."""
    chunk = Stretch(characters)
    while True:
        literal, template = tokenise(chunk)
        for tokens in (literal, template):
            yield tokens._replace(
                starts=tokens.starts + chunk.shift, ends=tokens.ends + chunk.shift
            )
        if chunk.is_last:
            return
        overlap_starts = template.starts[-overlap:] + chunk.shift
        chunk = Stretch(
            characters, int(overlap_starts.min(initial=chunk.end)), chunk.end
        )


def _classify_characters(characters: CharacterBuffer) -> np.ndarray:
    """Return each character's class, treating a period or comma between digits as part of the number."""
    char_classes = characters.mapped(_classify_character, np.uint8)
    between_digits = (
        np.flatnonzero((char_classes[:-2] == DIGIT) & (char_classes[2:] == DIGIT)) + 1
    )
    char_classes[
        between_digits[np.isin(characters.points[between_digits], list(b".,"))]
    ] = DIGIT
    return char_classes


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in UNIT_SIGNS:
        return SIGN
    if category[0] in "LM":
        return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else LETTER
    return DIGIT if category[0] == "N" else GAP


def _classify_tokens(
    characters: CharacterBuffer, tokens: Tokens, char_classes: np.ndarray
) -> np.ndarray:
    """Return each token's type. A name is a word that starts with a single capital and is not in `WORD_TYPES`."""
    is_upper = characters.mapped(str.isupper, bool)
    is_capitalised = is_upper[tokens.starts] & ~is_upper[tokens.starts + 1]
    types = np.select(
        [char_classes == DIGIT, char_classes == SIGN, is_capitalised],
        [NUMBER, UNIT, NAME],
        WORDING,
    ).astype(np.uint8)
    lexicon = CharacterBuffer(list(WORD_TYPES))
    hashes = SpanHasher(lexicon.points.astype(np.uint64)).of(
        lexicon.text_starts[:-1], lexicon.text_starts[1:] - 1
    )
    indices = pd.Index(hashes).get_indexer(tokens.values)
    types[indices >= 0] = np.array(list(WORD_TYPES.values()))[indices[indices >= 0]]
    return types
