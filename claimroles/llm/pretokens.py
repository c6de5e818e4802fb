"""Normalise and pre-tokenize a batch of texts into words for byte-pair encoding.

The common split patterns only test whether characters are letters, digits or whitespace, so a
whole batch can be split with a few vectorised comparisons. Each character's class and lowercase
form are looked up once in the ``tokenizers`` library, so results follow its Unicode version.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from claimroles.llm.workers import to_binary_array, sizes_to_offsets, to_byte_buffer

_UNSEEN, _LETTER, _DIGIT, _SPACE, _OTHER = range(5)
_CHAR_CLASS_PATTERNS = {
    _LETTER: r"\p{L}",
    _DIGIT: r"\p{N}",
    _SPACE: r"\s",
    _OTHER: r"[\s\S]",
}

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The two supported preprocessing pipelines, as they appear in tokenizer files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_LOWERCASE_NORMALISER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.

    Each distinct word is stored once: word ``c`` is the UTF-8 ``data[ends[c]:ends[c + 1]]``.
    """

    data: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer that keeps case and leading spaces, unless ``folded``.

    With ``folded``, words are lowercased, whitespace is dropped and each digit is a separate word.
    """

    folded: bool

    @classmethod
    def of(cls, config: dict) -> "Splitter | None":
        """Return the splitter that matches a tokenizer config, or None if it is unsupported."""
        stages = {
            "normalizers": config["normalizer"],
            "pretokenizers": config["pre_tokenizer"],
        }
        steps = [
            step
            for key, stage in stages.items()
            if stage
            for step in stage.get(key, [stage])
        ]
        for folded, pipeline in (
            (False, _BYTE_LEVEL_STEPS),
            (True, _LOWERCASE_NORMALISER_STEPS),
        ):
            matches = (
                expected.items() <= step.items()
                for expected, step in zip(pipeline, steps)
            )
            if len(steps) == len(pipeline) and all(matches):
                return cls(folded)
        return None

    def split(self, texts: list[str]) -> EncodedWords:
        """Split the texts into dictionary-encoded words."""
        texts = list(map(_normalise_nfc, texts)) if self.folded else texts
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        classes = _get_character_table().kinds(codepoints)
        if self.folded:
            codepoints = _get_character_table().lower.take(codepoints)
            classes = _get_character_table().kinds(codepoints)

        word_offsets = np.flatnonzero(
            self._word_starts(codepoints, classes, text_offsets)
        )
        words = to_binary_array(codepoints, word_offsets).dictionary_encode()
        data, ends = to_byte_buffer(words.dictionary)
        codepoints, ends = data.view("<u4"), ends // 4
        utf8_sizes = 1 + np.searchsorted(
            np.array([0x7F, 0x7FF, 0xFFFF], "<u4"), codepoints
        )
        if self.folded:
            utf8_sizes[_get_character_table().kinds(codepoints) == _SPACE] = 0
            codepoints = codepoints[utf8_sizes > 0]
        data = np.frombuffer(
            codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        codes = words.indices.to_numpy()
        return EncodedWords(
            data,
            sizes_to_offsets(utf8_sizes)[ends],
            codes,
            np.searchsorted(word_offsets, text_offsets),
        )

    def _word_starts(
        self, codepoints: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions where a word starts, including one past the end."""
        is_text_start = np.zeros(len(codepoints) + 1, bool)
        is_text_start[text_offsets] = True
        starts = is_text_start.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]

        last_spaces = np.flatnonzero(
            (classes == _SPACE) & starts[1:] & ~is_text_start[1:]
        )
        apostrophes = np.flatnonzero((codepoints == ord("'")) & starts[:-1])
        starts[last_spaces] = True
        starts[last_spaces[codepoints[last_spaces] == ord(" ")] + 1] = False
        if self.folded:
            starts[:-1] |= classes == _DIGIT
        else:
            apostrophes = apostrophes[starts[apostrophes]]

        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(contraction)] = False, True
        return starts


class _CharacterTable:
    """Lazily populated per-worker cache of each character's class and lowercase form."""

    def __init__(self):
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self.lower = np.zeros(0x110000, "<u4")
        self._removers = {
            char_class: pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
        }

    def kinds(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(codepoints)
        if classes.all():
            return classes
        for codepoint in np.unique(codepoints[classes == _UNSEEN]).tolist():
            matches = (
                char_class
                for char_class, remove in self._removers.items()
                if not remove(chr(codepoint))
            )
            self._kinds[codepoint] = next(matches)
            self.lower[codepoint] = ord(
                normalizers.Lowercase().normalize_str(chr(codepoint))[0]
            )
        return self._kinds.take(codepoints)


_get_character_table = cache(_CharacterTable)


def _normalise_nfc(text: str) -> str:
    """Normalise to NFC and lowercase U+0130, the only letter that lowercases to two characters."""
    if not unicodedata.is_normalized("NFC", text):
        text = normalizers.NFC().normalize_str(text)
    return text.replace("İ", "i̇")
