"""Word and n-gram hashing for batches of texts. Each distinct word is hashed once per batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimroles.llm.workers import sizes_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the offsets of each text.

    Words are delimited by ASCII whitespace: space, tab, and line and page breaks.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    return (
        word_lists.flatten().filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array, stem_chars: int | None = None) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words, in order. Hashes are stable across processes.

    If ``stem_chars`` is set, words are truncated to that many characters before hashing.
    """
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    vocabulary = words.dictionary
    if stem_chars is not None:
        vocabulary = pc.utf8_slice_codeunits(vocabulary, 0, stem_chars)
    vocabulary = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    return [hashes[start:end] for start, end in zip(offsets, offsets[1:])]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram of a text, given its ``word_hashes``."""
    ngrams = hashes[: max(len(hashes) - n + 1, 0)]
    for position in range(1, n):
        ngrams = scramble(ngrams) + hashes[position : position + len(ngrams)]
    return scramble(ngrams)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``numpy.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
