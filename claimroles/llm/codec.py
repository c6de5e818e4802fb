"""Vectorized byte-pair encoding (BPE) and decoding for batches of texts.

A merge puts two adjacent bytes inside one token. If a byte pair occurs in no token of the
vocabulary, no merge can cross it, so a word can be split there without changing its encoding. The
resulting fragments are merged independently and their IDs concatenated. Because fragments are
short, even in scripts without spaces, the next merge of all fragments of the same length can be
applied in a single array operation.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from claimroles.llm.pretokens import Splitter
from claimroles.llm.tokenizer_files import TokenizerFile
from claimroles.llm.workers import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    slices_by_size,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_POSITION_BITS = 6
_MAX_VECTORIZED_LENGTH = 1 << _POSITION_BITS
_REMOVED = -1
_PASSAGE_CHARS = 1 << 18
_END_OF_WORD = re.compile(r"\S(?=[ \n])")

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)).difference(_VISIBLE_BYTES)))
}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@lru_cache(maxsize=8)
def is_supported(tokenizer: TokenizerFile) -> bool:
    """Whether a file holds a plain byte-level BPE vocabulary with a known way to split words."""
    if tokenizer.library != "tokenizers":
        return False
    config = json.loads(tokenizer.content)
    model = config["model"]
    added_tokens = config["added_tokens"]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    return (
        model["type"] == "BPE"
        and Splitter.of(config) is not None
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        and all(
            symbol + suffix in model["vocab"]
            for symbol in _BYTE_OF_SYMBOL
            for suffix in suffixes
        )
    )


def get_max_token_id(tokenizer: TokenizerFile) -> int:
    """Return the highest token ID of a supported tokenizer without building its lookup tables."""
    config = json.loads(tokenizer.content)
    added_ids = [token["id"] for token in config["added_tokens"]]
    return max([*config["model"]["vocab"].values(), *added_ids])


class Codec:
    """BPE encoder and decoder for a tokenizer that passes ``is_supported``."""

    def __init__(self, tokenizer: TokenizerFile):
        config = json.loads(tokenizer.content)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._splitter = Splitter.of(config)

        symbols = sorted(_BYTE_OF_SYMBOL, key=_BYTE_OF_SYMBOL.get)
        self._inner_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self._final_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in symbols], np.int32
        )
        byte_pairs = chain.from_iterable(
            pairwise(_token_to_bytes(token.removesuffix(word_suffix)))
            for token in vocab
        )
        self._joinable = np.zeros((0x100, 0x100), bool)
        for pair in set(byte_pairs):
            self._joinable[pair] = True

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], dtype=np.int64
        )
        self._pair_ranks = np.array([*self._ranks.values(), len(merges)], np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._separator, to_bytes = (
            (b"", _token_to_bytes) if config["decoder"] else (b" ", str.encode)
        )
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._special).items()
        }
        self._unknown = max(bytes_by_id) + 1
        self._spellings = pa.array(
            map(bytes_by_id.get, range(self._unknown + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the texts, and the offsets that delimit each text."""
        chunks_by_text = list(map(_split_into_chunks, texts.to_pylist()))
        chunks = list(chain.from_iterable(chunks_by_text))
        batch_slices = slices_by_size(list(map(len, chunks)))
        ids, counts = zip(
            *(
                self._encode_passages(chunks[batch_slice])
                for batch_slice in batch_slices
            )
        )
        text_offsets = sizes_to_offsets(list(map(len, chunks_by_text)))
        return (
            np.concatenate(ids),
            sizes_to_offsets(np.concatenate(counts))[text_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the IDs between each pair of consecutive offsets into one string."""
        tokens = self._spellings.take(np.minimum(ids, self._unknown))
        if tokens.null_count:
            valid_indices = np.flatnonzero(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = np.searchsorted(valid_indices, offsets)
        separator = pa.scalar(self._separator, pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragment_bounds(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets plus every offset between two bytes that no token joins."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_passages(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the chunks, and the token count of each chunk."""
        parts_by_chunk = [self._at_special.split(chunk) for chunk in chunks]
        words = self._splitter.split(
            [segment for parts in parts_by_chunk for segment in parts[::2]]
        )
        word_ids = to_binary_array(*self._encode_words(words.data, words.ends))
        data, word_offsets = to_byte_buffer(word_ids.take(words.codes))
        ids = data.view(TOKEN_ID_DTYPE)
        segment_offsets = word_offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize

        n_special = np.array([len(parts) // 2 for parts in parts_by_chunk], np.int64)
        chunk_offsets = sizes_to_offsets(n_special + 1)
        if special_ids := [
            self._special[token] for parts in parts_by_chunk for token in parts[1::2]
        ]:
            ids = np.insert(ids, np.delete(segment_offsets, chunk_offsets), special_ids)
        return ids, np.diff(segment_offsets[chunk_offsets]) + n_special

    def _encode_words(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the words, and the offsets that delimit each word.

        Each fragment's tokens are written at its start offset, which keeps them in order.
        """
        symbols = self._inner_ids.take(data)
        last_byte_indices = word_offsets[word_offsets > 0] - 1
        symbols[last_byte_indices] = self._final_ids[data[last_byte_indices]]
        fragment_offsets = self.fragment_bounds(data, word_offsets)
        starts = fragment_offsets[:-1]
        lengths = np.diff(fragment_offsets)

        tokens = np.full(len(data), _REMOVED, np.int32)
        for finished_starts, ids in self._merge_in_step(symbols, starts, lengths):
            tokens[finished_starts + np.arange(len(ids))[:, None]] = ids
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            ids = self._merge_long(symbols[start : start + length].tolist())
            tokens[start : start + len(ids)] = ids
        is_token = tokens != _REMOVED
        return (
            tokens[is_token].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(is_token)[word_offsets],
        )

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets of fully merged short fragments, and their IDs (one column each).

        Every fragment of the current length merges its lowest-ranked pair, the leftmost on a tie,
        and is then batched with the fragments that are one symbol shorter.
        """
        max_length = min(lengths.max(initial=1), _MAX_VECTORIZED_LENGTH)
        ids, ranks = np.empty((max_length, 0), np.int32), np.empty(
            (max_length - 1, 0), np.int32
        )
        active_starts = starts[:0]
        for length in range(max_length, 0, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_starts = starts[lengths == length]
            new_ids = symbols[new_starts + positions]
            active_starts, ids = np.concatenate([active_starts, new_starts]), np.hstack(
                [ids, new_ids]
            )
            ranks = np.hstack([ranks, self._rank(new_ids[:-1], new_ids[1:])])

            no_merge = len(self._merged) << _POSITION_BITS
            best = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=no_merge
            )
            can_merge = best < no_merge
            yield active_starts[~can_merge], ids.compress(~can_merge, axis=1)
            active_starts, ids, ranks, best = (
                array.compress(can_merge, -1)
                for array in (active_starts, ids, ranks, best)
            )

            merge_pos = best & (_MAX_VECTORIZED_LENGTH - 1)
            columns = np.arange(len(active_starts))
            ids = ids[1:] + (positions[:-1] < merge_pos) * (ids[:-1] - ids[1:])
            ranks = ranks[1:] + (positions[:-2] < merge_pos) * (ranks[:-1] - ranks[1:])
            ids[merge_pos, columns] = self._merged[best >> _POSITION_BITS]
            for left in (merge_pos - 1, merge_pos):
                in_bounds = np.flatnonzero((left >= 0) & (left < length - 2))
                flat_index = (
                    left[in_bounds].astype(np.intp) * len(active_starts) + in_bounds
                )
                ranks.put(
                    flat_index,
                    self._rank(
                        ids.take(flat_index), ids.take(flat_index + len(active_starts))
                    ),
                )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if the pair has no merge."""
        pair_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return self._pair_ranks[pair_indices].reshape(left.shape)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long fragment, such as a horizontal rule, with a heap to avoid many passes."""
        ids = [_REMOVED, *symbols, _REMOVED]
        get_rank = self._ranks.get
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))
        ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = sorted((rank, left) for left, rank in ranks if rank is not None)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = int(self._merged[rank]), _REMOVED
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for start in (prev_index[left], left):
                if (rank := get_rank((ids[start], ids[next_index[start]]))) is not None:
                    heapq.heappush(heap, (rank, start))
        return [token_id for token_id in ids if token_id != _REMOVED]


@lru_cache(maxsize=1)
def load_codec(tokenizer: TokenizerFile) -> Codec:
    """Return the tokenizer's codec, cached per worker and reused across tasks."""
    return Codec(tokenizer)


def _split_into_chunks(text: str) -> list[str]:
    """Split a long text where whitespace follows a word, to bound memory use."""
    split_points = [0]
    while word_end := _END_OF_WORD.search(text, split_points[-1] + _PASSAGE_CHARS):
        split_points.append(word_end.end())
    return [text[start:end] for start, end in pairwise([*split_points, len(text)])]


def _token_to_bytes(token: str) -> bytes:
    """Return the raw bytes that a token represents."""
    if all(symbol in _BYTE_OF_SYMBOL for symbol in token):
        return bytes(map(_BYTE_OF_SYMBOL.get, token))
    return token.encode()
