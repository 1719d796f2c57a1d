"""A common interface for `tokenizers` (.json) and `sentencepiece` (.model) vocabulary files.

Texts are encoded without adding BOS, EOS or other special tokens, and without truncation or padding.
Special token strings within a text follow the library's default behavior.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from logfold.llm.batches import slice_by_bytes, lengths_to_offsets

_WORDS_PER_CALL = 64
# An encoder stops caching new words at this size. The frequent words are already cached by then.
_MAX_CACHE_BYTES = 12 * 1024**2
# The libraries allocate an object per token, so keep each call small.
_BYTES_PER_CALL = 64 * 1024


class TokenIds(NamedTuple):
    """The concatenated token ids of a batch of texts, and the token count of each text."""

    ids: np.ndarray
    counts: np.ndarray


class TokenBoundary(NamedTuple):
    """A boundary between two tokens: its code point offset, the number of preceding tokens, and the adjacent ids."""

    offset: int
    tokens_before: int
    left_id: int
    right_id: int


class Encoder:
    """Base class for tokenizers loaded from a vocabulary."""

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode complete texts into token ids. A null text produces no tokens."""
        texts = texts.fill_null("")
        ids = [np.zeros(0, np.uint32)]
        counts = []
        for rows in slice_by_bytes(texts, _BYTES_PER_CALL):
            encoded = self._encode_each(texts[rows].to_pylist())
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts += map(len, encoded)
        return TokenIds(np.concatenate(ids), np.array(counts, np.int64))

    def stable_boundaries(
        self, text: str, offset_ranges: Sequence[range]
    ) -> tuple[int, list[list[TokenBoundary]]]:
        """Return the text's token count and, for each offset range, the boundaries that no merge can cross."""
        raise NotImplementedError

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError


def _tokens_starting_in(
    offset_range: range, offsets: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the index of the first token at each start offset in the range, excluding the text's first token."""
    first, stop = (
        bisect_left(offsets, bound, key=lambda span: span[0])
        for bound in (offset_range.start, offset_range.stop)
    )
    return [i for i in range(max(first, 1), stop) if offsets[i - 1][0] < offsets[i][0]]


class _SentencePieceEncoder(Encoder):
    """A SentencePiece encoder. A boundary is stable if no piece contains the character pair that spans it."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    @cached_property
    def _joinable_pairs(self) -> set[tuple[str, str]]:
        return {
            pair
            for token_id in range(len(self._model))
            for pair in pairwise(self._model.id_to_piece(token_id))
        }

    def _is_stable(self, left_id: int, right_id: int) -> bool:
        model = self._model
        if any(
            model.is_byte(token_id) or model.is_unknown(token_id)
            for token_id in (left_id, right_id)
        ):
            return True
        return (
            model.id_to_piece(left_id)[-1],
            model.id_to_piece(right_id)[0],
        ) not in self._joinable_pairs

    def stable_boundaries(
        self, text: str, offset_ranges: Sequence[range]
    ) -> tuple[int, list[list[TokenBoundary]]]:
        encoded = self._model.encode_as_offset_mapping(text)
        ids, offsets = encoded["ids"], encoded["offsets"]

        def find_boundaries(offset_range: range) -> list[TokenBoundary]:
            stable = (
                i
                for i in _tokens_starting_in(offset_range, offsets)
                if self._is_stable(ids[i - 1], ids[i])
            )
            return [TokenBoundary(offsets[i][0], i, ids[i - 1], ids[i]) for i in stable]

        return len(ids), [
            find_boundaries(offset_range) for offset_range in offset_ranges
        ]


class _HuggingFaceEncoder(Encoder):
    """An encoder for a `tokenizers` model, which merges only within pre-tokenized words.

    A boundary is stable if it starts a word and touches neither the first nor the last word, which may be truncated.
    """

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def stable_boundaries(
        self, text: str, offset_ranges: Sequence[range]
    ) -> tuple[int, list[list[TokenBoundary]]]:
        encoded = self._model.encode(text, add_special_tokens=False)
        ids = encoded.ids
        offsets = encoded.offsets
        word_ids = encoded.word_ids

        def find_boundaries(offset_range: range) -> list[TokenBoundary]:
            candidates = _tokens_starting_in(offset_range, offsets)
            stable = (
                i
                for i in candidates
                if word_ids[0] < word_ids[i - 1] < word_ids[i] < word_ids[-1]
            )
            return [TokenBoundary(offsets[i][0], i, ids[i - 1], ids[i]) for i in stable]

        return len(ids), [
            find_boundaries(offset_range) for offset_range in offset_ranges
        ]


def _to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a known non-whitespace character, with an extra entry for the end."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    mask = np.zeros(len(data) + 1, bool)
    # Printable ASCII, or the lead byte of U+00C0 to U+07FF.
    mask[spaces] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    return mask


class _ByteLevelEncoder(_HuggingFaceEncoder):
    """A plain byte-level BPE encoder. No token spans a word and the next space, so encodings are cached per word."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    @staticmethod
    def fits(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (config.get("normalizer") or pre_tokenizer["add_prefix_space"])
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in config["added_tokens"]
            )
            and all(
                symbol in model["vocab"]
                for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._model.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._model.get_added_tokens_decoder().items():
            lengths[token_id] = len(added_token.content.encode())
        return lengths

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words that can be safely concatenated are encoded together."""
        data, offsets = _to_utf8_buffers(words)
        is_batch_start = ~_word_start_mask(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(_from_utf8_buffers(data, offsets[is_batch_start]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding only cache misses. `words` must be distinct."""
        indices = pc.index_in(words, self._known_words)
        is_new = indices.is_null().to_numpy(False)
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        indices = np.where(
            is_new, len(self._known_words) + np.cumsum(is_new) - 1, indices.fill_null(0)
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def encode(self, texts: pa.Array) -> TokenIds:
        data, text_offsets = _to_utf8_buffers(texts.fill_null(""))
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _from_utf8_buffers(data, word_offsets).dictionary_encode()
        encoded_words = self._recall_or_encode(words.dictionary).take(words.indices)
        text_starts = encoded_words.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return TokenIds(encoded_words.values.to_numpy(), np.diff(text_starts))


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file. They are sent to the executors, so only the driver needs the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, file: str, directory: str | None = None) -> Vocabulary:
        """Read a file by absolute path, or by name from `directory`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{file} is neither a tokenizers (.json) nor a sentencepiece (.model) file."
            )
        return cls(path.suffix, path.read_bytes())

    def load(self) -> Encoder:
        """Create an encoder for use within a single task."""
        if self.suffix == ".model":
            return _SentencePieceEncoder(self.content)
        encoder_cls = (
            _ByteLevelEncoder
            if _ByteLevelEncoder.fits(json.loads(self.content))
            else _HuggingFaceEncoder
        )
        return encoder_cls(self.content)
