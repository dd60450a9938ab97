"""Batch encoding of words to token ids with a tokenizer from the `tokenizers` library.

The library takes about 20 microseconds per word. Most words are *plain*: ordinary letters with
optional trailing punctuation. For byte-level vocabularies with an end-of-word suffix, plain words
use a vectorized BPE fast path (`merging.py`), provided it produces the same ids as the library
when validated across the vocabulary.
"""

import json
import string
from dataclasses import dataclass
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from grainhouse.llm.merging import MergeTable
from grainhouse.llm.ragged import iter_batch_ranges, lengths_to_offsets, take_rows
from grainhouse.llm.texts import Texts

TokenIds = tuple[np.ndarray, np.ndarray]

# Letters unaffected by Unicode normalisation, and punctuation that cannot start a contraction or special token.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øÿ", "Ая")
_LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
_PUNCTUATION = string.punctuation.translate(str.maketrans("", "", "'<["))

_BYTES_PER_CALL = 1 << 16
_VECTORIZED_BATCH_BYTES = 1 << 18

# A tokenizer is whitespace-insensitive if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE = " It's  a\ttest .\r\n\nOf 12 34\x0bwords\x0cand gaps, 's "


@dataclass(frozen=True)
class _PlainWordTables:
    """Byte-to-token-id lookups for non-final (`inside`) and word-final (`end`) bytes, plus the BPE merges."""

    inside: np.ndarray
    end: np.ndarray
    merges: MergeTable

    def encode(self, words: pa.Array) -> TokenIds:
        """Split words into letter and punctuation pre-tokens, and encode each distinct pre-token once."""
        lowercased = pc.utf8_lower(words)
        texts = Texts.of(lowercased)
        boundaries = np.repeat(texts.offsets, 2)[:-1]
        boundaries[1::2] += pc.binary_length(
            pc.ascii_rtrim(lowercased, _PUNCTUATION)
        ).to_numpy()
        pre_tokens = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        merged = _concat_token_ids(
            list(
                map(
                    self._merged,
                    Texts.of(pre_tokens.dictionary).slices(_VECTORIZED_BATCH_BYTES),
                )
            )
        )
        ids, offsets = take_rows(*merged, pre_tokens.indices.to_numpy())
        return ids, offsets[::2]

    def _merged(self, pre_tokens: Texts) -> TokenIds:
        symbols = self.inside[pre_tokens.data]
        last_indices = pre_tokens.offsets[pre_tokens.offsets > 0] - 1
        symbols[last_indices] = self.end[pre_tokens.data[last_indices]]
        ids, offsets = self.merges.apply(symbols, pre_tokens.offsets)
        return ids.astype("<u4"), offsets


class Encoder:
    """Tokenizer wrapper that encodes without truncation, padding or added special tokens.

    Attributes:
        word_by_word: Whether the tokenizer ignores whitespace, so a text can be encoded one word at a time.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        full_text_ids, per_word_ids = (
            self._by_library(pa.array(texts))[0]
            for texts in ([_WHITESPACE_PROBE], _WHITESPACE_PROBE.split())
        )
        self.word_by_word = np.array_equal(full_text_ids, per_word_ids)
        self._plain_words = self._tried_shortcut() if self.word_by_word else None

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each word or text as (values, offsets)."""
        if self._plain_words is None:
            return self._by_library(texts)
        is_plain = _is_plain_word(texts)
        parts = [
            self._plain_words.encode(texts.filter(is_plain)),
            self._by_library(texts.filter(~is_plain)),
        ]
        row_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return take_rows(*_concat_token_ids(parts), row_indices)

    def _by_library(self, texts: pa.Array) -> TokenIds:
        parts = []
        for start, end in iter_batch_ranges(Texts.of(texts).offsets, _BYTES_PER_CALL):
            # Encode one at a time, because batch encoding would start a thread per core in every task.
            batch = texts[start:end].to_pylist()
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in batch
            ]
            parts.append(
                (
                    np.fromiter(chain.from_iterable(encoded), "<u4"),
                    lengths_to_offsets(list(map(len, encoded))),
                )
            )
        return _concat_token_ids(parts)

    def _tried_shortcut(self) -> _PlainWordTables | None:
        model = json.loads(self._tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        alphabet = _build_byte_alphabet()
        if not suffix or any(
            character + ending not in vocabulary
            for character in alphabet
            for ending in ("", suffix)
        ):
            return None
        merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        }
        symbols = (
            np.array([vocabulary[character + ending] for character in alphabet])
            for ending in ("", suffix)
        )
        fast_path = _PlainWordTables(*symbols, MergeTable(merges))

        tokens = sorted(
            token.removesuffix(suffix) for token in self._tokenizer.get_vocab()
        )
        samples = pa.array(
            [
                *tokens,
                *map(
                    "".join,
                    zip(
                        cycle(_LETTERS),
                        tokens[::8],
                        cycle(_PUNCTUATION),
                        cycle(_PUNCTUATION[1:]),
                    ),
                ),
            ]
        )
        samples = samples.filter(_is_plain_word(samples))
        return (
            fast_path
            if all(
                map(
                    np.array_equal, fast_path.encode(samples), self._by_library(samples)
                )
            )
            else None
        )


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(
        pc.ascii_rtrim(words, _PUNCTUATION), f"^[{_LETTERS}]*$"
    ).to_numpy(zero_copy_only=False)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if printable, otherwise the next one above 255."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _concat_token_ids(parts: list[TokenIds]) -> TokenIds:
    ids = np.concatenate([np.zeros(0, "<u4"), *(values for values, _ in parts)])
    return ids, lengths_to_offsets(
        np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in parts)]
        )
    )
