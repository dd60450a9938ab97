"""Exact token counts for a SentencePiece BPE model, with merges vectorized over all pre-tokens in a batch.

Texts are split into words, and the distinct words of a batch into pre-tokens that no merge can cross.
The symbols remaining after the merges (`merging.py`) are the tokens.
"""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from grainhouse.llm.merging import MergeTable
from grainhouse.llm.ragged import row_sums
from grainhouse.llm.texts import Texts, map_texts

_SPACE_MARKER = "▁"
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using lookup tables built from a SentencePiece model.

    `symbols` holds the id of each of the `characters`, plus a trailing -1 for unknown characters. `neighbours`
    holds `left << 32 | right` for each pair of symbols that are adjacent in some vocabulary piece.
    """

    normaliser: SentencePieceProcessor
    characters: pd.Index
    symbols: np.ndarray
    neighbours: pd.Index
    merges: MergeTable

    def count(self, text: Column) -> Column:
        """Count the tokens in the full text, excluding BOS and EOS tokens. Returns 0 for null or empty text."""
        return map_texts(
            text,
            lambda texts: pa.array(self.count_texts(texts)),
            pa.int64(),
            _SLICE_BYTES,
        )

    def count_texts(self, texts: Texts) -> np.ndarray:
        """Count the tokens in each text of a batch."""
        normalised = [
            self.normaliser.normalize(text).replace(_SPACE_MARKER.encode(), b" ")
            for text in texts
        ]
        normalised_texts = Texts.of(pa.array(normalised, pa.large_binary()))
        is_start = np.append(normalised_texts.data == ord(" "), True)
        is_start[1:] &= normalised_texts.data != ord(" ")
        is_start[normalised_texts.offsets] = True
        bounds = np.flatnonzero(is_start)
        words = Texts(normalised_texts.data, bounds).to_arrow().dictionary_encode()
        counts = np.concatenate(
            [
                np.zeros(0, np.int64),
                *map(self._count_words, Texts.of(words.dictionary).slices()),
            ]
        )
        return row_sums(
            counts[words.indices.to_numpy()],
            np.searchsorted(bounds, normalised_texts.offsets),
        )

    def _count_words(self, words: Texts) -> np.ndarray:
        """Count the tokens per word, splitting into pre-tokens between characters that are never adjacent in a piece."""
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        byte_offsets = np.append(
            np.flatnonzero(words.data >> 6 != 0b10), len(words.data)
        )
        word_starts = np.searchsorted(byte_offsets, words.offsets)
        symbols = self.symbols[self.characters.get_indexer(code_points)]

        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self.neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_start[word_starts] = True
        bounds = np.flatnonzero(is_start)
        _, token_offsets = self.merges.apply(symbols, bounds)
        # Byte fallback: an out-of-vocabulary character is its own pre-token and yields one token per byte.
        counts = np.where(
            symbols[bounds[:-1]] < 0,
            np.diff(byte_offsets[bounds]),
            np.diff(token_offsets),
        )
        return row_sums(counts, np.searchsorted(bounds, word_starts))


def load_token_counter(model_path: str | Path) -> TokenCounter:
    """Load a SentencePiece BPE model with byte fallback from a local file, which is only needed on the driver.

    Raises `ValueError` for unsupported models, such as a unigram model or one whose pieces span words.
    """
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    vocab = {
        model.id_to_piece(symbol).replace(_SPACE_MARKER, " "): symbol
        for symbol in range(model.get_piece_size())
        if not any(check(symbol) for check in reserved_checks)
    }
    characters = {
        ord(piece): symbol for piece, symbol in vocab.items() if len(piece) == 1
    }
    adjacent_pairs = {
        pair for piece in vocab for pair in pairwise(piece) if set(pair) <= vocab.keys()
    }
    _, ranks = np.unique(
        [-model.get_score(symbol) for symbol in range(model.get_piece_size())],
        return_inverse=True,
    )
    merges = {
        (vocab[piece[:split]], vocab[piece[split:]]): (ranks[symbol], symbol)
        for piece, symbol in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    counter = TokenCounter(
        normaliser=model,
        characters=pd.Index(list(characters)),
        symbols=np.array([*characters.values(), -1]),
        neighbours=pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in adjacent_pairs]
        ),
        merges=MergeTable(merges),
    )
    validation_texts = ["".join(pair) for pair in pairwise([*vocab, "\U0010fffd"])]
    if counter.count_texts(Texts.of(pa.array(validation_texts))).tolist() != list(
        map(len, model.encode(validation_texts, num_threads=1))
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and pieces within words"
        )
    return counter
