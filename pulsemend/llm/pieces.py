"""Vectorised SentencePiece byte-pair encoding (BPE) and decoding for batches of texts.

The distinct words of a batch are concatenated into one symbol array. Each iteration finds every
word's best-ranked pair with a segmented minimum and merges its leftmost occurrence. The array is
then compacted, and words with no mergeable pair are removed. The token ids match those of the
sentencepiece library, which is used only to load the model file.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pulsemend.functions.values import column_named
from pulsemend.llm.arrays import (
    offsets,
    ranges,
    run_starts,
    strings_to_buffers,
    strings_from_buffers,
    make_struct_array,
)
from pulsemend.llm.frames import add_computed_columns, text_column

_SPACE_MARK = "▁"
_NO_PAIR = np.iinfo(np.int32).max
# The vectorised path takes one iteration per merge, so longer words use an equivalent heap merge.
_LONG_WORD = 256
# A model is supported if our encoding of this edge-case text matches the library's.
_PROBE_TEXT = (
    "  Unbelievably  antidisestablishmentarian ﬁne\u00a0Ａ 12,5\n\t\U00020000 thhaer "
)


def encode(documents: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of the full text without BOS or EOS tokens. Requires no shuffle.

    A null or empty text yields an empty list. Duplicate rows get identical ids.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return make_struct_array(ids=model.encode(texts))

    return add_computed_columns(
        documents, text_column(text), encode_batch, "ids array<int>"
    )


def decode(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids.

    A null or empty list yields an empty string, and control tokens are skipped. Null and
    out-of-vocabulary ids decode as the unknown token, and each invalid UTF-8 byte as U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return make_struct_array(decoded=model.decode(id_lists))

    return add_computed_columns(df, column_named(ids), decode_batch, "decoded string")


def round_trip(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Encode and then decode in one pass, adding both ``ids`` and ``decoded``."""

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return make_struct_array(ids=ids, decoded=model.decode(ids))

    return add_computed_columns(
        documents, text_column(text), round_trip_batch, "ids array<int>, decoded string"
    )


def load_model(path: str) -> PieceModel:
    """Load a local ``.model`` file. Its lookup tables (about 3 MB) are serialised with the tasks.

    It must be a BPE model with byte fallback that adds a leading space and applies no other
    normalisation.
    """
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel(processor)
    if model.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{path} is not a byte-pair model with byte fallback and no normalisation"
        )
    return model


class PieceModel:
    """A BPE vocabulary stored as lookup arrays, with the whitespace marker replaced by a space."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self._unknown = processor.unk_id()
        self._is_control = np.array(processor.is_control(ids))
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self._of_byte = np.array(processor.piece_to_id(byte_pieces), np.int32)
        self._byte_of = np.full(len(ids), -1, np.int16)
        self._byte_of[self._of_byte] = np.arange(256)
        is_text = ~(
            self._is_control | processor.is_byte(ids) | processor.is_unknown(ids)
        )
        self._opens_word = is_text & [piece.startswith(" ") for piece in pieces]
        vocabulary = {pieces[i]: i for i in ids if is_text[i]}

        surfaces = [
            piece.encode() if is_text[i] else b"" for i, piece in enumerate(pieces)
        ]
        for byte, i in enumerate(self._of_byte):
            surfaces[i] = bytes([byte])
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array([*surfaces, "\ufffd".encode()], pa.large_binary())

        char_to_id = {
            ord(piece): i for piece, i in vocabulary.items() if len(piece) == 1
        }
        self._of_character = np.full(
            min(max(char_to_id) + 2, sys.maxunicode + 1), -1, np.int32
        )
        self._of_character[list(char_to_id)] = list(char_to_id.values())

        # Two pieces merge if their concatenation is in the vocabulary. Equal scores share a rank.
        rank_by_id = np.unique(
            np.negative(processor.get_score(ids)), return_inverse=True
        )[1]
        merges = sorted(
            (vocabulary[piece[:split]] * len(ids) + vocabulary[piece[split:]], i)
            for piece, i in vocabulary.items()
            for split in range(1, len(piece))
            if piece[:split] in vocabulary and piece[split:] in vocabulary
        )
        self._size = len(ids)
        self._pairs = np.array([pair for pair, _ in merges] + [len(ids) ** 2])
        self._merged = np.array([i for _, i in merges] + [self._unknown], np.int32)
        self._ranks = rank_by_id[self._merged].astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        data, bounds = strings_to_buffers(pc.replace_substring(texts, _SPACE_MARK, " "))
        has_text = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][has_text], 32)
        bounds = bounds + offsets(has_text)

        # No piece contains a space after a non-space, so merges never cross a word boundary.
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = strings_from_buffers(data, word_bounds).dictionary_encode()

        ids_by_word = self._merge_words(*self._symbols(words.dictionary)).take(
            words.indices
        )
        text_bounds = ids_by_word.offsets.take(np.searchsorted(word_bounds, bounds))
        return pa.ListArray.from_arrays(text_bounds, ids_by_word.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        bounds = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ids = pc.list_flatten(id_lists).fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        surface_ids = ids.copy()
        surface_ids[self._stray_bytes(ids, bounds)] = self._size
        data, piece_bounds = strings_to_buffers(
            self._surfaces.take(surface_ids).view(pa.large_string())
        )

        # Strip the leading space that encoding added to each text.
        non_control = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_pos = non_control[np.searchsorted(non_control, bounds[:-1])]
        has_prefix = first_pos < bounds[1:]
        has_prefix[has_prefix] = self._opens_word[ids[first_pos[has_prefix]]]
        data = np.delete(data, piece_bounds[first_pos[has_prefix]])
        return strings_from_buffers(data, piece_bounds[bounds] - offsets(has_prefix))

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one id per character (per byte if unknown) and the number of ids per word."""
        data, bounds = strings_to_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead_byte = (data & 0xC0) != 0x80
        char_ids = self._of_character.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        keep_mask = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self._of_byte[data], char_ids)[keep_mask]
        return symbols, np.diff(offsets(keep_mask)[bounds])

    def _merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Apply BPE merges and return the list of token ids for each word."""
        starts = offsets(lengths)[:-1]
        result = symbols.copy()
        sizes = lengths.copy()
        for word in np.flatnonzero(lengths > _LONG_WORD):
            pieces = self._merge_long_word(
                symbols[starts[word] : starts[word] + lengths[word]]
            )
            result[starts[word] : starts[word] + len(pieces)], sizes[word] = (
                pieces,
                len(pieces),
            )

        words = np.flatnonzero(lengths <= _LONG_WORD)
        symbols = symbols[np.repeat(lengths <= _LONG_WORD, lengths)]
        lengths = lengths[words]
        ranks, merged = self._pair(symbols, np.roll(symbols, -1))
        while len(words):
            bounds = offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_PAIR
            # Pack the position into the low bits so that ties go to the leftmost pair.
            keys = (ranks.astype(np.int64) << 32) | np.arange(len(ranks))
            min_keys = np.minimum.reduceat(keys, bounds[:-1])
            can_merge = (min_keys >> 32) != _NO_PAIR
            keep_mask = np.repeat(can_merge, lengths)

            done = words[~can_merge]
            done_lengths = lengths[~can_merge]
            result[ranges(starts[done], done_lengths)], sizes[done] = (
                symbols[~keep_mask],
                done_lengths,
            )

            merge_pos = min_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_pos], keep_mask[merge_pos + 1] = merged[merge_pos], False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = merged[keep_mask]
            words = words[can_merge]
            lengths = lengths[can_merge] - 1
            merge_pos += offsets(lengths)[:-1] - bounds[:-1][can_merge]
            for left_pos in (merge_pos - 1, merge_pos):
                right = symbols.take(left_pos + 1, mode="wrap")
                ranks[left_pos], merged[left_pos] = self._pair(symbols[left_pos], right)
        return pa.ListArray.from_arrays(offsets(sizes), result[ranges(starts, sizes)])

    def _pair(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged symbol for each pair of symbols."""
        pairs = left.astype(np.int64) * self._size + right
        idx = self._pairs.searchsorted(pairs)
        return (
            np.where(self._pairs[idx] == pairs, self._ranks[idx], _NO_PAIR),
            self._merged[idx],
        )

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        symbols = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def push_pair(pos: int) -> None:
            if pos >= 0 and (right := symbols[next_pos[pos]]) >= 0:
                pair = symbols[pos] * self._size + right
                if self._pairs[idx := self._pairs.searchsorted(pair)] == pair:
                    rank = int(self._ranks[idx])
                    merged = int(self._merged[idx])
                    heapq.heappush(heap, (rank, pos, symbols[pos], right, merged))

        for pos in range(len(word)):
            push_pair(pos)
        while heap:
            _, pos, left, right, merged = heapq.heappop(heap)
            if symbols[pos] == left and symbols[right_pos := next_pos[pos]] == right:
                symbols[pos], symbols[right_pos] = merged, -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [symbol for symbol in symbols if symbol >= 0]

    def _stray_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the positions of byte tokens that are not part of a valid UTF-8 sequence."""
        byte_pos = np.flatnonzero(self._byte_of[ids] >= 0)
        runs = run_starts(
            byte_pos
            - np.arange(len(byte_pos))
            + np.searchsorted(bounds, byte_pos, "right")
        )
        delimited = np.insert(self._byte_of[ids[byte_pos]].astype(np.uint8), runs, 32)
        sanitised = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        is_invalid = np.frombuffer(sanitised, np.uint8) != delimited
        return byte_pos[np.delete(is_invalid, runs + np.arange(len(runs)))]
