"""SentencePiece vocabulary and text normalisation for the lattice tokenizer."""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ullage.llm.arrays import Ragged, get_string_bytes

# Maximum length of a word's lattice. Merge keys are encoded as rank * MAX_WORD_CHARS + position.
MAX_WORD_CHARS = 256

_SPACE_MARK = "▁"
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with the whitespace marker replaced by a plain space, as in normalised text.

    `pieces` maps each regular piece to its id and score, `surfaces` holds the bytes that each id
    decodes to, and `byte_ids` holds the byte fallback ids for unknown characters, if any.
    `adds_space` indicates that a space is prepended to each text, and `normalise` is set only if
    the model applies further normalisation. `encode` is the native SentencePiece encoder.
    """

    pieces: Mapping[str, tuple[int, float]]
    surfaces: Sequence[bytes]
    is_bpe: bool
    unknown_id: int = 0
    byte_ids: Sequence[int] = ()
    adds_space: bool = True
    normalise: Callable[[bytes], bytes] | None = None
    encode: Callable[[str], list[int]] | None = None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE or unigram model. User-defined symbols are not supported."""
        processor = SentencePieceProcessor(model_file=path)
        pieces, surfaces, byte_ids = {}, [], []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                pieces[piece] = piece_id, processor.get_score(piece_id)
        try:
            is_bpe = not processor.nbest_encode("a", nbest_size=1)
        except RuntimeError:
            # Only unigram models support n-best encoding.
            is_bpe = True
        adds_space = processor.normalize("a") != "a"
        normalise = (
            None if _only_marks_spaces(processor, adds_space) else processor.normalize
        )
        unknown_id = processor.unk_id()
        encode = processor.encode
        return cls(
            pieces,
            surfaces,
            is_bpe,
            unknown_id,
            byte_ids,
            adds_space,
            normalise,
            encode,
        )

    def piece_table(self) -> pa.Table:
        """Return each usable `piece` with its `id` and lattice path `cost`.

        A unigram piece's cost is its negated score. A BPE piece's cost is the list of keys of the
        merges that build it. BPE pieces unreachable by merging their own characters are omitted.
        """
        if self.is_bpe:
            scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
            rank_by_score = {score: rank for rank, score in enumerate(scores)}
            ranks = {
                piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
            }
            costs = pa.array(
                [_merge_keys(piece, ranks) for piece in ranks], pa.list_(pa.int32())
            )
        else:
            costs = pa.array(
                [-score for _, score in self.pieces.values()], pa.float64()
            )
        ids = pa.array([piece_id for piece_id, _ in self.pieces.values()], pa.int32())
        return pa.table(
            {"piece": list(self.pieces), "id": ids, "cost": costs}
        ).drop_null()

    def splitter(self) -> "WordSplitter":
        """Build the pre-tokenizer, which holds the model state that tasks need for encoding."""
        is_break = np.ones((256, 256), bool)
        is_break[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }
        for left, right in byte_pairs:
            is_break[left, right] = False
        return WordSplitter(b" " * self.adds_space, self.normalise, is_break.ravel())

    def speller(self) -> "Speller":
        """Build the decoder, which holds the model state that tasks need for decoding."""
        surfaces = pa.array(self.surfaces, pa.binary())
        return Speller(b" " * self.adds_space, surfaces, self.unknown_id)


def _only_marks_spaces(processor: SentencePieceProcessor, adds_space: bool) -> bool:
    alphabet = "".join(
        chr(code) for code in range(sys.maxunicode) if code not in _SURROGATES
    )
    text = f"  {alphabet}  e\N{COMBINING ACUTE ACCENT}  "
    return processor.normalize(text) == (" " * adds_space + text).replace(
        " ", _SPACE_MARK
    )


def _merge_keys(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    bounds, keys = list(range(len(piece) + 1)), []
    while len(bounds) > 2:
        pairs = (
            (piece[start:end], pos)
            for start, pos, end in zip(bounds, bounds[1:], bounds[2:])
        )
        merges = [(ranks[merged], pos) for merged, pos in pairs if merged in ranks]
        if not merges:
            return None
        rank, pos = min(merges)
        keys.append(rank * MAX_WORD_CHARS + pos)
        bounds.remove(pos)
    return keys


@dataclass(frozen=True)
class WordSplitter:
    """Splits text into independently encodable words at character boundaries that no piece spans."""

    prefix: bytes
    normalise: Callable[[bytes], bytes] | None
    is_break: np.ndarray

    def _normalised(self, texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        if self.normalise:
            normalised = pa.array(
                list(map(self.normalise, raw.to_pylist())), pa.binary()
            )
        else:
            prefixed = pc.binary_replace_slice(raw, 0, 0, self.prefix)
            normalised = pc.if_else(pc.equal(raw, b""), raw, prefixed)
        return pc.replace_substring(normalised, _SPACE_MARK, " ")

    def __call__(self, texts: pa.Array) -> Ragged:
        """Split each text into words whose concatenation is the normalised text."""
        texts = get_string_bytes(self._normalised(texts))
        data = texts.values
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self.is_break[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[texts.offsets] = True
        offsets = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return Ragged(words, np.searchsorted(offsets, texts.offsets))


@dataclass(frozen=True)
class Speller:
    """Decodes lists of piece ids to bytes."""

    prefix: bytes
    surfaces: pa.Array
    unknown_id: int

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        sequences = Ragged.from_arrow(id_lists)
        ids = sequences.values.fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        pieces = get_string_bytes(self.surfaces.take(ids))
        offsets = pieces.offsets[sequences.offsets].astype(np.int32)
        buffers = map(pa.py_buffer, (offsets, pieces.values))
        decoded = pa.Array.from_buffers(pa.binary(), len(sequences), [None, *buffers])
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)
