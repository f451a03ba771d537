"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lanewise.llm.common.batches import lengths_to_offsets

SPACE_SYMBOL = "\u2581".encode()
_SPACE_BYTE = 0x20

# Protobuf field numbers in the model file, for ModelProto, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Trailing bytes of a serialised user-defined piece: field 3 (type) set to 4.
_USER_DEFINED_TYPE_BYTES = bytes([3 << 3, 4])


class CharacterMap:
    """A precompiled character map: a byte-level double-array trie, then the replacement strings."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_a_key = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self.strings = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._string_ends = np.flatnonzero(self.strings == 0)

    def matches(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the non-overlapping, leftmost-longest key matches that begin at one of ``starts``.

        Returns each match's start and end, and the offset and length of its replacement string.
        """
        ends, values = np.zeros((2, len(text)), np.int64)
        active = starts
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        # Traverse the trie from all starts at once. Longer matches overwrite shorter ones.
        while len(active) and len(self._labels):
            byte, depth = text[active + depth], depth + 1
            nodes = self._children[nodes] ^ byte
            exists = (self._labels[nodes] == byte) & (byte != 0)
            is_key = exists & self._ends_a_key[nodes]
            ends[active[is_key]] = active[is_key] + depth
            values[active[is_key]] = self._values[self._children[nodes[is_key]]]
            can_advance = exists & (active + depth < len(text))
            active = active[can_advance]
            nodes = nodes[can_advance]

        match_starts, last_end = [], 0
        for start in np.flatnonzero(ends).tolist():
            if start >= last_end:
                match_starts.append(start)
                last_end = ends[start]
        match_starts = np.array(match_starts, np.int64)
        repl_offsets = values[match_starts]
        repl_lengths = (
            self._string_ends[np.searchsorted(self._string_ends, repl_offsets)]
            - repl_offsets
        )
        return match_starts, ends[match_starts], repl_offsets, repl_lengths


@dataclass(frozen=True)
class Normalizer:
    """The normalisation that a SentencePiece model applies to text before tokenising it."""

    character_map: CharacterMap
    dummy_prefix: bool
    squeeze_spaces: bool
    space: bytes

    @classmethod
    def of_model(cls, model_proto: bytes) -> "Normalizer":
        """Build a normaliser from the settings in a serialised model."""
        fields = list(_iter_proto_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(_iter_proto_fields(dict(fields).get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        charsmap = normalizer_spec.get(_CHARACTER_MAP, b"")
        if trainer_spec.get(_SPACE_AS_SUFFIX_FIELD):
            raise ValueError(
                "Models that put spaces at the ends of pieces aren't supported"
            )
        if charsmap and any(
            n == _PIECE and entry.endswith(_USER_DEFINED_TYPE_BYTES)
            for n, entry in fields
        ):
            raise ValueError(
                "Models with both a character map and own symbols aren't supported"
            )
        return cls(
            CharacterMap(charsmap),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            SPACE_SYMBOL if normalizer_spec.get(_ESCAPE_SPACES, True) else b" ",
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the offsets in ``text`` of each output byte and the end."""
        mapped, source_offsets = self._mapped(np.frombuffer(text, np.uint8))
        if self.squeeze_spaces:
            is_space = mapped == _SPACE_BYTE
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            mapped = mapped[keep_mask]
            source_offsets = source_offsets[keep_mask]
        if self.dummy_prefix and (len(mapped) if self.squeeze_spaces else text):
            mapped = np.append(np.uint8(_SPACE_BYTE), mapped)
            source_offsets = np.append(
                source_offsets[0] if self.squeeze_spaces else 0, source_offsets
            )
        normalized = mapped.tobytes().replace(b" ", self.space)
        widths = 1 + (len(self.space) - 1) * (mapped == _SPACE_BYTE)
        source_offsets = np.append(np.repeat(source_offsets, widths), len(text))
        end = len(normalized)
        while self.squeeze_spaces and normalized.endswith(self.space, 0, end):
            end -= len(self.space)
        return normalized[:end], source_offsets[: end + 1]

    def _mapped(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the character map. Each byte maps back to the start of its character or match."""
        is_char_start = (text & 0xC0) != 0x80
        positions = np.arange(len(text), dtype=np.int32)
        source_offsets = np.maximum.accumulate(positions * is_char_start)
        starts, ends, repl_offsets, repl_lengths = self.character_map.matches(
            text, positions[is_char_start]
        )
        if not len(starts):
            return text, source_offsets
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(text) + 1)[:-1]
            for bounds in (starts, ends)
        )
        widths = 1 - np.cumsum(start_counts - end_counts)
        widths[starts], positions[starts] = repl_lengths, len(text) + repl_offsets
        offsets = lengths_to_offsets(widths)
        indices = np.repeat(positions - offsets[:-1], widths) + np.arange(offsets[-1])
        return np.append(text, self.character_map.strings)[indices], np.repeat(
            source_offsets, widths
        )


def disable_normalization(model_proto: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    The new settings are appended, since later protobuf fields override earlier ones.
    """
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model_proto + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
