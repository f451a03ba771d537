"""SentencePiece encoding and decoding, with token offsets into the original text.

Normalisation is done in this package so that the source offset of every normalised byte is tracked.
The sentencepiece library then segments the normalised text into pieces. The pieces are contiguous,
so their lengths give their boundaries, which are mapped back to offsets in the original bytes. This
allows labels and masks defined as text spans to be aligned with tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lanewise.llm.common.batches import (
    list_array_to_numpy,
    make_batched_udf,
    numpy_to_list_array,
    lengths_to_offsets,
    records,
    to_utf8_bytes,
)
from lanewise.llm.common.rows import with_struct_fields
from lanewise.llm.common.vocabularies import broadcast_vocabulary
from lanewise.llm.piece_normalizer import Normalizer, disable_normalization

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceEncoder:
    """Encodes individual texts with the serialised SentencePiece model ``model_proto``."""

    def __init__(self, model_proto: bytes, add_bos: bool = False, add_eos: bool = True):
        self._normalizer = Normalizer.of_model(model_proto)
        self._pieces = processor = SentencePieceProcessor(
            model_proto=disable_normalization(model_proto)
        )
        ids = list(range(processor.vocab_size()))
        lengths = [len(piece.encode()) for piece in processor.id_to_piece(ids)]
        self._lengths = np.where(processor.is_byte(ids), 1, lengths)
        self._before = [processor.bos_id()] * add_bos
        self._after = [processor.eos_id()] * add_eos
        if -1 in self._before + self._after:
            raise ValueError("The model has no id for the beginning or end of a text")
        self._lengths[self._before + self._after] = 0

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their start offsets in ``text``, plus the final end offset."""
        normalized, source_offsets = self._normalizer.normalize(text)
        ids = np.array(
            self._before + self._pieces.encode(normalized) + self._after, np.int32
        )
        lengths = self._lengths[ids]
        if self._pieces.unk_id() in ids:
            # An unknown token's length is that of the text it replaces.
            surface_lengths = [
                len(piece.encode())
                for piece in self._pieces.encode_as_pieces(normalized)
            ]
            lengths[len(self._before) : len(ids) - len(self._after)] = surface_lengths
        return ids, source_offsets[lengths_to_offsets(lengths)].astype(np.int32)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts into the columns that ``encode_pieces`` adds."""
        ids, offsets = zip(*map(self.encode, to_utf8_bytes(texts)))
        return records(
            n_tokens=list(map(len, ids)),
            ids=numpy_to_list_array(ids),
            offsets=numpy_to_list_array(offsets),
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    add_bos: bool = False,
    add_eos: bool = True,
) -> DataFrame:
    """Tokenise each document and add ``n_tokens``, ``ids`` and ``offsets``, without a shuffle.

    The ids match the sentencepiece library's output with sampling disabled, including how it breaks
    ties between merges. Token ``i`` covers the UTF-8 bytes of the original text from ``offsets[i]``
    up to ``offsets[i + 1]``. The span is empty for BOS and EOS. If one character produces several
    tokens, its span is assigned to the last of them.

    Texts are never truncated, and a null or empty text gets only the requested BOS and EOS ids.
    Each row is encoded independently, so duplicate rows get identical results and empty input
    returns no rows. Existing columns of the same name are replaced.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path, DEFAULT_MODEL)
    encode_udf = make_batched_udf(
        lambda: PieceEncoder(model_broadcast.value, add_bos, add_eos).encode_all,
        "n_tokens long, ids array<int>, offsets array<int>",
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing any existing one.

    A null or empty array decodes to an empty string. Null ids are skipped, as is the EOS id.
    """
    model_broadcast = broadcast_vocabulary(
        encoded_df.sparkSession, model_path, DEFAULT_MODEL
    )
    decode_udf = make_batched_udf(
        lambda: partial(
            _decode_batch, SentencePieceProcessor(model_proto=model_broadcast.value)
        ),
        "string",
    )
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def _decode_batch(pieces: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    texts = [
        pieces.decode(row_ids.tolist()) if len(row_ids) else ""
        for row_ids in list_array_to_numpy(ids)
    ]
    return pa.array(texts, pa.string())
