"""Word tokenization on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lanewise.llm.common.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hash64,
    to_utf8_bytes,
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored as a flat array of indices into a shared vocabulary."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the n-gram starting at each word, and a mask of complete n-grams.

        N-grams are truncated at the end of their text.
        """
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )
        word_hashes = np.append(vocab_hashes[self.ids], np.zeros(n, np.uint64))
        remaining = self.offsets[1:][offsets_to_segment_ids(self.offsets)] - np.arange(
            len(self.ids)
        )
        ngram_hashes = np.zeros(len(self.ids), np.uint64)
        for i in range(n):
            ngram_hashes = mix_hash64(
                ngram_hashes + word_hashes[i : i + len(remaining)] * (remaining > i)
            )
        return ngram_hashes, remaining >= n


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into words, treating null as empty."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(words.indices.to_numpy(), words.dictionary, offsets)
