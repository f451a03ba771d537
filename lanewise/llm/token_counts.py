"""Token counts that are updated incrementally after edits, without re-encoding whole documents.

Byte-pair encoding first splits a text into pre-tokens and never merges across them, so token counts
are additive over chunks of whole pre-tokens. Each document has a segment tree whose leaves are such
chunks and whose nodes hold character and token sums. An edit descends the tree to find the affected
leaves, re-encodes only those, and updates the sums of their ancestors.

The trees are an ordinary column: persist them with the texts and apply edits in a later job.
"""

import base64
from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common.batches import make_batched_udf, records
from lanewise.llm.common.rows import with_struct_fields
from lanewise.llm.common.vocabularies import broadcast_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex used by the byte-level vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches where a pre-token always ends, regardless of the surrounding context: before
# whitespace, and between a letter or digit and punctuation.
_SAFE_BOUNDARY_PATTERN = r"\S(?=[ \t\r\n])|[\p{L}\p{N}](?<=[\x00-\uffff])(?=\p{P})"

_TOKEN_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


class SegmentTree:
    """Segment tree of character and token counts. Node ``i`` has children ``2i`` and ``2i+1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character ``position``."""
        node, start = 1, 0
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, nodes: range, chars: list[int], tokens: list[int]) -> None:
        """Replace ``nodes`` with new leaves, rebuilding the tree only if they don't fit."""
        for sums, leaves in ((self.chars, chars), (self.tokens, tokens)):
            if len(leaves) > len(nodes):
                spliced = (
                    sums[len(sums) // 2 : nodes.start] + leaves + sums[nodes.stop :]
                )
                sums[:] = _build_sum_tree([leaf for leaf in spliced if leaf])
                continue
            for node, leaf in zip(nodes, leaves + [0] * len(nodes)):
                delta = leaf - sums[node]
                while node and delta:
                    sums[node] += delta
                    node //= 2


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


class TokenCounter:
    """Builds and updates the segment trees of individual texts."""

    def __init__(self, ranks_file: bytes, leaf_chars: int):
        lines = map(bytes.split, ranks_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encode = tiktoken.Encoding(
            "counted",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
        self._next_boundary = regex.compile(_SAFE_BOUNDARY_PATTERN).search
        self._leaf_chars = leaf_chars

    def tree(self, text: str) -> SegmentTree:
        """Encode the full text and return its segment tree."""
        return SegmentTree.over(*self._leaves(text, self._leaf_chars))

    def edit(
        self, text: str, tree: SegmentTree, edits: Sequence[tuple[int, int, str]]
    ) -> tuple[str, int]:
        """Apply sorted, non-overlapping edits and update ``tree`` in place.

        Returns the new text and the number of characters that were re-encoded.
        """
        parts, prev_end, n_reencoded = [], 0, 0
        for start, end, region in _find_edited_regions(text, tree, edits):
            # Edits to earlier regions shift this region's offsets and may have rebuilt the tree.
            shift = tree.chars[1] - len(text)
            nodes = range(
                tree.leaf_at(start + shift)[0], tree.leaf_at(end - 1 + shift)[0] + 1
            )
            # Let leaves grow to twice their target size before adding new ones.
            leaf_size = min(
                max(len(region) // len(nodes) + 1, self._leaf_chars),
                2 * self._leaf_chars,
            )
            tree.replace(nodes, *self._leaves(region, leaf_size))
            parts += [text[prev_end:start], region]
            prev_end = end
            n_reencoded = n_reencoded + len(region)
        return "".join([*parts, text[prev_end:]]), n_reencoded

    def _leaves(self, text: str, min_chars: int) -> tuple[list[int], list[int]]:
        """Split at pre-token boundaries and return each chunk's character and token counts.

        Every chunk except the last has at least ``min_chars`` characters.
        """
        chars, tokens, start = [], [], 0
        while start < len(text):
            boundary = self._next_boundary(text, start + min_chars - 1)
            end = boundary.end() if boundary else len(text)
            chars.append(end - start)
            tokens.append(len(self._encode(text[start:end])))
            start = end
        return chars, tokens


def _find_edited_regions(
    text: str, tree: SegmentTree, edits: Iterable[tuple[int, int, str]]
) -> list[tuple[int, int, str]]:
    """Return the start, end and new text of each contiguous range of leaves affected by the edits.

    A region includes the character on either side of an edit, so its boundaries lie between
    unchanged characters and remain valid pre-token boundaries.
    """
    regions = []
    for start, end, replacement in edits:
        (_, low), (last_leaf, last_leaf_start) = tree.leaf_at(start - 1), tree.leaf_at(
            end
        )
        prev_end, parts = low, []
        if regions and (low < regions[-1][1] or not text):
            low, _, prev_end, parts = regions.pop()
        parts += [text[prev_end:start], replacement]
        regions.append((low, last_leaf_start + tree.chars[last_leaf], end, parts))
    return [
        (low, high, "".join(parts) + text[end:high])
        for low, high, end, parts in regions
    ]


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = 256
) -> DataFrame:
    """Add an ``n_tokens`` column and the ``token_tree`` column required by ``apply_edits``.

    ``ranks_path`` is a byte-level vocabulary in tiktoken format; special tokens are encoded as
    ordinary text. Texts are never truncated, and a null or empty text has 0 tokens. Rows are
    processed independently with no shuffle, so duplicate rows get identical results and empty
    input returns no rows. Existing columns with the same names are overwritten.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path, DEFAULT_RANKS)
    count_udf = make_batched_udf(
        lambda: partial(_count_batch_tokens, TokenCounter(ranks.value, leaf_chars)),
        f"n_tokens long, token_tree {_TOKEN_TREE_TYPE}",
    )
    return with_struct_fields(docs, count_udf("text"))


def apply_edits(
    counted_docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = 256
) -> DataFrame:
    """Apply each row's ``edits``, updating its ``text``, ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of ``start``, exclusive ``end`` and ``replacement``, with offsets in code
    points of the pre-edit text. Adds ``n_reencoded``, the number of characters re-encoded.

    A null array or an edit with a null start is a no-op. Null text stays null if no edit applies,
    and is otherwise treated as empty. A null end inserts, and a null replacement deletes. Offsets
    are clamped to the text. Edits are applied in start order, with ties in array order, and an edit
    that overlaps an earlier one starts where that one ends. In all other respects, rows are handled
    as in ``count_tokens``.
    """
    ranks = broadcast_vocabulary(counted_docs.sparkSession, ranks_path, DEFAULT_RANKS)
    edit_udf = make_batched_udf(
        lambda: partial(_apply_batch_edits, TokenCounter(ranks.value, leaf_chars)),
        f"text string, n_tokens long, token_tree {_TOKEN_TREE_TYPE}, n_reencoded long",
    )
    valid_edits = F.filter("edits", lambda edit: edit["start"].isNotNull())
    return with_struct_fields(counted_docs, edit_udf("text", "token_tree", valid_edits))


def _count_batch_tokens(counter: TokenCounter, texts: pa.Array) -> pa.Array:
    return records(
        **_tree_columns([counter.tree(text or "") for text in texts.to_pylist()])
    )


def _apply_batch_edits(
    counter: TokenCounter, texts: pa.Array, stored: pa.Array, edits: pa.Array
) -> pa.Array:
    texts, n_reencoded = texts.to_pylist(), [0] * len(texts)
    sums = (
        stored.field(name).to_numpy(zero_copy_only=False)
        for name in ("chars", "tokens")
    )
    trees = [
        SegmentTree(chars.tolist(), tokens.tolist()) for chars, tokens in zip(*sums)
    ]
    for row, row_edits in enumerate(edits.to_pylist()):
        text = texts[row] or ""
        if trees[row].chars[1] != len(text):
            raise ValueError("A text has changed since its tokens were counted")
        if row_edits:
            texts[row], n_reencoded[row] = counter.edit(
                text, trees[row], _sort_and_validate_edits(row_edits, len(text))
            )
    return records(
        text=pa.array(texts, pa.string()),
        **_tree_columns(trees),
        n_reencoded=n_reencoded,
    )


def _sort_and_validate_edits(
    edits: list[dict], length: int
) -> list[tuple[int, int, str]]:
    sorted_edits, end = [], 0
    for edit in sorted(edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"] or 0, start), length)
        sorted_edits.append((start, end, edit["replacement"] or ""))
    return sorted_edits


def _tree_columns(trees: Sequence[SegmentTree]) -> dict[str, Sequence]:
    to_list_array = partial(pa.array, type=pa.list_(pa.int32()))
    chars = to_list_array([tree.chars for tree in trees])
    tokens = to_list_array([tree.tokens for tree in trees])
    totals = [tree.tokens[1] for tree in trees]
    return {"n_tokens": totals, "token_tree": records(chars=chars, tokens=tokens)}
