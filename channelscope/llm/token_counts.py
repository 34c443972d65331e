"""Token counting for unigram vocabularies, using a trie to share Viterbi computation across words.

The best segmentation of a prefix is independent of what follows it. Each task therefore inserts a batch's distinct
pre-tokens into a trie, computes one forward score per node, and stores each pre-token's token count at its terminal
node. A document's count is the sum over its pre-tokens. The trie is array-backed and processed level by level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.columns import unused_column_names, text_or_empty

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Log-probability penalty, in nats, for an out-of-vocabulary character relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
# Limits trie size to bound memory. Pre-tokens are sorted, so only the prefix shared by adjacent tries is recomputed.
PRETOKENS_PER_TRIE = 32_768

# Costs are complex numbers: the real part is the fixed-point negative log probability and the imaginary part is the
# token count. Both add exactly, and NumPy's minimum compares them lexicographically, so ties go to the fewest tokens.
_UNITS_PER_NAT = 1 << 24
_CODE_POINT_BITS = 21
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


def load_unigram_vocabulary(model_path: str) -> dict[str, float]:
    """Load the non-reserved pieces of a SentencePiece model with their log probabilities.

    Unigram models store log probabilities directly. BPE models store only ranks, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = math.fsum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


@dataclass(frozen=True)
class PieceIndex:
    """Suffix index over the vocabulary. Each key packs a suffix id with the preceding character.

    A key's 1-based position in the sorted ``keys`` is the id of the extended suffix. The matching entry in ``costs``
    is infinite unless that suffix is a complete piece.
    """

    keys: np.ndarray
    costs: np.ndarray
    unknown_cost: float

    @classmethod
    def of(cls, vocabulary: Mapping[str, float]) -> PieceIndex:
        suffixes = {
            piece[start:] for piece in vocabulary for start in range(len(piece))
        }
        sorted_suffixes = sorted(
            suffixes, key=lambda suffix: (len(suffix), suffix[::-1])
        )
        suffix_ids = {
            suffix: suffix_id for suffix_id, suffix in enumerate(["", *sorted_suffixes])
        }
        keys = [
            suffix_ids[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
            for suffix in sorted_suffixes
        ]
        costs = np.rint(
            [
                -vocabulary.get(suffix, -math.inf) * _UNITS_PER_NAT
                for suffix in sorted_suffixes
            ]
        )
        unknown_cost = round(
            (UNKNOWN_PENALTY - min(vocabulary.values(), default=0.0)) * _UNITS_PER_NAT
        )
        return cls(np.array([*keys, np.iinfo(np.int64).max]), costs, unknown_cost)


@dataclass(frozen=True)
class PretokenTrie:
    """Trie with nodes numbered breadth-first from root 0. ``terminals`` holds each pre-token's terminal node."""

    parents: np.ndarray
    characters: np.ndarray
    level_ends: list[int]
    terminals: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array) -> PretokenTrie:
        """Build a trie from pre-tokens, which must be sorted so that shared prefixes are adjacent."""
        code_points = np.frombuffer(
            "".join(pretokens.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(pretokens).to_numpy()
        offsets = lengths.cumsum() - lengths
        current_nodes = np.zeros(len(lengths), np.int64)
        levels = [np.zeros(1, np.int64)]
        level_ends = [1]
        active = np.flatnonzero(lengths)
        while len(active):
            edges = (
                current_nodes[active] << _CODE_POINT_BITS
                | code_points[offsets[active] + (len(levels) - 1)]
            )
            is_new_node = np.concatenate([[True], edges[1:] != edges[:-1]])
            current_nodes[active] = is_new_node.cumsum() + (level_ends[-1] - 1)
            active = active[lengths[active] > len(levels)]
            levels.append(edges[is_new_node])
            level_ends.append(level_ends[-1] + len(levels[-1]))
        return cls(
            *np.divmod(np.concatenate(levels), 1 << _CODE_POINT_BITS),
            level_ends,
            current_nodes,
        )

    def _last_tokens(
        self, piece_index: PieceIndex
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield every possible final token of each prefix, as arrays of prefix nodes, predecessor nodes and costs."""
        nodes = np.arange(1, len(self.parents))
        utf8_lengths = np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, self.characters[nodes], side="right"
        )
        yield nodes, self.parents[nodes], piece_index.unknown_cost + 1j * utf8_lengths
        predecessors = nodes
        suffix_ids = np.zeros_like(nodes)
        while len(nodes):
            keys = suffix_ids << _CODE_POINT_BITS | self.characters[predecessors]
            key_indices = np.searchsorted(piece_index.keys, keys)
            matches = np.flatnonzero(piece_index.keys[key_indices] == keys)
            nodes = nodes[matches]
            predecessors = self.parents[predecessors[matches]]
            suffix_ids = key_indices[matches] + 1
            costs = piece_index.costs[suffix_ids - 1]
            full_matches = np.flatnonzero(costs < math.inf)
            yield nodes[full_matches], predecessors[full_matches], costs[
                full_matches
            ] + 1j

    def token_counts(self, piece_index: PieceIndex) -> np.ndarray:
        """Return the token count of each pre-token's most likely segmentation, using one forward cost per node."""
        nodes, predecessors, costs = map(
            np.concatenate, zip(*self._last_tokens(piece_index), strict=True)
        )
        order = np.argsort(nodes, kind="stable")
        predecessors = predecessors[order]
        costs = costs[order]
        offsets = np.r_[0, np.bincount(nodes, minlength=len(self.parents)).cumsum()]
        forward_costs = np.zeros(len(self.parents), complex)
        for start, end in pairwise(self.level_ends):
            level_slice = slice(offsets[start], offsets[end])
            forward_costs[start:end] = np.minimum.reduceat(
                forward_costs[predecessors[level_slice]] + costs[level_slice],
                offsets[start:end] - level_slice.start,
            )
        return forward_costs[self.terminals].imag.astype(np.int64)


def count_tokens(
    texts: pa.Array,
    piece_index: PieceIndex,
    pretokens_per_trie: int = PRETOKENS_PER_TRIE,
) -> pa.StructArray:
    """Count the pre-tokens and tokens in each text."""
    words = pc.split_pattern(pc.replace_substring(texts, WORD_START, " "), " ")
    dict_encoded = words.flatten().dictionary_encode()
    pretokens = pc.binary_join_element_wise(WORD_START, dict_encoded.dictionary, "")
    order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
    terminal_counts = np.empty(len(pretokens), np.int64)
    for start in range(0, len(order), pretokens_per_trie):
        batch_indices = order[start : start + pretokens_per_trie]
        terminal_counts[batch_indices] = PretokenTrie.of(
            pretokens.take(batch_indices)
        ).token_counts(piece_index)
    offsets = words.offsets.to_numpy().astype(np.int64)
    has_text = pc.binary_length(texts).to_numpy() > 0
    num_tokens = np.add.reduceat(
        terminal_counts[dict_encoded.indices.to_numpy()], offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets) * has_text, num_tokens * has_text],
        ["n_pretokens", "n_tokens"],
    )


def with_token_counts(
    docs_df: DataFrame, vocabulary: Mapping[str, float], text_col: str = "text"
) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` (the length of the most likely segmentation) without a shuffle.

    As in SentencePiece, a space is prepended to the text and every space starts a pre-token. Out-of-vocabulary
    characters fall back to one token per UTF-8 byte. Ties between segmentations are broken by fewest tokens.

    Texts and words are never truncated; both counts are 0 for null or empty text. Duplicate rows are preserved,
    and empty input returns no rows. Existing columns with either name are overwritten.
    """
    piece_index = PieceIndex.of(vocabulary)

    @F.arrow_udf("n_pretokens long, n_tokens long")
    def token_counts(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, piece_index)

    (counts_col,) = unused_column_names(docs_df, "counts")
    with_counts_df = docs_df.withColumn(
        counts_col, token_counts(F.make_valid_utf8(text_or_empty(text_col)))
    )
    return with_counts_df.withColumns(
        {name: F.col(counts_col)[name] for name in ("n_pretokens", "n_tokens")}
    ).drop(counts_col)
