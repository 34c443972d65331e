"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each sequence greedily takes the
example whose demand has the largest dot product with its remaining capacity, with each limit weighted by its
scarcity. Examples are hash-partitioned into pools that are packed independently, so the result does not depend on
input partitioning, and a retried task produces the same sequences.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from channelscope.errors import InputError
from channelscope.llm.columns import quoted_col, hash_bucket
from channelscope.llm.tokenizing import ID_BYTES, ids_to_bytes
from channelscope.operators.sizing import get_target_parallelism

POOL_EXAMPLES = 2_048
POOLS_PER_TASK = 16
# A pool with more tokens or examples than this is packed in multiple chunks.
MAX_CHUNK_TOKENS = 8 << 20
MAX_HELPING_EXAMPLES = 4_096

_PIECE_COLUMNS = (
    "start long, length long, loss_tokens long, example_tokens long,"
    " sequence_id long, offset long, token_ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence. ``loss_tokens`` defaults to ``tokens``.

    If a sequence has more than ``max_padding`` free tokens and no whole example fits, one is split to fill it.
    With None, only examples that are too large for an empty sequence are split, which suits instruction data.
    """

    tokens: int = 4_096
    segments: int = 128
    loss_tokens: int | None = None
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if self.capacity.min() < 1:
            raise ValueError("every limit must be at least 1")

    @property
    def capacity(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.segments,
                self.tokens if self.loss_tokens is None else self.loss_tokens,
            ]
        )


class Piece(NamedTuple):
    example: int
    start: int
    length: int
    loss_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss_tokens

    def cut(self, loss_mask: np.ndarray, capacity: np.ndarray) -> tuple[Piece, Piece]:
        """Split into the longest prefix that fits ``capacity`` and the remainder. Either may be empty."""
        loss_counts = loss_mask[
            self.start : self.start + min(self.length, capacity[0])
        ].cumsum()
        length = int(np.searchsorted(loss_counts, capacity[2], side="right"))
        loss_tokens = int(loss_counts[length - 1]) if length else 0
        remainder = Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.loss_tokens - loss_tokens,
        )
        return Piece(self.example, self.start, length, loss_tokens), remainder


def _split_to_capacity(
    masks: Sequence[np.ndarray], capacity: np.ndarray
) -> Iterator[Piece]:
    for example_index, mask in enumerate(masks):
        remainder = Piece(example_index, 0, len(mask), np.count_nonzero(mask))
        while remainder.length > capacity[0] or remainder.loss_tokens > capacity[2]:
            prefix, remainder = remainder.cut(mask, capacity)
            yield prefix
        if remainder.length:
            yield remainder


def fill_sequences(
    masks: Sequence[np.ndarray], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack examples, given as per-token loss masks, into sequences. Ties are broken by input order."""
    capacity = limits.capacity
    pieces = list(_split_to_capacity(masks, capacity))
    demands = (
        np.array([piece.demand for piece in pieces], float).reshape(-1, 3).T.copy()
    )
    # Normalize demand and remaining capacity by each limit, weighted by how many sequences that limit alone needs.
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            candidates = (
                pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if must_split := not candidates.any():
                if (
                    limits.max_padding is None
                    or remaining[0] <= limits.max_padding
                    or not pending.any()
                ):
                    break
                candidates = pending
            best = np.where(candidates, (weights * remaining) @ demands, -1).argmax()
            if must_split:
                piece, pieces[best] = pieces[best].cut(
                    masks[pieces[best].example], remaining
                )
                demands[:, best] = pieces[best].demand
            else:
                piece, pending[best] = pieces[best], False
            if not piece.length:
                break
            sequence.append(piece)
            remaining -= piece.demand
        yield sequence


class _Example(NamedTuple):
    pool: int
    id: Any
    token_ids: bytes
    loss_mask: bytes | None

    @property
    def tokens(self) -> int:
        return len(self.token_ids) // ID_BYTES

    def bears_loss(self) -> np.ndarray:
        if self.loss_mask is None:
            return np.ones(self.tokens, bool)
        if len(self.loss_mask) != self.tokens:
            raise InputError(
                f"example {self.id} has {self.tokens} tokens but {len(self.loss_mask)} loss flags"
            )
        return np.frombuffer(self.loss_mask, np.uint8) > 0

    def record(self, piece: Piece, sequence_id: int, offset: int) -> tuple:
        start = piece.start
        end = piece.start + piece.length
        ids = self.token_ids[start * ID_BYTES : end * ID_BYTES]
        mask = self.loss_mask and self.loss_mask[start:end]
        return (
            self.id,
            start,
            piece.length,
            piece.loss_tokens,
            self.tokens,
            sequence_id,
            offset,
            ids,
            mask,
        )


def _chunk_examples(examples: Iterable[_Example]) -> Iterator[list[_Example]]:
    chunk, n_tokens = [], 0
    for example in examples:
        chunk.append(example)
        n_tokens += example.tokens
        if n_tokens >= MAX_CHUNK_TOKENS or len(chunk) == MAX_HELPING_EXAMPLES:
            yield chunk
            chunk, n_tokens = [], 0
    yield chunk


def _pack_pools(
    batches: Iterator[pa.RecordBatch], limits: SequenceLimits, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    examples = (_Example(*(value.as_py() for value in row)) for row in rows)
    for pool, members in itertools.groupby(examples, key=lambda example: example.pool):
        sequence_ids = itertools.count(pool << 32)
        for chunk in _chunk_examples(members):
            records = []
            for sequence in fill_sequences(
                [example.bears_loss() for example in chunk], limits
            ):
                sequence_id, offset = next(sequence_ids), 0
                for piece in sequence:
                    records.append(
                        chunk[piece.example].record(piece, sequence_id, offset)
                    )
                    offset += piece.length
            if records:
                yield pa.record_batch(list(zip(*records, strict=True)), schema=schema)


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    mask_col: str | None = None,
    pool_examples: int = POOL_EXAMPLES,
) -> DataFrame:
    """Pack examples into sequences, returning one row per piece with its position in its example and its sequence.

    The columns are ``id``, ``start``, ``length``, ``loss_tokens``, ``example_tokens``, ``sequence_id`` (unique, not
    consecutive), ``offset`` (contiguous from 0), ``token_ids`` and ``loss_mask``. Every token is in exactly one
    piece, regardless of example length. Token ids and masks use the ``tokenizing`` format; if the mask is missing
    or null, all tokens contribute to the loss.

    An example with null or empty tokens produces no pieces. Example ids may be null, and duplicate rows are each
    packed. Ties between examples are broken by hash. Empty input returns no rows, and other columns are ignored.
    """
    n_pools = examples.count() // pool_examples + 1
    df = examples.select(
        quoted_col(id_col).alias("id"),
        F.coalesce(quoted_col(ids_col), F.lit(b"")).alias("token_ids"),
        (quoted_col(mask_col) if mask_col else F.lit(None))
        .cast("binary")
        .alias("loss_mask"),
    )
    hashed = df.withColumn("draw", F.xxhash64(*df.columns)).withColumn(
        "pool", hash_bucket(F.col("draw"), n_pools)
    )
    n_partitions = max(
        get_target_parallelism(examples.sparkSession), n_pools // POOLS_PER_TASK
    )
    pooled = (
        hashed.repartition(n_partitions, "pool")
        .sortWithinPartitions("pool", "draw")
        .select(*_Example._fields)
    )
    schema = StructType(
        [
            StructField("id", df.schema["id"].dataType),
            *StructType.fromDDL(_PIECE_COLUMNS),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    return pooled.mapInArrow(
        lambda batches: _pack_pools(batches, limits, arrow_schema), schema
    )


def assemble_sequences(pieces: DataFrame, tokens: int, pad_id: int) -> DataFrame:
    """Build one training row per sequence, with padded ``token_ids`` and ``loss_mask``, plus ``segment_lengths``."""

    def repeat_bytes(value: bytes, count_col: str) -> str:
        return f"unhex(repeat('{value.hex()}', int({count_col})))"

    def concat_and_pad(col_name: str, padding: bytes) -> str:
        concat_sql = (
            f"aggregate(pieces.{col_name}, X'', (whole, part) -> concat(whole, part))"
        )
        return f"concat({concat_sql}, {repeat_bytes(padding, 'free')}) AS {col_name}"

    mask = F.coalesce("loss_mask", F.expr(repeat_bytes(b"\1", "length"))).alias(
        "loss_mask"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids", mask))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), (tokens - F.sum("length")).alias("free")
    )
    padded_exprs = concat_and_pad("token_ids", ids_to_bytes([pad_id])), concat_and_pad(
        "loss_mask", b"\0"
    )
    return sequences.selectExpr(
        "sequence_id", *padded_exprs, "pieces.length AS segment_lengths"
    )
