import collections
import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from channelscope.llm import packing
from channelscope.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from channelscope.llm.queries import (
    PACKING_VOCABULARY,
    pack_documents,
    packed_sequences,
)
from channelscope.llm.tokenizing import (
    Encoding,
    ids_to_bytes,
    resolve_vocabulary_path,
    with_instruction_ids,
    with_token_ids,
)
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources.workspace import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_loss_mask(num_tokens, num_loss_tokens):
    return np.arange(num_tokens) >= num_tokens - num_loss_tokens


def sequence_lengths(segments):
    """Return each sequence's token count, asserting that its segments are contiguous and non-empty."""
    end_offsets = collections.Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == end_offsets[segment["sequence_id"]]
            and segment["length"] > 0
        )
        end_offsets[segment["sequence_id"]] += segment["length"]
    return list(end_offsets.values())


def test_selects_example_that_best_matches_remaining_capacity():
    # After example 0, examples 1 and 2 both fit. The shorter one is chosen because the loss-token budget is tighter.
    masks = [
        make_loss_mask(6, 2),
        make_loss_mask(4, 0),
        make_loss_mask(3, 2),
        *(make_loss_mask(1, 1) for _ in range(8)),
    ]
    first_sequence = next(
        fill_sequences(masks, SequenceLimits(tokens=10, segments=8, loss_tokens=4))
    )
    assert [segment.example for segment in first_sequence] == [0, 2]


@pytest.mark.parametrize("max_padding", [None, 0, 5])
@pytest.mark.parametrize("limits", [(64, 3, 64), (64, 50, 10), (64, 6, 30), (1, 1, 1)])
def test_respects_all_limits_and_packs_each_token_once(limits, max_padding):
    rng = np.random.default_rng(1)
    masks = [
        rng.random(int(rng.lognormal(2.5, 1.2))) < rng.random() for _ in range(100)
    ]
    sequences = list(fill_sequences(masks, SequenceLimits(*limits, max_padding)))
    packed_counts = collections.Counter()
    for sequence in sequences:
        spans = [
            masks[segment.example][segment.start : segment.start + segment.length]
            for segment in sequence
        ]
        assert [segment.loss_tokens for segment in sequence] == [
            span.sum() for span in spans
        ]
        assert np.all(
            np.sum([segment.demand for segment in sequence], axis=0) <= limits
        )
        packed_counts.update(
            (segment.example, segment.start + i)
            for segment in sequence
            for i in range(segment.length)
        )
    assert packed_counts == {
        (example, token): 1
        for example, mask in enumerate(masks)
        for token in range(len(mask))
    }
    if max_padding is None:
        split_examples = {
            segment.example for segment in itertools.chain(*sequences) if segment.start
        }
        assert split_examples == {
            n
            for n, mask in enumerate(masks)
            if len(mask) > limits[0] or mask.sum() > limits[2]
        }


def test_splitting_examples_fills_half_empty_sequences():
    masks = [make_loss_mask(51, 51)] * 100
    assert len(list(fill_sequences(masks, SequenceLimits(100)))) == 100
    assert len(list(fill_sequences(masks, SequenceLimits(100, max_padding=0)))) == 51


def test_assembles_instruction_data_with_loss_mask(spark):
    # Synthetic prompts and responses.
    rng = random.Random(2)
    rows = [
        (
            n,
            generate_text(rng.randrange(9), n),
            generate_text(rng.randrange(6), -n) or None,
        )
        for n in range(80)
    ]
    encoding = Encoding(resolve_vocabulary_path("byte_bpe_50k.json"), end_id=50_256)
    examples_df = create_local_dataframe(
        spark, rows, "doc_id long, prompt string, response string"
    )
    encoded_df = with_instruction_ids(examples_df, encoding, "prompt", "response")
    segments_df = stage(
        pack_examples(encoded_df, SequenceLimits(128, 5, 40), mask_col="loss_mask")
    )

    tokenizer = Tokenizer.from_file(encoding.path)
    expected = collections.defaultdict(lambda: ([], [], []))
    for segment in segments_df.orderBy("offset").collect():
        prompt, response = (
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in rows[segment.id][1:]
        )
        ids, mask, lengths = expected[segment.sequence_id]
        ids += [*prompt, *response, 50_256]
        mask += [0] * len(prompt) + [1] * (len(response) + 1)
        lengths.append(segment.length)
    sequences = assemble_sequences(segments_df, 128, pad_id=300).collect()
    assert segments_df.count() == len(rows) and len(sequences) == len(expected)
    for sequence_id, *actual in sequences:
        ids, mask, lengths = expected[sequence_id]
        assert actual == [
            ids_to_bytes(ids + [300] * (128 - len(ids))),
            bytes(mask).ljust(128, b"\0"),
            lengths,
        ]
        assert len(ids) <= 128 and len(lengths) <= 5 and sum(mask) <= 40


def test_pools_and_batches_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_HELPING_EXAMPLES", 16)
    rows = (
        [(n, ids_to_bytes(range(n % 30))) for n in range(200)]
        + [(7, ids_to_bytes([1] * 9))] * 100
        + [(None, None)]
    )
    examples_df = create_local_dataframe(spark, rows, "doc_id long, token_ids binary")
    input_dfs = examples_df, examples_df.repartition(3)
    first_df, second_df = (
        pack_examples(df, SequenceLimits(32), pool_examples=40) for df in input_dfs
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    lengths = sequence_lengths(collect_dicts(first_df))
    assert max(lengths) <= 32 and 4 * sum(lengths) == sum(
        len(ids or b"") for _, ids in rows
    )


def test_word_level_encoding_matches_full_text_encoding(spark, encode):
    # Random text built from characters that get special handling during normalization and pre-tokenization.
    rng = random.Random(6)
    spaces_and_accents = map(chr, (0x85, 0xA0, 0x301, 0x307, 0x30C))
    fragments = [*"aaeISJÉİΣßÿµ×7 \n.,!*'", *spaces_and_accents, "'s", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(5_000)
    ] + list(map(chr, range(256)))
    encoding = Encoding(resolve_vocabulary_path(PACKING_VOCABULARY), 2, word_level=True)
    actual = (
        with_token_ids(make_documents_df(spark, enumerate(texts)), encoding)
        .toArrow()["token_ids"]
        .to_pylist()
    )
    assert actual == [ids_to_bytes(encode(text)) for text in texts]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, encode):
    segments = collect_dicts(pack_documents(odd_docs))
    token_counts = collections.Counter()
    for segment in segments:
        ids = enumerate(
            np.frombuffer(segment["token_ids"], "<u4").tolist(), segment["start"]
        )
        token_counts.update((segment["doc_id"], *token) for token in ids)
    assert token_counts == collections.Counter(
        (row[0], *token)
        for row in EDGE_CASE_ROWS
        for token in enumerate(encode(row[1]))
    )
    assert max(sequence_lengths(segments)) == 4_096
    assert pack_documents(no_docs).collect() == []


def test_packed_sequences_cover_all_documents_with_little_padding(
    spark, medium_dir, encode
):
    ids_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    segments = collect_dicts(packed_sequences(spark, medium_dir))
    packed_counts = collections.Counter()
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        token_ids, start = (
            ids_by_doc[segment["doc_id"]],
            packed_counts[segment["doc_id"]],
        )
        checksum = zlib.crc32(
            ids_to_bytes(token_ids[start : start + segment["length"]])
        )
        assert (segment["start"], segment["doc_tokens"], segment["ids_crc32"]) == (
            start,
            len(token_ids),
            checksum,
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(segments)
    assert max(lengths) <= 4_096 and len(lengths) <= sum(lengths) / 4_096 * 1.004 + 1
