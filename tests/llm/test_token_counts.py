import math
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from channelscope.llm.queries import COUNTING_VOCABULARY, document_token_counts
from channelscope.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    PieceIndex,
    PretokenTrie,
    count_tokens,
    load_unigram_vocabulary,
    with_token_counts,
)
from channelscope.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, assert_input_columns_preserved
from tests.support import get_physical_plan, collect_dicts, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_unigram_vocabulary(resolve_vocabulary_path(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def count_independently(vocabulary):
    """Return a function that counts tokens using a reference unigram tokenizer with the same vocabulary."""
    min_score = min(vocabulary.values())
    pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
        *vocabulary.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.normalizer = normalizers.Prepend(WORD_START)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    return lambda text: len(tokenizer.encode(text or ""))


def enumerate_segmentations(text, vocabulary):
    """Yield the negated score and token count of every segmentation of the text."""
    if not text:
        yield 0, 0
    for end in range(1, len(text) + 1):
        if text[:end] in vocabulary or end == 1:
            score = vocabulary.get(
                text[:end], min(vocabulary.values()) - UNKNOWN_PENALTY
            )
            num_tokens = 1 if text[:end] in vocabulary else len(text[0].encode())
            yield from (
                (cost - score, count + num_tokens)
                for cost, count in enumerate_segmentations(text[end:], vocabulary)
            )


@pytest.mark.parametrize("per_trie", [10, 10_000])
def test_count_uses_best_segmentation_and_breaks_ties_by_fewest_tokens(per_trie):
    rng = random.Random(5)
    pieces = {
        rng.choice([WORD_START, ""]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    vocabulary = {piece: -float(rng.randint(1, 4)) for piece in sorted(pieces)}
    words = ["".join(rng.choices("aabbcé", k=rng.randint(1, 8))) for _ in range(1_000)]
    texts = [*words, " ", f"a  b{WORD_START}c"]
    pretokenized_texts = (
        [WORD_START + word for word in text.replace(WORD_START, " ").split(" ")]
        for text in texts
    )
    expected = [
        sum(
            min(enumerate_segmentations(pretoken, vocabulary))[1]
            for pretoken in pretokens
        )
        for pretokens in pretokenized_texts
    ]
    assert (
        count_tokens(pa.array(texts), PieceIndex.of(vocabulary), per_trie)
        .field("n_tokens")
        .to_pylist()
        == expected
    )


def test_trie_shares_nodes_for_common_prefixes():
    trie = PretokenTrie.of(pa.array(["to", "token", "tokenize", "tokens"]))
    assert (
        len(trie.parents) == 1 + len("tokenize") + len("s")
        and len(set(trie.terminals)) == 4
    )


def test_ranks_are_converted_to_log_probabilities(vocabulary):
    assert math.fsum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    assert (
        vocabulary[f"{WORD_START}the"] > vocabulary[f"{WORD_START}theory"]
        and "<0x41>" not in vocabulary
    )


def test_handles_edge_case_rows_column_conflicts_and_empty_input(
    odd_docs, no_docs, vocabulary, count_independently
):
    result_df = with_token_counts(odd_docs, vocabulary)
    expected = [
        (len(text.split(" ")) if text else 0, count_independently(text))
        for _, text, _, _ in EDGE_CASE_ROWS
    ]
    assert [
        (row["n_pretokens"], row["n_tokens"]) for row in collect_dicts(result_df)
    ] == expected
    assert "Exchange" not in get_physical_plan(result_df)
    assert_input_columns_preserved(result_df, replaced=["n_tokens"])
    assert with_token_counts(no_docs, vocabulary).collect() == []


def test_counts_match_reference_unigram_tokenizer_and_approximate_bpe(
    spark, small_dir, count_independently
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    counts = {
        row.doc_id: row.n_tokens
        for row in document_token_counts(spark, small_dir).collect()
    }
    assert counts == {
        doc_id: count_independently(text) for doc_id, text in texts.items()
    }
    bpe_ids = sentencepiece.SentencePieceProcessor(
        resolve_vocabulary_path(COUNTING_VOCABULARY)
    ).encode(list(texts.values()))
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_ids)), rel=0.06)
