"""Tokenization with a ``tokenizers`` vocabulary file. Token ids are serialized as little-endian uint32."""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from channelscope.errors import InputError
from channelscope.llm.columns import unused_column_names, text_or_empty

ID_BYTES = 4
TEXTS_PER_BATCH = 256
WORDS_PER_CALL = 256
# Matches Latin-1 letters, which need no Unicode normalization, followed by optional punctuation.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&*,.:;?]*)$"


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Locate a vocabulary file in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory or not os.path.isfile(path := os.path.join(directory, file_name)):
        raise InputError(
            f"cannot find {file_name}: name its folder, or set TOKENIZER_DIR"
        )
    return path


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    return pa.array((ids_to_bytes(encoding.ids) for encoding in encodings), pa.binary())


def _encode_deduplicated(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)


class _WordEncoder:
    """Produces the same ids as a word-level tokenizer, but encodes each distinct word only once per batch."""

    def __init__(self, tokenizer: Tokenizer, is_word_end: np.ndarray) -> None:
        self.in_full = functools.partial(_encode_texts, tokenizer)
        self.ends_word = is_word_end
        self.merges = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )

    def _letters(self, words: pa.Array) -> pa.Array:
        """Encode lowercase alphabetic words, skipping the normalization and regex splitting that dominate runtime."""
        ids = bytearray()
        for start in range(0, len(words), WORDS_PER_CALL):
            batch_text = " ".join(
                words.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            )
            ids += ids_to_bytes(self.merges.encode_batch_fast([batch_text])[0].ids)
        end_offsets = ID_BYTES * (
            np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1
        )
        buffers = [
            None,
            pa.py_buffer(np.r_[0, end_offsets].astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        encoded_parts = _encode_deduplicated(
            pc.utf8_lower(letters), self._letters
        ), _encode_deduplicated(pc.coalesce(punctuation, words), self.in_full)
        return pc.binary_join_element_wise(*encoded_parts, b"", null_handling="replace")

    def __call__(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, TEXTS_PER_BATCH)
            for start in range(0, len(texts), TEXTS_PER_BATCH)
        )
        words = pa.chunked_array(map(pc.ascii_split_whitespace, batches))
        dict_encoded = pc.list_flatten(words).dictionary_encode().combine_chunks()
        ids_by_word = self._words(dict_encoded.dictionary)
        encoded_batches = []
        offset = 0
        for batch in words.chunks:
            ids = ids_by_word.take(
                dict_encoded.indices.slice(offset, len(batch.values))
            )
            encoded_batches.append(
                pc.binary_join(pa.ListArray.from_arrays(batch.offsets, ids), b"")
            )
            offset += len(ids)
        return pa.concat_arrays(encoded_batches)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file and its end-of-sequence (EOS) id. The tokenizer itself adds no special tokens.

    Set ``word_level`` for a byte-level BPE that lowercases, drops whitespace, splits letters from punctuation and
    uses an end-of-word suffix. Each word then always maps to the same ids, which enables a much faster encoding path.
    """

    path: str
    end_id: int
    word_level: bool = False

    def ids(self, spark: SparkSession, text_col: str) -> Column:
        """Return the token ids of each text, without truncation. Null text is treated as empty."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        broadcast_tokenizer, is_word_end = spark.sparkContext.broadcast(tokenizer), None
        if self.word_level:
            if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
                raise InputError(f"{self.path} does not mark the ends of words")
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            is_word_end = np.array([token.endswith(suffix) for token in tokens])

        @F.arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            ids = (
                _WordEncoder(broadcast_tokenizer.value, is_word_end)(texts)
                if self.word_level
                else _encode_texts(broadcast_tokenizer.value, texts)
            )
            # Python workers are reused and would otherwise retain the memory allocated for their largest batch.
            pa.default_memory_pool().release_unused()
            return ids

        return token_ids(F.make_valid_utf8(text_or_empty(text_col)))


def with_token_ids(
    docs_df: DataFrame, encoding: Encoding, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids`` with the text's ids followed by the EOS id. Null text is treated as empty."""
    ids = encoding.ids(docs_df.sparkSession, text_col)
    return docs_df.withColumn(
        "token_ids", F.concat(ids, F.lit(ids_to_bytes([encoding.end_id])))
    )


def with_instruction_ids(
    examples_df: DataFrame, encoding: Encoding, prompt_col: str, response_col: str
) -> DataFrame:
    """Add or replace ``token_ids`` (prompt, response, EOS) and ``loss_mask`` (one byte per id, 0 for the prompt)."""
    (prompt_ids_col,) = unused_column_names(examples_df, "prompt")
    with_prompt_ids_df = examples_df.withColumn(
        prompt_ids_col, encoding.ids(examples_df.sparkSession, prompt_col)
    )

    def build_mask(mask_value: str, ids_col: str) -> Column:
        return F.repeat(
            F.lit(mask_value), (F.octet_length(ids_col) / ID_BYTES).cast("int")
        )

    loss_mask = F.concat(
        build_mask("\0", prompt_ids_col), build_mask("\1", "token_ids")
    ).cast("binary")
    output_columns = {
        "token_ids": F.concat(prompt_ids_col, "token_ids"),
        "loss_mask": loss_mask,
    }
    return (
        with_token_ids(with_prompt_ids_df, encoding, response_col)
        .withColumns(output_columns)
        .drop(prompt_ids_col)
    )
