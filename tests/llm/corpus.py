"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from channelscope.operators.sizing import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    id shard slot score lang_pred n_tokens kept keep_id content size taken target token_ids start offset length
    row_key salt node bucket draw label _key _size _piece _shard _row_key _place _taken _start _statistics _score
    _answer _counts a.b
""".split()


def generate_text(
    num_words,
    seed,
    syllables=("ba", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\n\v\f\r", "en", "a"),
    (4, "word", "en", "a"),
    (5, "WORD ", None, "a"),
    (6, "12 + 34", "en", "b"),
    (7, "Zoë 😀 ΣΑΣ é 日本語   x\x1cy\x00z <|endoftext|> it's", "fr", "😀"),
    (8, generate_text(60_000, 1), "en", "b"),
    (9, "x" * 30_000, "en", "￮"),
    (10, generate_text(40, 2), "en", "a"),
    (10, generate_text(40, 2), "en", "a"),
    (10, generate_text(40, 3), "fr", None),
    (None, generate_text(40, 2), "en", "a"),
    (None, generate_text(40, 4), "en", "b"),
    (-(2**63), generate_text(40, 2).replace(" ", "\n") + " end", "fr", "b"),
    (2**63 - 1, generate_text(40, 2).replace(" ", "  "), "fr", "a"),
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text, ...) tuples, padding missing fields with nulls."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own")))


def assert_input_columns_preserved(df, replaced=()):
    preserved_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in replaced]
    assert {
        row[name]
        for row in df.toArrow().select(preserved_cols).to_pylist()
        for name in preserved_cols
    } == {"own"}


def doc_id_sort_key(doc_id):
    return doc_id is None, doc_id or 0
