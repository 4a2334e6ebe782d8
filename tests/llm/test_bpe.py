"""Test BPE tree concatenation against whole-text encoding by the ``tokenizers`` library."""

import os
from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from enrichlake.llm import queries
from enrichlake.llm.bpe import Codec, Vocabulary, decode_tokens, encode_texts
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_rows, create_df, run_sql

# Split-boundary edge cases: contractions, whitespace, special tokens and multibyte characters.
EDGE_CASE_FRAGMENTS = [
    *"a'sl \n\t1!=é🙂語 ",
    "'re",
    "<|endoftext|>",
    "<|",
    " the",
    "ab",
    "\r\n",
]
REPEATED_FRAGMENTS = strategies.tuples(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS),
    strategies.sampled_from([1, 2, 3, 150]),
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def reference_encode(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def encode_with_tree(encoder, text: str, leaf_chars: int) -> list[int]:
    leaves = [
        encoder.encode(text[start : start + leaf_chars])
        for start in range(0, len(text), leaf_chars)
    ]
    return encoder.concatenate(leaves).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(REPEATED_FRAGMENTS, min_size=20, max_size=150),
    strategies.integers(5, 400),
)
def test_tree_encoding_matches_reference_for_any_leaf_size(
    encoder, library, runs, leaf_chars
):
    text = "".join(fragment * n_repeats for fragment, n_repeats in runs)
    assert encode_with_tree(encoder, text, leaf_chars) == reference_encode(
        library, text
    )


@pytest.mark.parametrize("unit", ["a", "\n", " ", "語", "0", "'s"])
def test_encodes_long_run_with_misaligned_splits(encoder, library, unit):
    text = f"x{unit * 20_000}y"
    assert encode_with_tree(encoder, text, 1001) == reference_encode(library, text)


def test_encodes_whitespace_run_exceeding_regex_stack_limit(encoder, library):
    text = "\n" * 1_100_000 + "x"
    assert encoder.encode(text).tolist() == reference_encode(library, text)


@pytest.mark.parametrize("leaf_chars", [2**14, 100])
def test_edge_cases_match_reference_and_round_trip(
    spark, vocabulary, library, leaf_chars
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, LONG_TEXT, "a"),
        (7, LONG_TEXT[::-1], "a"),
        (9, "".join(EDGE_CASE_FRAGMENTS) * 50, "a"),
    ]
    encoded = encode_texts(
        create_documents_df(spark, rows), vocabulary, leaf_chars, round_trip=True
    )
    assert_rows(
        encoded.withColumn("text", decode_tokens("ids", vocabulary)),
        [
            (doc_id, reference_encode(library, text), text or "", text or "")
            for doc_id, text, _ in rows
        ],
    )


def test_decoding_handles_truncated_invalid_and_null_ids(spark, vocabulary, library):
    truncated_ids = reference_encode(library, "a🙂")[:-1]
    id_lists = [truncated_ids, [64, 10**6, None, -1, 65], [], None]
    texts = create_df(spark, "ids array<int>", zip(id_lists)).select(
        decode_tokens("ids", vocabulary)
    )
    assert [text for (text,) in texts.collect()] == [
        library.decode(truncated_ids),
        "ab",
        "",
        None,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(create_documents_df(spark, []), vocabulary).collect() == []


def test_sample_documents_match_reference(spark, library, tiny_dir):
    expected = []
    for doc_id, text in run_sql(tiny_dir, "SELECT doc_id, text FROM documents")[1]:
        ids = reference_encode(library, text)
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(queries.token_round_trip(spark, tiny_dir), expected)
