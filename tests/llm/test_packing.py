"""Test sequence packing: the sum-of-squares heuristic against its definition, and token round trips."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeledger.llm import queries
from plumeledger.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from plumeledger.llm.tokens import TextEncoder
from tests.llm.support import (
    DOC_SCHEMA,
    make_corpus_with_duplicates,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def decode_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@given(st.lists(st.integers(1, 12), max_size=120))
def test_placement_minimizes_sum_of_squares(lengths):
    packer, fill_levels = SumOfSquaresPacker(12), {}

    def sum_of_squares(sequence, length):
        updated_levels = {
            **fill_levels,
            sequence: fill_levels.get(sequence, 0) + length,
        }
        return sum(
            count**2
            for level, count in Counter(updated_levels.values()).items()
            if level < 12
        )

    for length in lengths:
        candidates = [
            "new",
            *[
                sequence
                for sequence, level in fill_levels.items()
                if level + length <= 12
            ],
        ]
        best = min(
            (sum_of_squares(candidate, length), -fill_levels.get(candidate, 0))
            for candidate in candidates
        )
        sequence, offset = packer.place(length)
        assert (
            sum_of_squares(sequence, length),
            -offset,
        ) == best and offset == fill_levels.get(sequence, 0)
        fill_levels[sequence] = offset + length


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, word_by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.word_by_word == word_by_word
    edge_cases = st.sampled_from(
        [*"aIsSt.,-!' \n\x0b\x1c ́̇İΣßé1", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )

    @given(
        st.lists(
            st.lists(edge_cases | st.characters(codec="utf-8"), max_size=25).map(
                "".join
            ),
            min_size=1,
            max_size=5,
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_encoder_matches_tokenizer_on_latin_characters(tokenizer):
    texts = [
        f"{char} a{char} {char}B{char}, {char}é" for char in map(chr, range(0x250))
    ]
    ids, offsets = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_pieces_and_sequences_contain_each_token_exactly_once(
    spark, tokenizer, tokenizer_file
):
    rows = [*make_corpus_with_duplicates(2), (None, "no id")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    pieces = pack_documents(docs, tokenizer_file, end_id=2, capacity=256)
    tokens_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and piece.length == min(
            256, piece.doc_tokens - piece.start
        )
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
        pieces_by_sequence[piece.sequence_id].append(
            (piece.offset, decode_token_ids(piece.ids))
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }

    for row in assemble_sequences(pieces, pad_id=7, capacity=256).collect():
        offsets, parts = zip(*sorted(pieces_by_sequence.pop(row.sequence_id)))
        assert (
            [*offsets, row.n_tokens]
            == [*row.offsets, row.n_tokens]
            == [0, *accumulate(map(len, parts))]
        )
        assert decode_token_ids(row.ids) == [
            token_id for part in parts for token_id in part
        ] + [7] * (256 - row.n_tokens)
    assert not pieces_by_sequence


def test_packs_each_duplicate_row_and_handles_empty_input(spark):
    docs = spark.createDataFrame([(1, None), (1, None)], DOC_SCHEMA).coalesce(1)
    checksum = zlib.crc32(b"\2\0\0\0")
    assert [row[:7] for row in queries.pack_with_checksums(docs).collect()] == [
        (1, 0, 1, checksum, 1, 0, offset) for offset in (0, 1)
    ]
    assert (
        queries.pack_with_checksums(spark.createDataFrame([], DOC_SCHEMA)).collect()
        == []
    )


def test_sequence_ids_are_unique_across_coalesced_partitions(spark):
    docs = spark.range(3, numPartitions=3).selectExpr("id AS doc_id", "'word' AS text")
    assert (
        len(
            {
                piece.sequence_id
                for piece in queries.pack_with_checksums(docs).coalesce(1).collect()
            }
        )
        == 3
    )


def test_padding_overhead_is_low(spark, test_data):
    pieces = queries.packed_pieces(spark, f"{test_data}/sf0.01")
    assert (
        pieces.selectExpr("sum(length) / (4096 * count(DISTINCT sequence_id))").first()[
            0
        ]
        > 0.97
    )
