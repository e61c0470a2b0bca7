"""Test tokenization and bin packing against reference results, and sequences by round trip."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from starmart.llm.jobs import TOKENIZER_FILE
from starmart.llm.packing import tokenize_and_chunk, pack_chunks, assemble_sequences
from starmart.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents, generate_text
from tests.support import sort_rows, collect_sorted_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　'sé7.€\N{DOG FACE}", "  ", "the", "<|endoftext|>"]


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def encoders(name):
    path = tokenizer_path(name)
    return TextEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def optimal_bin_count(sizes, capacity):
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


def test_small_packings_are_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(1), 0
    for _ in range(300):
        sizes = [rng.randint(3, rng.choice([9, 20])) for _ in range(rng.randrange(12))]
        bins = pack_sizes(sizes, 20)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= 20 for bin_items in bins)
        assert (
            bin_count_lower_bound(sizes, 20)
            <= len(bins)
            == optimal_bin_count(sizes, 20)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 20))
    assert n_improved


def test_search_returns_best_packing_found_at_step_limit():
    sizes = random.Random(2).choices(range(400, 1100), k=3000)
    bins = pack_sizes(sizes, 2048)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert (
        bin_count_lower_bound(sizes, 2048)
        < len(bins)
        < len(best_fit_decreasing(sizes, 2048))
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    seq_len, (_, tokenizer) = 64, encoders(TOKENIZER_FILE)
    boundary_docs = [(1000 + n, " the" * n) for n in (62, 63, 64, 127, 128)]
    corpus = [
        *((n, generate_text(n, n % 50)) for n in range(300)),
        *boundary_docs,
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = []
    for doc_id, text in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        offsets = [0, *range(len(ids) % seq_len or seq_len, len(ids) + 1, seq_len)]
        expected += [
            (doc_id, n, offsets[n], ids[offsets[n] : offsets[n + 1]])
            for n in range(len(offsets) - 1)
        ]

    chunks = tokenize_and_chunk(
        make_documents(spark, corpus), tokenizer_path(), seq_len
    )
    packed = pack_chunks(chunks, seq_len, group_size=120)
    sequences = {
        n: np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for n, ids, *_ in collect_sorted_rows(assemble_sequences(packed))
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    ]
    n_tokens = sum(len(ids) for *_, ids in expected)
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == seq_len
    )
    assert len(sequences) < 1.03 * n_tokens / seq_len


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack_chunks(
                    tokenize_and_chunk(make_documents(spark, []), tokenizer_path())
                )
            )
        )
        == []
    )
