import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pacegate.llm import packing, tokens
from pacegate.llm.queries import packing_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    read_texts,
    table,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1f\x85\xa0 ᠎  　﻿a1'é—😀.",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=3)), max_size=25
).map("".join)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name):
    return tokens.Encoder(tokenizer(name))


def encode_text(text, name="byte_bpe_50k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def split_into_chunks(texts, capacity):
    for doc_id, text in texts.items():
        token_ids = [*encode_text(text), 0]
        offsets = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(pairwise(offsets)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validate_sequence_lengths(rows):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    assert sorted(sequences) == list(range(len(sequences)))
    return sorted(sum(length for _, length in spans) for spans in sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_cached_encoding_matches_tokenizer(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(["skipped", *texts])[1:])
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(text, name) for text in texts
    ]


def test_encoding_is_correct_after_full_word_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 50)
    for text in (generate_text(Random(seed), 500) for seed in range(3)):
        assert encoder("byte_bpe_50k.json").encode(pa.array([text]))[
            0
        ].tolist() == encode_text(text)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    sequence_lengths = Counter()
    slot_counts = Counter()
    for row in packing.plan_slots(histogram, 30):
        assert row.first_rank == slot_counts[row.length]
        for sequence_id in range(
            row.first_sequence, row.first_sequence + row.n_sequences
        ):
            assert row.first_offset == sequence_lengths[sequence_id]
            sequence_lengths[sequence_id] += row.per_sequence * row.length
            slot_counts[row.length] += row.per_sequence
    assert slot_counts == histogram
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        Counter(histogram).elements(), 30
    )


def test_packs_each_token_exactly_once_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SALT", 7)
    rng = Random(1)
    boundary_texts = [" a" * n for n in (62, 63, 64, 127)]
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            *["same"] * 80,
            *(generate_text(rng, n) for n in (*range(60), 9000)),
        ]
    )
    chunks_df = tokens.tokenize_documents(documents(spark, texts), max_length=64)
    packed_df = packing.pack(chunks_df, 64)
    rows = sorted(packed_df.collect())
    expected = list(split_into_chunks(texts, 64))
    assert [row[:5] for row in rows] == expected
    assert validate_sequence_lengths(rows) == best_fit_decreasing(
        [chunk[3] for chunk in expected], 64
    )
    assert sorted(packing.pack(chunks_df.repartition(5), 64).collect()) == rows

    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in rows
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length between 1 and 10"):
        packing.pack(
            table(
                spark, "doc_id INT, piece INT, length INT", [(1, 0, 5), (2, 0, length)]
            ),
            10,
        )


def test_pack_handles_duplicate_keys_and_conflicting_column_names(spark):
    schema = (
        "doc_id INT, piece INT, length INT, rank STRING, salt STRING, offset STRING"
    )
    rows = packing.pack(
        table(spark, schema, [(None, 0, 4, "r", "s", "o")] * 5), 10
    ).collect()
    assert validate_sequence_lengths(rows) == [4, 8, 8]
    assert {(row.rank, row.salt) for row in rows} == {("r", "s")}


def test_report_packs_sample_within_one_percent_of_optimal(spark, sample):
    rows = sorted(packing_report(spark, sample).collect())
    expected = sorted(
        (*chunk[:4], crc32(chunk[4]))
        for chunk in split_into_chunks(read_texts(sample), 2048)
    )
    assert [row[:5] for row in rows] == expected
    sequence_lengths = validate_sequence_lengths(rows)
    assert max(sequence_lengths) == 2048 and len(sequence_lengths) <= 1.01 * ceil(
        sum(sequence_lengths) / 2048
    )
