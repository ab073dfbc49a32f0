import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.permutation import FeistelPermutation
from spendlens.llm.shard_files import read_layout, read_sequences, shard_name
from spendlens.llm.tokens import tokenizer_path
from spendlens.llm.training_order import ShardingConfig, write_training_shards
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_texts,
)

END_OF_TEXT_ID = 50256
SHARDING = ShardingConfig(
    sequence_length=64, sequences_per_shard=300, stream_bytes=50_000, waves=2
)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, *random_texts(200, (1, 80))]),
    (None, "no id"),
    (3, "one"),
    (3, "other"),
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices) and np.array_equal(
        permutation.inverse(slots), indices
    )


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(5000, key).forward(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(10**13, "a")
    assert np.array_equal(
        large_permutation.inverse(large_permutation.forward(indices)), indices
    )


def write(docs_df, folder):
    return write_training_shards(
        docs_df,
        str(folder),
        tokenizer_path("byte_bpe_50k.json"),
        END_OF_TEXT_ID,
        "key",
        SHARDING,
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("token shards")
    docs_df = spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).withColumns(
        {"slot": F.lit("old"), "draw": F.lit(1)}
    )
    return str(folder), write(docs_df, folder).orderBy("slot").collect()


def test_documents_round_trip_through_shards_and_index(written):
    folder, index = written
    sequences = list(read_sequences(folder))
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    restored, token_ids = [], []
    for row in sorted(index, key=lambda row: row.sequence_id):
        doc_ids = list(row.doc_ids)
        sequence = sequences[row.slot].tolist()
        for token in sequence[: row.n_tokens]:
            if token == END_OF_TEXT_ID:
                restored.append((doc_ids.pop(0), token_ids))
                token_ids = []
            else:
                token_ids.append(token)
        assert len(doc_ids) == bool(token_ids) and set(sequence[row.n_tokens :]) <= {
            END_OF_TEXT_ID
        }
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    ]
    assert sorted(restored, key=str) == sorted(expected, key=str)


def test_slots_follow_permutation_with_fixed_stride(written):
    folder, index = written
    sequence_ids = FeistelPermutation(len(index), "key").inverse(np.arange(len(index)))
    assert [(row.slot, row.sequence_id) for row in index] == list(
        enumerate(sequence_ids)
    )
    shards = [
        Path(folder, shard_name(shard)).read_bytes()
        for shard in range(read_layout(folder).shards)
    ]
    assert {len(shard) for shard in shards[:-1]} == {300 * 128} and sum(
        map(len, shards)
    ) == 128 * len(index)
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:128]) == row.ids_crc32
        for row in index
    )


def test_reading_resumes_at_any_slot(written):
    folder, index = written
    for slot in (1, 299, 300, len(index) - 1, len(index), len(index) + 500):
        assert [
            zlib.crc32(token_ids) for token_ids in read_sequences(folder, slot)
        ] == [row.ids_crc32 for row in index[slot:]]


def test_output_is_independent_of_partitioning_and_batch_size(
    spark, written, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    index_df = write(
        spark.createDataFrame(ROWS[::-1], DOCUMENT_SCHEMA).repartition(5), tmp_path
    )
    assert index_df.orderBy("slot").collect() == written[1]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write(create_documents_df(spark, []), tmp_path).collect()
        == list(read_sequences(str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write(create_documents_df(spark, ["a"]), tmp_path)
