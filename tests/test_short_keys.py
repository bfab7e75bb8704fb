"""Tests that binned rows are grouped by a few packed integer keys instead of one column per feature."""

import pickle

import numpy as np

from holdfast.learning import blocks


def test_packed_keys_produce_identical_blocks(spark, monkeypatch):
    bin_counts = [128] * 9 + [1, 2, 3, 32] * 5
    feature_exprs = [
        f"tinyint(pmod(hash(id % 700, {i}), {count}))"
        for i, count in enumerate(bin_counts)
    ]
    original_materialize = blocks.materialize
    column_counts = []

    def record_column_count(df):
        column_counts.append(len(df.columns))
        return original_materialize(df)

    def pack_and_collect(**kwargs):
        packed = blocks.Blocks.pack(
            spark.range(3000), feature_exprs, "id % 2", "id % 3", **kwargs
        )
        block_contents = [
            tuple(pickle.loads(row.content)) for row in sorted(packed.table.collect())
        ]
        packed.release()
        return block_contents, packed.row_counts

    expected = pack_and_collect()
    monkeypatch.setattr(blocks, "materialize", record_column_count)
    np.testing.assert_equal(pack_and_collect(bins=bin_counts), expected)
    assert max(column_counts) == 5
