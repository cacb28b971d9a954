"""Tests that random shuffles, splits and minibatches are unbiased, complete and independent of partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.functions.draws import sample_without_replacement, random_bits
from shardlearn.operators import sampling
from shardlearn.plans.bank.features import shuffled_records, train_test_split
from shardlearn.plans.digits.examples import minibatch_assignment, validation_holdout
from shardlearn.sources.storage import read_published
from tests.support import assert_same_rows, read_rows, collect_rows, run_duckdb_query


@pytest.fixture
def train_ids(small_dir) -> list[int]:
    query = "SELECT image_id FROM digit_images WHERE split = 'train' ORDER BY image_id"
    return [row["image_id"] for row in run_duckdb_query(small_dir, query)]


def test_shuffle_is_permutation_uncorrelated_with_ids(spark, small_dir):
    positions = (
        shuffled_records(spark, small_dir).orderBy("id").toPandas().position.to_numpy()
    )
    n = len(read_rows(small_dir, "bank_contacts"))
    assert sorted(positions) == list(range(n))
    for left, right in ((positions, np.arange(n)), (positions[1:], positions[:-1])):
        assert abs(np.corrcoef(left, right)[0, 1]) < 5 / math.sqrt(n)


def test_splits_contain_each_record_once_and_are_unbiased_within_groups(
    spark, small_dir, tmp_path
):
    splits_df = train_test_split(spark, small_dir, str(tmp_path))
    published_df = read_published(spark, f"{tmp_path}/splits")
    assert_same_rows(published_df.drop("split"), read_rows(small_dir, "bank_contacts"))
    assert_same_rows(splits_df, published_df.select("id", "split"))
    records = published_df.toPandas()
    for group_key in (records.deposit, records.job, records.id < records.id.median()):
        for _, group in records.groupby(group_key):
            assert len(group) < 100 or abs(
                (group.split == "test").mean() - 0.2
            ) < 2 / math.sqrt(len(group))


def test_holds_out_ten_percent_of_training_images(spark, small_dir, train_ids):
    roles = validation_holdout(spark, small_dir).toPandas()
    assert sorted(roles.image_id) == train_ids
    assert set(roles.role) == {"fit", "validation"}
    assert abs((roles.role == "validation").sum() - len(roles) / 10) < 1.5 * math.sqrt(
        len(roles)
    )


def test_worker_assignment_is_stable_and_full_batches_are_reshuffled_each_epoch(
    spark, small_dir, train_ids
):
    assignments = minibatch_assignment(spark, small_dir).toPandas()
    batches = assignments.pivot(index="image_id", columns="epoch", values="batch")
    workers = assignments.pivot(index="image_id", columns="epoch", values="worker")
    assert batches.index.tolist() == train_ids and batches.columns.tolist() == list(
        range(1, 11)
    )
    assert (workers.nunique(axis=1, dropna=False) == 1).all() and set(workers[1]) == {
        0,
        1,
    }
    assert abs(workers[1].sum() - len(workers) / 2) < 2.5 * math.sqrt(len(workers))
    assert all(
        (batches[epoch] == batches[epoch + 1]).mean() < 0.2 for epoch in range(1, 10)
    )
    for _, group in assignments.groupby(["worker", "epoch"]):
        *full_batch_sizes, last_batch_size = np.bincount(group.batch)
        assert set(full_batch_sizes) == {32} and 1 <= last_batch_size <= 32


@pytest.mark.parametrize(
    "draw",
    [
        sampling.shuffle_rows,
        sampling.train_test_split,
        sampling.validation_split,
        lambda df, key_cols, **kwargs: sampling.assign_minibatches(
            df, key_cols, 3, 7, 2, **kwargs
        ),
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning_or_row_order(spark, draw):
    baseline_rows = collect_rows(draw(spark.range(300, numPartitions=2), ["id"]))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 37)
    assert_same_rows(draw(session.range(299, -1, -1, 5), ["id"]), baseline_rows)
    reseeded_rows = collect_rows(draw(spark.range(300), ["id"], seed=7))
    assert any(row not in baseline_rows for row in reseeded_rows)


def test_sample_without_replacement_is_uniform_over_ordered_pairs(spark):
    samples_df = spark.range(12_000).select(
        sample_without_replacement(2, F.lit(4), random_bits(0, "test", "id")).alias(
            "pair"
        )
    )
    counts = {
        tuple(pair): n for pair, n in samples_df.groupBy("pair").count().collect()
    }
    assert set(counts) == {(a, b) for a in range(4) for b in range(4) if a != b}
    assert all(abs(n - 1000) < 150 for n in counts.values())
