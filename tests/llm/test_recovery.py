"""Test that the corpus jobs recover when executors lose their shuffle files and cached blocks."""

import pytest
from pyspark.sql import functions as F

from shardlearn.llm import jobs
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Return a function that drops all shuffle outputs and cached blocks. It also runs after every checkpoint."""
    dataframe_cls = type(spark.range(0))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_checkpoint = dataframe_cls.checkpoint

    def simulate_executor_loss() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    def checkpoint_with_executor_loss(df, *args):
        checkpointed_df = original_checkpoint(df, *args)
        simulate_executor_loss()
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    return simulate_executor_loss


def test_executor_loss_changes_nondeterministic_results(spark, lose_executors):
    random_df = (
        spark.range(20)
        .select(F.expr("reflect('java.lang.Math', 'random')"))
        .repartition(2)
    )
    before = sorted(random_df.collect())
    assert sorted(random_df.collect()) == before
    lose_executors()
    assert sorted(random_df.collect()) != before


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_documents,
        jobs.nearest_embeddings,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.benchmark_overlaps,
        jobs.reply_dialogues,
        jobs.page_verdicts,
        jobs.token_length_histogram,
        jobs.packed_documents,
        jobs.document_languages,
    ],
)
def test_job_returns_same_rows_after_executor_loss(
    spark, small_dir, lose_executors, job
):
    result = job(spark, small_dir)
    before = collect_rows(result)
    lose_executors()
    assert before
    assert_same_rows(result, before)
