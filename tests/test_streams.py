"""Streaming jobs must produce the same final tables regardless of input order, micro-batching or restarts."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shardlearn.plans.agents.learning import q_learning_job
from shardlearn.plans.agents.sql import STEPS
from shardlearn.plans.bank.sql import CSV_TYPED_INGEST
from shardlearn.sources import incremental
from shardlearn.sources.storage import accepted, quarantined
from shardlearn.streaming import agents, bank, digits, runs, sql
from shardlearn.streaming.learning import stream_q_learning
from shardlearn.streaming.packed_state import with_packed_state
from shardlearn.streaming.runner import Pace, run_stream
from tests import awkward
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_duckdb_query,
    write_table,
)

STREAMS = {
    bank.stream_csv_ingest: (sql.FILE_COUNTS, ["bank_csv_lines"]),
    bank.stream_feature_statistics: (sql.FEATURE_STATISTICS, ["bank_contacts"]),
    bank.stream_prospect_scoring: (sql.PROSPECT_PREDICTIONS, ["bank_prospects"]),
    digits.stream_digit_evaluation: (
        sql.DIGIT_CONFUSION_COUNTS,
        ["digit_images", "digit_labels"],
    ),
    agents.stream_transitions: (sql.SHAPED_TRANSITIONS, ["agent_steps"]),
    agents.stream_replay_memory: (sql.REPLAY_MEMORIES, ["replay_transitions"]),
    agents.stream_episode_scores: (sql.FINISHED_EPISODES, ["agent_steps"]),
    runs.stream_run_metrics: (sql.RUN_METRICS, ["score_log"]),
    runs.stream_weight_merge: (sql.LATEST_MERGED_WEIGHTS, ["worker_weights"]),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


def run_until_crash(monkeypatch, after_writes: int, job, *args) -> None:
    """Run a job and inject a failure after `after_writes` committed writes, before the micro-batch is marked complete."""
    original_publish = incremental.publish
    write_counter = count(1)

    def publish_then_fail(*publish_args):
        result = original_publish(*publish_args)
        if next(write_counter) == after_writes:
            raise ConnectionError("a failure made up for the test")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(incremental, "publish", publish_then_fail)
        job(*args)


@parametrize_streams
@pytest.mark.parametrize("data", ["small_dir", "empty_dir"])
def test_stream_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, data_dir), run_duckdb_query(data_dir, STREAMS[job][0]))


@parametrize_streams
def test_stream_handles_out_of_order_data_restart_and_crash(
    spark, awkward_dir, make_data, tmp_path, monkeypatch, job
):
    reference_sql, table_names = STREAMS[job]
    rows_by_table = {name: read_rows(awkward_dir, name) for name in table_names}
    data_dir = make_data(**{name: rows[0::3] for name, rows in rows_by_table.items()})
    args = (spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    assert_same_rows(job(*args), run_duckdb_query(data_dir, reference_sql))

    for name, rows in rows_by_table.items():
        write_table(data_dir, name, rows[1::3])
        write_table(data_dir, name, rows[2::3])
    run_until_crash(monkeypatch, 1, job, *args)
    assert_same_rows(job(*args), run_duckdb_query(awkward_dir, reference_sql))


def test_csv_stream_stores_typed_records_and_raw_rejects(spark, awkward_dir, tmp_path):
    bank.stream_csv_ingest(spark, awkward_dir, str(tmp_path))
    lines_df = incremental.AppendTable(
        spark, f"{tmp_path}/lines", bank.LINES_SCHEMA
    ).read()
    records_sql = (
        f"SELECT * EXCLUDE (is_record) FROM ({CSV_TYPED_INGEST}) WHERE is_record"
    )
    assert_same_rows(
        accepted(lines_df).drop("line"), run_duckdb_query(awkward_dir, records_sql)
    )
    rejects_sql = f"SELECT * FROM bank_csv_lines ANTI JOIN ({records_sql}) USING (file_id, line_no) WHERE line_no > 1"
    assert_same_rows(
        quarantined(lines_df).select("file_id", "line_no", "line"),
        run_duckdb_query(awkward_dir, rejects_sql),
    )


def test_late_steps_split_and_extend_episodes_within_and_across_blocks(
    spark, make_data, tmp_path
):
    step_log = awkward.make_episodes(1, [5, 5, 5, 5, 9000, 5], first_seq=8192 - 20)
    late_seqs = {8172, 8181, 8191, 12000}
    data_dir = make_data(
        agent_steps=[row for row in step_log if row["seq"] not in late_seqs]
    )

    def compute_scores() -> dict[int, tuple[int, int]]:
        scores_df = agents.stream_episode_scores(spark, data_dir, str(tmp_path))
        return {row.last_seq: (row.first_seq, row.score) for row in scores_df.collect()}

    assert compute_scores() == {
        8176: (8173, 3),
        8186: (8177, 8),
        17191: (8187, 9002),
        17196: (17192, 4),
    }
    write_table(
        data_dir,
        "agent_steps",
        [row for row in step_log if row["seq"] in late_seqs - {12000}],
    )
    short_episodes = {
        last_seq: (last_seq - 4, 4) for last_seq in (8176, 8181, 8186, 8191, 17196)
    }
    assert compute_scores() == short_episodes | {17191: (8192, 8998)}
    write_table(
        data_dir, "agent_steps", [row for row in step_log if row["seq"] == 12000]
    )
    assert compute_scores() == short_episodes | {17191: (8192, 8999)}


def test_state_store_stays_small_once_adjacent_steps_are_paired(
    spark, make_data, tmp_path
):
    data_dir = make_data(agent_steps=awkward.make_episodes(1, [100] * 200))
    assert agents.stream_transitions(spark, data_dir, str(tmp_path)).count() == 20_000
    assert (
        sum(
            file.stat().st_size
            for file in tmp_path.glob("stream/state/0/[0-9]*/[0-9]*")
        )
        < 5_000
    )


@pytest.mark.parametrize("after_writes", [2, 3])
def test_q_learning_on_ordered_input_matches_batch_job(
    spark, tiny_dir, make_data, tmp_path, monkeypatch, after_writes
):
    step_log = sorted(read_rows(tiny_dir, "agent_steps"), key=itemgetter("seq"))
    data_dir = make_data(agent_steps=step_log[:700])
    args = (spark, data_dir, str(tmp_path))
    stream_q_learning(*args)
    # Half of the agents are absent from the second batch, so the third must load their replay memories from the first.
    write_table(
        data_dir,
        "agent_steps",
        [row for row in step_log[700:1500] if row["agent_id"] % 2],
    )
    run_until_crash(monkeypatch, after_writes, stream_q_learning, *args)
    write_table(data_dir, "agent_steps", step_log[700:])

    expected_df = q_learning_job(spark, tiny_dir).drop("score")
    assert_same_rows(stream_q_learning(*args).select(*expected_df.columns), expected_df)


def test_q_learning_with_late_steps_reports_each_episode_once(
    spark, awkward_dir, make_data
):
    step_log = read_rows(awkward_dir, "agent_steps")
    data_dir = make_data(agent_steps=step_log[0::2])
    write_table(data_dir, "agent_steps", step_log[1::2])
    report = collect_rows(stream_q_learning(spark, data_dir, pace=ONE_FILE_PER_BATCH))

    terminal_steps = run_duckdb_query(
        awkward_dir, f"SELECT agent_id, seq FROM ({STEPS}) WHERE done"
    )
    assert sorted(map(itemgetter("agent_id", "last_seq"), report)) == sorted(
        map(itemgetter("agent_id", "seq"), terminal_steps)
    )
    for agent_id, n_episodes in Counter(
        row["agent_id"] for row in terminal_steps
    ).items():
        assert sorted(
            row["episode"] for row in report if row["agent_id"] == agent_id
        ) == list(range(n_episodes))
    assert all(
        (row["replay_loss"] is not None) == (row["memory_size"] > 32) for row in report
    )
    assert max(row["memory_size"] for row in report) == 2000


def make_multi_block_steps(
    agent_id: int, n_blocks: int, first_seq: int = 0
) -> list[dict]:
    """Build completed episodes at the start of each of `n_blocks` blocks, 8192 sequence numbers apart."""
    return [
        row
        for block in range(n_blocks)
        for row in awkward.make_episodes(agent_id, [2] * 9, first_seq + 8192 * block)
    ]


def to_stored_transitions(steps: list[dict]) -> list[dict]:
    return [
        row | {"next_state": row["state"], "stored_at": awkward.START_TIME}
        for row in steps
    ]


def make_uploads(run_ids: range, worker: int) -> list[dict]:
    upload = {
        "epoch": 0,
        "worker": worker,
        "sent_at": awkward.START_TIME,
        "n_rows": worker + 1,
        "params": [worker] * 770,
    }
    return [upload | {"run_id": run_id} for run_id in run_ids]


ONE_STEP = awkward.make_episodes(1, [1], first_seq=10**7)


@pytest.mark.parametrize(
    ("job", "table", "history", "one_row"),
    [
        (
            agents.stream_episode_scores,
            "agent_steps",
            lambda n: make_multi_block_steps(1, n) + make_multi_block_steps(2, n),
            ONE_STEP,
        ),
        (
            stream_q_learning,
            "agent_steps",
            lambda n: make_multi_block_steps(1, 2) + make_multi_block_steps(2, n),
            ONE_STEP,
        ),
        (
            agents.stream_replay_memory,
            "replay_transitions",
            lambda n: to_stored_transitions(make_multi_block_steps(1, n)),
            to_stored_transitions(ONE_STEP),
        ),
        (
            runs.stream_weight_merge,
            "worker_weights",
            lambda n: make_uploads(range(n), 0),
            make_uploads(range(1), 1),
        ),
    ],
    ids=["scores", "learning", "memories", "weights"],
)
def test_incremental_io_is_independent_of_history_size(
    spark, make_data, tmp_path, monkeypatch, job, table, history, one_row
):
    def count_rows_read_and_written(history_size: int) -> list[int]:
        data_dir = make_data(**{table: history(history_size)})
        out_dir = tmp_path / str(history_size)
        scanned_files = set()
        # The row preceding the measured row arrives in its own micro-batch.
        write_table(
            data_dir, table, [row | {"seq": 10**6, "worker": 2} for row in one_row]
        )
        job(spark, data_dir, str(out_dir), ONE_FILE_PER_BATCH)
        write_table(data_dir, table, one_row)
        existing_files = set(out_dir.rglob("*.parquet"))
        original_scan = incremental.AppendTable._scan

        def scan_and_record_files(self, folders):
            df = original_scan(self, folders)
            scanned_files.update(
                urlparse(file).path for file in df.inputFiles() if spark.streams.active
            )
            return df

        with monkeypatch.context() as patch:
            patch.setattr(incremental.AppendTable, "_scan", scan_and_record_files)
            job(spark, data_dir, str(out_dir))
        written_files = set(out_dir.rglob("*.parquet")) - existing_files
        return [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in (scanned_files, written_files)
        ]

    baseline_counts = count_rows_read_and_written(2)
    assert baseline_counts[1] > 0 and count_rows_read_and_written(25) == baseline_counts


def test_weight_merge_combines_all_worker_groups_in_run(spark, make_data):
    rows = [
        row for worker in (0, 1, 5000, 9000) for row in make_uploads(range(2), worker)
    ]
    data_dir = make_data(worker_weights=[*rows, rows[-1] | {"epoch": 1}])
    assert_same_rows(
        runs.stream_weight_merge(spark, data_dir),
        run_duckdb_query(data_dir, sql.LATEST_MERGED_WEIGHTS),
    )


def test_running_stream_processes_new_files_with_old_modification_times(
    spark, tiny_dir, make_data
):
    score_log = read_rows(tiny_dir, "score_log")
    data_dir = make_data(score_log=score_log[:100])
    late_file = Path(
        make_data(score_log=score_log[100:]), "score_log.parquet", "part-000.parquet"
    )
    os.utime(late_file, (1e9, 1e9))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            runs.stream_run_metrics,
            spark,
            data_dir,
            pace=Pace(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            Path(data_dir, "score_log.parquet", "late.parquet").hardlink_to(late_file)
            query.processAllAvailable()
            # The previous call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), run_duckdb_query(tiny_dir, sql.RUN_METRICS))


def test_stream_leaves_session_unchanged(spark, tiny_dir):
    original_conf = spark.conf.getAll
    runs.stream_run_metrics(spark, tiny_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_task_memory_stays_bounded_for_large_input(spark, tmp_path):
    session, measurements = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.range(500_000).write.parquet(f"{tmp_path}/ids")
    ids_df = session.readStream.schema("id bigint").parquet(f"{tmp_path}/ids")
    input_df = ids_df.selectExpr(
        "id div 5000 AS owner", *(f"id AS value_{n}" for n in range(10))
    )

    def measure_memory(state: bytes, new_records: np.ndarray) -> tuple[bytes, dict]:
        return b"seen", {
            "n_records": np.array([len(new_records)]),
            "n_bytes": pa.total_allocated_bytes(),
        }

    output_schema = "n_records bigint, n_bytes bigint"
    memory_df = with_packed_state(
        input_df,
        ["owner"],
        lambda records: records,
        measure_memory,
        output_schema,
        "append",
    )
    run_stream(
        memory_df,
        "append",
        lambda batch_df, _: measurements.extend(batch_df.collect()),
        str(tmp_path),
        Pace(),
    )
    assert [row.n_records for row in measurements] == [5000] * 100
    assert max(row.n_bytes for row in measurements) < 20 << 20
