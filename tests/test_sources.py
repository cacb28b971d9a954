"""Tests for file readers and fault-tolerant, idempotent table writes."""

import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shardlearn.functions.csv_text import split_fields
from shardlearn.plans.agents.experience import build_transitions
from shardlearn.plans.agents.learning import q_learning_job
from shardlearn.plans.bank.features import deposit_feature_table_job, prospect_features
from shardlearn.plans.bank.ingest import csv_typed_ingest, scan_exports
from shardlearn.plans.bank.records import CALENDAR_COLUMNS
from shardlearn.plans.bank.scoring import deposit_scoring_job, get_predictions_table
from shardlearn.plans.bank.sql import DEPOSIT_SCORING
from shardlearn.plans.digits.examples import digit_example_table_job
from shardlearn.plans.runs.sql import SAVED_CHECKPOINTS
from shardlearn.plans.runs.weights import checkpoint_save
from shardlearn.sources.checkpoints import load_checkpoint, save_checkpoint
from shardlearn.sources.csv_files import read_csv, read_csv_lines, write_csv
from shardlearn.sources.incremental import AppendTable, UpsertTable
from shardlearn.sources.local import create_local_dataframe
from shardlearn.sources.networks import read_saved_network
from shardlearn.sources.storage import (
    resolve_output_dir,
    publish,
    quarantined,
    read_published,
    get_shared_dir,
)
from shardlearn.sources.tensors import read_tensors
from tests import awkward
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_duckdb_query,
    write_table,
)

FIELD_TEXT = st.text(
    st.sampled_from(['"', ",", " ", "\\", "a", "é", "\U0001f527", "\0"]), max_size=6
)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=5), min_size=20), st.booleans()
)
def test_csv_fields_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines_df = create_local_dataframe(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    )
    assert [
        fields for (fields,) in lines_df.select(split_fields(F.col("line"))).collect()
    ] == records


def test_read_csv_infers_schema_unless_provided(spark, tmp_path):
    Path(tmp_path, "calls.csv").write_text(
        'id,job,rate\n1,"cook, ""head""",2\n2,,0.5\n'
    )
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("id", "int"), ("job", "string"), ("rate", "double")]
    assert inferred_df.collect() == [(1, 'cook, "head"', 2.0), (2, None, 0.5)]
    assert read_csv(
        spark, str(tmp_path), "id string, job string, rate string"
    ).first() == ("1", 'cook, "head"', "2")


def test_exports_round_trip_quotes_commas_and_newlines(
    spark, tiny_dir, make_data, tmp_path
):
    jobs = ['cook, "head"', "two\nlines", '"\n,', " spaced ", "back\\slash", None]
    records = [
        row | {"job": job}
        for row, job in zip(
            read_rows(tiny_dir, "bank_contacts"), jobs * 9, strict=False
        )
    ]
    write_csv(
        spark.read.parquet(f"{make_data(bank_contacts=records)}/bank_contacts.parquet"),
        f"{tmp_path}/exports",
    )
    expected = [
        {name: value for name, value in row.items() if name not in CALENDAR_COLUMNS}
        for row in records
    ]
    assert_same_rows(scan_exports(spark, f"{tmp_path}/exports"), expected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {line_no}" * (line_no % 3) for line_no in range(1, 2000)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        Path(tmp_path, name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    numbered_lines = read_csv_lines(session, str(tmp_path)).collect()
    actual = sorted(
        (Path(row.file_path).name, row.line_no, row.line) for row in numbered_lines
    )
    assert actual == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert len({row.file_id for row in numbered_lines}) == 2


def test_typed_ingest_reads_exports_from_csv_dir(spark, tiny_dir, empty_dir, tmp_path):
    records = read_rows(tiny_dir, "bank_contacts")[:50]
    export_path = Path(tmp_path, "export.csv")
    # The last line is intentionally truncated.
    export_path.write_text(
        "\n".join([awkward.HEADER, *map(awkward.csv_line, records), "1,2"])
    )
    lines_df = csv_typed_ingest(
        spark, empty_dir, f"{tmp_path}/out", csv_dir=str(export_path)
    )
    assert_same_rows(
        lines_df.filter("is_record").select(*awkward.BANK_COLUMNS), records
    )
    quarantined_df = quarantined(read_published(spark, f"{tmp_path}/out/lines"))
    assert quarantined_df.select("line_no", "line", "reason").collect() == [
        (52, "1,2", "wrong_field_count")
    ]


def test_read_tensors_skips_flags_or_raises_on_invalid_shape(spark, tmp_path):
    rows = [
        (0, [[1, 2], [3, 4]]),
        (1, [[1, 2, 3], [4]]),
        (2, [[1, 2], None]),
        (3, None),
    ]
    create_local_dataframe(
        spark, rows, "id int, image array<array<int>>"
    ).write.parquet(path := f"{tmp_path}/images")
    assert read_tensors(spark, path, "image", (2, 2), "skip").collect() == rows[:1]
    flagged_df = read_tensors(spark, path, "image", (2, 2), "flag").orderBy("id")
    assert [row.reason for row in flagged_df.collect()] == [
        None,
        "bad_shape",
        "bad_shape",
        "missing",
    ]
    with pytest.raises(SparkRuntimeException, match="must have shape"):
        read_tensors(spark, path, "image", (2, 2)).collect()


def test_default_output_dirs_are_unique_and_in_shared_storage(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_publish_keeps_previous_version_readable(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="made up for the test"):
        publish(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made up for the test'), id) AS id"
            ),
            path,
        )
    assert read_published(spark, path).count() == 3
    publish(spark.range(5), path)
    assert read_published(spark, path).count() == spark.read.parquet(path).count() == 5
    assert spark.read.parquet(f"{path}/_superseded/version=0").count() == 3


def test_parquet_readers_see_no_duplicates_after_rerun(spark, tiny_dir, tmp_path):
    for _ in range(2):
        n_examples = digit_example_table_job(spark, tiny_dir, str(tmp_path)).count()
    assert (
        spark.read.parquet(f"{tmp_path}/examples").filter("intake = 'accepted'").count()
        == n_examples
    )
    assert len(pq.read_table(f"{tmp_path}/examples")) == len(
        read_rows(tiny_dir, "digit_images")
    )


def test_upsert_replaces_all_rows_per_key_across_snapshots_and_replays(spark, tmp_path):
    schema = "name string, value int"
    table, expected = (
        UpsertTable(spark, str(tmp_path), schema, ["name"], snapshot_every=3),
        {},
    )
    assert table.read().isEmpty()
    batches = [
        {"a": [1, 2], None: [3]},
        {"b": [4]},
        {"a": [5]},
        {},
        {None: [6], "b": [7, 8]},
    ]
    for batch_id, batch in enumerate(batches):
        df = create_local_dataframe(
            spark,
            [(name, value) for name, values in batch.items() for value in values],
            schema,
        )
        table.write(df, batch_id)
        table.write(df, batch_id)
        expected |= batch
        assert_same_rows(
            table.read(),
            [
                {"name": name, "value": value}
                for name in expected
                for value in expected[name]
            ],
        )
    assert not any("batch=0" in file for file in table.read().inputFiles())


def test_lookup_scans_only_referenced_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint, value int")
    for batch_id in range(3):
        table.write(spark.range(2).withColumn("value", F.lit(10 * batch_id)), batch_id)
    result_df = table.look_up(
        create_local_dataframe(
            spark, [(0, 1), (1, 2), (1, None)], "id bigint, batch bigint"
        )
    )
    assert sorted(result_df.collect()) == [(0, 10), (1, 20)]
    assert not any("batch=0" in file for file in result_df.inputFiles())


def test_checkpoint_save_preserves_other_runs(spark, small_dir, make_data, tmp_path):
    uploads = read_rows(small_dir, "worker_weights")
    for is_target_run in (0, 1):
        data_dir = make_data(
            worker_weights=[
                row for row in uploads if (row["run_id"] == 5) == is_target_run
            ]
        )
        checkpoints_df = checkpoint_save(spark, data_dir, str(tmp_path))
    assert_same_rows(checkpoints_df, run_duckdb_query(small_dir, SAVED_CHECKPOINTS))


def test_save_checkpoint_overwrites_only_matching_run_and_epoch(spark, tmp_path):
    path = str(tmp_path)
    initial_df = spark.range(101).selectExpr(
        "'a' AS run_id", "1.0D AS value", "id AS epoch"
    )
    save_checkpoint(initial_df, path)
    save_checkpoint(
        initial_df.filter("epoch = 50").withColumns(
            {"run_id": F.lit("b"), "value": F.lit(3.0)}
        ),
        path,
    )
    save_checkpoint(
        initial_df.filter("epoch = 50").withColumn("value", F.lit(2.0)), path
    )
    all_epochs_df = load_checkpoint(spark, path, "all", schema=initial_df.schema)
    assert sorted(all_epochs_df.collect()) == [
        ("a", 1, 0),
        ("a", 1, 100),
        ("a", 2, 50),
        ("b", 3, 50),
    ]
    assert load_checkpoint(spark, path).collect() == [("a", 1, 100)]
    single_epoch_df = load_checkpoint(spark, path, 50)
    assert sorted(single_epoch_df.collect()) == [("a", 2, 50), ("b", 3, 50)]
    assert all("epoch=50" in file for file in single_epoch_df.inputFiles())
    with pytest.raises(FileNotFoundError, match="epoch 49"):
        load_checkpoint(spark, path, 49)


def test_rerun_overwrites_feature_table(spark, tiny_dir, awkward_dir, tmp_path):
    deposit_feature_table_job(spark, awkward_dir, str(tmp_path))
    slots_df = deposit_feature_table_job(spark, tiny_dir, str(tmp_path))
    n_records = slots_df.select("file_id", "line_no").distinct().count()
    assert read_published(spark, f"{tmp_path}/features").count() == n_records


@pytest.mark.parametrize(
    ("job", "table", "source", "reasons"),
    [
        (prospect_features, "features", "bank_prospects", {"incomplete", "unseen_job"}),
        (
            digit_example_table_job,
            "examples",
            "digit_images",
            {"missing", "bad_shape", "bad_value", "bad_split", "no_label", "bad_label"},
        ),
    ],
)
def test_rejected_rows_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path, job, table, source, reasons
):
    result_df = job(spark, awkward_dir, str(tmp_path))
    key = result_df.columns[0]
    quarantined_rows = collect_rows(
        quarantined(read_published(spark, f"{tmp_path}/{table}"))
    )
    missing_keys = {row[key] for row in read_rows(awkward_dir, source)} - {
        row[key] for row in collect_rows(result_df.select(key))
    }
    assert sorted(row[key] for row in quarantined_rows) == sorted(missing_keys)
    assert {row["reason"] for row in quarantined_rows} == reasons


@pytest.mark.parametrize("job", [build_transitions, q_learning_job])
def test_quarantined_steps_preserve_raw_state(spark, make_data, tmp_path, job):
    states = [[1.0], [1.0] * 5, [], [0.0, None, awkward.INFINITY, 1.0], None]
    step_log = [
        row | {"state": state}
        for row, state in zip(awkward.make_episodes(1, [5]), states, strict=True)
    ]
    job(spark, make_data(agent_steps=step_log * 2), str(tmp_path))
    quarantined_df = quarantined(
        read_published(spark, f"{tmp_path}/transitions")
    ).orderBy("seq")
    assert quarantined_df.select("reason", "state").collect() == [
        ("bad_state", state) for state in states
    ]


def test_quarantined_images_and_prospects_preserve_raw_values(
    spark, awkward_dir, tmp_path
):
    digit_example_table_job(spark, awkward_dir, str(tmp_path))
    images_by_id = {
        row["image_id"]: row for row in read_rows(awkward_dir, "digit_images")
    }
    for row in collect_rows(quarantined(read_published(spark, f"{tmp_path}/examples"))):
        image = images_by_id[row["image_id"]]
        assert row["raw_split"] == image["split"]
        if row["features"] is None:
            assert row["raw_pixels"] == image["pixels"]
        else:
            assert [round(255 * value) for value in row["features"]] == sum(
                image["pixels"], []
            )

    prospect_features(spark, awkward_dir, str(tmp_path))
    prospects = read_rows(awkward_dir, "bank_prospects")
    for row in collect_rows(quarantined(read_published(spark, f"{tmp_path}/features"))):
        assert "job" in row["raw"] and any(
            row["raw"].items() <= prospect.items() for prospect in prospects
        )


def test_rescoring_writes_only_changed_rows(spark, awkward_dir, make_data, tmp_path):
    prospects = read_rows(awkward_dir, "bank_prospects")
    data_dir = make_data(bank_prospects=prospects[0::2])

    def score_and_list_batches() -> list[Path]:
        expected = run_duckdb_query(data_dir, DEPOSIT_SCORING)
        assert_same_rows(deposit_scoring_job(spark, data_dir, str(tmp_path)), expected)
        quarantined_df = quarantined(
            get_predictions_table(spark, str(tmp_path)).read()
        ).select("id")
        assert_same_rows(
            quarantined_df, [{"id": row["id"]} for row in expected if not row["scored"]]
        )
        return sorted(tmp_path.glob("predictions/batch=*"))

    assert score_and_list_batches() == score_and_list_batches()
    write_table(data_dir, "bank_prospects", prospects[1::2])
    first_df, second_df = (
        spark.read.parquet(str(batch_dir)).drop("version")
        for batch_dir in score_and_list_batches()
    )
    assert not second_df.isEmpty() and first_df.intersect(second_df).isEmpty()

    slots = [
        slot | {"divisor": 2 * slot["divisor"]}
        for slot in read_rows(awkward_dir, "model_inputs")
    ]
    data_dir = make_data(bank_prospects=prospects, model_inputs=slots)
    assert len(score_and_list_batches()) == 3


def test_inconsistent_model_artifacts_are_rejected(spark, tiny_dir, make_data):
    with pytest.raises(ValueError, match="31 inputs"):
        deposit_scoring_job(
            spark, make_data(model_inputs=read_rows(tiny_dir, "model_inputs")[1:])
        )
    layers = [
        layer | {"bias": layer["bias"][1:]}
        for layer in read_rows(tiny_dir, "model_layers")
    ]
    with pytest.raises(ValueError, match="layer 0"):
        read_saved_network(spark, make_data(model_layers=layers), "control")
    with pytest.raises(ValueError, match="numbered from 0"):
        read_saved_network(spark, tiny_dir, "absent")
