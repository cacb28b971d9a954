"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``.

Explicit schemas avoid a schema inference job and are shared by batch and streaming reads.
"""

from pyspark.sql import DataFrame, SparkSession

_CALL_SCHEMA = (
    "id bigint, age int, job string, marital string, education string, in_default string, "
    "balance int, housing string, loan string, contact string, call_day int, call_month string, "
    "duration int, campaign int, pdays int, previous int, poutcome string"
)
_STEP_SCHEMA = (
    "agent_id bigint, seq bigint, state array<float>, action int, reward double"
)

SCHEMAS = {
    "bank_contacts": f"{_CALL_SCHEMA}, deposit string",
    "bank_prospects": f"{_CALL_SCHEMA}, updated_at timestamp_ntz",
    "bank_csv_lines": "file_id bigint, line_no bigint, line string",
    "digit_images": (
        "image_id bigint, site_id bigint, split string, scanned_at timestamp_ntz, pixels array<array<int>>"
    ),
    "digit_labels": "image_id bigint, label int, labeled_at timestamp_ntz",
    "agent_steps": f"{_STEP_SCHEMA}, done boolean, logged_at timestamp_ntz, received_at timestamp_ntz",
    "replay_transitions": f"{_STEP_SCHEMA}, next_state array<float>, done boolean, stored_at timestamp_ntz",
    "agent_checkpoints": "agent_id bigint, episode bigint, saved_at timestamp_ntz, params array<float>",
    "worker_weights": (
        "run_id bigint, epoch int, worker int, sent_at timestamp_ntz, n_rows bigint, params array<float>"
    ),
    "score_log": (
        "run_id bigint, example_id bigint, split string, n_classes int, label int, scores array<float>, "
        "scored_at timestamp_ntz"
    ),
    "model_layers": (
        "layer_name string, model_name string, layer int, n_in int, n_out int, activation string, "
        "weights array<float>, bias array<float>"
    ),
    "model_inputs": (
        "slot_name string, slot int, source_column string, kind string, category string, divisor double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The file source requires a directory or glob; the braces let it accept a single file too.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFileAge="36500d", **options)
        .parquet(pattern)
    )
