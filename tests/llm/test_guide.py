"""Tests that the corpus operators work as documented in the guide."""

import re
from pathlib import Path

from shardlearn.cli import main
from shardlearn.llm import jobs
from shardlearn.llm.__main__ import JOBS
from tests.llm.corpus import get_tokenizer_path

GUIDE_PATH = Path(__file__).parents[2] / "docs/corpus.md"


def test_guide_lists_every_job():
    documented_jobs = re.findall(
        r"`(\w+)` \|$", GUIDE_PATH.read_text().partition("## Input")[0], re.MULTILINE
    )
    assert documented_jobs == [job.__name__ for job in JOBS]


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    main(
        ["token_length_histogram", tiny_dir, "--out-dir", str(tmp_path)],
        {job.__name__: job for job in JOBS},
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().total_docs == 200


def test_guide_example_runs(spark, tiny_dir):
    [example] = re.findall(r"```python\n(.*?)```", GUIDE_PATH.read_text(), re.DOTALL)
    namespace = {
        name: jobs.read_table(spark, tiny_dir, name)
        for name in ("documents", "benchmark")
    }
    exec(
        example,
        namespace := namespace
        | {"tokenizer_path": get_tokenizer_path(jobs.TOKENIZER_FILE)},
    )
    assert max(row.n_tokens for row in namespace["sequences"].collect()) == 2048
