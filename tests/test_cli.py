"""Tests for the job CLI, the documented job list and the README example."""

import re
from pathlib import Path

import pytest

from shardlearn.catalog import all_jobs
from shardlearn.cli import main
from shardlearn.operators.vocabulary import Vocabulary
from shardlearn.plans.bank.sql import CATEGORY_VOCABULARY
from shardlearn.sources.storage import read_published
from shardlearn.sources.tables import read_table
from tests.support import assert_same_rows, run_duckdb_query

ROOT = Path(__file__).parents[1]


def test_job_writes_output_tables_and_result(spark, tiny_dir, tmp_path, capsys):
    main(["category_vocabulary", tiny_dir, "--out-dir", str(tmp_path)])
    for table in ("vocabulary", "result"):
        assert_same_rows(
            read_published(spark, f"{tmp_path}/{table}"),
            run_duckdb_query(tiny_dir, CATEGORY_VOCABULARY),
        )
    assert Vocabulary.load(spark, f"{tmp_path}/vocabulary", ["loan"]).frequent == {
        "loan": ["no", "yes"]
    }
    assert "category_index" in capsys.readouterr().out


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n  {name}\n" in help_text for name in all_jobs())


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["kurtosis_profile", "tables", "--every", "1 minute"])
    assert "does not take --every" in capsys.readouterr().err


def test_docs_list_every_job():
    assert sorted(
        re.findall(r"^- `(\w+)`", (ROOT / "docs/jobs.md").read_text(), re.MULTILINE)
    ) == list(all_jobs())


def test_readme_operator_example_runs(spark, tiny_dir, tmp_path, capsys):
    example = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )[-1]
    exec(
        example,
        {
            "spark": spark,
            "calls": read_table(spark, tiny_dir, "bank_contacts"),
            "model_dir": str(tmp_path),
        },
    )
    assert "recall" in capsys.readouterr().out
