"""Tests for checkpointing pipeline stages and resuming interrupted runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spinlake.llm.stage_tables import count_rows_by_stage, run_pending_stages
from tests.builders import make_df
from tests.llm.samples import documents


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    corpus_dir = f"{tmp_path}/corpus"
    documents(spark, list("abcdef")).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, [], item_id="bigint", text="string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Provide a runner for two filter stages that returns executed stage names and all table paths."""

    def run_pipeline(second_filter=F.expr("doc_id < 4")):
        executed_stages = []

        def make_stage(name, condition):
            def apply_filter(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(condition)

            return name, apply_filter

        stages = [
            make_stage("even", F.expr("doc_id % 2 = 0")),
            make_stage("low", second_filter),
        ]
        return executed_stages, run_pending_stages(
            spark, stages, data_dir, f"{tmp_path}/out"
        )

    return run_pipeline


def test_interrupted_run_resumes_from_failed_stage(spark, data_dir, run):
    with pytest.raises(Exception, match="lost the cluster"):
        run(second_filter=F.raise_error("lost the cluster").cast("boolean"))
    executed_stages, tables = run()
    assert executed_stages == ["low"]
    assert run() == ([], tables)
    expected = [(0, "corpus", 6, 6), (1, "even", 3, 3), (2, "low", 2, 2)]
    assert count_rows_by_stage(spark, data_dir, tables).collect() == expected


def test_reruns_from_incomplete_stage_without_overwriting_tables(run):
    _, old_tables = run()
    Path(old_tables["even"].removeprefix("file:"), "_SUCCESS").unlink()
    executed_stages, new_tables = run()
    assert executed_stages == ["even", "low"]
    assert set(old_tables.values()).isdisjoint(new_tables.values())
    assert all(
        Path(table.removeprefix("file:")).exists() for table in old_tables.values()
    )


def test_corpus_change_reruns_all_stages(spark, data_dir, run):
    run()
    documents(spark, ["g"]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    executed_stages, tables = run()
    assert executed_stages == ["even", "low"]
    assert count_rows_by_stage(spark, data_dir, tables).collect()[-1] == (
        2,
        "low",
        3,
        2,
    )
