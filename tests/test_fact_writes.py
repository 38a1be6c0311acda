"""Tests for the shuffle volume of jobs that write or rewrite the fact table."""

from datetime import date

import pytest
from spinlake.maintenance.compaction import compact
from spinlake.model.layouts import SONGPLAYS
from spinlake.model.queries import fact_songplays
from spinlake.sources.tables import Table, create_scratch_table
from tests.builders import write_long_user_agent_archive
from tests.comparison import measured, collect_row_counts

pytestmark = pytest.mark.usefixtures("dense_samples")


def test_compaction_avoids_shuffling_full_user_agents(spark, modest_spark, tmp_path):
    archive_dir, user_agent_counts = write_long_user_agent_archive(tmp_path)
    root = create_scratch_table(SONGPLAYS, fact_songplays(spark, archive_dir)).root
    table = Table(modest_spark, root, SONGPLAYS)
    with measured(modest_spark) as metrics:
        assert collect_row_counts(compact(table, 500), "files_after") == {(16,): 1}
    assert collect_row_counts(table.read(), "user_agent") == user_agent_counts
    assert metrics["bytes_shuffled"] < 350_000
