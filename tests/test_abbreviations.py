"""Tests for lossless dictionary encoding of frequent strings in shuffles. All data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from spinlake.model.queries import plays_with_songs
from spinlake.operators.abbreviations import apply_with_dictionary_encoding
from tests.builders import make_df, write_long_user_agent_archive
from tests.comparison import measured, collect_row_counts

pytestmark = pytest.mark.usefixtures("dense_samples")


def test_dictionary_encoding_round_trip_preserves_bytes(modest_spark):
    rng = random.Random(0)
    frequent_values = [
        None,
        b"",
        b"\x00\x01",
        b"\xff",
        b"\xff\x00\x01",
        "é😀".encode(),
        b"long" * 99,
    ] * 40
    values = frequent_values + [rng.randbytes(rng.randrange(4)) for _ in range(400)]
    binary_df = make_df(
        modest_spark, list(zip(values, reversed(values))), a="binary", b="binary"
    )
    strings_df = binary_df.select(*(F.col(name).cast("string") for name in "ab"))
    shuffled_df = apply_with_dictionary_encoding(
        strings_df, ["a", "b"], lambda df: df.repartition(3)
    )
    assert shuffled_df.dtypes == strings_df.dtypes
    assert collect_row_counts(
        shuffled_df.select(*map(F.hex, "ab"))
    ) == collect_row_counts(binary_df.select(*map(F.hex, "ab")))


def test_song_join_avoids_shuffling_full_user_agents(modest_spark, tmp_path):
    archive_dir, user_agent_counts = write_long_user_agent_archive(tmp_path)
    with measured(modest_spark) as metrics:
        assert (
            collect_row_counts(
                plays_with_songs(modest_spark, archive_dir), "user_agent"
            )
            == user_agent_counts
        )
    assert metrics["bytes_shuffled"] < 250_000
