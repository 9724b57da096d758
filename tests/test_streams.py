"""Streaming jobs match their batch counterparts, with no lost or duplicate rows after a restart."""

import pytest

from hearthmark.plans.scoring import score_saved_blend
from hearthmark.sources.keyed_table import KeyedTable
from hearthmark.streaming.metrics import stream_running_metrics
from hearthmark.streaming.metrics_sql import RUNNING_METRICS
from hearthmark.streaming.scoring import stream_score_homes
from tests import made_up
from tests.support import assert_same_rows, read_rows, run_sql


def test_streaming_predictions_match_batch(spark, data_dir):
    expected = score_saved_blend(spark, data_dir).select("id", "sale_price")
    assert_same_rows(stream_score_homes(spark, data_dir), expected)


def test_scoring_processes_only_new_homes_after_restart(spark, made_up_dir, tmp_path):
    homes = read_rows(made_up_dir, "homes_unpriced")
    for index in range(2):
        made_up.write_file(
            tmp_path / f"homes_unpriced.parquet/{index}.parquet", homes[index::2]
        )
        prices = stream_score_homes(
            spark, str(tmp_path), made_up_dir, output_dir=str(tmp_path)
        )
    assert_same_rows(
        prices, score_saved_blend(spark, made_up_dir).select("id", "sale_price")
    )


def test_metrics_recover_from_crash_between_upsert_and_commit(
    spark, made_up_dir, tmp_path, monkeypatch
):
    rows = read_rows(made_up_dir, "saved_oof")
    work_dir = str(tmp_path)
    original_upsert = KeyedTable.upsert
    upsert_results = []
    for index in range(3):
        made_up.write_file(
            tmp_path / f"saved_oof.parquet/{index}.parquet", rows[index::3]
        )

    def upsert_then_crash(table, changes):
        upsert_results.append(original_upsert(table, changes))
        if len(upsert_results) == 2:
            raise RuntimeError("crashed")

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_crash)
    with pytest.raises(Exception, match="crashed"):
        stream_running_metrics(spark, work_dir, work_dir, files_per_batch=1)
    assert_same_rows(
        stream_running_metrics(spark, work_dir, work_dir),
        run_sql(made_up_dir, RUNNING_METRICS),
    )
