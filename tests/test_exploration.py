"""Test the exploration report, sketch accuracy, and statistics on tiny or zero-variance tables."""

import pyarrow as pa
import pytest

from hearthmark.operators import association
from hearthmark.plans import exploration, exploration_sql
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    to_records,
    read_rows,
    run_sql,
    measure_peak_memory_mb,
)


def test_report_uses_only_development_set(spark, data_dir, tmp_path):
    dev_ids = set(brute_force.read_development_set(data_dir)["id"])
    dev_dir = made_up.write_tables(
        tmp_path,
        homes_sold=[
            home for home in read_rows(data_dir, "homes_sold") if home["id"] in dev_ids
        ],
    )

    def query_by_key(sql: str, key_col: str) -> dict:
        return {row[key_col]: row for row in run_sql(dev_dir, sql)}

    duplicate_counts = query_by_key(exploration_sql.DUPLICATE_COUNTS, "scope")
    dominance_labels = [
        row["verdict"] for row in run_sql(dev_dir, exploration_sql.FEATURE_DOMINANCE)
    ]
    missing_profile = run_sql(dev_dir, exploration_sql.MISSING_VALUE_PROFILE)
    raw_stats, log_stats = map(
        query_by_key(exploration_sql.TARGET_DISTRIBUTION, "scaling").get, ("raw", "log")
    )
    top_numeric = query_by_key(exploration_sql.NUMERIC_TARGET_CORRELATION, "place")[1]
    top_categorical = query_by_key(exploration_sql.CATEGORY_ETA_SQUARED, "place")[1]
    top_pair = query_by_key(exploration_sql.CATEGORY_PAIR_ASSOCIATION, "place")[1]
    expected = {
        "homes": len(dev_ids),
        "duplicates_without_id": duplicate_counts["without_id"]["duplicates"],
        "duplicates_by_features": duplicate_counts["features_only"]["duplicates"],
        "constant_features": dominance_labels.count("constant"),
        "near_constant_features": dominance_labels.count("near_constant"),
        "missing_values": sum(row["missing_count"] for row in missing_profile),
        "unknown_values": sum(row["unknown_count"] for row in missing_profile),
        "price_skewness": raw_stats["skewness"],
        "log_skewness": log_stats["skewness"],
        "price_outliers": raw_stats["low_outliers"] + raw_stats["high_outliers"],
        "log_outliers": log_stats["low_outliers"] + log_stats["high_outliers"],
        "top_number": top_numeric["feature"],
        "top_correlation": top_numeric["correlation"],
        "top_category": top_categorical["feature"],
        "top_eta_squared": top_categorical["eta_squared"],
        "top_cramers_v": top_pair["cramers_v"],
    }
    assert_same_rows(
        exploration.explore_development_set(spark, data_dir, str(tmp_path)), [expected]
    )
    run_dir = str(tmp_path / "exploration/run-000001")
    assert_same_rows(
        spark.read.parquet(f"{run_dir}/box_figures"),
        run_sql(dev_dir, exploration_sql.CATEGORY_BOX_STATS),
    )


def test_report_scans_source_only_to_split_and_materialize(
    spark, made_up_dir, monkeypatch
):
    sold_df = exploration._sold(spark, made_up_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        exploration, "_sold", lambda *_: sold_df.mapInArrow(count_rows, sold_df.schema)
    )
    exploration.explore_development_set(spark, made_up_dir)
    assert rows_read.value == 4 * sold_df.count()


def test_correlations_are_independent_of_arrow_batch_size(spark, made_up_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    expected = run_sql(made_up_dir, exploration_sql.TOP_CORRELATION_MATRIX)
    assert_same_rows(exploration.top_correlation_matrix(session, made_up_dir), expected)


def test_sketches_stay_within_error_bounds(spark, data_dir):
    homes_df = brute_force.read_homes(data_dir)
    profile = to_records(exploration.approx_numeric_profile(spark, data_dir))
    assert len(profile) == 36
    for row in profile:
        values = homes_df[row.pop("feature")].dropna()
        if values.empty:
            assert list(row.values()) == [0, None, None, 0, None, None, None]
            continue
        assert (row["homes"], row["minimum"], row["maximum"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row["distinct_values"] == pytest.approx(values.nunique(), rel=0.03)
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values == row[name]).any()
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


@pytest.mark.parametrize(
    "job",
    [
        exploration.target_distribution,
        exploration.category_eta_squared,
        exploration.category_pair_association,
        exploration.top_correlation_matrix,
        exploration.sale_terms_crosstab,
    ],
)
@pytest.mark.parametrize("count", [1, 4])
def test_jobs_handle_tiny_input_with_constant_price(spark, tmp_path, job, count):
    homes = [
        made_up.make_home(n) | {"sale_price": 123_457, "sale_type": None}
        for n in range(count)
    ]
    input_dir = made_up.write_tables(tmp_path, homes_sold=homes)
    assert_same_rows(
        job(spark, input_dir),
        run_sql(input_dir, getattr(exploration_sql, job.__name__.upper())),
    )


def test_level_pair_counting_uses_bounded_memory():
    batch = pa.record_batch({f"c{n}": ["a", "b"] * 5000 for n in range(20)})
    pair_counts, peak_mb = measure_peak_memory_mb(
        lambda: pa.Table.from_batches(association._count_level_pairs([batch] * 30))
    )
    assert sum(pair_counts["homes"].to_pylist()) == 190 * 300_000 and peak_mb < 16
