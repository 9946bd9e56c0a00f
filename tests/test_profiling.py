"""Tests for approximate profiling error bounds, histograms and exploration report publishing."""

import numpy as np
import pytest

from hemline.jobs.exploration import REPORT_TABLES, explore, read_report_table
from hemline.operators.profiling import histogram
from hemline.queries import exploration, exploration_sql
from hemline.queries.shared_sql import WITH_PRODUCTS, expand_template
from hemline.sources.tables import get_input_paths, create_small_df
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["large_dir", "awkward_dir", "empty_dir"]
)


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = exploration.approx_profile_cardinality(spark, data_dir).collect()
    count_exprs = expand_template(
        "[count(@), count(DISTINCT @)] AS @", (row.column_name for row in estimates)
    )
    (exact_counts,) = run_sql(
        f"{WITH_PRODUCTS} SELECT {count_exprs} FROM panel", data_dir
    ).to_pylist()
    assert len(estimates) == 35
    for name, n_values, estimate in estimates:
        assert n_values == exact_counts[name][0]
        assert estimate == pytest.approx(exact_counts[name][1], rel=0.05)


@parametrize_data_dirs
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for row in exploration.approx_profile_quartiles(spark, data_dir).collect():
        column = run_sql(
            f"{WITH_PRODUCTS} SELECT {row.column_name} FROM panel", data_dir
        )[0]
        values = column.drop_null().to_numpy()
        if not len(values):
            assert row[1:] == (0, None, None, None, None, None)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)
        ):
            assert estimate in values
            assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
            assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize(
    ("values", "edges", "bins"),
    [
        ([0, 1, 1, 3], None, [(1, 0, 1, 3), (2, 1, 2, 0), (3, 2, 3, 1)]),
        ([7, 7, None], None, [(1, 7, 7, 2)]),
        ([0, 5, 6], [0, 5, 50], [(1, 0, 5, 2), (2, 5, 50, 1)]),
    ],
)
def test_histogram_bins_include_upper_edge(spark, values, edges, bins):
    assert_rows(
        histogram(create_small_df(spark, zip(values), "x int"), "x", edges), bins
    )


def test_rerun_replaces_previous_report(spark, tiny_dir, tmp_path):
    report_dir = str(tmp_path)
    first, second = (
        collect_sorted_rows(explore(spark, *get_input_paths(tiny_dir), report_dir))
        for _ in range(2)
    )
    assert first == second
    for name in REPORT_TABLES:
        statement = getattr(exploration_sql, name.upper())
        assert_matches_sql(
            read_report_table(spark, report_dir, name), statement, tiny_dir
        )
