"""Tests for encoders and scalers against worked examples and reference computations."""

import numpy as np
import pytest

from hemline.operators.encoders import LabelEncoder, OneHotEncoder, TargetEncoder
from hemline.operators.scalers import BoxCox, RobustScaler
from hemline.queries.features import box_cox_transform
from hemline.sources.tables import create_small_df
from tests.support import assert_rows, collect_sorted_rows


def _make_fabrics_df(spark, *categories):
    return create_small_df(spark, zip(categories), "fabric string")


def test_label_encoder_maps_unseen_values_to_unknown_label_in_sort_order(spark):
    encoder = LabelEncoder.fit(_make_fabrics_df(spark, "velvet", "Wool"), ["fabric"])
    encoded_df = encoder.transform(
        _make_fabrics_df(spark, "Wool", "velvet", "Silk", None)
    )
    assert_rows(encoded_df, [("Wool", 0), ("velvet", 2), ("Silk", 1), (None, 1)])


def test_one_hot_encoder_preserves_indices_on_new_data(spark):
    encoder = OneHotEncoder.fit(
        _make_fabrics_df(spark, "b", "a.c", "", None), ["fabric"]
    )
    test_df = _make_fabrics_df(spark, "b", "new", None)
    assert_rows(encoder.names(), [(0, "fabric_"), (1, "fabric_a.c"), (2, "fabric_b")])
    assert_rows(
        encoder.transform(test_df), [("b", 3, [2]), ("new", 3, []), (None, 3, [])]
    )
    wide_df = encoder.transform_wide(test_df)
    assert wide_df.columns == [
        column_name for _, _, column_name in collect_sorted_rows(encoder.wide_names())
    ]
    assert_rows(wide_df, [(0, 0, 1), (0, 0, 0), (0, 0, 0)])


def test_target_encoder_smooths_rare_categories_toward_global_mean(spark):
    products_df = create_small_df(
        spark, [("a", 1), ("a", 3), (None, 100)], "fabric string, demand double"
    )
    encoded_df = TargetEncoder.fit(products_df, ["fabric"]).transform(
        _make_fabrics_df(spark, "a", "new", None)
    )
    assert_rows(
        encoded_df, [("a", 29.222222), ("new", 34.666667), (None, 34.666667)], 1e-6
    )


def test_robust_scaler_handles_zero_iqr_and_all_null_columns(spark):
    rows = [(1, 5, None), (2, 5, None), (3, 5, None), (4, 5, None), (100, 9, None)]
    df = create_small_df(spark, rows, "spread int, flat int, blank double")
    expected = [
        (-1, 0, None),
        (-0.5, 0, None),
        (0, 0, None),
        (0.5, 0, None),
        (48.5, 4, None),
    ]
    assert_rows(RobustScaler.fit(df, df.columns).transform(df), expected)


def _max_likelihood_exponent(values):
    exponents = np.arange(-4.9999, 5, 0.0002)
    unique_values, counts = np.unique(values, return_counts=True)
    # Omit the Box-Cox "- 1" term: it does not affect the variance and loses precision for very small powers.
    powers = unique_values ** exponents[:, None] / exponents[:, None]
    centred = powers - np.average(powers, axis=1, weights=counts)[:, None]
    variance = np.average(centred**2, axis=1, weights=counts)
    log_likelihood = (exponents - 1) * np.log(values).sum() - len(values) / 2 * np.log(
        variance
    )
    return exponents[log_likelihood.argmax()]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_box_cox_matches_grid_search(spark, request, folder):
    result_pdf = box_cox_transform(spark, request.getfixturevalue(folder)).toPandas()
    assert result_pdf.groupby("id").size().eq(4).all()
    for _, column_pdf in result_pdf.groupby("column_name"):
        positive_pdf = column_pdf[column_pdf.raw_value > 0]
        assert column_pdf.drop(positive_pdf.index).transformed.isna().all()
        if positive_pdf.raw_value.nunique() < 2:
            assert (
                column_pdf.exponent.isna().all() and column_pdf.transformed.isna().all()
            )
            continue
        (exponent,) = column_pdf.exponent.unique()
        assert exponent == pytest.approx(
            _max_likelihood_exponent(positive_pdf.raw_value), abs=0.001
        )
        np.testing.assert_allclose(
            positive_pdf.transformed, (positive_pdf.raw_value**exponent - 1) / exponent
        )


def test_box_cox_applies_log_transform_to_log_symmetric_values(spark):
    df = create_small_df(spark, zip([0.1, 1.0, 10.0, 0.0]), "x double")
    model = BoxCox.fit(df, ["x"])
    assert model.exponents == {"x": 0}
    assert [x for (x,) in collect_sorted_rows(model.transform(df))] == pytest.approx(
        [None, -np.log(10), 0, np.log(10)]
    )
