"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EMBEDDING_SIZE = 512

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTE_TYPES = {
    "id_season": _INT,
    "aggregated_family": _TEXT,
    "family": _TEXT,
    "category": _TEXT,
    "fabric": _TEXT,
    "color_name": _TEXT,
    "color_rgb": _TEXT,
    "image_embedding": _TEXT,
    "length_type": _TEXT,
    "silhouette_type": _TEXT,
    "waist_type": _TEXT,
    "neck_lapel_type": _TEXT,
    "sleeve_length_type": _TEXT,
    "heel_shape_type": _TEXT,
    "toecap_type": _TEXT,
    "woven_structure": _TEXT,
    "knit_structure": _TEXT,
    "print_type": _TEXT,
    "archetype": _TEXT,
    "moment": _TEXT,
    "phase_in": _TEXT,
    "phase_out": _TEXT,
    "life_cycle_length": _INT,
    "num_stores": _INT,
    "num_sizes": _INT,
    "extended_sizes": BooleanType(),
    "price": _DOUBLE,
}
_WEEKLY_TYPES = {
    "year": _INT,
    "num_week_iso": _INT,
    "weekly_sales": _DOUBLE,
    "weekly_demand": _DOUBLE,
    "production": _LONG,
}

# Product attributes that are known before launch.
ATTRIBUTES = tuple(_ATTRIBUTE_TYPES)
PHASE_DATES = ("phase_in", "phase_out")
CATEGORICALS = tuple(
    name
    for name, data_type in _ATTRIBUTE_TYPES.items()
    if data_type == _TEXT and name not in ("color_rgb", "image_embedding", *PHASE_DATES)
)

CATALOGUE_EXPORT = _build_schema(id=_LONG, **_ATTRIBUTE_TYPES)
HISTORY_EXPORT = _build_schema(id=_LONG, **_ATTRIBUTE_TYPES, **_WEEKLY_TYPES)

WEEKLY_PANEL = _build_schema(
    row_id=_LONG,
    id=_LONG,
    **_ATTRIBUTE_TYPES,
    **_WEEKLY_TYPES,
    loaded_at=TimestampNTZType(),
)
NEW_PRODUCTS = _build_schema(
    id=_LONG, **_ATTRIBUTE_TYPES, **{f"extra_{n}": _TEXT for n in range(1, 6)}
)
CSV_LINES = _build_schema(
    line_id=_LONG, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
)
PLAN_LINES = _build_schema(file_name=_TEXT, id=_LONG, production=_LONG)
PAST_FORECASTS = _build_schema(model_name=_TEXT, id=_LONG, fold=_INT, predicted=_DOUBLE)
FOLD_FORECASTS = _build_schema(
    model_name=_TEXT, id=_LONG, fold=_INT, log_target=BooleanType(), raw_output=_DOUBLE
)

TABLE_SCHEMAS = {
    "weekly_panel": WEEKLY_PANEL,
    "new_products": NEW_PRODUCTS,
    "panel_csv_lines": CSV_LINES,
    "catalogue_csv_lines": CSV_LINES,
    "plan_lines": PLAN_LINES,
    "past_forecasts": PAST_FORECASTS,
    "fold_forecasts": FOLD_FORECASTS,
}
