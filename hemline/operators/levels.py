"""Helpers and lookup tables for the levels (distinct values) of categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit, struct

from hemline.operators.lookup import Lookup


def stack_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``level``, retaining the ``keep`` columns."""
    string_df = df.select(*keep, *(col(name).cast("string") for name in columns))
    return string_df.unpivot(list(keep), list(columns), "column_name", "level")


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each non-null level of each of ``columns``."""
    unpivoted_df = stack_levels(df, columns).filter(col("level").isNotNull())
    return unpivoted_df.groupBy("column_name", "level").agg(count("*").alias("n"))


def unseen_levels(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``level_counts`` of ``df`` for levels absent from ``reference_df``."""
    known_levels_df = level_counts(reference_df, columns)
    return level_counts(df, columns).join(
        known_levels_df, ["column_name", "level"], "left_anti"
    )


def _level_key(column_name: Column, level: Column) -> Column:
    return concat(column_name, lit("="), level.cast("string"))


@dataclass(frozen=True)
class LevelTable:
    """Lookup table with one fitted ``value`` per ``column_name`` and ``level``.

    Free-text attributes have unbounded cardinality, so the table stays distributed. If it is small,
    all columns reuse a single broadcast. Otherwise only columns with large lookups need a shuffle.
    """

    lookup: Lookup

    @classmethod
    def of(cls, df: DataFrame) -> "LevelTable":
        """Materialize a lookup from ``df``, which has ``column_name``, ``level`` and ``value``."""
        join_key = _level_key(col("column_name"), col("level")).alias("_key")
        entry = struct("column_name", "level", "value").alias("_entry")
        return cls(Lookup.of(df.select(join_key, entry), "_key"))

    @property
    def values(self) -> DataFrame:
        """The underlying ``column_name``, ``level`` and ``value`` rows."""
        return self.lookup.table.select("_entry.*")

    def _lookup_for(self, column: str) -> Lookup:
        if self.lookup.is_small:
            return self.lookup
        return Lookup.of(
            self.lookup.table.filter(col("_entry.column_name") == column), "_key"
        )

    def attach(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add each column's fitted value as ``output_cols[column]``; null and unseen levels map to null."""
        row_struct = struct(*df.columns)
        for column, output_col in output_cols.items():
            keyed_df = df.withColumn("_key", _level_key(lit(column), col(column)))
            joined_df = self._lookup_for(column).attach(keyed_df, spread_by=row_struct)
            df = joined_df.withColumn(output_col, col("_entry.value")).drop(
                "_key", "_entry"
            )
        return df
