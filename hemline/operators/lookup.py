"""Skew-tolerant joins against a lookup table with one row per join key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from hemline.functions.numbers import total
from hemline.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
SALTS = 32

_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a unique ``key`` column, and its estimated size."""

    table: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Lookup":
        """Materialize ``df`` and estimate its size in bytes."""
        materialized_df = materialize(df)
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        return cls(
            materialized_df, key, materialized_df.agg(total(row_bytes)).first()[0]
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def attach(self, df: DataFrame, spread_by: Column) -> DataFrame:
        """Left join ``df`` to the lookup table; the added columns are null for unmatched keys.

        A small table is broadcast. A large one uses a salted shuffle join, which distributes each
        key over ``SALTS`` tasks by hashing ``spread_by``, so that should vary between rows. Adaptive
        query execution further splits any partitions that are still skewed.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.key, "left")
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
        )
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(spread_by), lit(SALTS)).cast("int")
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.key, "_salt"], "left"
        ).drop("_salt")
