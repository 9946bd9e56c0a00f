"""Forecast metrics as aggregate expressions, usable with any grouping in batch or streaming queries."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from hemline.functions.numbers import non_negative

# Cost per unit of lost sales in each score, relative to a cost of 1 per unit of excess stock.
INVENTORY_PENALTY = 1.5
ASYMMETRIC_PENALTY = 2.0
SHORTFALL_PENALTY = 3.0

# The mean weighted error, in units, at which the shortfall score reaches 0.
SHORTFALL_SCALE = 50.0

_DEMAND_EPSILON = 1e-6


@dataclass(frozen=True)
class ErrorMetrics:
    """Metrics comparing the ``predicted`` and ``actual`` columns. Rows where either is null are skipped."""

    actual: str = "demand"
    predicted: str = "prediction"

    @property
    def _miss(self) -> Column:
        return col(self.actual) - col(self.predicted)

    def _paired(self, column_name: str) -> Column:
        return when(self._miss.isNotNull(), col(column_name))

    @property
    def lost_sales(self) -> Column:
        """Units of demand in excess of the forecast, per row."""
        return non_negative(self._miss)

    @property
    def excess_stock(self) -> Column:
        """Forecast units in excess of demand, per row."""
        return non_negative(col(self.predicted) - col(self.actual))

    def cost(self, penalty: float = INVENTORY_PENALTY) -> Column:
        """Return the absolute error per row, with shortfalls weighted by ``penalty``."""
        return penalty * self.lost_sales + self.excess_stock

    def n_products(self) -> Column:
        """Return the number of scored forecasts."""
        return count(self._miss).alias("n_products")

    def mae(self) -> Column:
        """Return the mean absolute error."""
        return avg(F.abs(self._miss)).alias("mae")

    def rmse(self) -> Column:
        """Return the root mean squared error."""
        return sqrt(avg(self._miss * self._miss)).alias("rmse")

    def shifted_mape(self) -> Column:
        """Return the MAPE with demand + 1 as the denominator, so that zero demand can be scored."""
        relative_error = try_divide(self._miss, col(self.actual) + 1)
        return (100 * avg(F.abs(relative_error))).alias("mape")

    def r_squared(self) -> Column:
        """Return the squared Pearson correlation, or null if either column is constant."""
        actual = self._paired(self.actual)
        predicted = self._paired(self.predicted)
        has_variance = (F.min(actual) < F.max(actual)) & (
            F.min(predicted) < F.max(predicted)
        )
        stddev_product = stddev_pop(actual) * stddev_pop(predicted)
        correlation = try_divide(covar_pop(actual, predicted), stddev_product)
        return when(has_variance, least(correlation * correlation, lit(1.0))).alias(
            "r_squared"
        )

    def stock_totals(self) -> list[Column]:
        """Return total lost sales and total excess stock."""
        return [
            F.sum(self.lost_sales).alias("total_lost_sales"),
            F.sum(self.excess_stock).alias("total_excess_stock"),
        ]

    def inventory_score(self, penalty: float = INVENTORY_PENALTY) -> Column:
        """Return 100 minus the total cost as a percentage of total demand, floored at 0."""
        total_demand = F.sum(self._paired(self.actual))
        score = non_negative(
            100 * (1 - try_divide(F.sum(self.cost(penalty)), total_demand))
        )
        return when(total_demand == 0, 0.0).otherwise(score).alias("custom_score")

    def inventory_metrics(self) -> list[Column]:
        """Return error metrics, lost sales, excess stock and the inventory score."""
        return [
            self.n_products(),
            self.mae(),
            self.rmse(),
            avg(self.lost_sales).alias("avg_lost_sales_per_product"),
            avg(self.excess_stock).alias("avg_excess_stock_per_product"),
            *self.stock_totals(),
            self.inventory_score(),
        ]

    def asymmetric_score(
        self, penalty: float = ASYMMETRIC_PENALTY, where: Column | None = None
    ) -> Column:
        """Return 100 / (1 + mean per-product cost-to-demand ratio) over the rows matching ``where``."""
        loss = try_divide(self.cost(penalty), col(self.actual) + _DEMAND_EPSILON)
        filtered_loss = loss if where is None else when(where, loss)
        return try_divide(lit(100.0), 1 + avg(filtered_loss))

    def shortfall_metrics(
        self, penalty: float = SHORTFALL_PENALTY, scale: float = SHORTFALL_SCALE
    ) -> list[Column]:
        """Return the mean weighted error, its score, and how often forecasts fall short of or cover demand."""
        mean_error = avg(self.cost(penalty))
        return [
            self.n_products(),
            mean_error.alias("mean_error"),
            F.round(non_negative(100 * (1 - mean_error / scale)), 2).alias("score"),
            (100 * avg((self._miss > 0).cast("double"))).alias("pct_under"),
            (100 * avg((self._miss <= 0).cast("double"))).alias("pct_over"),
        ]
