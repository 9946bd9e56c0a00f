"""DuckDB SQL equivalents of the queries in ``lookalikes``."""

from hemline.queries.shared_sql import (
    ERROR_METRICS,
    FOLD_EXPR,
    INVENTORY_SCORE,
    WITH_EMBEDDINGS,
    cosine_similarity,
    neighbor_features,
    neighbors,
)


def _build_forecast_join(
    queries: str, corpus: str, k: int = 10, eligible: str = "true"
) -> str:
    return f"""{queries} LEFT JOIN (
        SELECT id, count(*)::INT AS n, avg(neighbor_demand) AS mean_demand
        FROM ({neighbors(queries, corpus, k, eligible)}) GROUP BY id) USING (id)"""


SIMILAR_PAST_PRODUCTS = WITH_EMBEDDINGS + neighbors(
    "past_photos", "past_photos", 20, "q.id <> c.id"
)

NEW_PRODUCT_NEIGHBORS = WITH_EMBEDDINGS + neighbors("new_photos", "past_photos", 20)

PAST_NEIGHBOR_FEATURES = WITH_EMBEDDINGS + neighbor_features(
    "past_photos", "past_photos"
)

NEW_NEIGHBOR_FEATURES = WITH_EMBEDDINGS + neighbor_features("new_photos", "past_photos")

KNN_PRODUCTION_PLAN = f"""{WITH_EMBEDDINGS}
SELECT id, coalesce(mean_demand, 0) AS prediction,
    trunc(greatest(prediction, 0))::BIGINT AS production
FROM {_build_forecast_join("new_photos", "past_photos")}"""

IMAGE_KNN_BACKTEST = f"""{WITH_EMBEDDINGS}
SELECT id, demand, mean_demand AS prediction,
    abs(demand - prediction) * CASE WHEN prediction < demand THEN 3 ELSE 1 END AS weighted_error
FROM {_build_forecast_join("held_out", "training")}"""

KNN_OUT_OF_FOLD = f"""{WITH_EMBEDDINGS}, folded AS (SELECT *, {FOLD_EXPR} AS fold FROM past_photos)
SELECT id, fold, demand, mean_demand AS prediction
FROM {_build_forecast_join("folded", "folded", eligible="q.fold <> c.fold")}"""

KNN_SIZE_SWEEP = WITH_EMBEDDINGS + " UNION ALL ".join(
    f"""SELECT k, count(*) AS n_products, {ERROR_METRICS}, {INVENTORY_SCORE}
    FROM (SELECT {k} AS k, demand AS y, mean_demand AS p FROM {_build_forecast_join("held_out", "training", k)})
    WHERE p IS NOT NULL GROUP BY k""" for k in (1, 5, 10, 20, 50)
)

SEASON_FORWARD_BACKTEST = f"""{WITH_EMBEDDINGS}
SELECT id, id_season, demand, coalesce(n, 0) AS n_neighbors, mean_demand AS prediction
FROM {_build_forecast_join("past_photos", "past_photos", eligible="c.id_season < q.id_season")}
WHERE id_season IS NOT NULL"""

REISSUE_PHOTO_SIMILARITY = f"""{WITH_EMBEDDINGS}
SELECT id, demand AS past_demand, {cosine_similarity("n.vector", "p.vector")} AS similarity
FROM new_photos n JOIN past_photos p USING (id)"""
