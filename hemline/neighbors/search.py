"""Exact top-k cosine similarity search using tiled matrix multiplication.

Both sides are split into equal-sized blocks, so duplicate photos cannot cause skew. Each task
multiplies a query block by a candidate block (a tile) and emits only k rows per query; pairs are
never materialized as rows. For a small corpus, a shuffle replicates each product to its tiles. For a
large corpus, that replication would grow quadratically, so blocks are materialized once and each tile
reads the ones it needs. Materialized blocks are clustered into cells of similar photos. Each query
searches its own cell first to get a lower bound on similarity, which prunes most other candidates.
Exact search still evaluates a fraction of all pairs. When that is too expensive,
``hemline.neighbors.approximate`` provides a drop-in replacement.
"""

import math
import operator
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate, combinations_with_replacement
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.functions.literals import constant
from hemline.functions.vector_batches import parse_in_batches
from hemline.neighbors.cells import block_number, nearest_cells
from hemline.neighbors.kernels import (
    AMONG_THEMSELVES,
    ASKING,
    CANDIDATES,
    MUTUAL,
    OFFERED,
    TIE_DECIMALS,
    Basis,
    fit_cells,
    pack_cells,
    search_batches,
    search_tiles,
    scan_candidates,
)
from hemline.operators.lookup import Lookup
from hemline.operators.ranking import top_per_key
from hemline.schema import EMBEDDING_SIZE
from hemline.workspace import materialize

# A task holds one block in memory, or two for a bidirectional search: 200 MB each at 512 dimensions.
MAX_BLOCK_ROWS = 32_768
# Pairs per tile: enough to justify the task overhead, while a failed task loses at most a minute or two.
MIN_TILE_PAIRS = 8_000_000
MAX_TILE_PAIRS = 4_000_000_000
# A task sorts its tile's rows, so queries are capped at 270 MB per tile even if it has few candidates.
MAX_TILE_QUERIES = 65_536
# A scan speeds up as its queries find better neighbours, so it covers more pairs in the same time budget.
MAX_SWEEP_PAIRS = 32_000_000_000
# Broadcast up to this many queries (32 MB) to avoid shuffling a large corpus.
MAX_BROADCAST_QUERIES = 8_192
# Approximate sample size (32 MB) for fitting cell centroids. Only affects speed: every product is searched.
PLACING_ROWS = 8_192
# Target number of candidates per cell, unless that leaves too few sampled rows per cell.
CELL_ROWS = 8_192

_MIN_TILES = 2
_MAX_CELLS = 512
_MAX_TASKS = 100_000
# Folds and seasons get separate blocks, as long as their numbers differ modulo this value.
_BANDS = 32
_GRIDS = "array<array<struct<start:long,height:long,width:long,role:int>>>"


class Eligibility(NamedTuple):
    """Neighbour filter on ``column``, evaluated as ``allows(candidate_value, query_value)``."""

    column: str
    allows: Callable | None


ANY_PRODUCT = Eligibility("id", None)
OTHER_PRODUCTS = Eligibility("id", operator.ne)
OTHER_FOLDS = Eligibility("fold", operator.ne)
EARLIER_SEASONS = Eligibility("id_season", operator.lt)


class Search(Protocol):
    """Interface for finding each query's ``k`` most similar eligible products in ``corpus``.

    Both inputs come from ``with_vectors`` and have a unique ``id``; the corpus also has ``demand``.
    The result has ``id``, ``neighbor_rank``, ``neighbor_id``, ``similarity``, ``neighbor_demand``.
    A product without a valid vector has similarity 0 to all others. Ties are broken by lowest id.
    """

    def __call__(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        k: int,
        eligible: Eligibility = ANY_PRODUCT,
    ) -> DataFrame: ...


def with_vectors(products: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Parse ``image_embedding`` into ``vector`` (null if invalid) and materialize the result."""
    parsed_df = (
        products.where(col("id").isNotNull())
        .withColumn("vector", parse_in_batches(col("image_embedding"), size))
        .withMetadata("vector", {"size": size})
    )
    return materialize(parsed_df.drop("image_embedding"))


def drop_surplus_duplicates(
    corpus: DataFrame, k: int, eligible: Eligibility
) -> DataFrame:
    """Drop duplicate photos that can never rank in the top k, and materialize the result.

    Ties are broken by lowest id, so only the first k eligible products per photo can be neighbours,
    or k + 1 if one of them may be the query. This avoids an all-pairs comparison among products
    that share a placeholder photo or have no photo.
    """
    return materialize(_keep_first_duplicates(corpus, k, eligible)).drop(
        "_photo", "_copy"
    )


def _photo_key(eligible: Eligibility) -> Column:
    """Build the deduplication key: a 128-bit hash of the vector, plus the fold or season if used."""
    group_cols = [] if eligible.column == "id" else [eligible.column]
    return struct(
        xxhash64("vector").alias("a"),
        xxhash64(lit(1), "vector").alias("b"),
        *group_cols,
    )


def _keep_first_duplicates(
    products: DataFrame, k: int, eligible: Eligibility
) -> DataFrame:
    keyed_df = products.withColumn("_photo", _photo_key(eligible))
    return top_per_key(keyed_df, ["_photo"], ["id"], k + 1, "_copy")


def _split_duplicates(
    products: DataFrame, k: int, eligible: Eligibility
) -> tuple[DataFrame, DataFrame]:
    """Split ``products`` into the first k + 1 per photo and the surplus duplicates.

    Surplus rows hold only ``id`` and ``stand_in``, the id of the photo's last retained product.
    Only hashes and ids are ranked, so vectors are neither sorted nor materialized again.
    """
    cutoff_df = _keep_first_duplicates(products, k, eligible).where(
        col("_copy") == k + 1
    )
    cutoff_lookup = Lookup.of(
        cutoff_df.select("_photo", col("id").alias("stand_in")), "_photo"
    )
    joined = cutoff_lookup.attach(
        products.withColumn("_photo", _photo_key(eligible)), spread_by=col("id")
    )
    is_surplus = col("id") > coalesce("stand_in", "id")
    return joined.where(~is_surplus).drop("_photo", "stand_in"), joined.where(
        is_surplus
    ).select("id", "stand_in")


def _pairs_per_tile(total_pairs: int, cores: int) -> int:
    """Choose a tile size that uses every core, provided there are enough pairs."""
    n_tiles = max(_MIN_TILES, min(cores, total_pairs // MIN_TILE_PAIRS))
    return min(MAX_TILE_PAIRS, total_pairs // n_tiles + 1)


def _n_tasks(n_tiles: int, total_pairs: int, cores: int) -> int:
    """Return the task count: one per tile, unless there are more small tiles than cores."""
    return max(
        _MIN_TILES, min(n_tiles, _MAX_TASKS, max(cores, total_pairs // MIN_TILE_PAIRS))
    )


def _tile_grid_shape(
    n_queries: int, n_candidates: int, tile_pairs: int
) -> tuple[int, int]:
    """Return the query and candidate block counts; each side is replicated once per block of the other."""
    n_tiles = max(1, math.ceil(n_queries * n_candidates / tile_pairs))
    min_replication_width = min(
        n_tiles, math.isqrt(n_tiles * n_candidates // max(1, n_queries))
    )
    width = max(1, min_replication_width, math.ceil(n_candidates / MAX_BLOCK_ROWS))
    return (
        max(math.ceil(n_tiles / width), math.ceil(n_queries / MAX_TILE_QUERIES)),
        width,
    )


def best_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Rank ``candidates``, which must include each query's top ``k``, into a ``Search`` result."""
    order_by = [rint(col("similarity") * 10.0**TIE_DECIMALS).desc(), "neighbor_id"]
    return top_per_key(candidates, ["id"], order_by, k, "neighbor_rank").select(
        "id", "neighbor_rank", "neighbor_id", "similarity", "neighbor_demand"
    )


def _search_columns(eligible: Eligibility) -> list[Column]:
    return [col("id").cast("long"), col(eligible.column).alias("group"), col("vector")]


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"The number of neighbours must be positive, not {k}")


def _apply_kernel(
    df: DataFrame, kernel: Callable, size: int, k: int, eligible: Eligibility
) -> DataFrame:
    _validate_k(k)
    search_fn = partial(kernel, size=size, k=k, allows=eligible.allows)
    return best_candidates(df.mapInArrow(search_fn, from_arrow_schema(CANDIDATES)), k)


def _vector_size(products: DataFrame) -> int:
    return products.schema["vector"].metadata.get("size", EMBEDDING_SIZE)


def search_cells(
    queries: DataFrame,
    corpus: DataFrame,
    cell_sizes: Sequence[tuple[int, int]],
    k: int,
    eligible: Eligibility,
) -> DataFrame:
    """Find each query's nearest neighbours among the candidates in the same ``cell``.

    ``cell_sizes[cell]`` holds the cell's query and candidate counts, which determine its number of
    tiles. A query may probe several cells, but each candidate belongs to only one.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    total_pairs = sum(n * m for n, m in cell_sizes)
    tile_pairs = _pairs_per_tile(total_pairs, cores)
    grids = [
        _tile_grid_shape(n_queries, n_candidates, tile_pairs)
        for n_queries, n_candidates in cell_sizes
    ]
    *offsets, n_tiles = accumulate(
        (height * width for height, width in grids), initial=0
    )
    grid = constant(grids, "array<array<long>>")[col("cell")]
    offset = constant(offsets, "array<long>")[col("cell")]
    height = grid[0]
    width = grid[1]

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("id"), n_blocks)

    # Replicate each query across one row of its cell's tile grid, and each candidate across one column.
    row_tiles = sequence(
        offset + hash_to_block(height) * width,
        offset + (hash_to_block(height) + 1) * width - 1,
    )
    column_tiles = sequence(
        offset + hash_to_block(width), offset + height * width - 1, width
    )
    columns = _search_columns(eligible)
    query_df = queries.select(
        explode(row_tiles).alias("tile"), lit(ASKING).alias("role"), *columns
    )
    corpus_df = corpus.select(
        explode(column_tiles).alias("tile"),
        lit(OFFERED).alias("role"),
        *columns,
        "demand",
    )
    tiles_df = query_df.unionByName(corpus_df, allowMissingColumns=True)
    return _search_tiles(
        tiles_df,
        _n_tasks(n_tiles, total_pairs, cores),
        _vector_size(queries),
        k,
        eligible,
    )


def _search_tiles(
    tiles_df: DataFrame, n_tasks: int, size: int, k: int, eligible: Eligibility
) -> DataFrame:
    partitioned_df = tiles_df.repartitionById(
        n_tasks, (col("tile") % n_tasks).cast("int")
    )
    return _apply_kernel(
        partitioned_df.sortWithinPartitions("tile", "role"),
        search_tiles,
        size,
        k,
        eligible,
    )


class _Band(NamedTuple):
    """Row count and min/max fold or season of a band: products bucketed by that value modulo ``_BANDS``."""

    number: int
    n_rows: int
    low: int
    high: int

    def may_choose_from(self, other: "_Band", eligible: Eligibility) -> bool:
        """Return whether ``other`` may contain eligible neighbours for any product in this band."""
        if eligible.column == "id" or self.low < self.high or other.low < other.high:
            return True
        return bool(eligible.allows(other.low, self.low))


def _plan_band_pairs(
    bands: Sequence[_Band], eligible: Eligibility, cores: int
) -> tuple[list[list[dict]], int]:
    """Return the tile grids for each band number, and the total task count.

    Each pair of bands gets one grid, unless neither is eligible for the other. A band paired with itself
    uses only the upper triangle of its grid. A grid's tiles are numbered from its ``start`` offset.
    """
    total_pairs = sum(band.n_rows for band in bands) ** 2 // 2
    block_rows = min(
        MAX_BLOCK_ROWS, math.isqrt(_pairs_per_tile(total_pairs, cores)) + 1
    )
    grids, offset = [[] for _ in range(_BANDS)], 0
    for left, right in combinations_with_replacement(bands, 2):
        if not left.may_choose_from(right, eligible):
            left, right = right, left
        if not left.may_choose_from(right, eligible):
            continue
        height, width = (math.ceil(band.n_rows / block_rows) for band in (left, right))
        grid = {"start": offset, "height": height, "width": width}
        if left is right:
            grids[left.number].append(grid | {"role": AMONG_THEMSELVES})
            offset += height * (height + 1) // 2
        else:
            grids[left.number].append(
                grid
                | {"role": MUTUAL if right.may_choose_from(left, eligible) else ASKING}
            )
            grids[right.number].append(grid | {"role": OFFERED})
            offset += height * width
    return grids, _n_tasks(offset, total_pairs, cores)


def _self_search(products: DataFrame, k: int, eligible: Eligibility) -> DataFrame:
    """Search ``products`` against themselves, assigning each pair to one tile and skipping ineligible blocks."""
    band = (
        lit(0)
        if eligible.column == "id"
        else pmod(eligible.column, lit(_BANDS)).cast("int")
    )
    stats_df = products.groupBy(band.alias("band")).agg(
        count("*"), F.min(eligible.column), F.max(eligible.column)
    )
    cores = products.sparkSession.sparkContext.defaultParallelism
    grids, n_tasks = _plan_band_pairs(
        sorted(_Band(*row) for row in stats_df.collect()), eligible, cores
    )

    own = col("own")
    other = col("other")
    role = col("role")
    is_candidate = role == OFFERED
    in_triangle = role == AMONG_THEMSELVES
    n_own_blocks = when(is_candidate, col("width")).otherwise(col("height"))
    n_other_blocks = when(is_candidate, col("height")).otherwise(col("width"))
    max_block = greatest(own, other)
    min_block = least(own, other)
    tile_id = col("start") + (
        when(in_triangle, shiftright(max_block * (max_block + 1), 1) + min_block)
        .when(is_candidate, other * col("width") + own)
        .otherwise(own * col("width") + other)
    )
    role = (
        when(in_triangle & (own < other), OFFERED)
        .when(in_triangle & (own > other), MUTUAL)
        .otherwise(role)
    )
    tiles_df = (
        products.select(
            *_search_columns(eligible), "demand", inline(constant(grids, _GRIDS)[band])
        )
        .withColumn("own", pmod(xxhash64("id"), n_own_blocks))
        .withColumn("other", explode(sequence(lit(0), n_other_blocks - 1)))
        .select(
            tile_id.alias("tile"), role.alias("role"), "id", "group", "vector", "demand"
        )
    )
    return _search_tiles(tiles_df, n_tasks, _vector_size(products), k, eligible)


def _scan_grid_shape(n_queries: int, n_candidates: int, cores: int) -> tuple[int, int]:
    """Return the query block and candidate partition counts, sized to fill whole waves of tasks."""
    # Each block streams all candidates but holds few in memory, which leaves room for twice as many queries.
    block_rows = 2 * MAX_BLOCK_ROWS
    width = max(
        _MIN_TILES,
        math.ceil(min(n_queries, block_rows) * n_candidates / MAX_SWEEP_PAIRS),
    )
    n_waves = max(1, math.ceil(math.ceil(n_queries / block_rows) * width / cores))
    return max(1, n_waves * cores // width), width


def _assign_cells(
    queries: DataFrame, corpus: DataFrame, eligible: Eligibility
) -> tuple[DataFrame, Basis]:
    """Return queries and candidates tagged with ``role`` and cell (as ``tile``), and their shared basis."""
    n_candidates = corpus.count()
    sample_df = corpus.where(
        pmod(xxhash64("id"), lit(n_candidates)) < PLACING_ROWS
    ).select("vector")
    n_cells = min(_MAX_CELLS, math.ceil(n_candidates / CELL_ROWS))
    centroids, basis = fit_cells(
        sample_df.toArrow()["vector"].combine_chunks(), _vector_size(queries), n_cells
    )

    columns = [
        nearest_cells(corpus.sparkSession, centroids, 1)[0].alias("tile"),
        *_search_columns(eligible),
    ]
    role = AMONG_THEMSELVES if queries is corpus else OFFERED
    products = corpus.select(
        lit(role).alias("role"), *columns, col("demand").cast("double")
    )
    if queries is not corpus:
        products = products.unionByName(
            queries.select(lit(ASKING).alias("role"), *columns),
            allowMissingColumns=True,
        )
    return products, basis


def _search_by_scan(
    queries: DataFrame, corpus: DataFrame, k: int, eligible: Eligibility
) -> DataFrame:
    """Search with one task per query block and candidate partition, shuffling each candidate once."""
    _validate_k(k)
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    size = _vector_size(queries)
    products, basis = _assign_cells(queries, corpus, eligible)
    cell = col("tile")
    is_query = col("role") != OFFERED
    is_candidate = col("role") != ASKING
    counts_df = products.groupBy(cell).agg(
        count("*"), count_if(is_query), count_if(is_candidate)
    )
    counts_by_cell = {cell_id: counts for cell_id, *counts in counts_df.collect()}
    n_rows, n_queries, n_candidates = zip(
        *(counts_by_cell.get(cell_id, (0, 0, 0)) for cell_id in range(_MAX_CELLS))
    )
    height, width = _scan_grid_shape(sum(n_queries), sum(n_candidates), cores)
    if queries is corpus:
        # The materialized blocks double as query blocks here, and every core should have one to pack.
        n_blocks = height = max(height, cores)
    else:
        n_blocks = width * math.ceil(max(cores, sum(n_rows) / MAX_BLOCK_ROWS) / width)

    partitioned_df = (
        products.withColumn("block", block_number(cell, n_queries, height))
        .repartitionById(n_blocks, block_number(cell, n_rows, n_blocks))
        .sortWithinPartitions("tile", "role", "block")
    )
    pack_fn = partial(pack_cells, size=size, k=k, allows=eligible.allows, basis=basis)
    query_df = corpus_df = materialize(
        partitioned_df.mapInArrow(pack_fn, "role int, block int, products binary")
    )
    if queries is not corpus:
        query_df = materialize(
            query_df.where(is_query).repartitionById(height, "block")
        )
        corpus_df = corpus_df.where(is_candidate)

    # The lower 33 bits of this id are the row index within the partition.
    is_first = monotonically_increasing_id() % 2**33 == 0
    corpus_parts = corpus_df.coalesce(width).select(
        col("products").alias("offered"), is_first.alias("opens_share")
    )
    query_blocks = query_df.select(
        col("products").alias("asking"), is_first.alias("opens_block")
    )
    # Each candidate partition is paired with each query block in one task. Joining rows only to the other
    # side's first row gives that task each row once: the queries first, then the candidates.
    starts_part = col("opens_share")
    starts_block = col("opens_block")
    tiles_df = corpus_parts.join(
        query_blocks.hint("shuffle_replicate_nl"), starts_part | starts_block
    ).select(
        when(starts_part, col("asking")).alias("asking"),
        when(starts_block, col("offered")).alias("offered"),
    )
    return _apply_kernel(
        tiles_df, partial(scan_candidates, basis=basis), size, k, eligible
    )


def _search_distinct_photos(
    products: DataFrame, k: int, eligible: Eligibility
) -> DataFrame:
    """Search ``products`` against themselves, comparing only the first k + 1 products per photo.

    The last of those is never its own neighbour, so its results are reused for the surplus duplicates.
    """
    retained_df, surplus_df = _split_duplicates(products, k, eligible)
    neighbors_df = materialize(_search_by_scan(retained_df, retained_df, k, eligible))
    surplus_neighbors_df = surplus_df.join(
        neighbors_df.withColumnRenamed("id", "stand_in"), "stand_in"
    )
    return neighbors_df.unionByName(surplus_neighbors_df.select(neighbors_df.columns))


def _search_few_queries(
    queries: DataFrame, corpus: DataFrame, k: int, eligible: Eligibility
) -> DataFrame:
    columns = _search_columns(eligible)
    batches = queries.select(*columns).toArrow().combine_chunks().to_batches()
    kernel = partial(
        search_batches, queries=corpus.sparkSession.sparkContext.broadcast(batches)
    )
    return _apply_kernel(
        corpus.select(*columns, "demand"), kernel, _vector_size(queries), k, eligible
    )


def exact_neighbors(
    queries: DataFrame, corpus: DataFrame, k: int, eligible: Eligibility = ANY_PRODUCT
) -> DataFrame:
    """Run an exact ``Search``, choosing the strategy based on the input sizes."""
    n_candidates = corpus.count()
    if queries is corpus:
        search_fn = (
            _search_distinct_photos if n_candidates > MAX_BLOCK_ROWS else _self_search
        )
        return search_fn(corpus, k, eligible)
    n_queries = queries.count()
    if n_candidates > MAX_BLOCK_ROWS:
        if n_queries <= MAX_BROADCAST_QUERIES:
            return _search_few_queries(queries, corpus, k, eligible)
        return _search_by_scan(
            queries, _split_duplicates(corpus, k, eligible)[0], k, eligible
        )
    queries, corpus = (df.withColumn("cell", lit(0)) for df in (queries, corpus))
    return search_cells(queries, corpus, [(n_queries, n_candidates)], k, eligible)
