"""Matrix kernels for image similarity search, which run inside Spark tasks on Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

# Rank on similarities rounded to this many decimals, so floating-point noise cannot reorder identical images.
TIE_DECIMALS = 9

CANDIDATES = pa.schema(
    [
        ("id", pa.int64()),
        ("neighbor_id", pa.int64()),
        ("similarity", pa.float64()),
        ("neighbor_demand", pa.float64()),
    ]
)

# A row's role in a tile: a candidate (OFFERED), a query (ASKING), part of a block searched against the
# candidates in both directions (MUTUAL), or part of a block searched against itself (AMONG_THEMSELVES).
OFFERED, ASKING, MUTUAL, AMONG_THEMSELVES = range(4)

# Limit on the number of similarities a task holds in memory at once.
_CHUNK_SIDE = 2_000
_CHUNK_CELLS = _CHUNK_SIDE**2
# Extra seed candidates scored beyond k, so that a few loose bounds do not lower the pruning threshold.
_SPARE_CANDIDATES = 6
# Approximate number of candidate stripes. A query's upper bounds are summarized by their maximum per stripe.
_STRIPES = 1_024
# Maximum fraction of the variance that the principal directions may discard, and the minimum number of
# candidates for which computing those directions is worthwhile.
_LEFT_OUT_SHARE = 0.05
_MIN_PROJECTED_ROWS = 6_000
# Cost of scoring one pair individually, relative to one pair in a dense float64 matrix multiplication.
_CHOSEN_PAIR_COST = 40
# Products per packed row, and candidates held in memory at once during a scan.
_PACKED_ROWS = 64
_SWEPT_ROWS = 16_384
# Chunk sizes that fit in a core's cache: queries and candidates for bounds, and pairs for exact scoring.
_CACHED_QUERIES = 512
_CACHED_CANDIDATES = 512
_CACHED_PAIRS = 48
# Number of k-means clusters and iterations for the queries of a scan.
_REGIONS, _CENTRE_MOVES = 192, 6
# Number of k-means clusters, iterations and training samples for each candidate block.
_OFFERED_REGIONS = 128
_OFFERED_MOVES = 2
_PLACING_CANDIDATES = 4_096
# Number of queries whose unpruned pairs are held in memory at once during a scan.
_SCREENED_QUERIES = 4_096
# A scan only drops the projection if more than this fraction of its queries need the fallback search.
_LOOSE_SHARE = 0.1

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fill_unit_vectors(out: np.ndarray, vectors: pa.Array) -> np.ndarray:
    """Write L2-normalized vectors into the zero-initialized ``out``; null and zero vectors stay zero."""
    out[np.asarray(vectors.is_valid())] = (
        vectors.flatten().to_numpy().reshape(-1, out.shape[1])
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    max_abs = np.maximum(out.max(axis=1), -out.min(axis=1))
    out /= np.where(max_abs == 0, 1, max_abs)[:, None]
    out /= np.maximum(1, np.sqrt(np.einsum("ij,ij->i", out, out)))[:, None]
    return out


def _to_unit_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return _fill_unit_vectors(np.zeros((len(vectors), size)), vectors)


def _row_slices(n_rows: int, width: int) -> Iterator[slice]:
    step = max(1, _CHUNK_CELLS // width)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _iter_chunks(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _exceeding(
    candidates: np.ndarray, queries: np.ndarray, bars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate and query indices of pairs whose dot product exceeds the query's threshold in ``bars``."""
    return np.divmod(np.flatnonzero(candidates @ queries.T > bars), len(bars))


def _largest(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's ``n`` highest scores, in no particular order."""
    kth = max(0, scores.shape[1] - n)
    return np.argpartition(scores, kth, axis=1)[:, kth:]


def _pruning_threshold(similarity: np.ndarray, size: int) -> np.ndarray:
    """Return the threshold a float32 upper bound must exceed for its pair to beat or tie each row's minimum."""
    return similarity.min(axis=1) - (size + 2) * float(np.finfo(np.float32).eps)


class _Block:
    """An in-memory block of products with L2-normalized vectors."""

    def __init__(self, unit_vectors: np.ndarray, rows: pa.RecordBatch) -> None:
        self.units, self.rows = unit_vectors, rows
        self.groups = self.rows["group"].to_numpy()
        self.is_blank = ~self.units.any(axis=1)
        # Always below 1, so it only breaks ties between candidates with equal rounded similarity.
        self.tie_break = self.rows["id"].to_numpy().argsort().argsort() / len(self)

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch], size: int) -> "_Block":
        """Load all ``batches`` into a single block."""
        unit_vectors, metadata = np.zeros((0, size)), []
        for batch in batches:
            # Resize in place and copy the metadata, so each batch can be freed before the next arrives.
            unit_vectors.resize((len(unit_vectors) + len(batch), size), refcheck=False)
            _fill_unit_vectors(unit_vectors[-len(batch) :], batch["vector"])
            metadata.append(batch.drop_columns("vector").take(np.arange(len(batch))))
        return cls(unit_vectors, pa.concat_batches(metadata))

    def take(self, indices: np.ndarray) -> "_Block":
        """Return a copy of the products at ``indices``."""
        return _Block(self.units[indices], self.rows.take(indices))

    def __len__(self) -> int:
        return len(self.units)


def _principal_directions(unit_vectors: np.ndarray) -> np.ndarray | None:
    """Return a low-rank orthonormal basis that approximately spans the vectors, or None. Only affects speed."""
    if len(unit_vectors) < _MIN_PROJECTED_ROWS:
        return None
    sample = np.ascontiguousarray(unit_vectors[:: len(unit_vectors) // _CHUNK_SIDE + 1])
    eigvals, eigvecs = np.linalg.eigh(sample.T @ sample)
    # The top component captures what all images have in common, so it is excluded from the total variance.
    components = eigvecs[
        :, np.searchsorted(np.cumsum(eigvals), _LEFT_OUT_SHARE * eigvals[:-1].sum()) :
    ]
    return (
        np.ascontiguousarray(components)
        if components.shape[1] <= unit_vectors.shape[1] // 2
        else None
    )


class Basis(NamedTuple):
    """Principal ``directions`` shared across blocks; ``directions`` is None if no projection is used."""

    directions: np.ndarray | None


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.vecdot(centroids, centroids) / 2).argmax(axis=1)


def _group_by_cluster(points: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of ``points`` grouped by nearest centroid, omitting empty clusters."""
    cluster_ids = _assign_clusters(points, centroids)
    order = np.argsort(cluster_ids)
    return np.split(order, np.flatnonzero(np.diff(cluster_ids[order])) + 1)


def _fit_kmeans(points: np.ndarray, n: int, n_iter: int) -> np.ndarray:
    """Fit up to ``n`` centroids to ``points`` with ``n_iter`` k-means iterations."""
    centroids = points[:: len(points) // n + 1].copy()
    for _ in range(n_iter):
        centroids = np.array(
            [points[rows].mean(axis=0) for rows in _group_by_cluster(points, centroids)]
        )
    return centroids


def fit_cells(vectors: pa.Array, size: int, n_cells: int) -> tuple[np.ndarray, Basis]:
    """Fit up to ``n_cells`` L2-normalized cell centroids and a projection basis to sample ``vectors``."""
    unit_vectors = _to_unit_matrix(vectors, size)
    if not len(unit_vectors := unit_vectors[unit_vectors.any(axis=1)]):
        return np.zeros((1, size), np.float32), Basis(None)
    centroids = _fit_kmeans(unit_vectors.astype(np.float32), n_cells, _CENTRE_MOVES)
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids / np.where(norms == 0, 1, norms), Basis(
        _principal_directions(unit_vectors)
    )


class _CandidateIndex:
    """An exact top-k index over a block of candidates that prunes most pairs with an upper bound.

    A similarity is at most the dot product along the principal directions plus the product of the residual
    norms, which is cheap to compute. The candidates with the highest bounds (the seeds) are scored first to
    set a threshold for each query's k-th best. The others are scored only if their bound reaches it.
    Without a ``basis``, the directions are computed from the block.
    """

    def __init__(
        self, block: _Block, k: int, allows: Callable | None, basis: Basis | None = None
    ) -> None:
        self.block = block
        self.k = min(k, len(block))
        self.allows = allows
        self.n_first = min(k + _SPARE_CANDIDATES, len(block))
        self.lowest_ids = np.argsort(block.tie_break)[: self.n_first]
        self.depth = max(1, len(block) // max(_STRIPES, 8 * self.n_first))
        self._project_on(
            basis.directions if basis else _principal_directions(block.units)
        )

    def _project_on(self, directions: np.ndarray | None) -> None:
        self.directions = directions
        self.sketches = self.sketch(self.block.units)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return sketches whose dot products are upper bounds on those of ``vectors``, up to float32 rounding."""
        if self.directions is None:
            return vectors.astype(np.float32)
        projected = vectors @ self.directions
        residual_sq = np.einsum("ij,ij->i", vectors, vectors) - np.einsum(
            "ij,ij->i", projected, projected
        )
        return np.column_stack([projected, np.sqrt(np.maximum(0, residual_sq))]).astype(
            np.float32
        )

    def _without_ineligible(
        self, scores: np.ndarray, groups: np.ndarray, columns: slice | np.ndarray
    ) -> np.ndarray:
        if self.allows is not None:
            np.copyto(
                scores,
                -np.inf,
                where=~self.allows(self.block.groups[columns], groups[:, None]),
            )
        return scores

    def _score(
        self,
        vectors: np.ndarray,
        groups: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Score each query against the first ``counts`` of its ``columns``; padding and ineligible pairs get -inf."""
        scores = np.full(columns.shape, -np.inf)
        for row in np.flatnonzero(counts):
            scores[row, : counts[row]] = (
                self.block.units[columns[row, : counts[row]]] @ vectors[row]
            )
        return self._without_ineligible(scores, groups, columns)

    def _score_all(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return self._without_ineligible(
            vectors @ self.block.units.T, groups, slice(None)
        )

    def _top(
        self, similarity: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_k = _largest(
            np.rint(similarity * 10.0**TIE_DECIMALS) - self.block.tie_break[columns],
            self.k,
        )
        return np.take_along_axis(similarity, top_k, 1), np.take_along_axis(
            columns, top_k, 1
        )

    def _most_promising(self, striped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum bound per stripe, and the column of that maximum in each query's top stripes."""
        stripe_max = striped.max(axis=1)
        stripes = _largest(stripe_max, self.n_first)
        offsets = striped[np.arange(len(striped))[:, None], :, stripes].argmax(axis=2)
        return stripe_max, offsets * striped.shape[2] + stripes

    def _first(
        self, queries: _Block, chunk: slice, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return stripe maxima and seeds, masking ineligible ``bounds`` in place if too few seeds are eligible."""
        groups = queries.groups[chunk]
        striped = bounds.reshape(len(bounds), self.depth, -1)
        stripe_max, seeds = self._most_promising(striped)
        if (
            self.allows is not None
            and self.allows(self.block.groups[seeds], groups[:, None]).sum(1).min()
            < self.k
        ):
            self._without_ineligible(bounds[:, : len(self.block)], groups, slice(None))
            stripe_max, seeds = self._most_promising(striped)
        # All candidates tie for a query without an image, so pick the lowest ids.
        seeds[queries.is_blank[chunk]] = self.lowest_ids
        return stripe_max, seeds

    def _best(
        self, queries: _Block, chunk: slice, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k similarities and candidate indices for a chunk of queries. Modifies ``bounds`` in place."""
        vectors = queries.units[chunk]
        groups = queries.groups[chunk]
        is_blank = queries.is_blank[chunk]
        n_candidates = len(self.block)
        striped = bounds.reshape(len(bounds), self.depth, -1)
        stripe_max, seeds = self._first(queries, chunk, bounds)
        similarity, indices = self._top(
            self._score(vectors, groups, seeds, np.full(len(vectors), self.n_first)),
            seeds,
        )

        thresholds = _pruning_threshold(similarity, vectors.shape[1])
        thresholds[is_blank & np.isfinite(thresholds)] = np.inf
        np.put_along_axis(bounds, seeds, -np.inf, 1)
        rows, stripes = np.nonzero(stripe_max > thresholds[:, None])
        hits, offsets = np.nonzero(striped[rows, :, stripes] > thresholds[rows, None])
        rows = rows[hits]
        columns = offsets * striped.shape[2] + stripes[hits]

        counts = np.bincount(rows, minlength=len(vectors))
        needs_full_scan = counts > max(self.n_first, n_candidates // _CHOSEN_PAIR_COST)
        counts[needs_full_scan] = 0
        shortlist = np.zeros((len(vectors), counts.max()), np.int64)
        shortlist[np.arange(shortlist.shape[1]) < counts[:, None]] = columns[
            ~needs_full_scan[rows]
        ]
        scores = self._score(vectors, groups, shortlist, counts)
        similarity, indices = self._top(
            np.hstack([similarity, scores]), np.hstack([indices, shortlist])
        )
        if needs_full_scan.any():
            scores = self._score_all(vectors[needs_full_scan], groups[needs_full_scan])
            similarity[needs_full_scan], indices[needs_full_scan] = self._top(
                scores, np.arange(n_candidates)[None]
            )
        # If the bounds are too loose to save work, use full vectors: they give tight bounds at half the scoring cost.
        cost = counts.mean() * _CHOSEN_PAIR_COST + needs_full_scan.mean() * n_candidates
        if self.directions is not None and cost > n_candidates / 2:
            self._project_on(None)
        return similarity, indices

    def _bounds(self, queries: _Block) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``queries`` with their upper bounds. Each iteration overwrites the same buffer."""
        n_candidates = len(self.block)
        chunks = list(_row_slices(len(queries), max(_CHUNK_SIDE, n_candidates)))
        buf = np.full(
            (len(queries.units[chunks[0]]), n_candidates + -n_candidates % self.depth),
            -np.inf,
            np.float32,
        )
        for chunk in chunks:
            sketches = self.sketch(queries.units[chunk])
            bounds = buf[: len(sketches)]
            np.matmul(sketches, self.sketches.T, out=bounds[:, :n_candidates])
            yield chunk, bounds

    def floors(self, queries: _Block) -> np.ndarray:
        """Return a lower bound on each query's k-th best similarity, scoring only the seed candidates."""
        lower_bounds = np.empty(len(queries))
        for chunk, bounds in self._bounds(queries):
            _, seeds = self._first(queries, chunk, bounds)
            scores = self._score(
                queries.units[chunk],
                queries.groups[chunk],
                seeds,
                np.full(len(seeds), self.n_first),
            )
            lower_bounds[chunk] = np.sort(scores)[:, -self.k]
        return lower_bounds

    def choose(self, queries: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k similarities and candidate indices, padding with -inf if too few are eligible."""
        similarity = np.empty((len(queries), self.k))
        indices = np.empty((len(queries), self.k), np.int64)
        for chunk, bounds in self._bounds(queries):
            similarity[chunk], indices[chunk] = self._best(queries, chunk, bounds)
        return similarity, indices

    def answers(self, queries: _Block) -> pa.RecordBatch:
        """Return each query's top-k eligible candidates as a record batch."""
        similarity, indices = self.choose(queries)
        is_eligible = np.isfinite(similarity)
        query_rows = np.nonzero(is_eligible)[0]
        neighbors = self.block.rows.take(indices[is_eligible])
        columns = [
            queries.rows["id"].take(query_rows),
            neighbors["id"],
            similarity[is_eligible],
            neighbors["demand"],
        ]
        return pa.record_batch(columns, schema=CANDIDATES)


def _search_both_directions(
    left: _CandidateIndex, right: _CandidateIndex
) -> list[pa.RecordBatch]:
    return [left.answers(right.block), right.answers(left.block)]


def _split_by_tile_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        tile = batch["tile"].to_numpy()
        role = batch["role"].to_numpy()
        boundaries = np.flatnonzero(np.diff(tile) | np.diff(role)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (tile[start], role[start]), batch[start:end]


def search_tiles(
    batches: Iterator[pa.RecordBatch], size: int, k: int, allows: Callable | None
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates per tile, ranked by rounded similarity and then lowest id.

    Input must be sorted by ``tile`` and ``role``: a tile's candidates come first and are held in memory,
    followed by its queries. ``allows`` is an eligibility predicate on the candidate's and the query's ``group``.
    """
    indexed_tile = index = None
    for (tile, role), keyed_parts in groupby(
        _split_by_tile_and_role(batches), itemgetter(0)
    ):
        parts = map(itemgetter(1), keyed_parts)
        if role in (OFFERED, AMONG_THEMSELVES):
            indexed_tile = tile
            index = _CandidateIndex(_Block.read(parts, size), k, allows)
            if role == AMONG_THEMSELVES:
                yield index.answers(index.block)
        elif tile == indexed_tile and role == MUTUAL:
            yield from _search_both_directions(
                index, _CandidateIndex(_Block.read(parts, size), k, allows)
            )
        elif tile == indexed_tile:
            for part in parts:
                yield index.answers(_Block.read([part], size))


def search_batches(
    candidates: Iterator[pa.RecordBatch],
    queries: Broadcast,
    size: int,
    k: int,
    allows: Callable | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` of a partition's ``candidates`` for each of a small set of broadcast ``queries``."""
    if not queries.value:
        return
    query_block = _Block.read(queries.value, size)
    top_k = pa.RecordBatch.from_pylist([], CANDIDATES)
    for batch in filter(len, candidates):
        merged = pa.concat_batches(
            [
                top_k,
                _CandidateIndex(_Block.read([batch], size), k, allows).answers(
                    query_block
                ),
            ]
        )
        ids, neighbors, similarity = (
            merged[name].to_numpy() for name in ("id", "neighbor_id", "similarity")
        )
        order = np.lexsort([neighbors, -np.rint(similarity * 10.0**TIE_DECIMALS), ids])
        rank = np.arange(len(order)) - np.searchsorted(ids[order], ids[order])
        top_k = merged.take(order[rank < k])
    yield top_k


def _record_dtype(size: int) -> np.dtype:
    metadata_fields = [
        ("id", "<i8"),
        ("group", "<i8"),
        ("demand", "<f8"),
        ("lacks_demand", "<i8"),
    ]
    return np.dtype([*metadata_fields, ("floor", "<f8"), ("unit", "<f8", (size,))])


def pack_products(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """L2-normalize vectors and pack up to ``_PACKED_ROWS`` products per binary value, readable without decoding."""
    for batch in batches:
        for start in range(0, len(batch), _PACKED_ROWS):
            part = batch[start : start + _PACKED_ROWS]
            records = np.empty(len(part), _record_dtype(size))
            records["id"], records["group"] = (
                part["id"].to_numpy(),
                part["group"].to_numpy(),
            )
            records["demand"], records["lacks_demand"] = (
                part["demand"],
                part["demand"].is_null(),
            )
            records["floor"] = (
                part["floor"] if "floor" in part.column_names else -np.inf
            )
            records["unit"] = _to_unit_matrix(part["vector"], size)
            yield pa.record_batch(
                {"products": pa.array([records.tobytes()], pa.binary())}
            )


def pack_cells(
    batches: Iterator[pa.RecordBatch],
    size: int,
    k: int,
    allows: Callable | None,
    basis: Basis,
) -> Iterator[pa.RecordBatch]:
    """Yield packed products with their ``role`` and ``block``. Input must be sorted as for ``search_tiles``.

    Each query gets a ``floor``: a lower bound on its k-th best similarity among its tile's eligible candidates.
    """
    indexed_tile = index = None
    for (tile, role), keyed_parts in groupby(
        _split_by_tile_and_role(batches), itemgetter(0)
    ):
        parts = map(itemgetter(1), keyed_parts)
        if role != ASKING:
            parts = list(parts)
            indexed_tile = tile
            index = _CandidateIndex(_Block.read(parts, size), k, allows, basis)
        for part in parts:
            if role != OFFERED and tile == indexed_tile and len(index.block) >= k:
                part = part.append_column(
                    "floor", pa.array(index.floors(_Block.read([part], size)))
                )
            keys = part.select(["role", "block"])
            for i, packed in enumerate(pack_products([part], size)):
                yield keys.slice(i * _PACKED_ROWS, 1).append_column(
                    "products", packed["products"]
                )


def _unpack(
    columns: Iterable[pa.Array], size: int, block_rows: int | None = None
) -> Iterator[_Block]:
    """Unpack products into a single block, or into blocks of about ``block_rows`` that overwrite a shared buffer."""
    records, n_filled = (
        np.empty((block_rows or 0) + _PACKED_ROWS, _record_dtype(size)),
        0,
    )

    def build_block() -> _Block:
        buffered = records[:n_filled]
        metadata = {name: buffered[name] for name in ("id", "group", "floor")}
        demand = pa.array(buffered["demand"], mask=buffered["lacks_demand"] > 0)
        return _Block(buffered["unit"], pa.record_batch({**metadata, "demand": demand}))

    for value in (value for column in columns for value in column if value.is_valid):
        payload = np.frombuffer(value.as_buffer(), np.uint8)
        start, n_filled = n_filled, n_filled + len(payload) // records.itemsize
        if n_filled > len(records):
            records.resize(n_filled + _CHUNK_SIDE, refcheck=False)
        records[start:n_filled].view(np.uint8)[:] = payload
        if block_rows and n_filled >= block_rows:
            yield build_block()
            n_filled = 0
    if n_filled:
        yield build_block()


class _QueryClusters:
    """Query sketches clustered with k-means for pruning. The choice of centroids only affects speed.

    Each candidate block is clustered separately, so its clusters are compact whatever its distribution.
    The distance between two sketches is at least that between their projections onto the line through their
    centroids. A query skips a cluster if that gap exceeds the distance its threshold allows for every member.
    """

    def __init__(self, sketches: np.ndarray) -> None:
        self.sketches = sketches
        self.centres = _fit_kmeans(sketches, _REGIONS, _CENTRE_MOVES)
        self.homes = _assign_clusters(sketches, self.centres)
        self.with_home = np.vecdot(sketches, self.centres[self.homes])
        self.rounding = 8 * (sketches.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def divide(self, candidates: np.ndarray) -> None:
        """Cluster the sketches of the next block of ``candidates``."""
        sample = candidates[:: max(1, len(candidates) // _PLACING_CANDIDATES)].copy()
        clusters = _group_by_cluster(
            candidates, _fit_kmeans(sample, _OFFERED_REGIONS, _OFFERED_MOVES)
        )
        self.middles, self.parts = np.empty_like(candidates[: len(clusters)]), []
        self.margins, self.spans = np.empty(
            (2, len(self.centres), len(clusters)), np.float32
        )
        for cluster_id, columns in enumerate(clusters):
            members = candidates[columns]
            self.middles[cluster_id] = members.mean(axis=0)
            centroid_diffs = self.middles[cluster_id] - self.centres
            self.margins[:, cluster_id] = (members @ centroid_diffs.T).min(
                axis=0
            ) - self.rounding
            self.spans[:, cluster_id] = np.sqrt(
                np.vecdot(centroid_diffs, centroid_diffs)
            )
            chunks = (
                _iter_chunks(values, _CACHED_CANDIDATES)
                for values in (columns, members)
            )
            self.parts += [(cluster_id, *chunk) for chunk in zip(*chunks)]

    def reaching(
        self, asking: np.ndarray, bars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions in ``asking`` and candidate indices for pairs whose upper bound exceeds the threshold.

        The caller may raise the thresholds in ``bars`` during iteration.
        """
        cluster_ids = self.homes[asking]
        sketches = self.sketches[asking]
        max_distances = np.sqrt(2 - 2 * bars + self.rounding)
        gaps = (
            self.with_home[asking, None]
            - sketches @ self.middles.T
            + self.margins[cluster_ids]
        )
        in_range = (gaps <= max_distances[:, None] * self.spans[cluster_ids]).T.copy()
        for cluster_id, columns, candidates in self.parts:
            for rows in _iter_chunks(
                np.flatnonzero(in_range[cluster_id]), _CACHED_QUERIES
            ):
                candidate_hits, query_hits = _exceeding(
                    candidates, sketches.take(rows, axis=0), bars[rows]
                )
                yield rows[query_hits], columns[candidate_hits]


class _TopKAccumulator:
    """The running top ``k`` candidates for each query, sorted best first.

    The current results set the pruning threshold, so fewer candidates need exact scoring as the scan proceeds.
    The threshold starts at the query's ``floor``: any candidate below it is outranked by k others, in this
    task or another.
    """

    def __init__(
        self,
        queries: _Block,
        k: int,
        allows: Callable | None,
        basis: Basis | None = None,
    ) -> None:
        self.queries = queries
        self.k = k
        self.allows = allows
        self.basis = basis
        self.floors = queries.rows["floor"].to_numpy().copy()
        self.similarity = np.full((len(queries), k), -np.inf)
        self.labels = [
            np.zeros((len(queries), k), dtype) for dtype in (np.int64, np.float64, bool)
        ]
        self.offered = self.regions = self.directions = None

    def meet(self, block: _Block) -> None:
        """Merge the candidates in ``block`` into the running top k."""
        self.offered = _CandidateIndex(block, self.k, self.allows, self.basis)
        self.basis = Basis(self.offered.directions)
        demand = block.rows["demand"]
        metadata = [
            np.asarray(column)
            for column in (block.rows["id"], demand, demand.is_null())
        ]
        active = np.arange(len(self.queries))
        if (
            self.allows is not None
            and len(groups := np.unique(block.groups)) * len(active) <= _CHUNK_CELLS
        ):
            active = active[
                self.allows(groups, self.queries.groups[:, None]).any(axis=1)
            ]
        blank_rows = active[self.queries.is_blank[active]]
        active = active[~self.queries.is_blank[active]]
        has_threshold = np.isfinite(self.floors[active])
        prunable = active[has_threshold]
        pending = [active[~has_threshold]]
        if len(prunable):
            if self.regions is None or self.directions is not self.offered.directions:
                self.regions = _QueryClusters(self.offered.sketch(self.queries.units))
                self.directions = self.offered.directions
            self.regions.divide(self.offered.sketches)
            by_cluster = prunable[np.argsort(self.regions.homes[prunable])]
            pending += [
                self._screen(np.sort(chunk), metadata)
                for chunk in _iter_chunks(by_cluster, _SCREENED_QUERIES)
            ]
        fallback_rows = np.concatenate(pending)
        for chunk in _row_slices(len(fallback_rows), _CHUNK_SIDE):
            self._admit(
                fallback_rows[chunk],
                *self.offered.choose(self.queries.take(fallback_rows[chunk])),
                metadata,
            )
        # Keep the projection if only a few outlier queries have loose bounds, as dropping it slows down the rest.
        if len(fallback_rows) > _LOOSE_SHARE * len(self.queries):
            self.basis = Basis(self.offered.directions)
        if len(blank_rows):
            self._answer_blank(blank_rows, metadata)

    def _answer_blank(self, blank_rows: np.ndarray, metadata: list[np.ndarray]) -> None:
        """Search once per group for queries without an image, since their results depend only on eligibility."""
        groups = (
            np.zeros_like(blank_rows)
            if self.allows is None
            else self.queries.groups[blank_rows]
        )
        _, first_in_group, inverse = np.unique(
            groups, return_index=True, return_inverse=True
        )
        similarity, indices = self.offered.choose(
            self.queries.take(blank_rows[first_in_group])
        )
        self._admit(blank_rows, similarity[inverse], indices[inverse], metadata)

    def _screen(self, asking: np.ndarray, metadata: list[np.ndarray]) -> np.ndarray:
        """Score and merge the unpruned pairs. Return the queries with too many pairs to score individually."""
        queries, block = self.queries, self.offered.block
        thresholds = _pruning_threshold(
            self.floors[asking, None], queries.units.shape[1]
        )
        cutoffs = np.nextafter(thresholds.astype(np.float32), -np.inf)
        cap = max(self.k, len(block) // _CHOSEN_PAIR_COST)
        counts = np.zeros(len(asking), np.int64)
        hits = [np.empty(0, np.int64)]
        for rows, columns in self.regions.reaching(asking, cutoffs):
            if self.allows is not None:
                is_eligible = self.allows(
                    block.groups[columns], queries.groups[asking[rows]]
                )
                rows = rows[is_eligible]
                columns = columns[is_eligible]
            hits.append(rows * len(block) + columns)
            np.add.at(counts, rows, 1)
            cutoffs[rows[counts[rows] > cap]] = np.inf
        needs_fallback = counts > cap
        pairs = np.concatenate(hits)
        rows, columns = np.divmod(
            np.sort(pairs[~needs_fallback[pairs // len(block)]]), len(block)
        )
        query_rows = asking[rows]
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _CACHED_PAIRS):
            chunk = slice(start, start + _CACHED_PAIRS)
            scores[chunk] = np.vecdot(
                queries.units[query_rows[chunk]], block.units[columns[chunk]]
            )

        above_threshold = scores > thresholds[rows]
        rows_to_update, counts = np.unique(
            query_rows[above_threshold], return_counts=True
        )
        is_filled = np.arange(counts.max(initial=0)) < counts[:, None]
        similarity = np.full(is_filled.shape, -np.inf)
        indices = np.zeros(is_filled.shape, np.int64)
        similarity[is_filled], indices[is_filled] = (
            scores[above_threshold],
            columns[above_threshold],
        )
        self._admit(rows_to_update, similarity, indices, metadata)
        return asking[needs_fallback]

    def _admit(
        self,
        asking: np.ndarray,
        scores: np.ndarray,
        indices: np.ndarray,
        metadata: list[np.ndarray],
    ) -> None:
        current = [self.similarity, *self.labels]
        incoming = [scores, *(values[indices] for values in metadata)]
        merged = [
            np.hstack([state[asking], new]) for state, new in zip(current, incoming)
        ]
        order = np.lexsort([merged[1], -np.rint(merged[0] * 10.0**TIE_DECIMALS)])[
            :, : self.k
        ]
        for state, values in zip(current, merged):
            state[asking] = np.take_along_axis(values, order, 1)
        self.floors[asking] = np.maximum(
            self.floors[asking], self.similarity[asking, -1]
        )

    def answers(self) -> pa.RecordBatch:
        """Return the current top-k results as a record batch."""
        is_found = np.isfinite(self.similarity)
        neighbor_ids, demand, is_demand_null = (
            values[is_found] for values in self.labels
        )
        query_ids = self.queries.rows["id"].take(np.nonzero(is_found)[0])
        columns = [
            query_ids,
            neighbor_ids,
            self.similarity[is_found],
            pa.array(demand, mask=is_demand_null),
        ]
        return pa.record_batch(columns, schema=CANDIDATES)


def scan_candidates(
    batches: Iterator[pa.RecordBatch],
    size: int,
    k: int,
    allows: Callable | None,
    basis: Basis | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` packed candidates (``offered``) for each packed query (``asking``) in a partition.

    Query rows must come first. They are held in memory while any number of candidates are streamed.
    """
    buffered_candidates = []

    def iter_queries() -> Iterator[pa.Array]:
        for batch in batches:
            yield batch["asking"]
            if batch["asking"].null_count:
                buffered_candidates.append(batch["offered"])
                return
            buffered_candidates.append(batch["offered"].drop_null())

    def iter_candidates() -> Iterator[pa.Array]:
        while buffered_candidates:
            yield buffered_candidates.pop()
        for batch in batches:
            if batch["asking"].null_count < len(batch):
                raise RuntimeError(
                    "Queries arrived after candidates that they had to meet"
                )
            yield batch["offered"]

    for queries in _unpack(iter_queries(), size):
        top_k = _TopKAccumulator(queries, k, allows, basis)
        for block in _unpack(iter_candidates(), size, _SWEPT_ROWS):
            top_k.meet(block)
        yield top_k.answers()


def nearest_centres(vectors: pa.Array, centroids: np.ndarray, n: int) -> pa.Array:
    """Return the indices of each vector's ``n`` most similar L2-normalized ``centroids``, best first."""
    unit_vectors = _to_unit_matrix(vectors, centroids.shape[1]).astype(centroids.dtype)
    nearest = np.empty((len(unit_vectors), n), dtype=np.int32)
    for chunk in _row_slices(len(unit_vectors), len(centroids)):
        similarity = unit_vectors[chunk] @ centroids.T
        top_n = _largest(similarity, n)
        order = np.argsort(-np.take_along_axis(similarity, top_n, 1))
        nearest[chunk] = np.take_along_axis(top_n, order, 1)
    offsets = np.arange(0, nearest.size + 1, n, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, nearest.ravel())
