"""Approximate k-nearest-neighbour search that shuffles only a few small records per row.

The space is partitioned into cells around k-means centres fitted on a bounded sample. Each row is first
compared with the other rows in its own cell, and the distance to its k-th neighbour so far becomes its
search radius (the ``limit`` column). It then searches the cells whose boundary lies within a fraction of
that radius. A fraction of 1 would be exact; the one used is the smallest that reaches the target recall
on a sample of probe rows.

With as many centres as rows per cell, the number of cells searched per row is roughly independent of
table size. Oversized clusters are split into several cells, and a row with k duplicates searches no other
cells, so heavily duplicated rows do not cause task skew.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions import draws
from oddsmith.operators.neighbours import as_matrix
from oddsmith.session import checkpoint, ship_package

RUN_ROWS = 1_000
MAX_CENTRES = 16_384
SAMPLE_PER_CENTRE = 24
MIN_SAMPLE = 4_000
K_MEANS_STEPS = 5
# A cluster gets one extra cell for every multiple of this factor times the expected cluster size in the sample.
OVERSIZED_CELL_FACTOR = 4
PROBE_ROWS = 1_000
# Number of pairwise distances computed per chunk, small enough to fit in the CPU cache.
PAIRS_PER_CHUNK = 2**18

_NEIGHBOURS_TYPE = "array<struct<distance: double, neighbour_id: bigint>>"
_CANDIDATES_SCHEMA = f"id bigint, found {_NEIGHBOURS_TYPE}"
# A row stores its coordinates as dictionary-encoded ``codes``, or as a raw ``point`` if any cannot be encoded.
# An unused point is empty rather than null, since Spark converts consecutive null arrays to Arrow in quadratic time.
_CELL_ASSIGNMENT_SCHEMA = "id bigint, codes binary, point array<double>, cell int"


class _Index(NamedTuple):
    """Cluster ``centres``, their cell offsets (``starts``) and a sorted codebook per dimension (``levels``)."""

    centres: np.ndarray
    starts: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, rows: int, k: int, rows_per_cell: int) -> Self:
        num_centres = max(min(rows // rows_per_cell, math.isqrt(rows), MAX_CENTRES), 1)
        randomized_df = points.select(
            "point", draws.uniform(0, "centres", "id", "point").alias("lot")
        )
        sample_table = randomized_df.filter(
            F.col("lot") < max(SAMPLE_PER_CENTRE * num_centres, MIN_SAMPLE) / rows
        ).toArrow()
        sample = as_matrix(
            (sample_table or randomized_df.limit(1).toArrow()).sort_by("lot")["point"]
        )
        centres = sample[:num_centres]
        for _ in range(K_MEANS_STEPS):
            _, labels, sizes = np.unique(
                _nearest_centre(sample, centres),
                return_inverse=True,
                return_counts=True,
            )
            centres = np.column_stack(
                [np.bincount(labels, values) / sizes for values in sample.T]
            )
        # Drop clusters too small to supply k neighbours, since their rows would search every cell.
        sizes = np.bincount(_nearest_centre(sample, centres))
        centres = centres[np.flatnonzero(sizes >= min(k + 1, sizes.max()))]
        sizes = np.bincount(_nearest_centre(sample, centres), minlength=len(centres))
        cell_counts = 1 + sizes * num_centres // (OVERSIZED_CELL_FACTOR * len(sample))
        codebooks = [np.unique(values)[:256] for values in sample.T]
        max_levels = max(map(len, codebooks))
        padded = [
            np.pad(codebook, (0, max_levels - len(codebook)), mode="edge")
            for codebook in codebooks
        ]
        return cls(centres, np.append(0, cell_counts.cumsum()), np.array(padded))

    def place(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Assign each row to a cell and return a batch with :data:`_CELL_ASSIGNMENT_SCHEMA`.

        Binned coordinates have low cardinality, so each can be encoded losslessly in one byte.
        """
        x = as_matrix(batch["point"])
        codes = np.column_stack(
            [
                codebook[:-1].searchsorted(values)
                for codebook, values in zip(self.levels, x.T)
            ]
        )
        is_encoded = (self._decoded(codes) == x).all(axis=1)
        buffers = [
            None,
            pa.py_buffer((codes * is_encoded[:, None]).astype(np.uint8).tobytes()),
        ]
        centre = _nearest_centre(x, self.centres)
        cell = (
            self.starts[centre] + batch["lot"].to_numpy() % np.diff(self.starts)[centre]
        )
        list_offsets = np.append(0, (~is_encoded).cumsum() * x.shape[1]).astype(
            np.int32
        )
        columns = {
            "id": batch["id"],
            "codes": pa.Array.from_buffers(pa.binary(x.shape[1]), len(x), buffers).cast(
                pa.binary()
            ),
            "point": pa.ListArray.from_arrays(list_offsets, x[~is_encoded].ravel()),
            "cell": cell.astype(np.int32),
        }
        return pa.record_batch(columns)

    def coordinates(self, rows: pa.RecordBatch) -> np.ndarray:
        codes = rows["codes"].cast(pa.binary(num_dims := len(self.levels)))
        flat_codes = np.frombuffer(
            codes.buffers()[1], np.uint8, len(rows) * num_dims, codes.offset * num_dims
        )
        x = self._decoded(flat_codes.reshape(-1, num_dims))
        is_raw = np.asarray(pc.list_value_length(rows["point"])) > 0
        x[is_raw] = np.asarray(rows["point"].flatten()).reshape(-1, num_dims)
        return x

    def centre_of(self, cells: np.ndarray | int) -> np.ndarray:
        return self.starts.searchsorted(cells, side="right") - 1

    def borders(self, cell: int) -> np.ndarray:
        """Return the matrix that maps a point's ``[offset from its centre, 1]`` to its distance to each boundary."""
        offsets = self.centres - self.centres[self.centre_of(cell)]
        norms = np.linalg.norm(offsets, axis=1)
        return np.vstack([-offsets.T / np.where(norms > 0, norms, 1), norms / 2])

    def _decoded(self, codes: np.ndarray) -> np.ndarray:
        return self.levels.take(
            codes + np.arange(len(self.levels)) * self.levels.shape[1]
        )


def approximate_neighbours(
    points: DataFrame, k: int, recall: float = 0.95, rows_per_cell: int = RUN_ROWS
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each ``id`` in the output of :func:`as_points`.

    Neighbours are ranked by ``neighbour_no`` and have an exact ``distance``. The search is calibrated on
    1,000 probe rows so that a ``recall`` fraction of their neighbours is no farther than the true k-th
    neighbour. Cells hold at least ``rows_per_cell`` rows on average.
    """
    ship_package(points.sparkSession)
    points, row_count = points.select("id", "point"), points.count()
    graph_df = points.selectExpr("id", f"CAST(NULL AS {_NEIGHBOURS_TYPE}) AS found")
    if row_count > 1:
        k = min(k, row_count - 1)
        index = _Index.of(points, row_count, k, max(rows_per_cell, 8 * k))
        num_partitions = min(
            int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            int(index.starts[-1]),
        )
        salted_df = points.withColumn("lot", draws.lot(0, "cell", "id"))
        assigned_df = salted_df.mapInArrow(
            lambda batches: map(index.place, batches), _CELL_ASSIGNMENT_SCHEMA
        )
        partitioned_df = assigned_df.repartition(
            num_partitions, "cell"
        ).sortWithinPartitions("cell", "id")
        own_cell_df = checkpoint(
            partitioned_df.mapInArrow(
                partial(_search_own_cell, index, k),
                f"{_CELL_ASSIGNMENT_SCHEMA}, found {_NEIGHBOURS_TYPE}",
            )
        )
        radius = F.expr(f"nvl(get(found, {k - 1}).distance, double('inf'))")
        with_radius_df = own_cell_df.withColumn("limit", radius)
        radius_fraction = _calibrate_radius_fraction(with_radius_df, index, k, recall)
        queries_df = with_radius_df.drop("found").mapInArrow(
            partial(_visits, index, radius_fraction),
            f"{_CELL_ASSIGNMENT_SCHEMA}, limit double",
        )
        # A cell's own rows have a null limit, so they sort before the query rows from other cells.
        combined_df = (
            own_cell_df.drop("found")
            .unionByName(queries_df, allowMissingColumns=True)
            .repartition(num_partitions, "cell")
        )
        candidates_df = combined_df.sortWithinPartitions("cell", "limit").mapInArrow(
            partial(_search_nearby_cells, index, k), _CANDIDATES_SCHEMA
        )
        merged_neighbours = F.expr(
            "sort_array(array_distinct(flatten(collect_list(found)))) AS found"
        )
        graph_df = (
            own_cell_df.select("id", "found")
            .union(candidates_df)
            .repartition("id")
            .groupBy("id")
            .agg(merged_neighbours)
        )
    exploded_df = graph_df.selectExpr(
        "id", f"posexplode(slice(found, 1, {k})) AS (place, own)"
    )
    return exploded_df.selectExpr(
        "id", "place + 1 AS neighbour_no", "own.neighbour_id", "own.distance"
    )


def _calibrate_radius_fraction(
    own_cell_df: DataFrame, index: _Index, k: int, recall: float
) -> float:
    """Return the search radius fraction needed to reach ``recall``, using one scan for the probes' exact neighbours."""
    (probes,) = (
        own_cell_df.orderBy(draws.lot(0, "recall", "id"))
        .limit(PROBE_ROWS)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    queries = index.coordinates(probes)
    radii = probes["limit"].to_numpy()

    def search_other_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_idx, neighbour_idx, distance = _find_nearest(
                queries, index.coordinates(batch), radii, k
            )
            cell = batch["cell"].to_numpy()[neighbour_idx]
            matches = pa.record_batch(
                {"probe": probe_idx, "cell": cell, "distance": distance}
            )
            yield matches.filter(cell != probes["cell"].to_numpy()[probe_idx])

    rank = F.row_number().over(Window.partitionBy("probe").orderBy("distance", "cell"))
    matches_df = own_cell_df.drop("found").mapInArrow(
        search_other_cells, "probe bigint, cell int, distance double"
    )
    cross_cell_matches = [[] for _ in queries]
    required_fractions = []
    for probe_idx, cell, distance, _ in (
        matches_df.withColumn("place", rank).filter(F.col("place") <= k).collect()
    ):
        cross_cell_matches[probe_idx].append((distance, cell))
    for query, radius, probe_matches, probe in zip(
        queries, radii, cross_cell_matches, probes.select(["cell", "found"]).to_pylist()
    ):
        boundary_distances = np.append(
            query - index.centres[index.centre_of(probe["cell"])], 1
        ) @ index.borders(probe["cell"])
        candidates = [(neighbour["distance"], 0.0) for neighbour in probe["found"]]
        candidates += [
            (distance, boundary_distances[index.centre_of(cell)] / radius)
            for distance, cell in probe_matches
        ]
        kth_distance = (
            max(sorted(distance for distance, _ in candidates)[:k], default=0) + 1e-9
        )
        required_fractions += sorted(
            fraction for distance, fraction in candidates if distance <= kth_distance
        )[:k]
    return (
        max(float(np.quantile(required_fractions or [0], recall, method="higher")), 0)
        + 1e-4
    )


def _search_own_cell(
    index: _Index, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each row's k nearest neighbours within its cell. Fetch 2k candidates to break ties by lowest id."""
    for _, cell_batches in groupby(
        _split_by_cell(batches), lambda batch: batch["cell"][0]
    ):
        rows, x, counts = _deduplicate_points(
            index, pa.concat_batches(list(cell_batches))
        )
        query_idx, neighbour_idx, distance = _find_nearest(
            x, x, np.full(len(x), np.inf), 2 * k + 1
        )
        is_valid = (query_idx != neighbour_idx) | (counts[query_idx] > 1)
        query_idx = query_idx[is_valid]
        ids = rows["id"].to_numpy()[neighbour_idx[is_valid]]
        distance = distance[is_valid]
        yield rows.append_column(
            "found", _build_neighbour_lists(len(x), query_idx, ids, distance, k)
        )


def _visits(
    index: _Index, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to every other cell whose boundary is closer than ``share`` times its search radius."""
    for rows in _split_by_cell(batches):
        source_cell = rows["cell"][0].as_py()
        offsets = _with_ones(
            index.coordinates(rows) - index.centres[index.centre_of(source_cell)]
        )
        boundaries = (
            index.borders(source_cell)
            .repeat(np.diff(index.starts), axis=1)
            .astype(np.float32)
        )
        radii = (share * rows["limit"].to_numpy()[:, None]).astype(np.float32)
        matches = []
        for chunk in _chunk_slices(len(rows), boundaries.shape[1]):
            matches.append(
                np.flatnonzero(offsets[chunk] @ boundaries < radii[chunk])
                + chunk.start * boundaries.shape[1]
            )
        row_idx, target_cell = np.divmod(np.concatenate(matches), boundaries.shape[1])
        should_search = (target_cell != source_cell) & (radii[row_idx, 0] > 0)
        yield rows.take(row_idx[should_search]).set_column(
            3, "cell", pa.array(target_cell[should_search], pa.int32())
        )


def _search_nearby_cells(
    index: _Index, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each query row sent to a cell, find up to k nearest rows of that cell within its search radius."""
    for _, cell_batches in groupby(
        _split_by_cell(batches), lambda batch: batch["cell"][0]
    ):
        member_batches = []
        for batch in cell_batches:
            member_batches.append(batch[: batch["limit"].null_count])
            if batch["limit"].null_count < len(batch):
                break
        if not len(members := pa.concat_batches(member_batches).sort_by("id")):
            continue
        x = index.coordinates(members)
        ids = members["id"].to_numpy()
        for queries in filter(
            len, chain([batch[batch["limit"].null_count :]], cell_batches)
        ):
            query_idx, neighbour_idx, distance = _find_nearest(
                index.coordinates(queries), x, queries["limit"].to_numpy(), k
            )
            neighbours = _build_neighbour_lists(
                len(queries), query_idx, ids[neighbour_idx], distance, k
            )
            yield pa.record_batch({"id": queries["id"], "found": neighbours}).take(
                np.unique(query_idx)
            )


def _find_nearest(
    queries: np.ndarray, x: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find up to k nearest rows of ``x`` within each query's search radius.

    Returns query indices, neighbour indices and exact distances. Candidates are ranked in single
    precision, which is sufficient for mean-centred coordinates.
    """
    mean = x.mean(axis=0)
    targets = x - mean
    offsets = _with_ones(queries - mean)
    matches = []
    weights = np.vstack([-2 * targets.T, (targets * targets).sum(axis=1)]).astype(
        np.float32
    )
    for chunk in _chunk_slices(len(queries), len(x)):
        costs = offsets[chunk] @ weights
        query_idx = np.arange(len(queries))[chunk]
        for _ in range(min(k, len(x))):
            neighbour_idx = costs.argmin(axis=1)
            distance = np.linalg.norm(x[neighbour_idx] - queries[query_idx], axis=1)
            costs[np.arange(len(query_idx)), neighbour_idx] = np.inf
            if not (in_radius := distance < radii[query_idx]).all():
                costs = costs[in_radius]
                query_idx = query_idx[in_radius]
                neighbour_idx = neighbour_idx[in_radius]
                distance = distance[in_radius]
            matches.append((query_idx, neighbour_idx, distance))
            if not len(query_idx):
                break
    return tuple(map(np.concatenate, zip(*matches)))


def _build_neighbour_lists(
    rows: int, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> pa.ListArray:
    """Build an Arrow list array of the k nearest candidates for each row."""
    sizes = np.bincount(query_idx, minlength=rows)
    order = np.lexsort((ids, distances, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.repeat(sizes.cumsum() - sizes, sizes) < k
    ]
    pairs = pa.StructArray.from_arrays(
        [distances[top_k], ids[top_k]], ["distance", "neighbour_id"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.minimum(sizes, k).cumsum()).astype(np.int32), pairs
    )


def _deduplicate_points(
    index: _Index, rows: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Drop consecutive duplicates from rows sorted by id, returning the rows, coordinates and occurrence counts."""
    x = index.coordinates(rows)
    ids = rows["id"].to_numpy()
    first_idx = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (x[1:] != x[:-1]).any(axis=1))
    )
    return rows.take(first_idx), x[first_idx], np.diff(first_idx, append=len(x))


def _nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    mean = centres.mean(axis=0)
    offsets = np.column_stack([x - mean, np.ones(len(x))])
    targets = centres - mean
    weights = np.vstack([-2 * targets.T, (targets * targets).sum(axis=1)])
    return np.concatenate(
        [
            (offsets[chunk] @ weights).argmin(axis=1)
            for chunk in _chunk_slices(len(x), len(centres))
        ]
    )


def _split_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the ``cell`` value changes."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["cell"].to_numpy(), prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _chunk_slices(rows: int, pairs_per_row: int) -> Iterator[slice]:
    chunk_size = max(PAIRS_PER_CHUNK // pairs_per_row, 64)
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))]).astype(np.float32)
