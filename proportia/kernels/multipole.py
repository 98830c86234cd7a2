"""Linear-time sums of Euclidean distances using a kernel-independent fast multipole method.

For targets at least one cell width away, the points in a cubic cell are approximated by a few
hundred weighted skeleton points at fixed positions in the cell. Likewise, far-field sums anywhere
in a cell are interpolated from the sums at its skeleton points. Each approximation keeps every
distance accurate to at least nine digits, regardless of the point distribution. Near-field
distances are computed pairwise.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import batched, product

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander

from proportia.kernels.distances import distance_sums

# Higher dimensions would need too many skeleton points per cell, so they use brute force.
_MAX_DIMENSIONS = 3

# Chebyshev polynomials per dimension, the singular value cutoff for the far-field basis, and the
# number of proxy points sampled to compute that basis.
_CHEBYSHEV_ORDER = 14
_RANK_TOLERANCE = 3e-11
_NUM_PROXY_POINTS = 800

_LEAF_POINTS, _UNSPLIT_POINTS = 2048, 4096
_POINTS_PER_STEP, _CUBES_PER_STEP = 512, 256

# Below this many point pairs between two cells, direct evaluation is cheaper than using skeletons.
_MIN_PAIRS = 10_000

# Minimum cell size relative to its distance from the origin. In smaller cells, rounding error
# would displace the skeleton points.
_MIN_CELL_SIZE = 2.0**-16


class CubeTree:
    """Octree-style index of weighted points. Power-of-two cell widths keep all trees aligned."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        self.points, self.weights = points, weights
        low, high = points.min(axis=1), points.max(axis=1)
        half_width = np.ldexp(
            1.0, np.frexp(max((high - low).max(), _MIN_CELL_SIZE * abs(low).max()))[1]
        )
        cells = [
            (
                np.round((low + high) / 2 / half_width) * half_width,
                half_width,
                np.arange(len(weights)),
            )
        ]
        should_split = len(weights) > _UNSPLIT_POINTS and len(points) <= _MAX_DIMENSIONS
        self.children: list[np.ndarray] = []
        for cell in cells:
            children = self._parts(*cell) if should_split else []
            self.children.append(len(cells) + np.arange(len(children)))
            cells += children
        centres, half_widths, self.members = zip(*cells, strict=True)
        self.centres = np.array(centres)
        self.halves = np.array(half_widths)
        self.sizes = np.array([len(indices) for indices in self.members])
        self.is_split = np.array([len(children) > 0 for children in self.children])
        self._stand_ins: dict[int, np.ndarray] = {}

    def seen_from(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return compressed points and weights that give the same sums in the box [low, high]."""
        return self._joined(*self._opened(np.zeros(1, int), low, high, 0.0))

    def sums_at(self, targets: "CubeTree") -> np.ndarray:
        """Return the weighted sum of distances from each target point to this tree's points."""
        sums = np.zeros(targets.points.shape[1])
        skeleton_sums = defaultdict(float)
        pairs_by_offset = defaultdict(list)
        stack = [(0, np.zeros(1, int))]
        while stack:
            target, cells = stack.pop()
            centre = targets.centres[target]
            half_width = targets.halves[target]
            indices = targets.members[target]
            min_half_width = half_width if targets.is_split[target] else 0.0
            cells, gaps = self._opened(
                cells, centre - half_width, centre + half_width, min_half_width
            )
            if self.is_split[0] and targets.is_split[0]:
                is_expensive = self.sizes[cells] * len(indices) >= _MIN_PAIRS
                use_skeletons = (
                    (gaps >= 2 * half_width)
                    & (self.halves[cells] == half_width)
                    & is_expensive
                )
                offsets = (self.centres[cells[use_skeletons]] - centre) / half_width
                for offset, cell in zip(
                    offsets.tolist(), cells[use_skeletons].tolist(), strict=True
                ):
                    pairs_by_offset[tuple(offset)].append((target, cell))
                cells, gaps = cells[~use_skeletons], gaps[~use_skeletons]
            is_far = (gaps >= 2 * half_width) & targets._is_crowded(target)
            if is_far.any():
                far_sources = self._joined(cells[is_far], gaps[is_far])
                skeleton_sums[target] += distance_sums(
                    targets._places(target), *far_sources
                )
            if is_far.all():
                continue
            if targets.is_split[target]:
                stack += [
                    (child, cells[~is_far])
                    for child in targets.children[target].tolist()
                ]
            else:
                near_sources = self._joined(cells[~is_far], gaps[~is_far])
                sums[indices] += distance_sums(
                    targets.points.take(indices, axis=1), *near_sources
                )

        self._condense(cell for pairs in pairs_by_offset.values() for _, cell in pairs)
        # Pairs of equal-width cells at the same offset share one distance matrix, up to scale.
        for offset, pairs in pairs_by_offset.items():
            skeleton = _build_skeleton(len(offset))[0]
            weights = np.array([self._stand_ins[cell] for _, cell in pairs]).T
            totals = distance_sums(
                skeleton, skeleton + np.array(offset)[:, None], weights
            )
            for (target, _), total in zip(pairs, totals.T, strict=True):
                skeleton_sums[target] += targets.halves[target] * total
        return sums + targets._interpolated(skeleton_sums)

    def _parts(
        self, centre: np.ndarray, half_width: float, indices: np.ndarray
    ) -> list[tuple]:
        if (
            len(indices) <= _LEAF_POINTS
            or half_width / 2 <= _MIN_CELL_SIZE * abs(centre).max()
        ):
            return []
        bits = 1 << np.arange(len(centre))
        octants = sum(
            bit * (x[indices] >= mid) for bit, x, mid in zip(bits, self.points, centre)
        )
        # Sort in place so that every cell's members are views of a single array.
        indices[:] = indices[np.argsort(octants.astype(np.uint8), kind="stable")]
        return [
            (
                centre + np.where(octant & bits, half_width, -half_width) / 2,
                half_width / 2,
                child_indices,
            )
            for octant, child_indices in enumerate(
                np.split(indices, np.cumsum(np.bincount(octants)))
            )
            if len(child_indices)
        ]

    def _opened(
        self,
        cells: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        min_half_width: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand cells too close to a box, down to `min_half_width`; return the cells and gaps."""
        while True:
            centres = self.centres[cells]
            half_widths = self.halves[cells]
            gaps = np.maximum(low - centres, centres - high).max(axis=1) - half_widths
            to_expand = (
                (gaps < 2 * half_widths)
                & (half_widths > min_half_width)
                & self.is_split[cells]
            )
            if not to_expand.any():
                return cells, gaps
            cells = np.concatenate(
                [cells[~to_expand], *(self.children[c] for c in cells[to_expand])]
            )

    def _joined(
        self, cells: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the cells' points and weights, using skeletons where the gap allows."""
        skeleton_mask = (gaps >= 2 * self.halves[cells]) & self._is_crowded(cells)
        self._condense(cells[skeleton_mask].tolist())
        sources = [
            (
                (self._places(cell), self._stand_ins[cell])
                if use_skeleton
                else (
                    self.points.take(self.members[cell], axis=1),
                    self.weights[self.members[cell]],
                )
            )
            for cell, use_skeleton in zip(cells.tolist(), skeleton_mask, strict=True)
        ]
        points, weights = zip(*sources, strict=True)
        return np.concatenate(points, axis=1), np.concatenate(weights)

    def _is_crowded(self, cell: int | np.ndarray) -> bool | np.ndarray:
        """Return whether a cell has more points than its skeleton would."""
        return (
            self.is_split[0]
            and self.sizes[cell] > _build_skeleton(len(self.points))[0].shape[1]
        )

    def _places(self, cell: int) -> np.ndarray:
        return (
            self.centres[cell, :, None]
            + self.halves[cell] * _build_skeleton(len(self.points))[0]
        )

    def _condense(self, cells: Iterable[int]) -> None:
        """Compute and cache the skeleton weights of any cells not already cached."""
        for batch in batched(
            sorted(set(cells).difference(self._stand_ins)), _CUBES_PER_STEP
        ):
            to_coeffs = _build_skeleton(len(self.points))[1]
            moments = np.zeros((len(batch), len(to_coeffs)))
            for cell, cell_moments in zip(batch, moments, strict=True):
                for indices in self._steps(cell):
                    first_basis, rest_basis = self._polynomials(cell, indices)
                    cell_moments += (
                        (first_basis * self.weights[indices]) @ rest_basis.T
                    ).ravel()
            self._stand_ins.update(zip(batch, moments @ to_coeffs, strict=True))

    def _interpolated(self, skeleton_sums: dict[int, np.ndarray]) -> np.ndarray:
        """Interpolate the sums at all points from the skeleton sums of their enclosing cells."""
        sums = np.zeros(self.points.shape[1])
        for batch in batched(skeleton_sums, _CUBES_PER_STEP):
            batch_sums = np.array([skeleton_sums[cell] for cell in batch])
            for cell, coeffs in zip(
                batch, batch_sums @ _build_skeleton(len(self.points))[1].T, strict=True
            ):
                for indices in self._steps(cell):
                    first_basis, rest_basis = self._polynomials(cell, indices)
                    sums[indices] += (
                        first_basis
                        * (coeffs.reshape(_CHEBYSHEV_ORDER, -1) @ rest_basis)
                    ).sum(axis=0)
        return sums

    def _steps(self, cell: int) -> list[np.ndarray]:
        indices = self.members[cell]
        return np.split(
            indices, range(_POINTS_PER_STEP, len(indices), _POINTS_PER_STEP)
        )

    def _polynomials(
        self, cell: int, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate the Chebyshev basis of the first axis and the tensor product of the others."""
        local_coords = (
            self.points.take(indices, axis=1) - self.centres[cell, :, None]
        ) / self.halves[cell]
        first_basis, *other_bases = chebvander(
            local_coords, _CHEBYSHEV_ORDER - 1
        ).transpose(0, 2, 1)
        rest_basis = np.ones((1, len(indices)))
        for basis in other_bases:
            rest_basis = (rest_basis[:, None] * basis).reshape(-1, len(indices))
        return first_basis, rest_basis


@cache
def _build_skeleton(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return skeleton points in [-1, 1]^width and the map from their sums to Chebyshev series.

    The distance matrix between a fine grid in the cell and the surrounding proxy points has a
    numerical rank of only a few hundred. Pivoted Cholesky selects the grid points that best
    resolve its basis vectors.
    """
    rng = np.random.default_rng(0)
    grid = np.array(list(product(chebpts1(_CHEBYSHEV_ORDER), repeat=width))).T
    proxy_points = rng.uniform(0, 1, (width, _NUM_PROXY_POINTS))
    # Concentrate proxy points at the minimum separation, where the kernel has the most curvature.
    proxy_points *= (
        3
        / proxy_points.max(axis=0)
        / np.minimum(1, rng.uniform(0, 2.5, _NUM_PROXY_POINTS))
    )
    sq_dists = sum(
        np.square(x[:, None] - y) for x, y in zip(grid, proxy_points, strict=True)
    )
    vandermonde = chebvander(chebpts1(_CHEBYSHEV_ORDER), _CHEBYSHEV_ORDER - 1)
    kernel_coeffs = _apply_along_axes(
        np.linalg.inv(vandermonde), np.sqrt(sq_dists / sq_dists.min(axis=0)), width
    )

    # Decompose even and odd terms separately, so each proxy point also covers its reflections.
    parities = (
        np.array(list(product(range(_CHEBYSHEV_ORDER), repeat=width)))
        % 2
        @ (1 << np.arange(width))
    )
    parity_bases = []
    for parity in range(1 << width):
        left_vectors, singular_values, _ = np.linalg.svd(
            kernel_coeffs[parities == parity], full_matrices=False
        )
        parity_bases.append(
            np.zeros(
                (
                    len(kernel_coeffs),
                    np.count_nonzero(singular_values > _RANK_TOLERANCE),
                )
            )
        )
        parity_bases[-1][parities == parity] = left_vectors[
            :, singular_values > _RANK_TOLERANCE
        ]
    basis_coeffs = np.hstack(parity_bases)
    basis = _apply_along_axes(vandermonde, basis_coeffs, width)

    pivots = []
    cholesky_factor = np.zeros(basis.shape[::-1])
    residual_diag = np.square(basis).sum(axis=1)
    for step in range(len(cholesky_factor)):
        pivots.append(pivot := residual_diag.argmax())
        residual = (
            basis @ basis[pivot]
            - cholesky_factor[:step, pivot] @ cholesky_factor[:step]
        )
        cholesky_factor[step] = residual / np.sqrt(residual[pivot])
        residual_diag -= np.square(cholesky_factor[step])
    return grid[:, pivots], basis_coeffs @ np.linalg.inv(basis[pivots])


def _apply_along_axes(
    matrix: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    """Apply `matrix` along every axis of the flattened grids stored in `columns`."""
    grids = columns.reshape(*[_CHEBYSHEV_ORDER] * width, -1)
    for _ in range(width):
        grids = np.tensordot(matrix, grids, (1, width - 1))
    return grids.reshape(columns.shape)
