"""Incremental eigendecomposition of a scatter matrix via rank-one updates, without materializing the matrix.

In the current eigenvector basis, adding ``z zᵀ`` gives a diagonal-plus-rank-one matrix. Its eigenvalues are
the roots of the *secular equation* ``1 + Σ zⱼ² / (dⱼ - λ) = 0`` and interlace the previous eigenvalues
(Bunch, Nielsen and Sorensen, 1978). Eigenvectors orthogonal to the update are *deflated*, i.e. left unchanged.
"""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 8 * np.finfo(float).eps
# Interpolation converges in about six iterations. This limit suffices even if every one falls back to bisection.
_MAX_ITERATIONS = 200


class Spectrum(NamedTuple):
    """Summary of ``n`` vectors: their ``sums`` and the eigendecomposition of their centred scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and the columns of ``axes`` are the eigenvectors.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls) -> "Spectrum":
        """Return the spectrum of an empty set of vectors."""
        return cls(0, np.zeros(0), np.zeros(0), np.eye(0))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with a block of vectors, centred on the block's mean.

        A block with more rows than columns is first reduced to its square QR factor R, which has the same scatter.
        """
        centred = rows - rows.mean(axis=0)
        updates = (
            np.linalg.qr(centred, mode="r")
            if len(rows) > rows.shape[1] > 0
            else centred
        )
        return self._joined(len(rows), rows.sum(axis=0), updates)

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Merge with another spectrum, applying one rank-one update for each of its eigenvectors."""
        return (
            self._joined(other.n, other.sums, (other.axes * np.sqrt(other.values)).T)
            if self.n
            else other
        )

    def _joined(self, n: int, sums: np.ndarray, updates: np.ndarray) -> "Spectrum":
        """Add another set's scatter as rank-one updates, plus one update for the difference between the means."""
        width = max(len(sums), len(self.sums))
        self_padding = width - len(self.sums)
        other_padding = width - len(sums)
        self_sums = np.pad(self.sums, (0, self_padding))
        eigenvalues = np.pad(self.values, (self_padding, 0))
        eigenvectors = np.roll(np.eye(width), self_padding, axis=1)
        eigenvectors[: width - self_padding, self_padding:] = self.axes
        sums = np.pad(sums, (0, other_padding))
        updates = list(np.pad(updates, ((0, 0), (0, other_padding))))
        if self.n:
            updates.append(
                np.sqrt(self.n * n / (self.n + n)) * (sums / n - self_sums / self.n)
            )
        for update in updates:
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update
            )
        return Spectrum(self.n + n, self_sums + sums, eigenvalues, eigenvectors)


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and the eigenvectors after a rank-one update.

    The updated matrix is ``eigenvectors @ diag(eigenvalues) @ eigenvectors.T + outer(update, update)``.
    """
    update_norm = np.linalg.norm(update)
    if not update_norm:
        return eigenvalues, eigenvectors
    scale = max(eigenvalues[-1], update_norm**2)
    eigenvalues, eigenvectors, z = (
        eigenvalues.copy(),
        eigenvectors.copy(),
        update @ eigenvectors,
    )
    _deflate_repeated_eigenvalues(eigenvalues / scale, eigenvectors, z)
    active = np.flatnonzero(np.abs(z) * update_norm > _TOLERANCE * scale)
    if len(active):
        poles = eigenvalues[active] / scale
        roots, gaps = _solve_secular_equation(poles, z[active] ** 2 / scale)
        eigenvalues[active] = roots * scale
        eigenvectors[:, active] = eigenvectors[:, active] @ _eigenvectors(
            poles, gaps, np.sign(z[active])
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def _deflate_repeated_eigenvalues(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, z: np.ndarray
) -> None:
    """Apply Householder reflections in place so the update affects only each repeated eigenvalue's last eigenvector."""
    stops = np.append(
        np.flatnonzero(np.diff(eigenvalues) > _TOLERANCE) + 1, len(eigenvalues)
    )
    multiplicities = np.diff(stops, prepend=0)
    for stop, multiplicity in zip(
        stops[multiplicities > 1], multiplicities[multiplicities > 1], strict=True
    ):
        cluster = slice(stop - multiplicity, stop)
        if signed_norm := -np.copysign(np.linalg.norm(z[cluster]), z[stop - 1]):
            reflector = z[cluster] / signed_norm
            reflector[-1] -= 1
            eigenvectors[:, cluster] -= np.outer(
                eigenvectors[:, cluster] @ reflector,
                2 * reflector / (reflector @ reflector),
            )
            z[cluster], z[stop - 1] = 0, signed_norm


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots of ``1 + Σ weights / (poles - λ)``, and a row of ``poles - λ`` for each root.

    Each root is computed as a shift from its nearest pole, which keeps very small gaps accurate. Each iteration solves
    a model with only the two adjacent poles that matches the function's value and slope (Li's middle way, 1993).
    """
    widths = np.append(np.diff(poles), 2 * weights.sum())
    pole_diffs = poles - poles[:, None]
    is_nearer_right = 1 + (weights / (pole_diffs - widths[:, None] / 2)).sum(axis=1) < 0
    is_nearer_right[-1] = False
    origins = np.arange(len(poles)) + is_nearer_right
    pole_diffs = pole_diffs[origins]
    left = -widths * is_nearer_right
    right = left + widths
    weights_below = np.tri(len(poles)) * weights
    split_weights = np.stack([weights_below, weights - weights_below])

    low = left
    high = right
    shifts = (left + right) / 2
    for _ in range(_MAX_ITERATIONS):
        inverse_gaps = 1 / (pole_diffs - shifts[:, None])
        sum_below, sum_above = np.einsum("sij,ij->si", split_weights, inverse_gaps)
        residuals = 1 + sum_below + sum_above
        unconverged = np.abs(residuals) > _TOLERANCE * (1 + sum_above - sum_below)
        if not unconverged.any():
            break
        low = np.where(residuals < 0, shifts, low)
        high = np.where(residuals > 0, shifts, high)
        slope_below, slope_above = np.einsum(
            "sij,ij->si", split_weights, inverse_gaps * inverse_gaps
        )
        left_weight = slope_below * (left - shifts) ** 2
        right_weight = slope_above * (right - shifts) ** 2
        a = residuals - slope_below * (left - shifts) - slope_above * (right - shifts)
        b = a * (left + right) + left_weight + right_weight
        c = left_weight * right + right_weight * left
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
            next_shifts = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        next_shifts = np.where(
            (low < next_shifts) & (next_shifts < high), next_shifts, (low + high) / 2
        )
        shifts = np.where(unconverged, next_shifts, shifts)
    return poles[origins] + shifts, pole_diffs - shifts[:, None]


def _eigenvectors(poles: np.ndarray, gaps: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the eigenvectors of the perturbed update for which the computed roots are exact.

    This keeps them numerically orthogonal (Gu and Eisenstat, 1994).
    """
    pole_diffs = poles - poles[:, None] + np.eye(len(poles))
    vectors = signs * np.sqrt(np.abs(np.prod(gaps / pole_diffs, axis=0))) / gaps
    return vectors.T / np.linalg.norm(vectors, axis=1)
