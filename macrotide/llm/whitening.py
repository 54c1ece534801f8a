"""Embedding whitening by incremental eigendecomposition.

1. Each partition aggregates its vectors into a spectrum using centred rank-one updates (see ``spectrum``).
2. The spectra are merged in a tree reduction, a few per task, using further rank-one updates.
3. A second pass projects all vectors onto the leading axes of the merged spectrum. The axes are then rotated by the
   eigenvectors of the small projected covariance matrix (Rayleigh-Ritz) to remove accumulated rounding error.

Input vectors are never shuffled. Each task holds one block of vectors and a few d x d matrices, for dimension d.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import limit_arrow_batch_size, sizes_to_offsets
from macrotide.llm.spectrum import Spectrum
from macrotide.llm.vectors import as_matrix, iter_vector_blocks, is_finite

_SPECTRUM_SCHEMA = (
    "n long, sums array<double>, values array<double>, axes array<double>"
)
_BLOCK_VALUES = 1 << 21
# Maximum number of spectra merged per task.
_FAN_IN = 16
# Extra axes to refine, so that the last requested eigenvalue can be separated from nearby ones.
_EXTRA_AXES = 8
_NOISE_FLOOR = 64 * np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors with element-wise ``sums``.

    ``variances`` holds the leading population variances (divisor ``n``) in descending order, and ``axes`` holds the
    corresponding principal axes as columns. The largest-magnitude entry of each axis is positive.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    vector_col: str = "embedding",
    block_values: int = _BLOCK_VALUES,
) -> Whitening:
    """Fit a whitening model with up to ``components`` principal axes (all by default) on every vector in ``df``.

    Null vectors and vectors with a null or non-finite entry are skipped. Duplicate rows are all counted, and short
    vectors are zero-padded. Zero-variance axes cannot be whitened and are dropped, so empty input or identical vectors
    produce no axes. The choice of axes is arbitrary when variances are tied. Time per block grows with the fourth
    power of the dimension, so increase ``block_values`` (entries per block) for high-dimensional vectors.
    """
    if components is not None and components < 1:
        raise ValueError("components must be at least 1")
    limit_arrow_batch_size(df.sparkSession)
    vectors = df.select(F.col(vector_col).alias("vector"))
    spectrum = _tree_merge_spectra(
        vectors.mapInArrow(
            partial(_compute_partition_spectrum, block_values), _SPECTRUM_SCHEMA
        )
    )
    if not spectrum.values.any():
        return Whitening(
            spectrum.n, spectrum.sums, np.zeros(0), spectrum.axes[:, :0], 0.0
        )

    mean = spectrum.sums / spectrum.n
    total_variance = spectrum.values.sum() / spectrum.n
    basis, _ = np.linalg.qr(
        spectrum.axes[:, ::-1][:, : components and components + _EXTRA_AXES]
    )
    variances, rotation = np.linalg.eigh(
        _projected_scatter_matrix(vectors, mean, basis, block_values) / spectrum.n
    )
    top_indices = np.flatnonzero(
        variances > _NOISE_FLOOR * total_variance + _NOISE_FLOOR**2 * (mean @ mean)
    )[::-1][:components]
    axes = basis @ rotation[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        spectrum.n, spectrum.sums, variances[top_indices], axes, float(total_variance)
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto each axis and scaled to unit variance.

    The result is null if the vector is null or has a null or non-finite entry. Entries beyond the model's dimension
    are ignored.
    """
    limit_arrow_batch_size(df.sparkSession)
    mean = model.sums / max(model.n, 1)
    projection = model.axes / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid = is_finite(vectors)
        whitened = (as_matrix(vectors.filter(is_valid), len(mean)) - mean) @ projection
        offsets = pa.array(sizes_to_offsets(is_valid * projection.shape[1]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn("whitened", F.arrow_udf(project, "array<double>")(vector_col))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance and the identity matrix.

    Returns 0 if there are no values. The input is scanned twice, once for the mean and once for the centred products.
    The query plan is the same for any ``components``.
    """
    limit_arrow_batch_size(whitened.sparkSession)
    vectors = whitened.select(F.slice("whitened", 1, components).alias("vector"))
    entries = vectors.select(F.posexplode("vector").alias("axis", "entry"))
    axis_stats = (
        entries.groupBy("axis")
        .agg(F.avg("entry").alias("mean"), F.count("*").alias("n"))
        .toArrow()
        .sort_by("axis")
    )
    if not axis_stats:
        return 0.0
    identity = np.eye(len(axis_stats))
    scatter = _projected_scatter_matrix(
        vectors, axis_stats["mean"].to_numpy(), identity, _BLOCK_VALUES
    )
    return float(np.abs(scatter / axis_stats["n"][0].as_py() - identity).max())


def _compute_partition_spectrum(
    block_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        as_matrix(block["vector"]).astype(float)
        for block in iter_vector_blocks(batches, block_values)
    )
    spectrum = reduce(Spectrum.with_rows, blocks, Spectrum.empty())
    if spectrum.n:
        yield from _spectrum_to_table(spectrum).to_batches()


def _tree_merge_spectra(spectra: DataFrame) -> Spectrum:
    """Merge the per-partition spectra with a tree reduction, always in partition order."""

    def merge_group(group: pa.Table) -> pa.Table:
        return _spectrum_to_table(_merge_spectra(group)).append_column(
            "part", group["group"][:1]
        )

    n_partitions = spectra.rdd.getNumPartitions()
    spectra = spectra.withColumn("part", F.spark_partition_id().cast("long"))
    while n_partitions > _FAN_IN:
        n_partitions = -(-n_partitions // _FAN_IN)
        groups = spectra.withColumn("group", F.expr(f"part div {_FAN_IN}")).repartition(
            n_partitions, "group"
        )
        spectra = groups.groupBy("group").applyInArrow(
            merge_group, f"{_SPECTRUM_SCHEMA}, part long"
        )
    return _merge_spectra(spectra.toArrow())


def _spectrum_to_table(spectrum: Spectrum) -> pa.Table:
    return pa.table(
        {
            name: [field]
            for name, field in spectrum._replace(axes=spectrum.axes.ravel())
            ._asdict()
            .items()
        }
    )


def _merge_spectra(spectra: pa.Table) -> Spectrum:
    def read_spectrum(index: int) -> Spectrum:
        sums, values, axes = (
            spectra[name][index].values.to_numpy()
            for name in ("sums", "values", "axes")
        )
        return Spectrum(
            spectra["n"][index].as_py(),
            sums,
            values,
            axes.reshape(len(sums), len(sums)),
        )

    return reduce(
        Spectrum.merged,
        map(read_spectrum, np.argsort(spectra["part"].to_numpy())),
        Spectrum.empty(),
    )


def _projected_scatter_matrix(
    vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, block_values: int
) -> np.ndarray:
    """Compute the scatter matrix of the centred vectors projected onto ``basis``."""
    n_axes = basis.shape[1]

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((n_axes, n_axes))
        for block in iter_vector_blocks(batches, block_values, len(mean)):
            projected = (as_matrix(block["vector"], len(mean)) - mean) @ basis
            scatter += projected.T @ projected
        yield pa.record_batch(
            {"cell": np.arange(scatter.size), "share": scatter.ravel()}
        )

    cells = (
        vectors.mapInArrow(compute_partial_scatter, "cell long, share double")
        .groupBy("cell")
        .agg(F.sum("share").alias("sum"))
    )
    return cells.toArrow().sort_by("cell")["sum"].to_numpy().reshape(n_axes, n_axes)
