"""Propensity score estimation with ridge-penalized logistic regression. Each training pass is a distributed sum."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.causal.newton import SolverRequest, minimize_log_loss
from rentloom.causal.study import Study
from rentloom.functions.sql import quoted
from rentloom.operators.wide import repartition_small_scan

# A SQL sum's expression tree is as deep as its term count, so long sums are parenthesized into groups of this size.
_MAX_TERMS_PER_SUBEXPR = 64
# Approximate number of values a task processes at a time, sized to fit in the CPU cache.
_MAX_VALUES_PER_CHUNK = 1 << 18


def _pack_into_blocks(df: DataFrame) -> DataFrame:
    """Pack each batch of ``n`` rows of doubles into one row, with per-column ``total``, ``lowest`` and ``highest``.

    Columns containing only 0 and 1 within the batch are bit-packed into ``flags``; the rest are stored in ``numbers``.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([column.to_numpy() for column in batch.columns])
            is_flag = ((values == 0) | (values == 1)).all(axis=1)
            payload = {
                "is_flag": is_flag,
                "flags": np.packbits((values == 1)[is_flag]),
                "numbers": values[~is_flag],
            }
            stats = {
                "n": len(batch),
                "total": values.sum(1),
                "lowest": values.min(1),
                "highest": values.max(1),
            }
            yield pa.RecordBatch.from_pylist(
                [stats | {name: array.tobytes() for name, array in payload.items()}]
            )

    stats_schema = (
        "n long, total array<double>, lowest array<double>, highest array<double>"
    )
    return df.mapInArrow(
        pack_batches, f"{stats_schema}, is_flag binary, flags binary, numbers binary"
    )


@dataclass(frozen=True)
class _Units:
    """Packed training data: treatment columns, then covariates, which are normalized as (value - centre) / scale when fitting."""

    blocks: DataFrame
    n: int
    n_treated: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, blocks_df: DataFrame, n_treatments: int) -> "_Units":
        stats_df = (
            blocks_df.select(
                "n",
                F.posexplode(F.arrays_zip("total", "lowest", "highest")).alias(
                    "place", "own"
                ),
            )
            .groupBy("place")
            .agg(
                F.sum("n"),
                F.sum("own.total"),
                F.expr("greatest(max(own.highest) - min(own.lowest), 1)"),
            )
        )
        _, counts, totals, scale = (
            column.to_numpy() for column in stats_df.toArrow().sort_by("place").columns
        )
        means = totals / counts
        return cls(
            blocks_df,
            int(counts.max(initial=0)),
            totals[:n_treatments],
            means[n_treatments:],
            scale[n_treatments:],
        )

    def answers(
        self, requests: Mapping[int, SolverRequest], balanced: bool
    ) -> dict[int, np.ndarray]:
        """Compute the sums for every treatment's solver request in a single pass."""
        means = self.centre[:, None]
        scale = self.scale[:, None]
        n_treatments = len(self.n_treated)
        rows_per_chunk = max(256, _MAX_VALUES_PER_CHUNK // (len(means) + 1))
        arm_sizes = np.column_stack([self.n - self.n_treated, self.n_treated])
        arm_weights = {
            model_idx: self.n / (2 * arm_sizes[model_idx]) if balanced else np.ones(2)
            for model_idx in requests
        }

        def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                n = block["n"]
                is_flag = np.frombuffer(block["is_flag"], bool)
                flags = np.unpackbits(
                    np.frombuffer(block["flags"], np.uint8), count=n * is_flag.sum()
                ).reshape(-1, n)
                numbers = np.frombuffer(block["numbers"]).reshape(-1, n)
                for start in range(0, n, rows_per_chunk):
                    chunk_slice = slice(start, min(start + rows_per_chunk, n))
                    chunk = np.empty((len(is_flag), chunk_slice.stop - start))
                    chunk[is_flag], chunk[~is_flag] = (
                        flags[:, chunk_slice],
                        numbers[:, chunk_slice],
                    )
                    yield chunk

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for chunk in unpack_chunks(batches):
                x = np.vstack(
                    [np.ones(chunk.shape[1]), (chunk[n_treatments:] - means) / scale]
                ).T
                for model_idx, request in requests.items():
                    treated = chunk[model_idx].astype(int)
                    sums[model_idx] = sums.get(model_idx, 0) + request.sums(
                        x, treated, arm_weights[model_idx][treated]
                    )
            for model_idx, vec in sums.items():
                yield pa.record_batch(
                    {
                        "number": np.full(len(vec), model_idx),
                        "place": np.arange(len(vec)),
                        "value": vec,
                    }
                )

        payload_df = self.blocks.select("n", "is_flag", "flags", "numbers")
        partial_sums_df = payload_df.mapInArrow(
            compute_partial_sums, "number long, place long, value double"
        )
        totals = (
            partial_sums_df.groupBy("number", "place")
            .sum("value")
            .toArrow()
            .sort_by("place")
        )
        model_indices, _, values = (column.to_numpy() for column in totals.columns)
        return {model_idx: values[model_indices == model_idx] for model_idx in requests}

    def fit(self, balanced: bool, penalty: float) -> dict[int, np.ndarray]:
        """Fit the intercept and coefficients for each treatment that has units in both arms."""
        # The penalty applies to coefficients on the original covariate scale. The intercept is not penalized.
        solvers = {
            model_idx: minimize_log_loss(np.append(0, penalty / self.scale**2), self.n)
            for model_idx, n_treated in enumerate(self.n_treated)
            if 0 < n_treated < self.n
        }
        requests = {model_idx: next(solver) for model_idx, solver in solvers.items()}
        coefficients = {}
        while requests:
            for model_idx, sums in self.answers(requests, balanced).items():
                try:
                    requests[model_idx] = solvers[model_idx].send(sums)
                except StopIteration as stop:
                    coefficients[model_idx] = stop.value
                    del requests[model_idx]
        return coefficients


def estimate_propensity_scores(
    study: Study, treatments: Sequence[str], balanced: bool = True, penalty: float = 1.0
) -> list[Column]:
    """Return the predicted probability of treatment for each binary treatment column; all null if either arm is empty.

    Each model minimizes the total log loss plus ``penalty`` times half the sum of squared coefficients. If ``balanced``,
    both arms get the same total weight, so the scores assume equal arm sizes. All models share each pass over the data.
    """
    cast_exprs = [
        f"double({quoted(name)})" for name in (*treatments, *study.covariates)
    ]
    input_df = repartition_small_scan(study.units, study.key).selectExpr(
        [f"{c} AS x{i}" for i, c in enumerate(cast_exprs)]
    )
    blocks_df = _pack_into_blocks(input_df).persist()
    try:
        training_data = _Units.of(blocks_df, len(treatments))
        coefficients = training_data.fit(balanced, penalty)
    finally:
        blocks_df.unpersist()

    def build_score_expr(beta: np.ndarray | None) -> Column:
        if beta is None:
            return F.lit(None).cast("double")
        term_params = zip(
            beta[1:] / training_data.scale,
            cast_exprs[len(treatments) :],
            training_data.centre,
        )
        terms = [
            f"{beta[0]}D",
            *(
                f"{coef}D * ({covariate_sql} - {mean}D)"
                for coef, covariate_sql, mean in term_params
            ),
        ]
        margin_sql = " + ".join(
            f"({' + '.join(group)})" for group in batched(terms, _MAX_TERMS_PER_SUBEXPR)
        )
        return F.expr(f"1 / (1 + exp(-({margin_sql})))")

    return [
        build_score_expr(coefficients.get(model_idx))
        for model_idx in range(len(treatments))
    ]


def with_propensity(study: Study, balanced: bool = True, penalty: float = 1.0) -> Study:
    """Add a ``score`` column for the study's treatment using ``estimate_propensity_scores``."""
    (score,) = estimate_propensity_scores(study, [study.treatment], balanced, penalty)
    return study.with_units(study.units.withColumn("score", score))
