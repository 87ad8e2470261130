"""Ridge regression on two crossed factors: many subjects, each observed in a subset of contexts.

The model is `value = subject effect + context effect`, with an L2 penalty on every effect.
Given the context effects, each subject effect is a regularised mean. Substituting it back leaves
one equation per context. Small systems are solved directly; large ones use the conjugate gradient
method, with the vectors held in DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from kerbside.functions.numbers import to_double_literal
from kerbside.operators.columns import summarise
from kerbside.operators.joins import join_lookup, ensure_size_estimate
from kerbside.operators.regression import solve_normal_equations
from kerbside.sources.scratch import materialize, checkpoint, scratch_scope

# Maximum number of contexts whose equations fit in one task as a dense matrix. Both solvers use
# all rows and produce the same effects.
DENSE_LIMIT = 500


def fit_subject_effects(
    cell_stats: DataFrame, penalty: float, dense_limit: int = DENSE_LIMIT
) -> DataFrame:
    """Return each `subject` with its fitted `effect` and the `n` and `total` of its values.

    `cell_stats` has one row per non-null `subject` and `context`, with the count `n` and sum
    `total` of the observed values. It is scanned repeatedly, so it should be materialized.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects aren't unique")
    contexts = summarise(cell_stats, ["context"], n="sum(n)", total="sum(total)")
    collected_contexts = contexts.limit(dense_limit + 1).toArrow()
    if collected_contexts.num_rows <= dense_limit:
        context_effects = _solve_dense(cell_stats, collected_contexts, penalty)
    else:
        with scratch_scope(cell_stats.sparkSession):
            context_effects = checkpoint(_solve_conjugate_gradient(cell_stats, penalty))
    return _fit_subjects(_join_context_effects(cell_stats, context_effects), penalty)


def _join_context_effects(
    cell_stats: DataFrame, context_effects: DataFrame
) -> DataFrame:
    """Add each row's context effect as the `shift` column."""
    offsets = context_effects.selectExpr("context", "effect AS shift")
    return join_lookup(cell_stats, offsets, ["context"], "inner", spread_by="subject")


def _fit_subjects(cell_stats: DataFrame, penalty: float) -> DataFrame:
    effect_sql = f"sum(total - n * shift) / (sum(n) + {to_double_literal(penalty)})"
    return summarise(
        cell_stats, ["subject"], n="sum(n)", total="sum(total)", effect=effect_sql
    )


def _solve_dense(
    cell_stats: DataFrame, contexts: pa.Table, penalty: float
) -> DataFrame:
    spark = cell_stats.sparkSession
    n_contexts = contexts.num_rows
    context_keys = contexts.select(["context"])
    context_indices = spark.createDataFrame(
        context_keys.append_column("slot", pa.array(np.arange(n_contexts)))
    )
    subjects = summarise(
        cell_stats.join(broadcast(context_indices), "context"),
        ["subject"],
        seen="collect_list(struct(slot, n))",
        total="sum(total)",
    ).drop("subject")

    def compute_partial_correction(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's Schur complement correction; the last column is the right-hand side."""
        partial = np.zeros((n_contexts, n_contexts + 1))
        for batch in batches:
            observed = batch["seen"].flatten()
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["seen"].value_lengths()
            )
            augmented = np.zeros((batch.num_rows, n_contexts + 1))
            augmented[row_indices, observed.field("slot")] = observed.field("n")
            augmented[:, n_contexts] = batch["total"]
            counts = augmented[:, :n_contexts]
            partial += (
                counts / (counts.sum(axis=1, keepdims=True) + penalty)
            ).T @ augmented
        (nonzero_indices,) = np.nonzero(partial.ravel())
        yield pa.record_batch(
            {"entry": nonzero_indices, "amount": partial.ravel()[nonzero_indices]}
        )

    partials = subjects.mapInArrow(
        compute_partial_correction, "entry bigint, amount double"
    )
    summed = summarise(partials, ["entry"], amount="sum(amount)").toArrow()
    correction = np.zeros((n_contexts, n_contexts + 1))
    correction.flat[summed["entry"].to_numpy()] = summed["amount"].to_numpy()
    effects = solve_normal_equations(
        np.diag(contexts["n"].to_numpy() + penalty) - correction[:, :n_contexts],
        contexts["total"].to_numpy() - correction[:, n_contexts],
    )
    return spark.createDataFrame(
        context_keys.append_column("effect", pa.array(effects))
    )


def _context_residuals(cell_stats: DataFrame, penalty: float) -> DataFrame:
    """Compute the `residual` of each context's equation after fitting the subject effects."""
    subjects = ensure_size_estimate(
        _fit_subjects(cell_stats, penalty).select("subject", "effect")
    )
    return summarise(
        join_lookup(cell_stats, subjects, ["subject"], "inner", spread_by="context"),
        ["context"],
        residual=f"sum(total - n * (shift + effect)) - {to_double_literal(penalty)} * max(shift)",
        scale=f"sum(n) + {to_double_literal(penalty)}",
    )


def _solve_conjugate_gradient(
    cell_stats: DataFrame, penalty: float, tolerance: float = 1e-11
) -> DataFrame:
    """Solve for context effects by conjugate gradient, preconditioned with observation counts.

    The penalty makes the system positive definite, so it always converges to the tolerance.
    """
    initial_residuals = _context_residuals(
        cell_stats.withColumn("shift", lit(0.0)), penalty
    )
    state = materialize(initial_residuals).selectExpr(
        "*", "0D AS effect", "0D AS direction"
    )
    zeroed_stats = cell_stats.withColumn("total", lit(0.0))
    initial_error = previous_error = None
    while True:
        (error,) = summarise(
            state, [], error="sum(residual * residual / scale)"
        ).first()
        initial_error = initial_error or error
        if error <= initial_error * tolerance**2:
            return state.select("context", "effect")
        beta = to_double_literal(error / previous_error if previous_error else 0)
        state = state.withColumn(
            "direction", expr(f"residual / scale + {beta} * direction")
        )
        with_direction = _join_context_effects(
            zeroed_stats, state.selectExpr("context", "direction AS effect")
        )
        response = _context_residuals(with_direction, penalty).selectExpr(
            "context", "residual AS response"
        )
        state = materialize(state.join(response, "context"))
        (curvature,) = summarise(
            state, [], curvature="-sum(direction * response)"
        ).first()
        step_size = to_double_literal(error / curvature)
        state = state.selectExpr(
            "context",
            "scale",
            "direction",
            f"effect + {step_size} * direction AS effect",
            f"residual + {step_size} * response AS residual",
        )
        previous_error = error
