"""TBATS, with harmonics and ARMA orders selected by Spark jobs over candidate rows."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.kernels.tbats import Harmonics, fit_tbats, harmonic_residual_variances
from panelcast.models.fitting import (
    FIT_COLUMNS,
    ArrowModel,
    Kernel,
    Model,
    to_numpy_arrays,
    to_task_lists,
)
from panelcast.operators.densify import union_by_name
from panelcast.workspace import materialize, materialize_with_metrics

# The effective flags for a series. Parameter sets with the same effective flags share their fits.
_SWITCHES = """struct(
    boolean(params.box_cox) AND is_positive AS box_cox,
    boolean(params.trend) AS trend,
    boolean(params.trend) AND boolean(params.damped) AS damped)"""
# A perfect fit has a null AIC and ranks first; a failed fit ranks last.
_SCORE = "if(error IS NULL, coalesce(aic, double('-inf')), double('inf'))"


@dataclass(frozen=True)
class Tbats(Model):
    """TBATS; ``params`` holds the flags ``arma_errors``, ``box_cox``, ``trend`` and ``damped``.

    For each series, the numbers of harmonics (up to the Nyquist limit) are selected to minimize the
    corrected AIC of a regression on Fourier terms. With ``arma_errors``, the ARMA orders increase
    while AIC decreases. Box-Cox is applied only if all training values are positive. ``states``
    holds the final level, trend, seasonal pairs and expected ARMA errors; ``estimates`` holds the
    parameters by name.

    Attributes:
        max_steps: The optimizer's iteration limit. A fit that reaches it is not ``converged``.
    """

    seasons: tuple[int, ...] = (3, 12)
    max_steps: int = 200

    values_per_task = 150_000

    @property
    def harmonics(self) -> Harmonics:
        """Each season's harmonics up to the Nyquist limit, excluding those of a shorter season."""
        return {
            season: tuple(
                harmonic
                for harmonic in range(1, season // 2 + 1)
                if all(
                    harmonic * other % season
                    for other in self.seasons
                    if other < season
                )
            )
            for season in sorted(self.seasons)
        }

    def essence(self, params: Mapping[str, int]) -> Hashable:
        return super().essence(
            {**params, "damped": params["trend"] and params["damped"]}
        )

    def fit(self, tasks: DataFrame) -> DataFrame:
        return self.fit_lists(to_task_lists(tasks))

    def fit_lists(self, task_lists: DataFrame) -> DataFrame:
        helper_columns = to_column_map(
            search="monotonically_increasing_id()",
            is_positive="forall(slice(y, 1, n_obs), value -> value > 0)",
        )
        task_lists, (max_partition_id,) = materialize_with_metrics(
            task_lists.drop("regressors").withColumns(helper_columns),
            F.max(F.shiftright("search", 33)),
        )
        trials = union_by_name(
            self._grow_orders(
                self._with_harmonics(task_lists), 1 + (max_partition_id or 0)
            )
        )
        fit_struct = (
            f"struct({', '.join(name for name in FIT_COLUMNS if name != 'seconds')})"
        )
        best_fits = (
            trials.selectExpr("*", "explode(array(true, false)) AS arma_errors")
            .filter("arma_errors OR params.p + params.q = 0")
            .repartition("search")
            .groupBy("search", "switches", "arma_errors")
            .agg(
                *to_aliased_columns(
                    fit=f"min_by({fit_struct}, struct({_SCORE}, params))",
                    seconds="sum(seconds)",
                )
            )
            .groupBy("search")
            .agg(
                *to_aliased_columns(
                    fits="collect_list(struct(switches, arma_errors, fit, seconds))"
                )
            )
        )
        matches_params = f"one.switches = {_SWITCHES} AND one.arma_errors = boolean(params.arma_errors)"
        return (
            task_lists.join(best_fits, "search")
            .select("*", F.inline("work"))
            .withColumns(to_column_map(own=f"filter(fits, one -> {matches_params})[0]"))
            .select("*", "own.fit.*", "own.seconds")
            .drop(*helper_columns, "work", "fits", "own")
        )

    def _with_harmonics(self, task_lists: DataFrame) -> DataFrame:
        """Add ``harmonics``, the best-scoring combination of harmonic counts per season.

        A single regression scores every count for the longest season.
        """
        *shorter_seasons, longest_season = available = self.harmonics

        @F.arrow_udf("array<double>")
        def residual_variances(histories: pa.Array, counts: pa.Array) -> pa.Array:
            results = [
                harmonic_residual_variances(
                    y,
                    available
                    | {
                        s: available[s][:n] for s, n in zip(shorter_seasons, row_counts)
                    },
                )
                for y, row_counts in zip(to_numpy_arrays(histories), counts.to_pylist())
            ]
            return pa.array(results, pa.list_(pa.float64()))

        count_grid = product(
            *(range(1, len(available[season]) + 1) or [0] for season in shorter_seasons)
        )
        grid_sql = ", ".join(
            f"array({', '.join(map(str, counts))})" for counts in count_grid
        )
        n_terms = "2 * (n_waves + 1)"
        score = f"""if(n_obs > {n_terms} + 1,
            ln(variance) + 2 * {n_terms} / (n_obs - {n_terms} - 1), double('inf'))"""
        best_harmonics = (
            task_lists.selectExpr(
                "*", f"explode(CAST(array({grid_sql}) AS array<array<int>>)) AS counts"
            )
            .withColumn(
                "variances", residual_variances(F.slice("y", 1, "n_obs"), "counts")
            )
            .selectExpr(
                "search",
                "n_obs",
                "counts",
                "posexplode(variances) AS (n_waves, variance)",
            )
            .withColumns(
                to_column_map(
                    last="n_waves - aggregate(counts, 0, (sum, n) -> sum + n)"
                )
            )
            .filter(F.col("last") >= min(len(available[longest_season]), 1))
            .groupBy("search")
            .agg(
                *to_aliased_columns(
                    best=f"min(struct({score}, array_append(counts, last) AS harmonics))"
                )
            )
        )
        return task_lists.join(
            best_harmonics.select("search", "best.harmonics"), "search"
        )

    def _grow_orders(self, task_lists: DataFrame, n_partitions: int) -> list[DataFrame]:
        """Search the ARMA orders and return one DataFrame of fits per pass.

        Each pass tries one more AR term, one more MA term, and both.
        """
        model = _FixedStructureTbats(self.harmonics, self.max_steps)
        fits_by_pass = []
        needs_arma_search = f"boolean(params.arma_errors) AND {_SWITCHES} = switches"
        distinct_switches = (
            f"array_distinct(transform(work.params, params -> {_SWITCHES}))"
        )
        frontier = task_lists.selectExpr(
            "*", f"explode({distinct_switches}) AS switches"
        ).selectExpr(
            "search",
            "switches",
            "y",
            "n_obs",
            "steps",
            "struct(switches.*, harmonics, 0 AS p, 0 AS q) AS params",
            "double('inf') AS score",
            f"sequence(0, if(exists(work.params, params -> {needs_arma_search}), 3, 0)) AS moves",
        )
        candidate_params = """transform(moves, move -> struct(struct(
            params.box_cox AS box_cox, params.trend AS trend, params.damped AS damped,
            params.harmonics AS harmonics,
            params.p + move % 2 AS p, params.q + int(move > 1) AS q) AS params))"""
        while True:
            tasks = frontier.withColumns(to_column_map(work=candidate_params)).drop(
                "params", "moves"
            )
            fits = materialize(
                model.fit_lists(_partition_by_structure(tasks, n_partitions))
            )
            fits_by_pass.append(fits)
            frontier, (n_active,) = materialize_with_metrics(
                fits.filter(f"{_SCORE} < score")
                .groupBy("search", "switches", "n_obs", "steps")
                .agg(
                    *to_aliased_columns(
                        best=f"min(struct({_SCORE} AS score, params, y))"
                    )
                )
                .filter(
                    "best.score > double('-inf') AND best.params.p + best.params.q > 0"
                )
                .selectExpr("*", "best.*", "array(1, 2, 3) AS moves")
                .drop("best"),
                F.count("*"),
            )
            if not n_active:
                return fits_by_pass
            n_partitions = min(n_partitions, n_active)


def _partition_by_structure(tasks: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition and sort tasks by series length and model structure.

    Only fits with the same length and structure can share a batch, and small batches are mostly
    overhead. The longest series come first, so the last Spark tasks to start are short ones.
    """
    n_lags = F.greatest("params.p", "params.q")
    sort_keys = (F.desc("n_obs"), F.col("params.harmonics"), n_lags, F.col("search"))
    return tasks.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


@dataclass(frozen=True)
class _FixedStructureTbats(ArrowModel):
    """TBATS with everything fixed except its smoothing parameters."""

    harmonics: Harmonics
    max_steps: int

    def kernel(self) -> Kernel:
        return partial(fit_tbats, available=self.harmonics, max_steps=self.max_steps)
