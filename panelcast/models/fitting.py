"""The fit stage: distribute series and candidates across the cluster and fit them in Arrow batches.

A *tasks* DataFrame has the series ``y``, the number ``n_obs`` of leading values to fit, the number
of ``steps`` to forecast and a ``params`` struct. A *task lists* DataFrame replaces ``params`` with
``work``, an array of structs containing ``params``, so that many fits share one copy of a series.
Those structs may also contain the ``starts`` and ``search`` fields of a :class:`FitTask`.
"""

import json
import math
import sys
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.kernels.records import Fit, FitTask
from panelcast.operators.densify import union_by_name
from panelcast.operators.series import REFIT, SeriesSet
from panelcast.workspace import materialize

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules["panelcast"])

Candidates = Mapping[int, Mapping[str, Any]]
Kernel = Callable[[list[FitTask]], list[Fit]]

FIT_COLUMNS = {
    "fitted": "array<double>",
    "forecast": "array<double>",
    "coefficients": "array<double>",
    "effects": "array<double>",
    "states": "array<double>",
    "estimates": "map<string,double>",
    "sigma2": "double",
    "loglik": "double",
    "aic": "double",
    "converged": "boolean",
    "error": "string",
    "seconds": "double",
}

_MAX_TASKS = 200_000
_MIN_FITS_PER_CHUNK = 16
_MIN_TASK_COST = 1 / 200
_VALUES_PER_CALL = 2_000_000
_FITS_PER_CALL = 20_000
_MAX_VALUES_PER_OUTPUT_BATCH = 4_000_000


class Model(ABC):
    """Base class for models that fit a DataFrame of tasks."""

    uses_holidays = False
    values_per_task: int | None = None
    """Total :meth:`cost` of a Spark task of up to a minute; None for models that are SQL expressions."""
    obstacle = "if(n_obs < 1, 'too_short', NULL)"
    """SQL precheck on ``params`` and ``n_obs``: the reason a task cannot be fitted, or null."""
    burn_in = "0"
    """SQL expression for the number of leading periods a grid search excludes from the training error."""

    @abstractmethod
    def fit(self, tasks: DataFrame) -> DataFrame:
        """Add :data:`FIT_COLUMNS` to the tasks and drop their ``regressors``."""

    def fit_lists(self, task_lists: DataFrame) -> DataFrame:
        """Like :meth:`fit`, but explode ``work`` into one row per entry, with its fields as columns."""
        return self.fit(task_lists.select("*", F.inline("work")).drop("work"))

    def essence(self, params: Mapping[str, Any]) -> Hashable:
        """Return a deduplication key. Candidates with equal keys are equivalent and fitted only once."""
        return tuple(params.items())

    def cost(self, params: Mapping[str, Any], periods: float) -> float:
        """Estimate the cost of one fit, used to size and balance Spark tasks."""
        return periods

    def shape(self, params: Mapping[str, Any]) -> tuple:
        """Return a sort key that groups candidates that are cheap to fit in the same batch."""
        return ()

    def nested(self, params: Mapping[str, Any]) -> list[Mapping[str, Any]]:
        """Return the parameters of nested models, which are fitted first to warm-start this one."""
        return []


class ArrowModel(Model):
    """A model fitted in Python. A failed fit yields a row with an error and does not affect the others."""

    values_per_task = 350_000

    @abstractmethod
    def kernel(self) -> Kernel:
        """Return the function that fits a list of tasks."""

    def fit(self, tasks: DataFrame) -> DataFrame:
        return self.fit_lists(to_task_lists(tasks))

    def fit_lists(self, task_lists: DataFrame) -> DataFrame:
        passthrough_fields = [
            field for field in task_lists.schema if field.name != "regressors"
        ]
        fit_type = StructType.fromDDL(", ".join(map(" ".join, FIT_COLUMNS.items())))
        if not self.uses_holidays:
            task_lists = task_lists.drop("regressors")
        elif "regressors" not in task_lists.columns:
            raise ValueError("This model needs series that were packed with holidays")
        fit_partition = partial(
            _fit_batches, kernel=self.kernel(), fit_type=to_arrow_type(fit_type)
        )
        precheck_errors = F.expr(f"transform(work.params, params -> {self.obstacle})")
        return (
            task_lists.withColumn("obstacles", precheck_errors)
            .mapInArrow(
                fit_partition,
                StructType(passthrough_fields).add("fits", ArrayType(fit_type)),
            )
            .select("*", F.inline(F.arrays_zip("work", "fits")).alias("_entry", "_fit"))
            .select("*", "_entry.*", "_fit.*")
            .drop("work", "fits", "_entry", "_fit")
        )


def to_task_lists(tasks: DataFrame) -> DataFrame:
    """Wrap each task in a single-element ``work`` array, with null ``params`` if the column is missing."""
    params = (
        "params"
        if "params" in tasks.columns
        else "CAST(NULL AS struct<none: int>) AS params"
    )
    return tasks.withColumn("work", F.expr(f"array(struct({params}))")).drop("params")


def repartition_for_fitting(
    df: DataFrame, model: Model, series: SeriesSet, n_fits: int
) -> DataFrame:
    """Repartition evenly by fit cost. Spark sizes partitions by bytes, but fits are small and slow."""
    return df.repartition(
        _choose_partition_count(model, series, n_fits, n_fits * series.mean_length)
    )


def build_task_chunks(
    series: SeriesSet,
    entries: Column,
    costs: Sequence[float],
    model: Model,
    previous_fits: DataFrame | None = None,
) -> DataFrame:
    """Build task lists that pair every series with every element of ``entries``, balanced by ``costs``.

    The array is split into chunks of equal cost, and each Spark task fits one chunk to one bucket of
    series. This avoids skew and lets even a single series use the whole cluster. Each entry is
    warm-started from the ``previous_fits`` of its ``nested`` candidates.
    """
    if model.values_per_task is None:
        return series.frame.withColumn("work", entries)
    series = series.materialized()
    cum_costs = np.cumsum([0, *costs])
    n_tasks = _choose_partition_count(
        model, series, series.count * len(costs), series.count * cum_costs[-1]
    )
    n_buckets = math.ceil(n_tasks / max(len(costs) // _MIN_FITS_PER_CHUNK, 1))
    n_chunks = math.ceil(n_tasks / n_buckets)
    offsets = F.lit(
        np.searchsorted(cum_costs, np.linspace(0, cum_costs[-1], n_chunks + 1)).tolist()
    )
    chunk_id = F.col("share")
    row_id = F.monotonically_increasing_id()
    bucket = F.pmod(row_id + F.hash(F.spark_partition_id()), n_buckets).cast("int")
    df = series.frame.withColumn("bucket", bucket)
    chunk = F.slice(
        entries, offsets[chunk_id] + 1, offsets[chunk_id + 1] - offsets[chunk_id]
    )
    if previous_fits is not None:
        df = df.join(
            _collect_fits_by_candidate(previous_fits, series.keys),
            list(series.keys),
            "left",
        )
        chunk = F.transform(chunk, _with_warm_starts)
    return (
        df.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))))
        .select(*series.frame.columns, chunk.alias("work"), "bucket", "share")
        .repartitionById(n_buckets * n_chunks, F.col("bucket") * n_chunks + chunk_id)
        .drop("bucket", "share")
    )


def fit_candidates(
    series: SeriesSet,
    model: Model,
    candidates: Candidates,
    stage: str = REFIT,
    postprocess: Callable[[DataFrame], DataFrame] = lambda fits: fits,
) -> DataFrame:
    """Fit every candidate to every series for one stage, labelling rows with ``candidate_id`` and ``params``.

    Candidates that are :meth:`~Model.nested` in others are fitted in an earlier Spark pass, and their
    coefficients are joined to the series as warm starts. ``postprocess`` prunes the output of each
    pass; it must preserve the keys, the candidate columns, ``coefficients`` and ``loglik``.
    """
    series, passes = (
        series if model.values_per_task is None else series.materialized()
    ), []
    fields = f"params: {infer_params_type(candidates)}, candidates: array<struct<{_fields(candidates)}>>"
    for pass_entries in _plan_fit_passes(model, candidates):
        passes[-1:] = map(materialize, passes[-1:])
        entries = _struct_array_literal(pass_entries, f"{fields}, nested: array<int>")
        costs = [
            model.cost(entry["params"], series.mean_length or 1)
            for entry in pass_entries
        ]
        task_lists = build_task_chunks(
            series, entries, costs, model, union_by_name(passes) if passes else None
        )
        fits = model.fit_lists(
            task_lists.withColumns(to_column_map(**series.stage(stage)))
        )
        fits = fits.drop("params", "nested", "starts").select(
            "*", F.inline("candidates")
        )
        passes.append(postprocess(fits.drop("candidates")))
    return union_by_name(passes)


def candidate_array(candidates: Candidates) -> Column:
    """Return the candidates as a literal array of ``struct<candidate_id, params>``."""
    return _struct_array_literal(_candidate_rows(candidates), _fields(candidates))


def to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each row of an Arrow list column. Nested lists must be rectangular."""
    child = list_array.values
    offsets = list_array.offsets.to_numpy()
    if not pa.types.is_list(child.type):
        values = child.to_numpy(zero_copy_only=False)
        return [values[start:end] for start, end in zip(offsets, offsets[1:])]
    values, child_offsets = (
        child.values.to_numpy(zero_copy_only=False),
        child.offsets.to_numpy(),
    )
    return [
        values[child_offsets[start] : child_offsets[end]].reshape(
            end - start, child_offsets[start + 1] - child_offsets[start]
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def _choose_partition_count(
    model: Model, series: SeriesSet, n_fits: int, cost: float
) -> int:
    """Round the task count up to a multiple of the cores, or use fewer if overhead would dominate."""
    n_cores = series.frame.sparkSession.sparkContext.defaultParallelism
    n_full_tasks = cost / model.values_per_task
    n_rounded_tasks = math.ceil(n_full_tasks / n_cores) * n_cores
    return max(
        1,
        min(
            n_rounded_tasks,
            math.ceil(n_full_tasks / _MIN_TASK_COST),
            n_fits,
            _MAX_TASKS,
        ),
    )


def _plan_fit_passes(model: Model, candidates: Candidates) -> Iterator[list[dict]]:
    """Yield each pass's deduplicated fits in dependency order, with their ``candidates`` and ``nested`` ids."""
    rows_by_key = defaultdict(list)
    for row in _candidate_rows(candidates):
        rows_by_key[model.essence(row["params"])].append(row)
    dependencies = {
        key: [
            dep
            for dep in map(model.essence, model.nested(row["params"]))
            if dep in rows_by_key
        ]
        for key, (row, *_) in rows_by_key.items()
    }
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [
            {
                "params": rows_by_key[key][0]["params"],
                "candidates": rows_by_key[key],
                "nested": [
                    rows_by_key[dep][0]["candidate_id"] for dep in dependencies[key]
                ],
            }
            for key in sorted(
                ready, key=lambda key: model.shape(rows_by_key[key][0]["params"])
            )
        ]
        sorter.done(*ready)


def _collect_fits_by_candidate(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series' fits into the map column ``earlier``, bounded in size by the candidate count."""
    entry = "struct(candidate_id, struct(params, coefficients, loglik))"
    aggregations = to_aliased_columns(
        earlier=f"map_from_entries(collect_list({entry}))"
    )
    return fits.where("coefficients IS NOT NULL").groupBy(*keys).agg(*aggregations)


def _with_warm_starts(entry: Column) -> Column:
    nested_fits = F.transform(
        entry["nested"], lambda candidate_id: F.try_element_at("earlier", candidate_id)
    )
    return entry.withField("starts", F.array_compact(nested_fits))


def _candidate_rows(candidates: Candidates) -> list[dict]:
    if not candidates:
        raise ValueError("There must be at least one candidate")
    return [
        {"candidate_id": key, "params": dict(params)}
        for key, params in candidates.items()
    ]


def _struct_array_literal(rows: list[dict], fields: str) -> Column:
    return F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )


def _fields(candidates: Candidates) -> str:
    return f"candidate_id: int, params: {infer_params_type(candidates)}"


def infer_params_type(candidates: Candidates) -> str:
    """Infer the SQL struct type of the candidates' ``params``."""
    names = dict.fromkeys(name for params in candidates.values() for name in params)
    fields = ", ".join(
        f"`{name}`: {_infer_sql_type([params.get(name) for params in candidates.values()])}"
        for name in names or ["none"]
    )
    return f"struct<{fields}>"


def _infer_sql_type(values: Sequence[Any]) -> str:
    non_null = [value for value in values if value is not None]
    for sql_type, py_types in (
        ("boolean", bool),
        ("int", int),
        ("double", (int, float)),
        ("string", str),
    ):
        if all(isinstance(value, py_types) for value in non_null):
            return sql_type
    raise ValueError(
        f"A parameter must be numbers, text or booleans, not {non_null[:5]}"
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], kernel: Kernel, fit_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    for batch in (
        sub_batch
        for input_batch in batches
        for sub_batch in _split_batch_by_size(input_batch)
    ):
        tasks = _read_tasks(batch)
        fits = [
            Fit(error=error) for error in _to_python_list(batch["obstacles"].flatten())
        ]
        seconds = np.zeros(len(tasks))
        for indices in _bucket_by_length(
            tasks, [i for i, fit in enumerate(fits) if not fit.error]
        ):
            start_time = time.perf_counter()
            for i, fit in zip(
                indices, _fit_isolating_errors(kernel, [tasks[i] for i in indices])
            ):
                fits[i] = fit
            seconds[indices] = (time.perf_counter() - start_time) / len(indices)
        results = pa.array(
            [(*fit, elapsed) for fit, elapsed in zip(fits, seconds)], fit_type
        )
        offsets = np.cumsum(
            [0, *batch["work"].value_lengths().to_pylist()], dtype=np.int32
        )
        passthrough = batch.drop_columns(
            list({"obstacles", "regressors"} & set(batch.schema.names))
        )
        yield passthrough.append_column(
            "fits", pa.ListArray.from_arrays(offsets, results)
        )


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose fitted values fit in memory, even for long task lists and series."""
    sizes = batch["work"].value_lengths().to_numpy() * batch["n_obs"].to_numpy().astype(
        np.int64
    )
    _, starts, counts = np.unique(
        sizes.cumsum() // _MAX_VALUES_PER_OUTPUT_BATCH, True, return_counts=True
    )
    return map(batch.slice, starts, counts)


def _read_tasks(batch: pa.RecordBatch) -> list[FitTask]:
    n_obs = batch["n_obs"].to_pylist()
    steps = batch["steps"].to_pylist()
    if "regressors" in batch.schema.names:
        regressors = to_numpy_arrays(batch["regressors"])
    else:
        regressors = [np.empty((n + n_steps, 0)) for n, n_steps in zip(n_obs, steps)]
    histories = [y[:n] for y, n in zip(to_numpy_arrays(batch["y"]), n_obs)]
    regressors = [
        matrix[: n + n_steps] for matrix, n, n_steps in zip(regressors, n_obs, steps)
    ]
    row_indices = _to_python_list(batch["work"].value_parent_indices())
    entries = pa.RecordBatch.from_struct_array(batch["work"].flatten())
    entries = entries.select(
        [name for name in FitTask._fields if name in entries.schema.names]
    )
    return [
        FitTask(
            histories[i],
            regressors[i],
            entry["params"] or {},
            steps[i],
            entry.get("starts", ()),
            entry.get("search", True),
        )
        for i, entry in zip(row_indices, _to_python_list(entries.to_struct_array()))
    ]


def _to_python_list(column: pa.Array) -> list:
    """Like ``to_pylist``, but convert column-wise to avoid creating an Arrow scalar for every number."""
    data_type = column.type
    if column.null_count:
        values = iter(_to_python_list(column.drop_null()))
        return [
            next(values) if is_valid else None
            for is_valid in _to_python_list(column.is_valid())
        ]
    if pa.types.is_struct(data_type) and (names := [field.name for field in data_type]):
        return [
            dict(zip(names, row))
            for row in zip(*map(_to_python_list, column.flatten()))
        ]
    if pa.types.is_list(data_type):
        values = iter(_to_python_list(column.flatten()))
        return [
            list(islice(values, size))
            for size in _to_python_list(column.value_lengths())
        ]
    if (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_boolean(data_type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _bucket_by_length(tasks: list[FitTask], indices: list[int]) -> Iterator[list[int]]:
    """Bucket task indices by series length to limit padding and memory use per kernel call."""
    buckets = defaultdict(list)
    for i in indices:
        buckets[max(9, len(tasks[i].regressors).bit_length())].append(i)
    for bucket in buckets.values():
        max_length = max(len(tasks[i].regressors) for i in bucket)
        n_calls = math.ceil(
            len(bucket) / min(_VALUES_PER_CALL / max_length, _FITS_PER_CALL)
        )
        batch_size = math.ceil(len(bucket) / n_calls)
        yield from (
            bucket[start : start + batch_size]
            for start in range(0, len(bucket), batch_size)
        )


def _fit_isolating_errors(kernel: Kernel, tasks: list[FitTask]) -> list[Fit]:
    """Fit the tasks as one batch; on an exception, bisect recursively to isolate the failing tasks."""
    try:
        return [
            _validate_fit(fit, task)
            for fit, task in zip(kernel(tasks), tasks, strict=True)
        ]
    except Exception as error:
        if len(tasks) == 1:
            return [Fit.failure(error)]
        halves = tasks[: len(tasks) // 2], tasks[len(tasks) // 2 :]
        return [fit for half in halves for fit in _fit_isolating_errors(kernel, half)]


def _validate_fit(fit: Fit, task: FitTask) -> Fit:
    if fit.error:
        return Fit(error=fit.error)
    fitted = np.asarray([] if fit.fitted is None else fit.fitted, dtype=float)
    forecast = np.asarray(fit.forecast, dtype=float)
    if (
        forecast.shape != (task.steps,)
        or fitted.ndim != 1
        or len(fitted) > len(task.history)
    ):
        return Fit(error="wrong_length")
    if not (np.isfinite(forecast).all() and np.isfinite(fitted).all()):
        return Fit(error="not_finite")
    return fit._replace(fitted=fitted, forecast=forecast)
