"""Built-in model families and helpers for running several families on the same series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import Grain
from panelcast.functions.sql import to_aliased_columns
from panelcast.models.closed_form import ClosedForm
from panelcast.models.estimated import Sarima
from panelcast.models.fitting import candidate_array
from panelcast.models.grid_search import GridSearch
from panelcast.models.grids import closed_form_grid, sarima_grid, tbats_grid
from panelcast.models.outcomes import Family, Forecast
from panelcast.models.stepwise import StepwiseSearch
from panelcast.models.tbats import Tbats
from panelcast.operators.densify import union_by_name
from panelcast.operators.series import SeriesSet
from panelcast.settings import SELECT_ALL
from panelcast.workspace import get_full_parallelism, materialize, run_concurrently

FamilyChoice = str | Family | Sequence[str | Family]


def standard_families(grain: Grain = Grain.MONTHLY) -> dict[str, Family]:
    """Return the five families selected by ``All``, with season lengths for the given grain."""
    seasons = grain.seasons
    families = (
        StepwiseSearch("auto.arima"),
        StepwiseSearch("auto.sarima", season=grain.main_season),
        GridSearch("sarima", Sarima(), sarima_grid(seasons)),
        GridSearch("sarimax", Sarima(uses_holidays=True), sarima_grid(seasons)),
        GridSearch(
            "tbats",
            Tbats((seasons[0], grain.per_year)),
            tbats_grid(),
            backtest_members=4,
            rank_failures=True,
            keep_all_fitted=True,
        ),
    )
    return {family.name: family for family in families}


def closed_form_family(grain: Grain = Grain.MONTHLY) -> GridSearch:
    """Return a grid search over the twelve closed-form orders, which runs without Python tasks."""
    return GridSearch("closed_form", ClosedForm(), closed_form_grid(grain.seasons))


def resolve_families(choice: FamilyChoice, grain: Grain) -> list[Family]:
    """Resolve names, ``All`` and family objects to a list of families, rejecting unknown names."""
    standard = standard_families(grain)
    by_name = {
        family.name: [family]
        for family in (*standard.values(), closed_form_family(grain))
    }
    by_name[SELECT_ALL] = list(standard.values())
    families = []
    for item in [choice] if isinstance(choice, str | Family) else choice:
        if not isinstance(item, Family) and item not in by_name:
            raise ValueError(
                f"Unknown model family {item!r}; choose from {sorted(by_name)}"
            )
        families += [item] if isinstance(item, Family) else by_name[item]
    names = [family.name for family in families]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"Choose at least one family, and each only once, not {names}")
    return families


def run_model_families(
    series: SeriesSet, families: Sequence[Family], selection: DataFrame | None = None
) -> Forecast:
    """Run the families concurrently and union their results.

    ``selection``, a DataFrame of ``model`` and series keys, restricts the run to those pairs.
    """
    series = series.materialized()

    def run_family(family: Family) -> Forecast:
        if selection is None:
            return family.run(series)
        return family.run(
            series.only(selection.filter(F.col("model") == family.name).drop("model"))
        )

    results = run_concurrently(series.frame.sparkSession, run_family, families)
    outcomes = materialize(union_by_name([result.outcomes for result in results]))
    return Forecast(
        series, outcomes, union_by_name([result.candidates for result in results])
    )


def build_fit_plan(series: SeriesSet, searches: Sequence[GridSearch]) -> DataFrame:
    """List every fit the searches would attempt, with status ``ok`` or the reason it cannot run."""
    lengths = series.frame.select(
        *series.keys, *to_aliased_columns(n_obs=series.n_train)
    )
    lengths = materialize(
        lengths.repartition(get_full_parallelism(lengths.sparkSession))
    )

    def build_search_plan(search: GridSearch) -> DataFrame:
        series_candidates = lengths.select(
            "*", F.inline(candidate_array(search.candidates))
        )
        return series_candidates.select(
            *series.keys,
            F.lit(search.name).alias("model"),
            "candidate_id",
            F.concat_ws(",", "params.*").alias("params"),
            *to_aliased_columns(status=f"coalesce({search.model.obstacle}, 'ok')"),
        )

    return union_by_name([build_search_plan(search) for search in searches])
