"""DuckDB reference queries for :mod:`panelcast.queries.reports`."""

from panelcast.queries.shared_sql import FAMILIES, MONTHLY_CHARGES, PROFILE

STORED_RUNS = """
    SELECT DISTINCT target_item AS selection, as_of, billing_entity AS series_id,
           model_name AS model, period_end AS ds, run_id, segment,
           if(isfinite(predicted), predicted, NULL) AS yhat
    FROM forecast_archive
    QUALIFY rank() OVER (PARTITION BY target_item, as_of ORDER BY saved_at DESC, run_id DESC) = 1"""

MISSING_FORECASTS = f"""
    WITH stored AS ({STORED_RUNS})
    SELECT selection, as_of, series_id, model,
           if(count(ds) = 0, 'not_run', 'no_usable_forecast') AS reason
    FROM (SELECT DISTINCT selection, as_of, series_id, unnest({FAMILIES}) AS model FROM stored)
    LEFT JOIN stored USING (selection, as_of, series_id, model)
    GROUP BY ALL HAVING count(yhat) FILTER (segment = 'future') = 0"""

_SCORED = f"""{MONTHLY_CHARGES},
    scored AS (
        SELECT *, yhat - y AS error, 100 * abs(yhat - y) / nullif(abs(y), 0) AS ape
        FROM ({STORED_RUNS})
        LEFT JOIN (SELECT series_id, ds, y / 100 AS y FROM periods) USING (series_id, ds)),
    realised AS (
        SELECT selection, as_of, series_id, model, ds,
               (row_number() OVER (
                   PARTITION BY selection, as_of, series_id, model ORDER BY ds))::INT AS step,
               y, yhat, error, ape
        FROM scored WHERE segment = 'future'),
    full_runs AS (FROM realised WHERE selection = 'All' AND ape IS NOT NULL)"""

SAVED_ACCURACY = f"""
    WITH {_SCORED}
    SELECT selection, as_of, series_id, model,
           count(ape) FILTER (segment = 'fitted') AS n_train,
           avg(ape) FILTER (segment = 'fitted') AS train_mape,
           count(ape) FILTER (segment = 'holdout') AS n_test,
           avg(ape) FILTER (segment = 'holdout') AS test_mape
    FROM scored GROUP BY ALL"""

REALISED_ERRORS = f"WITH {_SCORED} FROM realised"

ERRORS_BY_SIZE_CLASS = f"""
    WITH {_SCORED}, {PROFILE}
    SELECT model, size_class, step, count(*) AS n_points, count(DISTINCT series_id) AS n_series,
           avg(ape) AS mape, median(ape) AS median_ape
    FROM full_runs JOIN summary USING (series_id) GROUP BY ALL"""

BEST_FAMILIES = f"""
    WITH {_SCORED}
    SELECT series_id, places[1].model AS model, places[1].mape AS mape,
           places[1].n_points AS n_points, len(places)::INT AS n_models,
           places[2].model AS runner_up, places[2].mape AS runner_up_mape
    FROM (SELECT series_id, list(struct_pack(model, mape, n_points)
                                 ORDER BY round(mape, 6), n_points DESC, model) AS places
          FROM (SELECT series_id, model, avg(ape) AS mape, count(*) AS n_points
                FROM full_runs GROUP BY ALL)
          GROUP BY series_id)"""
