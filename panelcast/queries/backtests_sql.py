"""DuckDB reference queries for :mod:`panelcast.queries.backtests`."""

from panelcast.queries.shared_sql import (
    MONTHLY_CHARGES,
    MONTHLY_SEARCH,
    closed_form_search,
)

_MONTH = "last_day(last_ds + to_months((t - len(ys))::INT))"

BACKTEST_POINTS = f"""
    WITH RECURSIVE {MONTHLY_SEARCH}
    SELECT series_id, candidate_id, {_MONTH} AS ds, segment, y / 100 AS y, yhat / 100 AS yhat, ape
    FROM points"""

LEADERBOARD = f"WITH RECURSIVE {MONTHLY_SEARCH} SELECT * EXCLUDE (dataset) FROM ranked"

BEST_CANDIDATE = f"""
    WITH RECURSIVE {MONTHLY_SEARCH},
    winners AS (
        SELECT series_id, max(candidate_id) AS candidate_id,
               arg_max(adj_mape, candidate_id) AS adj_mape, count(*)::INT AS n_tied
        FROM (FROM scores
              QUALIFY round(adj_mape, 9) = min(round(adj_mape, 9)) OVER (PARTITION BY series_id))
        GROUP BY series_id)
    SELECT series_id, step, candidate_id, adj_mape, n_tied,
           last_day(last_ds + to_months(step)) AS ds, path[-1] / 100 AS yhat
    FROM winners JOIN paths USING (series_id, candidate_id) JOIN histories USING (series_id)
    WHERE segment = 'future' AND step > 0"""

_MEMBER_MEANS = f"""
    means AS (
        SELECT series_id, segment, (t - n_train)::INT AS step, {_MONTH} AS ds, y / 100 AS actual,
               avg(yhat) / 100 AS mean, min(yhat) / 100 AS yhat_min, max(yhat) / 100 AS yhat_max,
               count(*) AS n_members
        FROM members JOIN points USING (series_id, candidate_id) GROUP BY ALL)"""

ENSEMBLE_HOLDOUT = f"""
    WITH RECURSIVE {MONTHLY_SEARCH}, {_MEMBER_MEANS}
    SELECT series_id, step, ds, actual AS y, mean AS yhat, yhat_min, yhat_max,
           100 * abs(actual - mean) / nullif(abs(actual), 0) AS ape
    FROM means WHERE segment = 'holdout'"""

ENSEMBLE_FITTED = f"""
    WITH RECURSIVE {MONTHLY_SEARCH}, {_MEMBER_MEANS}
    SELECT series_id, ds, actual AS y, mean AS yhat, actual - mean AS residual
    FROM means WHERE segment = 'fitted' AND n_members = 6"""

ENSEMBLE_METRICS = f"""
    WITH RECURSIVE {MONTHLY_SEARCH}
    SELECT series_id, if(member_ids IS NULL, 'failed', 'ok') AS status, n_candidates, n_unscored,
           member_ids, train_mape, test_mape
    FROM (SELECT series_id, count(*)::INT AS n_candidates,
                 (count(*) - count(adj_mape))::INT AS n_unscored
          FROM ranked GROUP BY ALL)
    LEFT JOIN (SELECT series_id, string_agg(candidate_id, ',' ORDER BY rank) AS member_ids,
                      avg(train_mape) AS train_mape, avg(val_mape) AS test_mape
               FROM members GROUP BY series_id) USING (series_id)"""

ROLLING_BACKTEST = f"""
    WITH RECURSIVE {MONTHLY_CHARGES},
    histories AS (
        SELECT ds AS dataset, as_of, series_id, ds AS last_ds,
               list(y) OVER (PARTITION BY series_id ORDER BY ds) AS ys
        FROM periods WHERE eligible QUALIFY len(ys) >= 9),
    {closed_form_search()}
    SELECT series_id, last_ds AS origin, step, ds, p.y / 100 AS y, yhat,
           100 * abs(p.y / 100 - yhat) / nullif(abs(p.y / 100), 0) AS ape
    FROM forecasts JOIN periods AS p USING (series_id, ds)"""
