"""DuckDB reference queries for the exact results of :mod:`panelcast.queries.forecasts`."""

from panelcast.queries.shared_sql import (
    CHARGE_POSTINGS,
    HISTORIES,
    MONTHLY_CHARGES,
    MONTHLY_SEARCH,
    PERIOD_END,
    SOURCES,
    cents_sql,
    closed_form_search,
    order_postings,
    periods,
)

_SEARCH = f"{periods()}, {HISTORIES}, {closed_form_search()}"

CLOSED_FORM_FORECAST = f"""
    WITH RECURSIVE {MONTHLY_SEARCH} SELECT series_id, step, ds, yhat FROM forecasts"""

CASH_FORECAST = f"""
    WITH RECURSIVE {SOURCES},
    postings AS (
        SELECT '' AS dataset, 'ALL' AS label, entity, day, amount
        FROM usable_payments ANTI JOIN excluded_entities USING (billing_entity)),
    {_SEARCH}
    SELECT series_id, step, ds, yhat, train_mape, test_mape FROM forecasts"""

DEPARTMENT_FORECAST = f"""
    WITH RECURSIVE {SOURCES},
    postings AS (
        SELECT '' AS dataset, NULL::VARCHAR[] AS label, [billing_entity, department] AS entity,
               day, amount
        FROM included_charges WHERE department <> ''),
    {_SEARCH}
    SELECT series_id[1] AS billing_entity, series_id[2] AS department, step, ds, yhat,
           train_mape, test_mape
    FROM forecasts"""

WEEKLY_FORECAST = f"""
    WITH RECURSIVE {CHARGE_POSTINGS}, {periods(PERIOD_END["week"])}, {HISTORIES},
    {closed_form_search(seasons=(13, 26, 52))}
    SELECT series_id, step, last_ds + 7 * step AS ds, yhat, train_mape, test_mape FROM forecasts"""

ORDER_PRIORITY_FORECAST = f"""
    WITH RECURSIVE {order_postings("o_orderpriority")}, {_SEARCH}
    SELECT series_id, step, ds, yhat, train_mape, test_mape FROM forecasts"""

SUPPLIER_FORECAST = f"""
    WITH RECURSIVE postings AS (
        SELECT '' AS dataset, 'ALL' AS label, l_suppkey::VARCHAR AS entity,
               l_shipdate::DATE AS day, {cents_sql("l_extendedprice")} AS amount
        FROM lineitem WHERE l_suppkey IS NOT NULL AND year(l_shipdate) BETWEEN 1678 AND 2261),
    {_SEARCH}
    SELECT series_id, step, ds, yhat, train_mape, test_mape FROM forecasts"""

YEAR_AHEAD_FORECAST = f"""
    WITH RECURSIVE {MONTHLY_CHARGES}, {HISTORIES}, {closed_form_search(horizon=12)}
    SELECT series_id, step, ds, yhat,
           sum(yhat) OVER (PARTITION BY series_id ORDER BY step) AS cumulative_yhat
    FROM forecasts"""

TOTAL_DISCREPANCIES = f"""
    WITH RECURSIVE {MONTHLY_SEARCH}
    SELECT ds, segment, whole / 100 AS total_value, parts / 100 AS members_value, n_members,
           (whole - parts) / 100 AS gap
    FROM (SELECT ds, segment, sum(y) FILTER (series_id = 'ALL') AS whole,
                 sum(if(series_id = 'ALL', 0, y)) AS parts,
                 count(*) FILTER (series_id <> 'ALL') AS n_members
          FROM (SELECT series_id, ds, 'history' AS segment, y::DOUBLE AS y FROM periods
                UNION ALL SELECT series_id, ds, 'future', yhat * 100 FROM forecasts)
          GROUP BY ALL)
    WHERE whole IS NOT NULL"""

DRIFT_FORECAST = f"""
    WITH {MONTHLY_CHARGES}, {HISTORIES},
    predicted AS (
        SELECT series_id, last_day(last_ds + to_months((t - n)::INT)) AS ds,
               CASE WHEN t > n THEN 'future' WHEN t > n - 3 THEN 'holdout' ELSE 'fitted' END
                   AS segment,
               (CASE WHEN t > n THEN t - n WHEN t > n - 3 THEN t - n + 3 END)::INT AS step,
               ys[t] / 100 AS y,
               CASE segment
                   WHEN 'fitted' THEN ys[t - 1] + (ys[n - 3] - ys[1]) / (n - 4)
                   WHEN 'holdout' THEN ys[n - 3] + step * (ys[n - 3] - ys[1]) / (n - 4)
                   ELSE ys[n] + step * (ys[n] - ys[1]) / (n - 1) END / 100 AS yhat
        FROM (SELECT *, len(ys) AS n, unnest(range(2, len(ys) + 4)) AS t FROM histories))
    SELECT *, 100 * abs(y - yhat) / nullif(abs(y), 0) AS ape,
           avg(ape) OVER (PARTITION BY series_id, segment) AS mape
    FROM predicted"""

SMOOTHING_FORECAST = f"""
    WITH RECURSIVE {MONTHLY_CHARGES}, {HISTORIES},
    levels AS (
        SELECT series_id, ys, unnest(range(9)) AS id, 1 AS t, ys[1]::DOUBLE AS level FROM histories
        UNION ALL
        SELECT series_id, ys, id, t + 1, (id + 1) / 10 * ys[t + 1] + (9 - id) / 10 * level
        FROM levels WHERE t < len(ys)),
    errors AS (
        SELECT *, 100 * abs(ys[target] - level) / nullif(abs(ys[target]), 0) AS ape
        FROM (SELECT *, t = len(ys) - 3 AS held_out,
                     unnest(range(t + 1, t + if(t = len(ys) - 3, 4, 2))) AS target
              FROM levels WHERE t <= len(ys) - 3)),
    scores AS (
        SELECT series_id, id, if(count(mape) = 2, sum(mape * n) / sum(n), NULL) AS adj_mape
        FROM (SELECT series_id, id, held_out, count(ape) AS n,
                     round_even(round(100 * avg(ape), 8), 0) / 100 AS mape
              FROM errors GROUP BY ALL)
        GROUP BY ALL),
    members AS (
        SELECT *, row_number() OVER (
            PARTITION BY series_id ORDER BY round(adj_mape, 9) NULLS LAST, id) AS rank
        FROM scores QUALIFY rank <= 6 AND count(adj_mape) OVER (PARTITION BY series_id) > 0),
    means AS (
        SELECT series_id, avg(level) FILTER (t = len(ys) - 3) / 100 AS holdout_yhat,
               avg(level) FILTER (t = len(ys)) / 100 AS yhat,
               string_agg(id, ',' ORDER BY rank) FILTER (t = 1) AS member_ids
        FROM members JOIN levels USING (series_id, id) GROUP BY ALL)
    SELECT series_id, step, last_day(last_ds + to_months(step)) AS ds,
           holdout_yhat, yhat, member_ids
    FROM means JOIN (SELECT *, unnest([1, 2, 3]) AS step FROM histories) USING (series_id)"""
