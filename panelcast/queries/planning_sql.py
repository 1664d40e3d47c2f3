"""DuckDB reference queries for :mod:`panelcast.queries.planning`."""

from panelcast.queries.shared_sql import FAMILIES, HISTORIES, MONTHLY_CHARGES, STATUSES

FIT_PLAN = f"""
    WITH {MONTHLY_CHARGES}, {HISTORIES},
    numbered AS (
        SELECT *, unnest(range(if(model = 'tbats', 16, 1728)))::INT AS id
        FROM (SELECT series_id, len(ys) AS n, unnest(['sarima', 'sarimax', 'tbats']) AS model
              FROM histories)),
    decoded AS (
        SELECT *, id // 432 AS p, id // 216 % 2 AS d, id // 54 % 4 AS q, id // 18 % 3 AS sp,
               id // 9 % 2 AS sd, id // 3 % 3 AS sq, [3, 6, 12][id % 3 + 1] AS s
        FROM numbered)
    SELECT series_id, model, id AS candidate_id,
           if(model = 'tbats',
              concat_ws(',', 1 - id // 8, 1 - id // 4 % 2, 1 - id // 2 % 2, 1 - id % 2),
              concat_ws(',', p, d, q, sp, sd, sq, s)) AS params,
           CASE WHEN model = 'tbats' THEN 'ok'
                WHEN s = 3 AND (p = 3 AND sp > 0 OR q = 3 AND sq > 0) THEN 'invalid_order'
                WHEN n - 3 - d - sd * s <= p + q + sp + sq + if(model = 'sarimax', 3, 0)
                    THEN 'too_short'
                ELSE 'ok' END AS status
    FROM decoded"""

_REQUESTS_WITH_STATUS = f"""{STATUSES},
    judged_requests AS (
        SELECT request_id, requested_at, target_item, coalesce(model_name, 'All') AS wanted, CASE
            WHEN wanted <> 'All' AND NOT list_contains({FAMILIES}, wanted) THEN 'unknown_model'
            WHEN target_item = 'All' THEN 'ok'
            WHEN series_id IS NULL THEN 'unknown_series'
            WHEN status <> 'eligible' THEN 'not_eligible' ELSE 'ok' END AS verdict
        FROM run_requests LEFT JOIN statuses ON series_id = target_item)"""

REQUEST_STATUSES = f"""
    WITH {_REQUESTS_WITH_STATUS}
    SELECT request_id, verdict AS status,
           CASE WHEN verdict <> 'ok' THEN 0
                WHEN target_item = 'All' THEN (SELECT count(*) FROM coverage WHERE eligible)
                ELSE 1 END AS n_series,
           CASE WHEN verdict <> 'ok' THEN 0 WHEN wanted = 'All' THEN 5 ELSE 1 END AS n_families
    FROM judged_requests"""

PLANNED_RUNS = f"""
    WITH {_REQUESTS_WITH_STATUS}
    SELECT series_id, model, count(*) AS n_requests, min(requested_at) AS first_requested_at,
           last(request_id ORDER BY requested_at, request_id) AS last_request_id
    FROM (SELECT series_id, unnest({FAMILIES}) AS model FROM coverage WHERE eligible)
    JOIN judged_requests
        ON verdict = 'ok' AND target_item IN ('All', series_id) AND wanted IN ('All', model)
    GROUP BY ALL"""
