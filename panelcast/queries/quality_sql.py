"""DuckDB reference queries for the exact results of :mod:`panelcast.queries.quality`."""

from panelcast.queries.shared_sql import (
    DAILY_SERIES,
    MONTHLY_CHARGES,
    PROFILE,
    SOURCES,
    STATUSES,
)

POSTING_TOTALS = f"""
    WITH {SOURCES}
    SELECT source, status, count(*) AS n_rows, sum(amount) / 100 AS amount,
           min(day) AS first_day, max(day) AS last_day
    FROM (SELECT 'charges' AS source, status, amount, day FROM judged_charges
          UNION ALL SELECT 'payments', status, amount, day FROM judged_payments
          UNION ALL SELECT 'visits', status, amount, day FROM judged_visits)
    GROUP BY source, status"""

RECONCILIATION = f"""
    WITH {SOURCES},
    postings AS (
        SELECT '' AS dataset, '' AS label, entity, day, amount FROM usable_charges),
    {DAILY_SERIES},
    fates AS (
        SELECT coalesce(entity, '') AS name, amount, CASE
            WHEN status <> 'usable' THEN 'rejected'
            WHEN entity IN (SELECT billing_entity FROM excluded_entities) THEN 'excluded'
            WHEN day BETWEEN lo AND hi THEN 'kept' ELSE 'trimmed' END AS fate
        FROM judged_charges LEFT JOIN limits ON series_id = entity)
    SELECT name AS billing_entity, count(*) AS n_rows, count(*) FILTER (fate = 'kept') AS n_kept,
           sum(amount) / 100 AS raw_amount,
           sum(if(fate = 'rejected', amount, 0)) / 100 AS rejected_amount,
           sum(if(fate = 'excluded', amount, 0)) / 100 AS excluded_amount,
           sum(if(fate = 'trimmed', amount, 0)) / 100 AS trimmed_amount,
           sum(if(fate = 'kept', amount, 0)) / 100 AS kept_amount
    FROM fates GROUP BY name"""

SIDE_COVERAGE = f"""
    WITH {SOURCES}
    SELECT source, entity AS billing_entity, count(*) FILTER (day < opens) AS n_before,
           count(*) FILTER (day BETWEEN opens AND closes) AS n_inside,
           count(*) FILTER (day > closes) AS n_after,
           count(*) FILTER (opens IS NULL) AS n_unmatched,
           sum(if(day BETWEEN opens AND closes, amount, 0)) / 100 AS kept_amount,
           sum(if(day BETWEEN opens AND closes, 0, amount)) / 100 AS lost_amount
    FROM (SELECT 'payments' AS source, entity, day, amount FROM usable_payments
          UNION ALL SELECT 'visits', entity, day, amount FROM usable_visits)
    LEFT JOIN (SELECT entity, min(day) AS opens, max(day) AS closes
               FROM usable_charges GROUP BY entity) USING (entity)
    GROUP BY source, entity"""

ELIGIBILITY = f"WITH {STATUSES} FROM statuses"

FENCES = f"""
    WITH {MONTHLY_CHARGES}, {PROFILE}
    SELECT series_id, n_periods, f.q25 / 100 AS q25, f.q75 / 100 AS q75, f.iqr / 100 AS iqr,
           (f.q25 - 1.5 * f.iqr) / 100 AS lower_1_5, (f.q75 + 1.5 * f.iqr) / 100 AS upper_1_5,
           (f.q25 - 2 * f.iqr) / 100 AS lower_2_0, (f.q75 + 2 * f.iqr) / 100 AS upper_2_0
    FROM fences AS f"""

OUTLIER_MONTHS = f"""
    WITH {MONTHLY_CHARGES}, {PROFILE}
    SELECT series_id, ds, p.y / 100 AS y,
           CASE WHEN p.y < q25 - 1.5 * iqr THEN 'low' WHEN p.y > q75 + 1.5 * iqr THEN 'high'
                ELSE 'inside' END AS side,
           p.y < q25 - 2 * iqr OR p.y > q75 + 2 * iqr AS beyond_2_0, p.y < 0 AS is_negative
    FROM periods AS p JOIN fences USING (series_id) WHERE is_negative OR side <> 'inside'"""
