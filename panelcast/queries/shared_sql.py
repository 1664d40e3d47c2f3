"""Common table expressions shared by the DuckDB reference queries. Amounts are in integer cents."""

FAMILIES = ["auto.arima", "auto.sarima", "sarima", "sarimax", "tbats"]
PERIOD_END = {
    "month": "last_day({0})",
    "week": "(date_trunc('week', {0})::DATE + 6)",
    "day": "{0}",
}


def parse_day_sql(text_expr: str) -> str:
    """Return SQL that parses a string as a posting date, yielding null if it is invalid."""
    trimmed = f"trim({text_expr}, ' ')"
    parsed = rf"""try_strptime(
        regexp_extract({trimmed}, '^(\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{{4}})$'),
        ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])"""
    return f"if(year({parsed}) BETWEEN 1678 AND 2261, {parsed}::DATE, NULL)"


def cents_sql(amount_expr: str) -> str:
    """Return SQL that rounds an amount's decimal string representation to integer cents."""
    return f"coalesce(TRY_CAST(({amount_expr})::VARCHAR AS DECIMAL(30, 2)) * 100, 0)::BIGINT"


def _posting_status_cte(table: str, amount_expr: str, day_expr: str) -> str:
    return f"""
    judged_{table} AS (
        SELECT *, billing_entity AS entity, {cents_sql(amount_expr)} AS amount,
               {day_expr} AS day,
               CASE WHEN coalesce(billing_entity, '') = '' THEN 'no_entity'
                    WHEN day IS NULL THEN 'bad_date' ELSE 'usable' END AS status
        FROM {table}),
    usable_{table} AS (FROM judged_{table} WHERE status = 'usable')"""


def source_ctes(day_expr: str) -> str:
    """Return CTEs that validate the three billing tables, parsing dates with ``day_expr``."""
    return f"""
    {_posting_status_cte("charges", "total_charge", day_expr)},
    {_posting_status_cte("payments", "total_payment", day_expr)},
    {_posting_status_cte("visits", "visit_count::DOUBLE", day_expr)},
    included_charges AS (FROM usable_charges ANTI JOIN excluded_entities USING (billing_entity))"""


SOURCES = source_ctes(parse_day_sql("posted_date"))

INCLUDED_POSTINGS = """
    postings AS (SELECT '' AS dataset, 'ALL' AS label, entity, day, amount FROM included_charges)"""

CHARGE_POSTINGS = f"{SOURCES}, {INCLUDED_POSTINGS}"


def order_postings(entity_column: str) -> str:
    return f"""
    postings AS (
        SELECT '' AS dataset, 'ALL' AS label, {entity_column}::VARCHAR AS entity,
               o_orderdate::DATE AS day, {cents_sql("o_totalprice")} AS amount
        FROM orders WHERE {entity_column}::VARCHAR <> '' AND year(o_orderdate) BETWEEN 1678 AND 2261)"""


# Builds daily series, trim bounds and coverage from postings(dataset, label, entity, day, amount).
DAILY_SERIES = """
    spans AS (
        SELECT dataset, label, entity, min(day) AS first_day, max(day) AS last_day
        FROM postings GROUP BY ALL),
    entity_days AS (
        SELECT dataset, label, entity, day, coalesce(sum(amount), 0)::BIGINT AS y
        FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM spans)
        LEFT JOIN (SELECT dataset, entity, day, amount FROM postings) USING (dataset, entity, day)
        GROUP BY ALL),
    series_days AS (
        SELECT dataset, entity AS series_id, day, y, 1::BIGINT AS n_entities
        FROM entity_days WHERE entity IS DISTINCT FROM label
        UNION ALL
        SELECT dataset, label, day, sum(y)::BIGINT, count(*)
        FROM entity_days WHERE label IS NOT NULL GROUP BY ALL),
    extremes AS (
        SELECT dataset, series_id, min(day) AS first_day, max(day) AS last_day
        FROM series_days GROUP BY ALL),
    limits AS (
        SELECT dataset, series_id, first_day, last_day,
               CASE WHEN day(first_day) > 10
                      OR NOT bool_or(year(day) = year(first_day) AND month(day) > month(first_day))
                    THEN last_day(first_day) + 1 ELSE first_day END AS lo,
               CASE WHEN day(last_day) < 28 OR month(last_day) = 1
                    THEN date_trunc('month', last_day)::DATE - 1 ELSE last_day END AS hi
        FROM extremes JOIN series_days USING (dataset, series_id)
        GROUP BY dataset, series_id, first_day, last_day),
    kept_days AS (
        SELECT series_days.* FROM series_days JOIN limits USING (dataset, series_id)
        WHERE day BETWEEN lo AND hi),
    coverage AS (
        SELECT *, strftime(latest, '%B-%Y') AS as_of,
               date_diff('month', date_trunc('month', end_date), date_trunc('month', latest))::INT
                   AS months_missing,
               n_months >= 9 AND months_missing = 0 AS eligible
        FROM (SELECT dataset, series_id, min(day) AS start_date, max(day) AS end_date,
                     count(DISTINCT last_day(day)) AS n_months, sum(y)::BIGINT AS total,
                     max(max(day)) OVER (PARTITION BY dataset) AS latest
              FROM kept_days GROUP BY dataset, series_id))"""


def periods(period_end: str = PERIOD_END["month"]) -> str:
    """Return the daily series CTEs plus ``periods``, their zero-filled sums by period."""
    return f"""{DAILY_SERIES},
    periods AS (
        SELECT dataset, as_of, series_id, eligible, {period_end.format("day")} AS ds,
               coalesce(sum(y), 0)::BIGINT AS y
        FROM (SELECT *, start_date + unnest(range(end_date - start_date + 1))::INT AS day
              FROM coverage)
        LEFT JOIN kept_days USING (dataset, series_id, day) GROUP BY ALL)"""


def extra_sums(period_end: str = PERIOD_END["month"]) -> str:
    """Return CTEs that sum ``extra_postings(dataset, entity, day, measure, amount)`` by period."""
    return f"""
    covered AS (
        FROM extra_postings JOIN spans USING (dataset, entity)
        WHERE day BETWEEN first_day AND last_day),
    extra_sums AS (
        SELECT dataset, series_id, {period_end.format("day")} AS ds, measure,
               sum(amount)::BIGINT AS amount
        FROM (SELECT *, entity AS series_id FROM covered WHERE entity <> label
              UNION ALL SELECT *, label FROM covered)
        JOIN coverage USING (dataset, series_id)
        WHERE day BETWEEN start_date AND end_date GROUP BY ALL)"""


def holiday_ctes(period_end: str = PERIOD_END["month"]) -> str:
    """Return CTEs for ``holidays``, found by scanning every date, and ``holiday_counts`` by period."""
    return f"""
    every_day AS (
        SELECT DATE '1677-01-01' + range::INT AS day, month(day) AS m, day(day) AS d,
               isodow(day) AS weekday, (day(day) + 6) // 7 AS nth
        FROM range(215000)),
    dated_holidays AS (
        SELECT day, weekday, CASE
            WHEN m = 1 AND d = 1 THEN 'new_year'
            WHEN m = 1 AND weekday = 1 AND nth = 3 THEN 'king'
            WHEN m = 2 AND weekday = 1 AND nth = 3 THEN 'washington'
            WHEN m = 5 AND weekday = 1 AND month(day + 7) = 6 THEN 'memorial'
            WHEN m = 7 AND d = 4 THEN 'independence'
            WHEN m = 9 AND weekday = 1 AND nth = 1 THEN 'labor'
            WHEN m = 10 AND weekday = 1 AND nth = 2 THEN 'columbus'
            WHEN m = 11 AND d = 11 THEN 'veterans'
            WHEN m = 11 AND weekday = 4 AND nth = 4 THEN 'thanksgiving'
            WHEN m = 12 AND d = 25 THEN 'christmas' END AS holiday_name
        FROM every_day WHERE holiday_name IS NOT NULL),
    holidays AS (
        SELECT day, holiday_name,
               if(holiday_name IN ('king', 'washington', 'columbus', 'veterans'), 'minor', 'major')
                   AS holiday_class
        FROM dated_holidays
        UNION ALL
        SELECT day + if(weekday = 6, -1, 1), holiday_name, 'observed'
        FROM dated_holidays WHERE weekday >= 6),
    holiday_counts AS (
        SELECT {period_end.format("day")} AS ds,
               (count(*) FILTER (holiday_class = 'minor'))::INT AS minor_holiday,
               (count(*) FILTER (holiday_class = 'major'))::INT AS major_holiday,
               (count(*) FILTER (holiday_class = 'observed'))::INT AS observed_holiday
        FROM every_day LEFT JOIN holidays USING (day) GROUP BY ALL)"""


def full_panel(period_end: str = PERIOD_END["month"]) -> str:
    """Return CTEs for ``panel``: periods joined to the three billing measures and holiday counts."""
    return f"""{periods(period_end)}, {extra_sums(period_end)}, {holiday_ctes(period_end)},
    panel AS (
        SELECT dataset, as_of, series_id, ds, y / 100 AS y,
               coalesce(sum(amount) FILTER (measure = 'charge_count'), 0)::BIGINT AS charge_count,
               coalesce(sum(amount) FILTER (measure = 'total_payment'), 0) / 100 AS total_payment,
               coalesce(sum(amount) FILTER (measure = 'visit_count'), 0)::BIGINT AS visit_count,
               minor_holiday, major_holiday, observed_holiday, eligible
        FROM periods LEFT JOIN extra_sums USING (dataset, series_id, ds)
        JOIN holiday_counts USING (ds) GROUP BY ALL)"""


PROFILE = """
    fences AS (
        SELECT series_id, count(*) AS n_periods, quantile_cont(y::DOUBLE, 0.25) AS q25,
               quantile_cont(y::DOUBLE, 0.75) AS q75, q75 - q25 AS iqr
        FROM periods GROUP BY series_id),
    sizes AS (SELECT quantile_cont(total::DOUBLE, [0.25, 0.75]) AS quartiles FROM coverage),
    summary AS (
        SELECT series_id, start_date, end_date, months_missing, total / 100 AS total_value,
               total / 100 / (year(end_date) - year(start_date) + 1) AS yearly_mean,
               CASE WHEN total <= (SELECT quartiles[1] FROM sizes) THEN 'Small'
                    WHEN total >= (SELECT quartiles[2] FROM sizes) THEN 'Large'
                    ELSE 'Medium' END AS size_class,
               n_months, n_months >= 9 AS valid, negative_count, outliers_1_5, outliers_2_0
        FROM coverage JOIN (
            SELECT series_id, count(*) FILTER (y < 0) AS negative_count,
                   count(*) FILTER (y < q25 - 1.5 * iqr OR y > q75 + 1.5 * iqr) AS outliers_1_5,
                   count(*) FILTER (y < q25 - 2 * iqr OR y > q75 + 2 * iqr) AS outliers_2_0
            FROM periods JOIN fences USING (series_id) GROUP BY ALL) USING (series_id))"""

MONTHLY_CHARGES = f"{CHARGE_POSTINGS}, {periods()}"

HISTORIES = """
    histories AS (
        SELECT dataset, as_of, series_id, max(ds) AS last_ds, list(y ORDER BY ds) AS ys
        FROM periods WHERE eligible GROUP BY ALL)"""


def closed_form_search(seasons: tuple[int, ...] = (3, 6, 12), horizon: int = 3) -> str:
    """Return CTEs that backtest, rank and ensemble candidate models over ``histories``.

    Forecasts are computed recursively, one period at a time.
    """
    return f"""
    orders_tried AS (
        SELECT (216 * d + 9 * sd + list_position({list(seasons)}, s) - 1)::INT AS candidate_id, *
        FROM (SELECT *, unnest({list(seasons)}) AS s
              FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS differences(d, sd))),
    pairs AS (
        SELECT *, len(ys) - 3 AS n_train FROM histories
        JOIN orders_tried ON len(ys) - 3 > d + sd * s),
    paths AS (
        SELECT dataset, series_id, candidate_id, d, sd, s, 0 AS step,
               unnest(['holdout', 'future']) AS segment, unnest([ys[:n_train], ys]) AS path
        FROM pairs
        UNION ALL
        SELECT dataset, series_id, candidate_id, d, sd, s, step + 1, segment,
               list_append(path, d * path[-1] + if(sd = 1, path[-s], 0)
                                 - if(d * sd = 1, path[-s - 1], 0))
        FROM paths WHERE step < if(segment = 'holdout', 3, {horizon})),
    points AS (
        SELECT *, ys[t] AS y, 100 * abs(ys[t] - yhat) / nullif(abs(ys[t]), 0) AS ape FROM (
            SELECT * EXCLUDE (t), 'fitted' AS segment, t,
                   d * ys[t - 1] + sd * ys[t - s] - if(d * sd = 1, ys[t - s - 1], 0) AS yhat
            FROM (SELECT *, unnest(range(s + d + 1, n_train + 1)) AS t FROM pairs)
            UNION ALL
            SELECT pairs.*, segment, n_train + step, path[-1]
            FROM pairs JOIN paths USING (dataset, series_id, candidate_id)
            WHERE segment = 'holdout' AND step > 0)),
    scores AS (
        SELECT dataset, series_id, candidate_id, d, sd, s,
               (count(ape) FILTER (segment = 'fitted'))::INT AS n_scored,
               (count(ape) FILTER (segment = 'holdout'))::INT AS n_val,
               round_even(round(100 * avg(ape) FILTER (segment = 'fitted'), 8), 0) / 100
                   AS train_mape,
               round_even(round(100 * avg(ape) FILTER (segment = 'holdout'), 8), 0) / 100
                   AS val_mape,
               (train_mape * n_scored + val_mape * n_val) / (n_scored + n_val) AS adj_mape
        FROM points GROUP BY dataset, series_id, candidate_id, d, sd, s),
    ranked AS (
        SELECT *, (row_number() OVER (
            PARTITION BY dataset, series_id
            ORDER BY round(adj_mape, 9) NULLS LAST, candidate_id))::INT AS rank
        FROM scores),
    members AS (
        FROM ranked
        QUALIFY rank <= 6 AND count(adj_mape) OVER (PARTITION BY dataset, series_id) > 0),
    forecasts AS (
        SELECT dataset, as_of, series_id, last_ds, step,
               last_day(last_ds + to_months(step)) AS ds, avg(path[-1]) / 100 AS yhat,
               avg(train_mape) AS train_mape, avg(val_mape) AS test_mape
        FROM members JOIN paths USING (dataset, series_id, candidate_id)
        JOIN histories USING (dataset, series_id)
        WHERE segment = 'future' AND step > 0 GROUP BY ALL)"""


MONTHLY_SEARCH = f"{MONTHLY_CHARGES}, {HISTORIES}, {closed_form_search()}"

STATUSES = f"""{MONTHLY_CHARGES},
    statuses AS (
        SELECT series_id, CASE
                   WHEN series_id <> 'ALL'
                    AND series_id IN (SELECT billing_entity FROM excluded_entities) THEN 'excluded'
                   WHEN n_months IS NULL THEN 'trimmed_away'
                   WHEN n_months < 9 THEN 'too_short'
                   WHEN months_missing > 0 THEN 'stale' ELSE 'eligible' END AS status,
               n_months, months_missing
        FROM (SELECT entity AS series_id FROM usable_charges WHERE entity <> 'ALL'
              UNION SELECT 'ALL' FROM included_charges)
        LEFT JOIN coverage USING (series_id))"""
