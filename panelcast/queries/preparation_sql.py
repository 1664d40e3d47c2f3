"""DuckDB reference queries for :mod:`panelcast.queries.preparation`."""

from panelcast.queries.shared_sql import (
    CHARGE_POSTINGS,
    DAILY_SERIES,
    INCLUDED_POSTINGS,
    MONTHLY_CHARGES,
    PERIOD_END,
    PROFILE,
    SOURCES,
    cents_sql,
    parse_day_sql,
    extra_sums,
    full_panel,
    holiday_ctes,
    order_postings,
    periods,
    source_ctes,
)


def _dense_daily_cte(table: str, *count_columns: str) -> str:
    sum_exprs = "".join(
        f", coalesce(sum({name}), 0)::BIGINT AS {name}" for name in count_columns
    )
    return f"""
    dense_{table} AS (
        SELECT entity, day, coalesce(sum(amount), 0)::BIGINT AS {table}_cents {sum_exprs}
        FROM (SELECT entity, first_day + unnest(range(last_day - first_day + 1))::INT AS day
              FROM (SELECT entity, min(day) AS first_day, max(day) AS last_day
                    FROM usable_{table} GROUP BY ALL))
        LEFT JOIN usable_{table} USING (entity, day) GROUP BY ALL)"""


_EXTRA_POSTINGS = f"""
    extra_postings AS (
        SELECT '' AS dataset, entity, day, 'charge_count' AS measure, charge_count AS amount
        FROM usable_charges
        UNION ALL SELECT '', entity, day, 'total_payment', amount FROM usable_payments
        UNION ALL SELECT '', entity, day, 'visit_count', visit_count FROM usable_visits
        UNION ALL SELECT '', entity, day, 'n_recovered', 1 FROM usable_charges
        WHERE {parse_day_sql("posted_date")} IS NULL)"""


def parse_day_lenient() -> str:
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    time_pattern = rf"[T ]{hh_mm_pattern}(:[0-5]\d(\.\d+)?)?(Z|[+-]{hh_mm_pattern})?$"
    date_text = f"regexp_replace(trim(posted_date, ' '), '{time_pattern}', '')"
    patterns_by_format = {
        "%Y-%m-%d": r"\d{4}-\d\d?-\d\d?",
        "%Y/%m/%d": r"\d{4}/\d\d?/\d\d?",
        "%Y%m%d": r"\d{8}",
        "%m/%d/%Y": r"\d\d?/\d\d?/\d{4}",
        "%d/%m/%Y": r"\d\d?/\d\d?/\d{4}",
        "%d-%b-%Y": r"\d\d?-[A-Za-z]{3}-\d{4}",
    }
    parse_exprs = ", ".join(
        f"try_strptime(regexp_extract({date_text}, '^{pattern}$'), '{date_format}')::DATE"
        for date_format, pattern in patterns_by_format.items()
    )
    return (
        f"list_filter([{parse_exprs}], lambda one: year(one) BETWEEN 1678 AND 2261)[1]"
    )


def _panel_query(grain: str) -> str:
    return f"""
    WITH {CHARGE_POSTINGS}, {_EXTRA_POSTINGS},
    {full_panel(PERIOD_END[grain])}
    SELECT * EXCLUDE (dataset, as_of, eligible) FROM panel"""


DENSE_DAYS = f"""
    WITH {SOURCES}, {_dense_daily_cte("charges", "charge_count")}
    SELECT entity AS series_id, day AS ds, charges_cents / 100 AS y, charge_count
    FROM dense_charges"""

DENSE_WEEKS = f"""
    WITH {SOURCES}, {_dense_daily_cte("charges", "charge_count")}
    SELECT entity AS series_id, {PERIOD_END["week"].format("day")} AS ds,
           sum(charges_cents) / 100 AS y, sum(charge_count)::BIGINT AS charge_count
    FROM dense_charges GROUP BY ALL"""

COMBINED_DAYS = f"""
    WITH {SOURCES}, {_dense_daily_cte("charges", "charge_count")}, {_dense_daily_cte("payments", "payment_count")},
    {_dense_daily_cte("visits", "visit_count")}
    SELECT entity AS series_id, day AS ds, charges_cents / 100 AS y, charge_count,
           payments_cents / 100 AS total_payment, payment_count, visit_count
    FROM dense_charges LEFT JOIN dense_payments USING (entity, day)
    LEFT JOIN dense_visits USING (entity, day)"""

DAYS_WITH_TOTAL = f"""
    WITH {SOURCES}, {_dense_daily_cte("charges", "charge_count")},
    kept AS (FROM dense_charges ANTI JOIN excluded_entities ON entity = billing_entity)
    SELECT entity AS series_id, day AS ds, charges_cents / 100 AS y, charge_count,
           1::BIGINT AS n_entities
    FROM kept WHERE entity <> 'ALL'
    UNION ALL
    SELECT 'ALL', day, sum(charges_cents) / 100, sum(charge_count)::BIGINT, count(*)
    FROM kept GROUP BY day"""

CALENDAR_FEATURES = f"""
    WITH {CHARGE_POSTINGS}, {DAILY_SERIES}
    SELECT series_id, day AS ds, y / 100 AS y, month(day)::INT AS month_num,
           year(day)::INT AS year_num, day(day)::INT AS day_num,
           (isodow(day) - 1)::INT AS weekday_num, strftime(day, '%-m-%Y') AS month_year,
           week(day)::INT AS week_num
    FROM series_days"""

TRIM_BOUNDS = f"""
    WITH {CHARGE_POSTINGS}, {DAILY_SERIES}
    SELECT series_id, first_day, last_day, lo, hi, count(day) AS n_kept_days
    FROM limits LEFT JOIN kept_days USING (series_id) GROUP BY ALL"""

HOLIDAY_CALENDAR = f"""
    WITH {MONTHLY_CHARGES}, {holiday_ctes()}
    SELECT day AS ds, holiday_name, holiday_class FROM holidays
    WHERE year(day) BETWEEN (SELECT year(min(ds)) FROM periods)
                        AND (SELECT year(max(ds)) + 1 FROM periods)"""

FUTURE_REGRESSORS = f"""
    WITH {MONTHLY_CHARGES}, {holiday_ctes()}
    SELECT series_id, step, holiday_counts.*
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM coverage WHERE eligible)
    JOIN holiday_counts ON ds = last_day(end_date + to_months(step))"""

MONTHLY_PANEL = _panel_query("month")
WEEKLY_PANEL = _panel_query("week")
DAILY_PANEL = _panel_query("day")

MIXED_DATE_PANEL = f"""
    WITH {source_ctes(parse_day_lenient())}, {INCLUDED_POSTINGS}, {_EXTRA_POSTINGS}, {full_panel()}
    SELECT series_id, ds, y, charge_count, total_payment, visit_count,
           coalesce(amount, 0) AS n_recovered
    FROM panel LEFT JOIN (FROM extra_sums WHERE measure = 'n_recovered') USING (series_id, ds)"""

UNROUNDED_PANEL = f"""
    WITH postings AS (
        SELECT '' AS dataset, 'ALL' AS label, l_suppkey::VARCHAR AS entity, l_shipdate::DATE AS day,
               0 AS amount, l_extendedprice * (1 - l_discount) * l_tax AS tax, l_quantity
        FROM lineitem WHERE l_suppkey IS NOT NULL AND year(l_shipdate) BETWEEN 1678 AND 2261),
    {periods()},
    kept AS (
        SELECT series_id, last_day(day) AS ds, sum(tax) FILTER (isfinite(tax)) AS tax,
               sum(l_quantity) FILTER (isfinite(l_quantity)) AS quantity
        FROM (SELECT *, unnest([entity, label]) AS series_id FROM postings)
        JOIN coverage USING (series_id) WHERE day BETWEEN start_date AND end_date GROUP BY ALL)
    SELECT series_id, ds, coalesce(tax, 0) AS y, coalesce(quantity, 0) AS quantity
    FROM periods LEFT JOIN kept USING (series_id, ds)"""

SERIES_SUMMARY = f"WITH {MONTHLY_CHARGES}, {PROFILE} FROM summary"

CUSTOMER_PANEL = f"""
    WITH {order_postings("o_custkey")}, {periods()}, {holiday_ctes()}
    SELECT series_id, ds, y / 100 AS y, minor_holiday, major_holiday, observed_holiday
    FROM periods JOIN holiday_counts USING (ds)"""

CUSTOMER_SUMMARY = (
    f"WITH {order_postings('o_custkey')}, {periods()}, {PROFILE} FROM summary"
)

MODEL_INPUT = f"""
    WITH {MONTHLY_CHARGES}, {holiday_ctes()}
    SELECT as_of, series_id, ds,
           (row_number() OVER (PARTITION BY series_id ORDER BY ds))::INT AS position,
           if(row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) <= 3, 'holdout', 'train')
               AS segment,
           y / 100 AS y, minor_holiday, major_holiday, observed_holiday
    FROM periods JOIN holiday_counts USING (ds) WHERE eligible"""

_TABLES = ("charges", "payments", "visits")
_SOURCE_SCHEMAS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, column_name AS name, column_type FROM (DESCRIBE {table})"
    for table in _TABLES
)

_CONFIGS_WITH_STATUS = f"""
    source_columns AS ({_SOURCE_SCHEMAS}),
    roles AS (
        SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM (SELECT *, [target_dates, target_items, target_value]
                            || coalesce(other_target_value, []) AS names FROM prep_configs)),
    found AS (
        SELECT config_name, place, source,
               if(place <= 2, column_type = 'VARCHAR', column_type IN ('DOUBLE', 'BIGINT')) AS fits
        FROM roles JOIN source_columns AS holder USING (name)
        WHERE source = target_file OR place > 3 AND [target_dates, target_items]
            <@ (SELECT list(name) FROM source_columns WHERE source = holder.source)
        QUALIFY row_number() OVER (
            PARTITION BY config_name, place ORDER BY source <> target_file, source) = 1),
    judged_configs AS (
        SELECT config_name, CASE
                   WHEN len(list_filter(
                       [overall_be, target_file, target_dates, target_value, target_items],
                       lambda setting: setting <> '')) < 5 THEN 'missing_setting'
                   WHEN target_file NOT IN {_TABLES} THEN 'unknown_file'
                   WHEN n_found < n_roles THEN 'unknown_column'
                   WHEN NOT all_fit THEN 'wrong_type'
                   WHEN n_names < n_roles THEN 'role_clash' ELSE 'ok' END AS status,
               if(aggregate_choice IN ('Monthly', 'Weekly'), aggregate_choice, 'Daily') AS grain
        FROM prep_configs JOIN (
            SELECT config_name, count(*) AS n_roles, count(source) AS n_found,
                   count(DISTINCT name) AS n_names, bool_and(fits) AS all_fit
            FROM roles LEFT JOIN found USING (config_name, place) GROUP BY ALL)
        USING (config_name))"""

CONFIG_STATUSES = f"WITH {_CONFIGS_WITH_STATUS} FROM judged_configs"

_ROWS_AS_MAPS = " UNION ALL ".join(f"""SELECT '{table}' AS source,
               map((SELECT list(column_name) FROM (DESCRIBE {table})),
                   [unpack(COLUMNS(*)::VARCHAR)]) AS fields
        FROM {table}""" for table in _TABLES)
_PERIOD_END_BY_GRAIN = f"""CASE dataset.grain WHEN 'Monthly' THEN {PERIOD_END["month"]}
                       WHEN 'Weekly' THEN {PERIOD_END["week"]} ELSE {{0}} END"""

CONFIGURED_PANELS = f"""
    WITH {_CONFIGS_WITH_STATUS},
    cells AS (
        SELECT struct_pack(config_name, grain) AS dataset, overall_be AS label,
               fields[target_items] AS entity, fields[target_dates] AS posted,
               place - 3 AS measure, fields[name]::DOUBLE AS number
        FROM judged_configs JOIN roles USING (config_name) JOIN found USING (config_name, place)
        JOIN ({_ROWS_AS_MAPS}) USING (source)
        WHERE status = 'ok' AND place >= 3 AND entity <> ''
          AND list_contains(not_include_be_list, entity) IS NOT TRUE),
    extra_postings AS (
        FROM (SELECT dataset, label AS total_label, entity, {parse_day_sql("posted")} AS day, measure,
                     {cents_sql("number")} AS amount FROM cells) WHERE day IS NOT NULL),
    postings AS (SELECT *, total_label AS label FROM extra_postings WHERE measure = 0),
    {periods(_PERIOD_END_BY_GRAIN)}, {extra_sums(_PERIOD_END_BY_GRAIN)}, {holiday_ctes()},
    tallies AS (
        SELECT dataset, {_PERIOD_END_BY_GRAIN.format("day")} AS ds, histogram(holiday_class) AS tally
        FROM (SELECT DISTINCT dataset FROM coverage), holidays GROUP BY ALL),
    gathered AS (
        SELECT dataset, series_id, ds, map(list(measure), list(amount)) AS amounts
        FROM extra_sums GROUP BY ALL)
    SELECT config_name, as_of, series_id, ds, y / 100 AS y,
           list_transform(coalesce(other_target_value, []),
                          lambda extra, place: coalesce(amounts[place], 0) / 100) AS extras,
           coalesce(tally['minor'], 0)::INT AS minor_holiday,
           coalesce(tally['major'], 0)::INT AS major_holiday,
           coalesce(tally['observed'], 0)::INT AS observed_holiday
    FROM periods LEFT JOIN gathered USING (dataset, series_id, ds)
    LEFT JOIN tallies USING (dataset, ds)
    JOIN prep_configs ON config_name = periods.dataset.config_name"""

DELIVERY_SNAPSHOTS = f"""
    WITH {SOURCES},
    postings AS (
        SELECT delivery AS dataset, 'ALL' AS label, entity, day, amount FROM included_charges
        JOIN (SELECT DISTINCT last_day(received_at) AS delivery FROM charges)
            ON received_at::DATE <= delivery),
    {DAILY_SERIES}
    SELECT as_of, series_id, dataset AS delivery, start_date, end_date, n_months, months_missing,
           total / 100 AS total_value, eligible
    FROM coverage QUALIFY dataset = max(dataset) OVER (PARTITION BY as_of)"""

RESTATEMENTS = f"""
    WITH {SOURCES},
    postings AS (
        SELECT 'current' AS dataset, 'ALL' AS label, entity, day, amount FROM included_charges
        UNION ALL
        SELECT 'previous', 'ALL', entity, day, amount FROM included_charges
        WHERE received_at < (SELECT date_trunc('month', max(received_at)) FROM charges)),
    {periods()}
    SELECT series_id, ds,
           CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'restated' END
               AS change,
           was / 100 AS previous_y, now / 100 AS current_y,
           (coalesce(now, 0) - coalesce(was, 0)) / 100 AS delta
    FROM (SELECT series_id, ds, max(y) FILTER (dataset = 'previous') AS was,
                 max(y) FILTER (dataset = 'current') AS now
          FROM periods GROUP BY ALL)
    WHERE was IS DISTINCT FROM now"""
