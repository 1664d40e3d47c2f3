"""Edge-case test tables. All added rows, names and malformed files are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

TABLES = (
    "charges",
    "payments",
    "visits",
    "excluded_entities",
    "export_files",
    "prep_configs",
    "sarima_orders",
    "run_requests",
    "forecast_archive",
    "orders",
    "lineitem",
)
LONG_NAME = '診療所/"Ünit" %41 =' * 20

_RECEIVED_AT = datetime(2023, 12, 2)
_EDGE_CASE_DATES = (
    "2021-02-29",
    "2020-02-29",
    "2021-3-07",
    "2021-03-07T10:00:00",
    "2021-03-07 10:61:00",
    "2021-03-07\n",
    "\t2021-03-07",
    "  03/07/2021 ",
    "13/1/2021",
    "1/1/21",
    "1677-12-31",
    "2262-01-01",
    "２０２１-03-07",
    "2021-03-07 23:59:59",
    "+2021-03-07",
    "2020/4/1 08:15",
    "20200502T23:59:59.123456789-11:00",
    "7-jUN-2020 00:00Z",
    "31/7/2020",
    "7-Jum-2020",
    "2020-8-1T24:00",
    "2020-8-1Z",
    "2020-8-1  10:00",
    "2020-8-1T10:00.5",
    "2020081",
)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        empty_table = pq.read_schema(f"{source_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_top_entity_tables(
    source_dir: str, output_dir: Path, n_entities: int = 2
) -> str:
    """Copy the tables, limiting charges to the top entities by row count, for expensive jobs."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "charges":
            top_entities = Counter(table["billing_entity"].to_pylist()).most_common(
                n_entities
            )
            table = table.filter(
                pc.field("billing_entity").isin(list(dict(top_entities)))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    extra_rows = _make_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in extra_rows.get(name, ())
        ]
        extra_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_monthly_charges(entity: str, amounts) -> list[tuple]:
    """Build one charge per month, covering complete months through November 2023."""
    months = [
        divmod(2023 * 12 + 10 - offset, 12) for offset in reversed(range(len(amounts)))
    ]
    days = [date(year, month + 1, 5) for year, month in months[:-1]] + [
        date(2023, 11, 30)
    ]
    return [
        _make_charge_row(str(day), entity, amount) for day, amount in zip(days, amounts)
    ]


def _make_charge_row(day: str, entity: str, amount) -> tuple:
    return (day, entity, amount, 1, "Annex", None, _RECEIVED_AT)


def _make_csv(header: str, entity: str, months: range) -> str:
    days = [
        date(2019 + month // 12, month % 12 + 1, day)
        for month in months
        for day in (10, 28)
    ]
    return "\n".join(
        [header, *(f"{day},{entity},{index**2}" for index, day in enumerate(days))]
    )


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    header = "posted_date,billing_entity,total_charge"
    files = {
        "loose.csv": _make_csv(header, "Loose", range(14)),
        "_hidden/.sub dir/é+%20[x]:y/charges.csv": _make_csv(header, "Deep", range(20)),
        "Twin/charges.csv": _make_csv(header, "Twin", range(3))
        + _make_csv("", "Other", range(8, 30)),
        "Twin/visits.csv": _make_csv(header, "Other", range(20)),
        "Twin/other.csv": _make_csv(header, "Stray", range(40)),
        "Twin/CHARGES.CSV": _make_csv(header, "Shouting", range(40)),
        "Twin/meter readings.csv": "\n".join(
            [
                "note,posted_date,billing_entity,kWh,blank,,total_charge",
                "5,2020-03-02,Other,0.1,,1,",
                "x,2020-03-03,Other,0.2,,,",
                ",2020-03-04,Other,-0.3,,,",
                ",2020-04-04,Other,0.0000000000000004,,,2",
                ",2020-04-04,Nobody,7,,,",
                ",never,Other,text,,,",
            ]
        ),
        f"{'é' * 50}/charges.csv": _make_csv(header, "Far", range(14)),
        "/gaps//in/the name//charges.csv": _make_csv(header, "Gap", range(14)),
        "Returns/charges.csv": f"{header}\r\n2020-01-01,A,1\r\n2020-01-01,A,1\r",
        "Returns/payments.csv": f"\ufeff{header}\n2020-01-01,A,1\n\r",
        "Returns/visits.csv": f"\n{header}\r",
        "Returns/closed.csv": f"\ufeff{header}\r\n2020-01-01,A,1\r\n",
        "Brief/charges.csv": _make_csv(header, "Brief", range(1)),
        "Broken/charges.csv": f'"{header}\n2020-01-01,A,1\n"{header}',
        "Broken/payments.csv": "posted_date,billing_entity,x,x\n2020-01-01,A,1,2\n",
        "Broken/visits.csv": "﻿",
        "Edges/charges.csv": "\r\n".join(
            [
                '﻿\n\n"posted_date",billing_entity,total_charge,,visit_count',
                '2020-01-01,"A ""x"", y",-0.5,,',
                '2020-01-01,"",1,,',
                '2020-01-01,A"b,1,,',
                '2020-01-01,"A"b,1,,',
                '2020-01-01,"A\nb",1,,',
                "2020-01-01,A\rb,1,,",
                " ",
                "2020-01-01,A,1.,,",
                "2020-01-01,A,1.234,,",
                "2020-01-01,A, 1,,",
                ",,,,",
                "2020-01-01,A,1234567890123,,",
                "2020-01-01,A,,,1.0",
                '" 1/2/2020",A,"7",,-3',
                '2020-01-01,"' + 'x""' * 20_000 + '",1,,',
                '"posted_date",billing_entity,total_charge,,visit_count',
            ]
        ),
    }
    config_cols = ("posted_date", "total_charge", "billing_entity")
    requests = [("ALL", None), ("All", "tbats"), ("", "All"), (None, "x")]
    archive_fields = ("October-2023", "Flat", "tbats", "future", date(2023, 11, 30))
    return {
        "charges": [
            *_make_monthly_charges("ALL", range(30)),
            *_make_monthly_charges("All", range(100, 112)),
            *_make_monthly_charges("Flat", [1234.56] * 40),
            *_make_monthly_charges("Zero", [0, None, float("nan"), float("inf")] * 5),
            *_make_monthly_charges(
                "Line", [100.1 + 0.7 * month for month in range(50)]
            ),
            *_make_monthly_charges("Cycle", [5.5, -2.25, 9] * 13),
            *_make_monthly_charges(
                "Halves", [0.125, -0.125, 0.375, 2.5, -0.004, 1.005, -0.285, 2.675, 10]
            ),
            *_make_monthly_charges(LONG_NAME, [month**2 for month in range(16)]),
            *(_make_charge_row(day, "Dates", 1.0) for day in _EDGE_CASE_DATES),
            *(
                _make_charge_row(day, "Alone in its year", 3.0)
                for day in ("2014-03-02", "2014-03-20")
            ),
            *(
                _make_charge_row(day, "Before a hole", 4.0)
                for day in ("2016-05-20", "2016-08-14")
            ),
            *(
                _make_charge_row(day, "Hollow", 5.0)
                for day in ("2022-01-25", "2023-12-05")
            ),
        ],
        "payments": [
            (day, entity, 10.0, 1, None, _RECEIVED_AT)
            for entity in ("ALL", "Before a hole", "Hollow")
            for day in ("2016-05-19", "2016-05-20", "2016-08-15", "2023-06-01")
        ],
        "visits": [("2023-06-01", "Flat", None, _RECEIVED_AT)],
        "excluded_entities": [
            (None, None),
            ("", None),
            ("flat", None),
            ("Flat ", None),
        ],
        "export_files": [(path, _RECEIVED_AT, text) for path, text in files.items()],
        "prep_configs": [
            (
                "same label",
                ["Flat", None],
                "ALL",
                "Weekly",
                "charges",
                *config_cols,
                ["payment_count"],
            ),
            ("null extra", None, "X", None, "charges", *config_cols, [None]),
            (
                "timestamp",
                None,
                "X",
                None,
                "charges",
                "received_at",
                *config_cols[1:],
                None,
            ),
            ("blank", None, "", None, "charges", *config_cols, None),
        ],
        "sarima_orders": [
            (101, 0, 2, 2, 0, 0, 0, 2),
            (102, 1, 0, 1, 1, 2, 0, 4),
            (103, *[2**31 - 1] * 7),
            (104, 0, 1, 1, 1, 0, 1, 2**31 - 1),
        ],
        "run_requests": [
            (10**12 + index, _RECEIVED_AT, *request)
            for index, request in enumerate(requests)
        ],
        "forecast_archive": [
            (7, datetime(2020, 1, 1), LONG_NAME, *archive_fields, 1.0),
            (5, _RECEIVED_AT, LONG_NAME, *archive_fields, float("-inf")),
            (4, _RECEIVED_AT, LONG_NAME, *archive_fields, 2.0),
            (3, _RECEIVED_AT, "", *archive_fields, 1200.0),
        ],
        "orders": [
            (-1, None, "O", float("nan"), datetime(1999, 1, 1), ""),
            (-2, 1, "O", None, datetime(9999, 1, 1), "1-URGENT"),
            (-3, 1, "O", float("inf"), datetime(1999, 1, 1), None),
        ],
    }
