"""Validation of stored preparation configs against the source schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from panelcast.settings import PanelSpec

_REQUIRED_SETTINGS = (
    "overall_be",
    "target_file",
    "target_dates",
    "target_value",
    "target_items",
)


def with_config_status(
    configs: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each configuration's ``grain`` and ``status``, without reading any source rows.

    The status is the first that applies of ``missing_setting``, ``unknown_file``,
    ``unknown_column``, ``wrong_type``, ``role_clash`` and ``ok``. An unknown grain defaults to daily.
    """
    schemas = {
        name: _column_type_categories(source) for name, source in sources.items()
    }
    date, entity, value = map(F.col, ("target_dates", "target_items", "target_value"))
    extra_columns = F.coalesce("other_target_value", F.array())
    target_schema = F.try_element_at(_literal_map(schemas), F.col("target_file"))

    def get_type(schema: Column, name: Column) -> Column:
        return F.try_element_at(schema, name)

    joinable_schemas = F.filter(
        F.array(target_schema, *schemas.values()),
        lambda schema: get_type(schema, date).isNotNull()
        & get_type(schema, entity).isNotNull(),
    )

    def get_extra_type(name: Column) -> Column:
        return F.get(
            F.array_compact(
                F.transform(joinable_schemas, lambda schema: get_type(schema, name))
            ),
            0,
        )

    key_types = F.array(get_type(target_schema, date), get_type(target_schema, entity))
    measure_types = F.array_prepend(
        F.transform(extra_columns, get_extra_type), get_type(target_schema, value)
    )
    configured_columns = F.concat(F.array(date, entity, value), extra_columns)
    status = (
        F.when(
            F.exists(F.array(*_REQUIRED_SETTINGS), lambda s: s.isNull() | (s == "")),
            "missing_setting",
        )
        .when(target_schema.isNull(), "unknown_file")
        .when(F.exists(F.concat(key_types, measure_types), F.isnull), "unknown_column")
        .when(F.exists(key_types, lambda category: category != "text"), "wrong_type")
        .when(
            F.exists(measure_types, lambda category: category != "number"), "wrong_type"
        )
        .when(
            F.array_size(F.array_distinct(configured_columns))
            < F.array_size(configured_columns),
            "role_clash",
        )
        .otherwise("ok")
    )
    grain = F.expr(
        "if(aggregate_choice IN ('Monthly', 'Weekly'), aggregate_choice, 'Daily')"
    )
    return configs.withColumns({"status": status, "grain": grain})


def spec_from_config(config: Row) -> PanelSpec:
    """Build a ``PanelSpec`` from a config row that :func:`with_config_status` marked ``ok``."""
    return PanelSpec(
        name=config.config_name,
        target=config.target_file,
        date_column=config.target_dates,
        entity_column=config.target_items,
        value_column=config.target_value,
        extra_columns=config.other_target_value or (),
        excluded=[
            name for name in config.not_include_be_list or () if name is not None
        ],
        total_label=config.overall_be,
        grain=config.grain,
    )


def _column_type_categories(source: DataFrame) -> Column:
    return _literal_map(
        {field.name: F.lit(_type_category(field.dataType)) for field in source.schema}
    )


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    return "number" if isinstance(data_type, NumericType) else "other"


def _literal_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *(part for key, value in entries.items() for part in (F.lit(key), value))
    )
