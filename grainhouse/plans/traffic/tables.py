"""Specs for the tables built from web events."""

from grainhouse.functions.text import ID_TYPE
from grainhouse.sources.raw import SCHEMAS
from grainhouse.sources.specs import TableSpec


def _datelist_table_spec(
    name: str, entity_schema: dict[str, str], datelist_col: str
) -> TableSpec:
    """Build a date-list table spec. `date` leads the key so that key validation and the write share one sort."""
    columns = {**entity_schema, datelist_col: "array<date>", "date": "date"}
    return TableSpec(name, columns, key=("date", *entity_schema), partition_by="date")


def _metric_table_spec(name: str, entity_schema: dict[str, str]) -> TableSpec:
    columns = {
        **entity_schema,
        "month_start": "date",
        "metric_name": "string",
        "metric_array": "array<float>",
    }
    return TableSpec(
        name,
        columns,
        key=(*entity_schema, "month_start", "metric_name"),
        partition_by="month_start",
    )


USERS_CUMULATED = _datelist_table_spec(
    "users_cumulated", {"user_id": "string"}, "dates_active"
)
USER_DEVICES_CUMULATED = _datelist_table_spec(
    "user_devices_cumulated",
    {"user_id": ID_TYPE, "browser_type": "string"},
    "device_activity_datelist",
)
HOST_ACTIVITY_DATELIST = _datelist_table_spec(
    "host_activity_datelist", {"host": "string"}, "host_activity_datelist"
)

ARRAY_METRICS = _metric_table_spec("array_metrics", {"user_id": ID_TYPE})
HOST_ACTIVITY_REDUCED = _metric_table_spec("host_activity_reduced", {"host": "string"})

HOST_DAILY_HITS = TableSpec(
    "host_daily_hits",
    {"host": "string", "date": "date", "hits": "bigint"},
    key=("host", "date"),
    partition_by="date",
    regroup=True,
)

HOST_VISITOR_SKETCHES = TableSpec(
    "host_visitor_sketches",
    {"host": "string", "date": "date", "sketch": "binary"},
    key=("host", "date"),
    partition_by="date",
    regroup=True,
)

USER_ACTIVE_DAYS = TableSpec(
    "user_active_days",
    {"user_id": "string", "date_active": "date", "batch_no": "int"},
    key=("user_id", "date_active"),
    partition_by="date_active",
    regroup=True,
)

USER_ACTIVE_DAYS_REJECTS = TableSpec(
    "user_active_days_rejects",
    {**USER_ACTIVE_DAYS.columns, "reason": "string"},
    key=tuple(USER_ACTIVE_DAYS.columns),
)

EXPORTED_EVENTS = TableSpec(
    "exported_events",
    {
        "export_name": "string",
        "line_id": "bigint",
        "user_id": ID_TYPE,
        "device_id": ID_TYPE,
        "host": "string",
        "event_time": "timestamp_ntz",
        "date": "date",
    },
    key=("line_id", "export_name", "date"),
    partition_by="date",
    regroup=True,
)

EXPORTED_EVENTS_REJECTS = TableSpec(
    "exported_events_rejects",
    {"export_name": "string", **SCHEMAS["event_export"], "reason": "string"},
    key=("line_id", "export_name"),
    domains={"reason": ("bad_user_id", "bad_device_id", "bad_event_time")},
)
