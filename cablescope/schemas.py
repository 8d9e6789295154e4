"""Declared schemas of the eleven telemetry tables.

The operational store declares no DDL, so types are fixed here and every
reader casts to them. Measures are doubles; a ``NaN`` measure is read as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    measures: tuple[str, ...] = ()
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(columns: str) -> T.StructType:
    """``"name type, ..."`` with the simple types above, all nullable."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "up_sg_util_facts",
            _struct("hub_id string, cmts_id string, cable_mac string, sg_id int, "
                    "start_time timestamp_ntz, scqam_utilization double"),
            ("scqam_utilization",), "start_time"),
        TableSpec(
            "down_sg_util_facts",
            _struct("hub_id string, cmts_id string, cable_mac string, "
                    "start_time timestamp_ntz, scqam_utilization double"),
            ("scqam_utilization",), "start_time"),
        TableSpec(
            "up_util_facts",
            _struct("cmts_id string, cable_mac string, channel_name string, ptime date, "
                    "ms_utilization double"),
            ("ms_utilization",), "ptime"),
        TableSpec(
            "cm_scq_up_day_facts",
            _struct("ptime date, path_2 string, cmts_id string, cable_mac string, cm_mac string, "
                    "channel_name string, cer_max double, ccer_max double, snr_min double, "
                    "tx_max double, partial_service string"),
            ("cer_max", "ccer_max", "snr_min", "tx_max"), "ptime"),
        TableSpec(
            "cm_data_day_facts",
            _struct("cmts_id string, cable_mac string, cm_mac string, ptime date, "
                    "profile_max_bw_down bigint, profile_max_bw_up bigint"),
            (), "ptime"),
        TableSpec(
            "cm_status_day_facts",
            _struct("ptime date, cm_mac string, cmts_id string, online_count bigint, "
                    "reset_counts bigint"),
            (), "ptime"),
        TableSpec("cm_attributes", _struct("macaddr string, base_capability string")),
        TableSpec(
            "up_channel_config",
            _struct("cmts_id string, cable_mac string, sg_id int, channel_name string")),
        TableSpec(
            "down_channel_config",
            _struct("cmts_id string, cable_mac string, channel_name string, width bigint")),
        TableSpec(
            "channel_to_phy_fiber_node",
            _struct("cmts_id string, channel_name string, fiber_node string, direction string, "
                    "last_update_time timestamp_ntz"),
            (), "last_update_time"),
        TableSpec(
            "channel_to_cmts_fiber_node",
            _struct("cmts_id string, channel_name string, fiber_node string")),
    )
}

UPSTREAM_GROUP = ("hub_id", "cmts_id", "cable_mac", "sg_id")
DOWNSTREAM_GROUP = ("hub_id", "cmts_id", "cable_mac")
MAC_DOMAIN = ("cmts_id", "cable_mac")
SERVICE_GROUP = ("cmts_id", "cable_mac", "sg_id")
