"""Declared schemas of the inventory snapshot tables.

Jobs read with these schemas instead of inferring them, so a changed source
type fails at the scan instead of silently changing comparisons.
"""

from pyspark.sql import types as T

S, L, I, D, DT, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PART_COLUMNS = (
    ("part_no", S),
    ("nsn", S),
    ("nomenclature", S),
    ("mfgr", S),
    ("prime_part_no", S),
    ("prime_ind", S),
    ("planner_code", S),
    ("smr_code", S),
    ("item_type", S),
    ("order_uom", S),
    ("force_flag", S),
    ("unit_cost", D),
    ("unit_volume", T.DecimalType(12, 4)),
    ("shelf_life", I),
    ("order_lead_time", D),
    ("mtbdr", D),
    ("criticality", D),
    ("time_to_repair_off_base", I),
    ("cost_to_repair_off_base", T.DecimalType(12, 2)),
    ("date_icp", DT),
    ("last_update", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "site_loc": _schema(
        ("loc_sid", L), ("site_code", S), ("loc_type", S), ("spo_location", S), ("mob", S),
        ("action_code", S), ("last_update", TS),
    ),
    "job_param": _schema(("name", S), ("value", I)),
    "batch_log": _schema(
        ("interface", S), ("batch", L), ("batch_mode", S), ("action", S),
        ("interface_sequence", L), ("created_ts", TS),
    ),
    "spare_part": _schema(*PART_COLUMNS),
    "part_master": _schema(*PART_COLUMNS, ("action_code", S)),
    "onhand_detail": _schema(
        ("part_no", S), ("loc_sid", L), ("inv_type", S), ("inv_qty", D), ("action_code", S), ("load_ts", TS),
    ),
    "onhand_master": _schema(
        ("part_no", S), ("loc_sid", L), ("sum_inv_qty", D), ("action_code", S), ("last_update", TS),
    ),
    "override_view": _schema(
        ("system", S), ("part", S), ("location", S), ("override_type", S), ("override_user", S),
        ("quantity", I), ("override_reason", S), ("begin_date", DT), ("end_date", DT), ("last_update", TS),
    ),
    "transit_feed": _schema(
        ("document_id", S), ("source_system", S), ("part_no", S), ("to_loc_sid", L), ("quantity", D),
        ("from_location", S), ("in_transit_date", DT), ("serviceable_flag", S), ("event_ts", TS),
    ),
    "load_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
    "person_feed": _schema(
        ("employee_no", S), ("source_system", S), ("person_id", S), ("last_name", S), ("first_name", S),
        ("stable_email", S), ("designator_code", S), ("employee_status", S), ("logon_id", S),
    ),
    "user_master": _schema(
        ("person_id", S), ("stable_email", S), ("last_name", S), ("first_name", S), ("action_code", S),
        ("last_update", TS),
    ),
    "user_part": _schema(("system", S), ("spo_user", S), ("part", S), ("last_modified", DT)),
    "supply_doc": _schema(
        ("side", S), ("source", S), ("document_no", S), ("loc_sid", L), ("part_no", S), ("order_date", DT),
        ("quantity", I), ("repair_date", DT), ("due_date", DT), ("action_code", S),
    ),
    "part_factors": _schema(
        ("side", S), ("part_no", S), ("loc_sid", L), ("cmdmd_rate", D), ("pass_up_rate", D), ("rts", D), ("action_code", S),
    ),
    "planning_doc": _schema(
        ("system", S), ("doc_type", S), ("name", S), ("line", I), ("part", S), ("included_part", S), ("quantity", I),
        ("begin_date", DT), ("end_date", DT), ("request_type", S), ("location", S), ("proposed_request", I),
        ("request_date", DT), ("due_date", DT), ("quantity_ordered", I), ("quantity_received", I), ("request_status", S),
        ("supplier_location", S), *[(f"attribute_{i}", S) for i in range(1, 9)],
    ),
}
