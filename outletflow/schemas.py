"""Declared schemas of the raw exports and the stored tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}
_DECIMAL = re.compile(r"DECIMAL\((\d+),(\d+)\)")


def _schema(columns: str) -> StructType:
    """``"name TYPE, ..."`` -> StructType, for the handful of column types the tables use."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = part.strip().split(" ", 1)
        type_name = type_name.strip().upper()
        m = _DECIMAL.fullmatch(type_name)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, dtype, True))
    return StructType(fields)

# -- raw exports, as delivered by the source systems -------------------------
ORDER_TICKETS = _schema(
    "ticket_id STRING, short_desc STRING, description STRING, registered STRING, status STRING, "
    "client STRING, org STRING, dep_id STRING, exported_at TIMESTAMP_NTZ"
)
AUTO_DELIVERIES = _schema(
    "request_id STRING, delivery_date STRING, vsp STRING, delivery_cnt BIGINT, dep_id STRING, "
    "status STRING, exported_at TIMESTAMP_NTZ"
)
URGENT_DELIVERIES = _schema(
    "order_no STRING, delivery_date STRING, amount STRING, state STRING, order_status STRING, "
    "exported_at TIMESTAMP_NTZ"
)
RETAIL_OPERATIONS = _schema(
    "date_report DATE, date_month DATE, employee_id BIGINT, employee_fio STRING, "
    "employee_position_gr STRING, urf_code_uni STRING, product_id INT, operation_id INT, quantity BIGINT"
)
STOCK_SNAPSHOTS = _schema("vsp STRING, dt DATE, balance DECIMAL(18,2)")
BRANCH_PLAN = _schema(
    "urf_code STRING, gosb INT, vsp INT, fact_address STRING, ul_address STRING, tb_name STRING, "
    "subj_rf STRING, city STRING, format STRING, actions STRING, kun STRING"
)
BRANCH_REGISTRY = _schema(
    "vsp_code STRING, ul_address STRING, city STRING, street STRING, house STRING, address_add STRING, "
    "near_vsp STRING, near_vsp_dist DOUBLE, subj_rf STRING"
)
DIVISIONS = _schema("gosb INT, gosb_name STRING")
HOURS_SCHEDULE = _schema(
    "tb STRING, gosb INT, vsp INT, category_serv STRING, subj_rf STRING, city STRING, address STRING, "
    "dt DATE, worktime STRING, dinner_time STRING, vip INT, fa_metro STRING"
)
HOURS_RAW = _schema("vsp_name STRING, work_time STRING, dt DATE, note STRING")

# -- stored tables -----------------------------------------------------------
ORDERS = _schema(
    "id STRING, dttm TIMESTAMP_NTZ, dep_id STRING, vsp STRING, order_count BIGINT, balance BIGINT, "
    "order_type INT, status STRING, address STRING, client_short STRING, phone STRING"
)
DELIVERIES = _schema(
    "id STRING, dt DATE, dep_id STRING, vsp STRING, delivery_cnt DECIMAL(18,2), delivery_type INT, "
    "status STRING, is_delivered INT"
)
EXPENSE = _schema(
    "dt DATE, tab_num STRING, vsp STRING, expense_type INT, pos_gr STRING, expense_cnt BIGINT"
)
BALANCES = _schema("vsp STRING, dt DATE, balance DECIMAL(18,2)")

LEDGER = _schema(
    "vsp STRING, dt DATE, sales BIGINT, delivery DECIMAL(18,2), order_balance BIGINT, "
    "is_order_balance INT, balance DECIMAL(18,2), real_balance DECIMAL(18,2)"
)
TRIAGE = _schema(
    "id STRING, dttm TIMESTAMP_NTZ, dep_id STRING, vsp STRING, status STRING, address STRING, "
    "client_short STRING, phone STRING, order_count BIGINT, balance_from_order BIGINT, "
    "calc_balance DECIMAL(18,2), id_prev_14 STRING, id_prev_delivery STRING, dt_prev_delivery DATE, "
    "count_prev_delivery DECIMAL(18,2), delivery_all DECIMAL(18,2), sales_all BIGINT, "
    "sales_current BIGINT, sales_prev1 BIGINT, sales_prev2 BIGINT, dt DATE, algoritmic_solution STRING"
)

STORED = {
    "orders": ORDERS,
    "deliveries": DELIVERIES,
    "expense": EXPENSE,
    "balances": BALANCES,
}

RAW = {
    "order_tickets": ORDER_TICKETS,
    "auto_deliveries": AUTO_DELIVERIES,
    "urgent_deliveries": URGENT_DELIVERIES,
    "retail_operations": RETAIL_OPERATIONS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "branch_plan": BRANCH_PLAN,
    "branch_registry": BRANCH_REGISTRY,
    "divisions": DIVISIONS,
    "hours_schedule": HOURS_SCHEDULE,
    "hours_raw": HOURS_RAW,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
