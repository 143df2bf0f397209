"""Declared schemas of the raw landing tables and of every built table.

Raw tables are read with these types instead of whatever a file happens to
carry, so ids stay ``bigint``, money stays exact decimal and times stay
zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(12, 2)
GROSS = T.DecimalType(14, 2)
SUM_MONEY = T.DecimalType(22, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ETL_BATCHES = struct(
    ("etl_nr", LONG),
    ("controlm_o_dt", DATE),
    ("etl_recorded_gmts", TS),
    ("extract_upto_ts", TS),
    ("batch_kind", STR),
)

RAW_CUSTOMER = struct(
    ("customer_id", LONG),
    ("customer_name", STR),
    ("email_id", STR),
    ("country_code", STR),
    ("customer_status", STR),
    ("created_ts", TS),
    ("updated_ts", TS),
    ("etl_nr", LONG),
)

RAW_ORDER = struct(
    ("order_id", LONG),
    ("customer_id", LONG),
    ("order_date", DATE),
    ("order_status", STR),
    ("channel", STR),
    ("created_ts", TS),
    ("updated_ts", TS),
    ("etl_nr", LONG),
)

RAW_ORDER_ITEM = struct(
    ("order_id", LONG),
    ("item_id", LONG),
    ("product_code", STR),
    ("quantity", INT),
    ("unit_price", PRICE),
    ("amount", MONEY),
    ("updated_ts", TS),
    ("etl_nr", LONG),
)

RAW_PAYMENT = struct(
    ("payment_id", LONG),
    ("order_id", LONG),
    ("payment_mode", STR),
    ("payment_status", STR),
    ("payment_amount", MONEY),
    ("payment_ts", TS),
    ("updated_ts", TS),
    ("etl_nr", LONG),
)

RAW_SCHEMAS = {
    "raw_customer_src": RAW_CUSTOMER,
    "raw_order_src": RAW_ORDER,
    "raw_order_item_src": RAW_ORDER_ITEM,
    "raw_payment_src": RAW_PAYMENT,
}

# Upsert key of each raw table's staged copy.
RAW_KEYS = {
    "raw_customer_src": "customer_id",
    "raw_order_src": "order_id",
    "raw_order_item_src": "item_id",
    "raw_payment_src": "payment_id",
}


def staged_columns(raw_name: str) -> list[str]:
    """The seven staged columns: the raw columns without ``etl_nr``."""
    return [f.name for f in RAW_SCHEMAS[raw_name].fields if f.name != "etl_nr"]


# The published table of orders and products.
ORDER_PRODUCT = struct(
    ("order_id", LONG),
    ("product_code", STR),
    ("customer_id", LONG),
    ("country_code", STR),
    ("order_date", DATE),
    ("order_status", STR),
    ("quantity", LONG),
    ("line_amount", SUM_MONEY),
    ("payment_status", STR),
    ("revenue_impact_status", STR),
)

FACT = struct(
    ("order_id", LONG),
    ("customer_id", LONG),
    ("customer_name", STR),
    ("country_code", STR),
    ("order_date", DATE),
    ("order_created_ts", TS),
    ("payment_ts", TS),
    ("pay_latency_minutes", LONG),
    ("processing_days", LONG),
    ("product_code", STR),
    ("quantity", INT),
    ("unit_price", PRICE),
    ("line_item_amount", MONEY),
    ("tax_amount", MONEY),
    ("gross_amount", GROSS),
    ("order_status", STR),
    ("channel", STR),
    ("payment_mode", STR),
    ("payment_status", STR),
    ("order_value_segment", STR),
    ("revenue_impact_status", STR),
    ("fct_order_sk", STR),
)
FACT_COLUMNS = FACT.fieldNames()

# The consistency layouts: two key fields, then nineteen value fields.
RECON_KEYS = ["order_id", "product_code"]
RECON_VALUES = [c for c in FACT_COLUMNS if c not in RECON_KEYS and c != "fct_order_sk"]
RECON_COLUMNS = [c for c in FACT_COLUMNS if c != "fct_order_sk"]

SALES = struct(
    ("order_id", LONG),
    ("customer_id", LONG),
    ("customer_name", STR),
    ("country_code", STR),
    ("total_qty", LONG),
    ("total_amount", SUM_MONEY),
    ("payment_status", STR),
)
SALES_COLUMNS = SALES.fieldNames()

AUDIT_HEADER = struct(
    ("dq_header_sk", LONG),
    ("target_table_nm", STR),
    ("dq_type_dc", STR),
    ("controlm_o_dt", DATE),
    ("status_cd", STR),
    ("failed_cnt", LONG),
    ("total_cnt", LONG),
    ("etl_nr", LONG),
    ("etl_recorded_gmts", TS),
    ("source_table_nm", STR),
)
AUDIT_HEADER_COLUMNS = AUDIT_HEADER.fieldNames()

AUDIT_DETAIL = struct(
    ("dq_detail_sk", LONG),
    ("dq_header_sk", LONG),
    ("controlm_o_dt", DATE),
    ("record_id", STR),
    ("etl_nr", LONG),
    ("etl_recorded_gmts", TS),
    ("src_failed_value_txt", STR),
    ("src_failed_cde_txt", STR),
    ("key_cde_txt", STR),
    ("tgt_failed_value_txt", STR),
    ("tgt_failed_cde_txt", STR),
)
AUDIT_DETAIL_COLUMNS = AUDIT_DETAIL.fieldNames()
