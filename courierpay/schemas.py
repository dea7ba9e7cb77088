"""Table schemas of the warehouse, as Spark DDL.

Staging (``stg_*``) keeps each feed record as payload text; the detail
layer (``dm_*``, ``fct_*``) is typed; the ledger is one row per courier
and settlement month. Money is ``decimal(14,2)`` throughout.
"""

from pyspark.sql.types import StructType

DDL = {
    "feed_pages": "page_id bigint, source_shard int, endpoint string, request_offset bigint, "
                  "http_status int, fetched_at timestamp_ntz, body string",
    "stg_couriers": "id bigint, object_value string, update_ts timestamp_ntz",
    "stg_deliveries": "id bigint, object_value string, update_ts timestamp_ntz",
    "dm_couriers": "id bigint, courier_id string, courier_name string",
    "dm_deliveries": "id bigint, order_id bigint, delivery_id string, courier_id bigint, "
                     "rate int, tip_sum decimal(14,2)",
    # Per order the greatest staging version a delivery stream has seen, valid or not, and its delivery's id.
    "delivery_versions": "order_id bigint, staging_id bigint, update_ts timestamp_ntz, delivery_id string, courier_id bigint, "
                         "rate int, tip_sum decimal(14,2), problems array<string>, id bigint",
    # What the loads need of each staged delivery text, by staging id.
    "delivery_fields": "id bigint, order_key string, delivery_id string, courier_key string, rate int, "
                       "tip_sum decimal(14,2), problems array<string>",
    "dm_orders": "id bigint, order_key string, timestamp_id bigint, order_status string",
    "dm_timestamps": "id bigint, ts timestamp_ntz, year int, month int, day int, date date",
    "fct_product_sales": "id bigint, product_id bigint, order_id bigint, quantity int, "
                         "price decimal(14,2), total_sum decimal(14,2)",
    "dm_courier_ledger": "id bigint, courier_id string, courier_name string, settlement_year int, "
                         "settlement_month int, orders_count int, orders_total_sum decimal(14,2), "
                         "rate_avg decimal(2,1), order_processing_fee decimal(14,2), "
                         "courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2), "
                         "courier_reward_sum decimal(14,2)",
    "srv_wf_settings": "workflow_key string, workflow_settings string, layer string",
}

LEDGER_MEASURES = ["orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                   "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]
LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]

# Load-state keys, spelled as the workflows have always stored them.
WF_COURIER_EXTRACT = "api_couriers_to_stg_worflow"
WF_DELIVERY_EXTRACT = "api_deliveries_to_stg_worflow"
WF_COURIER_LOAD = "stg_couriers_to_dds_worflow"
WF_DELIVERY_LOAD = "stg_deliveries_to_dds_worflow"


def schema(table: str) -> StructType:
    return StructType.fromDDL(DDL[table])
