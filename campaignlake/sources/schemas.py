"""Declared schemas of the bank source tables.

Every column is nullable; keys are documented, not enforced. Timestamps are
zone-less (``timestamp_ntz``) so that a date derived from them never depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RUN_METRIC_COLUMNS = (
    "metric_id bigint, task_id string, dag_run_id string, execution_date string, "
    "dataset_size string, rows_clients bigint, rows_transactions bigint, "
    "rows_clickstream bigint, rows_offers bigint, rows_client_offers bigint, "
    "extract_time_sec double, transform_time_sec double, load_time_sec double, "
    "total_execution_time_sec double, parallel_tasks_count int, task_load double, "
    "avg_task_load double, cpu_utilization double, ram_utilization double, "
    "planned_cpu_utilization double, planned_ram_utilization double, "
    "measured_cpu_utilization double, measured_ram_utilization double, "
    "resource_signal_source string, speedup double, efficiency double, "
    "amdahl_speedup double, critical_path_time_sec double, etl_time_sec double, "
    "load_balance_coeff double, predicted_time_old_sec double, "
    "predicted_time_new_sec double, spark_app_name string, "
    "spark_shuffle_partitions int, status string"
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "bank_clients": _schema(
        "client_id bigint, person_code string, full_name string, birth_date date, "
        "gender string, city string, region string, registration_date date, "
        "is_active boolean, created_at timestamp"
    ),
    "client_contacts": _schema(
        "contact_id bigint, client_id bigint, phone string, email string, "
        "viber_id string, push_token string, preferred_channel string, "
        "is_verified boolean, updated_at timestamp"
    ),
    "client_segments": _schema(
        "segment_id bigint, client_id bigint, segment_name string, "
        "segment_score double, income_group string, risk_level string, "
        "updated_at timestamp"
    ),
    "products": _schema(
        "product_id bigint, product_name string, product_type string, "
        "product_category string, is_active boolean, created_at timestamp"
    ),
    "offers": _schema(
        "offer_id bigint, product_id bigint, offer_name string, "
        "offer_description string, interest_rate double, limit_amount double, "
        "min_income double, is_active boolean"
    ),
    "campaigns": _schema(
        "campaign_id bigint, campaign_name string, campaign_type string, "
        "start_date date, end_date date, status string, created_at timestamp"
    ),
    "client_products": _schema(
        "client_product_id bigint, client_id bigint, product_id bigint, "
        "open_date date, close_date date, status string, balance double, "
        "credit_limit double, last_activity_date date"
    ),
    "account_transactions": _schema(
        "transaction_id bigint, client_product_id bigint, transaction_date timestamp, "
        "transaction_type string, merchant_category string, amount double, "
        "currency string, city string, status string"
    ),
    "app_clickstream": _schema(
        "app_event_id bigint, client_id bigint, event_time timestamp, "
        "screen_name string, action_name string, product_id bigint, "
        "session_id string, device_type string"
    ),
    "client_offers": _schema(
        "client_offer_id bigint, client_id bigint, offer_id bigint, "
        "campaign_id bigint, assigned_date date, score double, "
        "offer_status string, channel string, sent_at timestamp, valid_until date"
    ),
    "mailing_events": _schema(
        "event_id bigint, client_offer_id bigint, event_type string, "
        "event_time timestamp, delivery_status_id bigint, error_code string, "
        "error_message string"
    ),
    "etl_task_metrics": _schema(
        RUN_METRIC_COLUMNS + ", source_file string, line_no int"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Small tables that people keep by hand to plan campaigns and batches. Loads
# and row counts cover the tables above only.
SOURCE_SCHEMAS |= {
    "campaign_offers": _schema(
        "campaign_offer_id bigint, campaign_id bigint, offer_id bigint, "
        "priority int, created_at timestamp"
    ),
    "task_profiles": _schema(
        "task_id string, data_volume double, transformation_complexity double, "
        "sequential_time_sec double, parallelizable_fraction double"
    ),
}

# Typed run-metrics table: the raw log's columns with a parsed execution date.
RUN_METRICS_SCHEMA: T.StructType = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType() if f.name == "execution_date" else f.dataType, True)
        for f in _schema(RUN_METRIC_COLUMNS).fields
    ]
)


def parse_schema(spec: str) -> T.StructType:
    """Build a nullable ``StructType`` from ``"name type, ..."`` text."""
    return _schema(spec)
