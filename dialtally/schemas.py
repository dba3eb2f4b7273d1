"""Explicit schemas for the input tables. Unused columns are omitted and never read."""

MONEY_TYPE = "DECIMAL(20,6)"

TABLE_SCHEMAS = {
    "call_sessions": """
        session_id BIGINT, tenant STRING, execution_id STRING, created_at TIMESTAMP,
        call_info STRUCT<
            StartTime: STRING, Duration: STRING, AnswerTime: STRING, CallStatus: STRING>,
        model_data STRUCT<disposition_code: STRING, language_detected: STRING>,
        user_info STRUCT<row: STRUCT<
            STATE: STRING, REGION: STRING, CAMPAIGN_NAME: STRING, CAMPAIGN_FLAG: STRING>>""",
    "session_feed": "message_id BIGINT, tenant STRING, payload STRING",
    "executions": "execution_id STRING, tenant STRING, created_at TIMESTAMP, polled_at TIMESTAMP",
    "call_billing": f"""
        doc_id BIGINT, tenant STRING, year INT, month INT, day INT,
        stats STRUCT<total_calls: BIGINT, total_cost: {MONEY_TYPE}, total_duration_seconds: BIGINT>""",
    "sms_billing": f"""
        doc_id BIGINT, tenant STRING, year INT, month INT, day INT,
        summary STRUCT<total_sms_count: BIGINT, total_sms_units: BIGINT>,
        total_cost {MONEY_TYPE}, total_production_cost {MONEY_TYPE}""",
    "tenants": """
        tenant STRING, display_name STRING, report_order BIGINT,
        included BOOLEAN, excluded BOOLEAN""",
    "billing_floors": f"""
        tenant STRING, period_name STRING, calls BIGINT, cost {MONEY_TYPE}, duration_sec BIGINT""",
    "vocabulary": "kind STRING, term STRING, canonical STRING",
    "stored_rollup": """
        tenant STRING, state STRING, use_case STRING, language STRING, region STRING,
        date_label STRING, hour_label STRING, total STRING, connected STRING, duration_sec STRING,
        positive STRING, negative STRING, other STRING, disposed STRING, listen STRING""",
    "stored_ledger": "tenant STRING, ledger_json STRING",
    "call_checkpoints": "tenant STRING, last_time TIMESTAMP, done_ids ARRAY<STRING>",
    "billing_checkpoints": """
        tenant STRING, last_run TIMESTAMP, call_days_cached BIGINT, sms_days_cached BIGINT,
        call_last_date DATE, sms_last_date DATE""",
}

# Columns of the cumulative rollup CSV and their header names, in file order.
ROLLUP_CSV_HEADER = {
    "tenant": "Company name",
    "state": "State",
    "use_case": "Use case wise",
    "language": "Language",
    "region": "Region",
    "date_label": "Date",
    "hour_label": "Hour",
    "total": "Total_calls",
    "connected": "Connected_calls",
    "connected_rate": "Connected rate",
    "duration_sec": "Total_duration_seconds",
    "duration_min": "Total_duration_minutes",
    "duration_hours": "Total_duration_hours",
    "positive": "Positive disposition",
    "negative": "Negative disposition",
    "other": "Other disposition",
    "disposed": "Disposed calls",
    "success_rate": "Success rate",
    "efficiency_rate": "Efficiency rate",
    "listen": "Listen Count",
    "listen_rate": "Listen rate",
}
