"""Explicit schemas for all input tables. Readers never use schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "leads": _build_schema(
        lead_id=StringType,
        last_contact_date=DateType,
        n_contacts_total=LongType,
        total_premium_brl=DoubleType,
        converted=IntegerType,
    ),
    "lead_events": _build_schema(
        lead_id=StringType,
        event_date=DateType,
        event_type=StringType,
        channel=StringType,
        loaded_at=TimestampNTZType,
    ),
    "lead_products": _build_schema(
        lead_id=StringType, product_code=StringType, is_active=IntegerType
    ),
    "lead_crm": _build_schema(
        lead_id=StringType,
        broker_segment=StringType,
        lead_source=StringType,
        uf=StringType,
        customer_age=LongType,
        customer_income_band=StringType,
        campaign_id=StringType,
    ),
    "dim_leads": _build_schema(
        lead_id=StringType,
        customer_id=LongType,
        status=StringType,
        partition_date=DateType,
        broker_id=StringType,
        product_target=StringType,
        assigned_to=StringType,
    ),
    "dim_customers": _build_schema(
        customer_id=LongType,
        cpf_cnpj=StringType,
        customer_name=StringType,
        uf=StringType,
        customer_segment=StringType,
    ),
    "raw_predictions": _build_schema(prediction=StringType),
    "lead_arguments": _build_schema(
        lead_id=StringType,
        argument_code=StringType,
        relevance_score=DoubleType,
        argument_date=DateType,
    ),
    "lead_csv_lines": _build_schema(
        line_id=LongType, file_name=StringType, line_text=StringType
    ),
    "lead_calls": _build_schema(
        call_id=LongType,
        lead_id=StringType,
        called_at=TimestampNTZType,
        outcome=StringType,
    ),
}

# Scoring does not need the label, and only incremental jobs need the event load timestamp.
OPTIONAL_COLUMNS = frozenset({"converted", "loaded_at"})
