"""Declared schemas of the warehouse and dialer tables.

Times are timestamp_ntz holding UTC; money is decimal(19,4); ids are bigint.
"""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


_S, _L, _I, _T = StringType(), LongType(), IntegerType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "portfolio": _struct(
        ("portfolio_id", _L), ("base_name", _S), ("reporting_name", _S), ("is_pending_deletion", _S),
        ("is_test", _S), ("is_servicing", _S), ("effective_start", _T),
    ),
    "ref_code": _struct(("code_id", _L), ("code_set", _S), ("display_name", _S), ("code_detail", _S)),
    "batch": _struct(
        ("batch_id", _L), ("batch_name", _S), ("portfolio_id", _L), ("created_at", _T), ("effective_start", _T),
    ),
    "account": _struct(
        ("account_id", _L), ("portfolio_id", _L), ("portfolio_name", _S), ("batch_id", _L), ("contact_id", _L),
        ("account_number", _S), ("card_number", _S), ("customer_name", _S), ("seller", _S),
        ("debt_amount", MONEY), ("principal", MONEY), ("outstanding_balance", MONEY),
        ("outstanding_amount", MONEY), ("outstanding_principal", MONEY), ("stage", _S),
        ("written_off_at", _T), ("outsourcing", _I), ("effective_start", _T), ("effective_end", _T),
    ),
    "phone_call": _struct(
        ("call_id", _L), ("account_id", _L), ("created_at", _T), ("owner", _S), ("outcome", _S),
        ("disposition", _S), ("notes", _S), ("effective_start", _T),
    ),
    "payment_plan": _struct(
        ("plan_id", _L), ("account_id", _L), ("created_at", _T), ("installment_count", _I),
        ("single_amount", MONEY), ("regular_amount", MONEY), ("plan_balance", MONEY), ("is_partial", _S),
        ("commission_owner", _S), ("status", _S), ("from_portal", _I), ("from_gateway", _I),
        ("effective_start", _T),
    ),
    "agency_assignment": _struct(
        ("assignment_id", _L), ("account_id", _L), ("agency_name", _S), ("status", _S), ("started_at", _T),
        ("ended_at", _T), ("effective_start", _T), ("effective_end", _T),
    ),
    "payment_transaction": _struct(
        ("transaction_id", _L), ("posted_at", _T), ("paid_at", _T), ("created_at", _T), ("amount", MONEY),
        ("channel", _S), ("method", _S), ("transaction_type", _S), ("remarks", _S), ("effective_start", _T),
    ),
    "payment_allocation": _struct(
        ("allocation_id", _L), ("transaction_id", _L), ("account_id", _L), ("plan_id", _L),
        ("bank_account_id", _L), ("allocated_amount", MONEY), ("created_at", _T), ("effective_start", _T),
    ),
    "dialer_call": _struct(
        ("call_id", _L), ("list_key", _L), ("calling_mode", _I), ("placed_at", _T), ("connected_at", _T),
        ("disconnected_at", _T), ("wrapup_category_id", _L), ("wrapup_code_id", _L), ("campaign", _S),
    ),
    "dial_list": _struct(("list_key", _L), ("list_type", _S), ("portfolio", _S), ("loaded_at", _T)),
    "interaction": _struct(
        ("call_id", _L), ("site_id", _I), ("direction", _I), ("connected_ms", _I),
        ("wrapups", ArrayType(_struct(("wrapup_category", _S), ("wrapup_code", _S)), True)),
    ),
    "contact": _struct(("contact_id", _L), ("city", _S), ("language", _S), ("created_at", _T), ("effective_start", _T)),
    "phone": _struct(
        ("phone_id", _L), ("contact_id", _L), ("phone_number", _S), ("phone_type", _S), ("is_valid", _S),
        ("effective_start", _T),
    ),
    "email": _struct(("email_id", _L), ("contact_id", _L), ("address", _S), ("effective_start", _T)),
    "task": _struct(
        ("task_id", _L), ("account_id", _L), ("subject", _S), ("status", _S), ("owner", _S), ("due_at", _T),
        ("completed_at", _T), ("effective_start", _T),
    ),
}

# Row-count growth: these two are fixed-size dimensions, every other table grows with the business.
FIXED_SIZE_TABLES = ("portfolio", "ref_code")
