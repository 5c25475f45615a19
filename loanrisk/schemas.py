"""Column layouts of the origination and servicing records.

Both layouts are positional: delivered text lines carry the fields in exactly
this order, and the Parquet tables keep the same names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Origination (acquisition) record: 25 fields, in delivery order.
ACQUISITION_COLUMNS: list[tuple[str, str]] = [
    ("loan_identifier", "string"),
    ("origination_channel", "string"),
    ("seller_name", "string"),
    ("original_interest_rate", "decimal(14,10)"),
    ("original_upb", "decimal(11,2)"),
    ("original_loan_term", "int"),
    ("origination_date", "string"),
    ("first_payment_date", "string"),
    ("original_loan_to_value", "decimal(14,10)"),
    ("original_combined_loan_to_value", "decimal(14,10)"),
    ("number_of_borrowers", "int"),
    ("original_debt_to_income_ratio", "decimal(14,10)"),
    ("borrower_credit_score_at_origination", "int"),
    ("first_time_home_buyer_indicator", "string"),
    ("loan_purpose", "string"),
    ("property_type", "string"),
    ("number_of_units", "string"),
    ("occupancy_type", "string"),
    ("property_state", "string"),
    ("zip_code", "string"),
    ("primary_mortgage_insurance_percent", "decimal(14,10)"),
    ("product_type", "string"),
    ("co_borrower_credit_score_at_origination", "int"),
    ("mortgage_insurance_type", "int"),
    ("relocation_mortgage_indicator", "string"),
]

# Monthly servicing (performance) record: 31 fields, in delivery order.
PERFORMANCE_COLUMNS: list[tuple[str, str]] = [
    ("loan_identifier", "string"),
    ("monthly_reporting_period", "string"),
    ("servicer_name", "string"),
    ("current_interest_rate", "decimal(14,10)"),
    ("current_actual_upb", "decimal(11,2)"),
    ("loan_age", "int"),
    ("remaining_months_to_legal_maturity", "int"),
    ("adjusted_months_to_maturity", "int"),
    ("maturity_date", "string"),
    ("metropolitan_statistical_area_msa", "string"),
    ("current_loan_delinquency_status", "string"),
    ("modification_flag", "string"),
    ("zero_balance_code", "string"),
    ("zero_balance_effective_date", "string"),
    ("last_paid_installment_date", "string"),
    ("foreclosure_date", "string"),
    ("disposition_date", "string"),
    ("foreclosure_costs", "decimal(27,12)"),
    ("property_preservation_and_repair_costs", "decimal(27,12)"),
    ("asset_recovery_costs", "decimal(27,12)"),
    ("miscellaneous_holding_expenses_and_credits", "decimal(27,12)"),
    ("associated_taxes_for_holding_property", "decimal(27,12)"),
    ("net_sale_proceeds", "decimal(27,12)"),
    ("credit_enhancement_proceeds", "decimal(27,12)"),
    ("repurchase_make_whole_proceeds", "decimal(27,12)"),
    ("other_foreclosure_proceeds", "decimal(27,12)"),
    ("non_interest_bearing_upb", "decimal(11,2)"),
    ("principal_forgiveness_amount", "decimal(11,2)"),
    ("repurchase_make_whole_proceeds_flag", "string"),
    ("foreclosure_principal_write_off_amount", "decimal(11,2)"),
    ("servicing_activity_indicator", "string"),
]

ACQUISITION_NAMES = [name for name, _ in ACQUISITION_COLUMNS]
PERFORMANCE_NAMES = [name for name, _ in PERFORMANCE_COLUMNS]

# Columns of the labelled per-loan training table, in order.
LABELLED_COLUMNS = [
    "label",
    "loan_identifier",
    "channel",
    "seller_name",
    "intrate",
    "loanamt",
    "loan2val",
    "numborrowers",
    "creditscore",
    "property_state",
    "origination_date",
    "fcl_costs",
]

# Columns computed from the outcome; they must never be model inputs.
OUTCOME_COLUMNS = ("label", "fcl_costs")


def spark_type(dtype: str) -> T.DataType:
    """The Spark type for one of the layout's type names."""
    if dtype == "string":
        return T.StringType()
    if dtype == "int":
        return T.IntegerType()
    precision, scale = dtype[len("decimal(") : -1].split(",")
    return T.DecimalType(int(precision), int(scale))


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType for a positional layout."""
    return T.StructType([T.StructField(name, spark_type(dtype), True) for name, dtype in columns])


def ddl(columns: list[tuple[str, str]]) -> str:
    """The layout as a DDL column list, e.g. for CREATE TABLE."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
