"""Declared schemas of the planning tables.

Money is decimal(19,4), shares decimal(8,6), weights decimal(5,4), rates
decimal(18,10); ids are bigint; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = "decimal(19,4)"
SHARE = "decimal(8,6)"
WEIGHT = "decimal(5,4)"
FACTOR = "decimal(18,10)"

_DDL = {
    "fiscal_period": """
        fiscal_period_id BIGINT, fiscal_year INT, fiscal_quarter INT, fiscal_month INT, period_name STRING,
        period_start_date DATE, period_end_date DATE, is_closed BOOLEAN, closed_by_user_id BIGINT,
        closed_date_time TIMESTAMP_NTZ, is_adjustment_period BOOLEAN, working_days INT,
        created_date_time TIMESTAMP_NTZ, modified_date_time TIMESTAMP_NTZ, row_version_stamp BIGINT""",
    "gl_account": """
        gl_account_id BIGINT, account_number STRING, account_name STRING, account_type STRING,
        account_sub_type STRING, parent_account_id BIGINT, account_level INT, is_postable BOOLEAN,
        is_budgetable BOOLEAN, is_statistical BOOLEAN, normal_balance STRING, currency_code STRING,
        consolidation_account_id BIGINT, intercompany_flag BOOLEAN, is_active BOOLEAN,
        created_date_time TIMESTAMP_NTZ, modified_date_time TIMESTAMP_NTZ, tax_code STRING,
        statutory_account_code STRING, ifrs_account_code STRING""",
    "cost_center": """
        cost_center_id BIGINT, cost_center_code STRING, cost_center_name STRING, parent_cost_center_id BIGINT,
        hierarchy_path STRING, hierarchy_level INT, manager_employee_id BIGINT, department_code STRING,
        is_active BOOLEAN, effective_from_date DATE, effective_to_date DATE, allocation_weight DECIMAL(5,4),
        valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ""",
    "budget_header": """
        budget_header_id BIGINT, budget_code STRING, budget_name STRING, budget_type STRING, scenario_type STRING,
        fiscal_year INT, start_period_id BIGINT, end_period_id BIGINT, base_budget_header_id BIGINT,
        status_code STRING, submitted_by_user_id BIGINT, submitted_date_time TIMESTAMP_NTZ,
        approved_by_user_id BIGINT, approved_date_time TIMESTAMP_NTZ, locked_date_time TIMESTAMP_NTZ,
        version_number INT, notes STRING, extended_properties STRING, created_date_time TIMESTAMP_NTZ,
        modified_date_time TIMESTAMP_NTZ""",
    "budget_line_item": """
        budget_line_item_id BIGINT, budget_header_id BIGINT, gl_account_id BIGINT, cost_center_id BIGINT,
        fiscal_period_id BIGINT, original_amount DECIMAL(19,4), adjusted_amount DECIMAL(19,4),
        local_currency_amount DECIMAL(19,4), reporting_currency_amount DECIMAL(19,4),
        statistical_quantity DECIMAL(18,6), unit_of_measure STRING, spread_method_code STRING,
        seasonality_factor DECIMAL(8,6), source_system STRING, source_reference STRING, import_batch_id STRING,
        is_allocated BOOLEAN, allocation_source_line_id BIGINT, allocation_percentage DECIMAL(8,6),
        last_modified_by_user_id BIGINT, last_modified_date_time TIMESTAMP_NTZ""",
    "import_batch": """
        batch_id STRING, target_budget_header_id BIGINT, source_path STRING, received_date_time TIMESTAMP_NTZ,
        validation_mode STRING, duplicate_handling STRING, submitted_by_user_id BIGINT""",
    "budget_import": """
        batch_id STRING, line_no BIGINT, account_number STRING, cost_center_code STRING, fiscal_year STRING,
        fiscal_month STRING, original_amount STRING, adjusted_amount STRING, spread_method_code STRING,
        notes STRING""",
    "allocation_rule": """
        allocation_rule_id BIGINT, rule_code STRING, rule_name STRING, rule_description STRING, rule_type STRING,
        allocation_method STRING, source_cost_center_id BIGINT, source_cost_center_pattern STRING,
        source_account_pattern STRING, target_specification STRING, allocation_basis STRING,
        allocation_percentage DECIMAL(8,6), rounding_method STRING, rounding_precision INT,
        minimum_amount DECIMAL(19,4), execution_sequence INT, depends_on_rule_id BIGINT,
        effective_from_date DATE, effective_to_date DATE, is_active BOOLEAN, created_by_user_id BIGINT,
        created_date_time TIMESTAMP_NTZ, modified_by_user_id BIGINT, modified_date_time TIMESTAMP_NTZ""",
    "consolidation_journal": """
        journal_id BIGINT, journal_number STRING, journal_type STRING, budget_header_id BIGINT,
        fiscal_period_id BIGINT, posting_date DATE, description STRING, status_code STRING,
        source_entity_code STRING, target_entity_code STRING, is_auto_reverse BOOLEAN, reversal_period_id BIGINT,
        reversed_from_journal_id BIGINT, is_reversed BOOLEAN, total_debits DECIMAL(19,4),
        total_credits DECIMAL(19,4), prepared_by_user_id BIGINT, prepared_date_time TIMESTAMP_NTZ,
        reviewed_by_user_id BIGINT, reviewed_date_time TIMESTAMP_NTZ, approved_by_user_id BIGINT,
        approved_date_time TIMESTAMP_NTZ, posted_by_user_id BIGINT, posted_date_time TIMESTAMP_NTZ,
        attachment_path STRING, attachment_metadata STRING""",
    "consolidation_journal_line": """
        journal_line_id BIGINT, journal_id BIGINT, line_number INT, gl_account_id BIGINT, cost_center_id BIGINT,
        debit_amount DECIMAL(19,4), credit_amount DECIMAL(19,4), local_currency_code STRING,
        local_currency_amount DECIMAL(19,4), exchange_rate DECIMAL(18,10), description STRING,
        reference_number STRING, partner_entity_code STRING, partner_account_id BIGINT,
        statistical_quantity DECIMAL(18,6), statistical_uom STRING, allocation_rule_id BIGINT,
        created_date_time TIMESTAMP_NTZ""",
}
_DDL["cost_center_history"] = _DDL["cost_center"]

_SIMPLE = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _type(text: str):
    if text.startswith("DECIMAL("):
        p, s = text[len("DECIMAL(") : -1].split(",")
        return DecimalType(int(p), int(s))
    return _SIMPLE[text]


def _schema(ddl: str) -> StructType:
    fields = []
    for part in ddl.replace("\n", " ").split(", "):
        name, dtype = part.split()
        fields.append(StructField(name, _type(dtype), True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _schema(" ".join(ddl.split())) for name, ddl in _DDL.items()}

# Tables whose size is fixed by the chart of accounts and the calendar; safe to broadcast.
FIXED_TABLES = ("fiscal_period", "gl_account")

PLANNING_TABLES = (
    "fiscal_period",
    "gl_account",
    "cost_center",
    "cost_center_history",
    "budget_header",
    "budget_line_item",
    "import_batch",
    "budget_import",
    "allocation_rule",
    "consolidation_journal",
    "consolidation_journal_line",
)
