"""Column sets and schemas of the statement, transaction and ledger tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Statement columns in the order the CSV exports print them.
BANK_COLUMNS = ["Date", "Description", "Withdrawals", "Deposits", "Balance"]
CARD_COLUMNS = ["Date", "Category", "Merchant", "Amount"]
BANK_MONEY = ["Withdrawals", "Deposits", "Balance"]

# Lineage carried by every statement row: export file, line, account, holder.
LINEAGE = ["file_id", "line_no", "account_id", "owner_id"]

TRANSACTION_COLUMNS = ["Date", "Description", "Amount", "Type", "Category"]
LEDGER_COLUMNS = ["Date", "Description", "Amount", "Type", "Category", "Year", "Month", "is_gap"]
REPORT_COLUMNS = [
    "Year", "Month", "Transaction_Count", "Total_Income", "Total_Spending", "Net_Cash_Flow",
]

# Transaction type spellings (the plural "deposits" is deliberate).
WITHDRAW = "withdraw"
DEPOSITS = "deposits"
CREDIT = "credit"
NONE_TEXT = "None"
NO_TRANSACTION = "No Transaction"
DEBIT_CARD = "Debit_Card"


def all_text(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Statement CSV files are read with every column as text; types come from
# explicit parsing, never from inference.
RAW_BANK_SCHEMA = all_text(BANK_COLUMNS)
RAW_CARD_SCHEMA = all_text(CARD_COLUMNS)

LINEAGE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("account_id", T.LongType(), True),
    T.StructField("owner_id", T.LongType(), True),
])

BANK_EXPORT_SCHEMA = T.StructType(LINEAGE_SCHEMA.fields + RAW_BANK_SCHEMA.fields)
CARD_EXPORT_SCHEMA = T.StructType(LINEAGE_SCHEMA.fields + RAW_CARD_SCHEMA.fields)

# A stored ledger read back as text: the header row of a written ledger.
LEDGER_TEXT_SCHEMA = T.StructType([
    T.StructField("owner_id", T.LongType(), True),
    T.StructField("Date", T.StringType(), True),
    T.StructField("Description", T.StringType(), True),
    T.StructField("Amount", T.StringType(), True),
    T.StructField("Type", T.StringType(), True),
    T.StructField("Category", T.StringType(), True),
    T.StructField("Year", T.IntegerType(), True),
    T.StructField("Month", T.IntegerType(), True),
])

# The landed tables as they are stored.  Reading with a declared schema pins
# the input contract and spares a schema-inference job per read.
_LINEAGE_DDL = "file_id bigint, line_no int, account_id bigint, owner_id bigint, exported_at timestamp_ntz"
LANDED_SCHEMAS = {
    "accounts": ("account_id bigint, owner_id bigint, layout string, kind string, account_name string, "
                 "withdrawal_sign string, fill_blank_amounts boolean, opened_on date"),
    "bank_rows": (f"{_LINEAGE_DDL}, Date string, Description string, Withdrawals string, Deposits string, "
                  "Balance string"),
    "card_rows": f"{_LINEAGE_DDL}, Date string, Category string, Merchant string, Amount string",
    "statement_pages": ("page_id bigint, capture_id bigint, account_id bigint, owner_id bigint, account string, "
                        "layout string, page_no int, saved_at timestamp_ntz, html string"),
    "summary_pages": "page_id bigint, owner_id bigint, layout string, saved_at timestamp_ntz, html string",
    "ledger_exports": ("owner_id bigint, Date string, Description string, Amount string, Type string, "
                       "Category string, Year int, Month int"),
    "linked_bank_rows": f"{_LINEAGE_DDL}, Date string, Description string, Withdrawals string, Deposits string, Balance string",
    "linked_card_rows": f"{_LINEAGE_DDL}, Date string, Category string, Merchant string, Amount string",
    "statement_files": "file_id bigint, account_id bigint, owner_id bigint, kind string, exported_at timestamp_ntz, content string",
    "budgets": "budget_id bigint, owner_id bigint, Category string, effective_from date, monthly_amount string",
}
