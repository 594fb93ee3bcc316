"""Column names, declared types and value conventions of the card feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 columns of a raw card authorisation record, in feed order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("txnId", T.LongType()),
    ("accountNumber", T.LongType()),
    ("customerId", T.LongType()),
    ("creditLimit", T.DoubleType()),
    ("availableMoney", T.DoubleType()),
    ("transactionDateTime", T.StringType()),
    ("transactionAmount", T.DoubleType()),
    ("merchantName", T.StringType()),
    ("acqCountry", T.StringType()),
    ("merchantCountryCode", T.StringType()),
    ("posEntryMode", T.StringType()),
    ("posConditionCode", T.StringType()),
    ("merchantCategoryCode", T.StringType()),
    ("currentExpDate", T.StringType()),
    ("accountOpenDate", T.StringType()),
    ("dateOfLastAddressChange", T.StringType()),
    ("cardCVV", T.StringType()),
    ("enteredCVV", T.StringType()),
    ("cardLast4Digits", T.StringType()),
    ("transactionType", T.StringType()),
    ("echoBuffer", T.StringType()),
    ("currentBalance", T.DoubleType()),
    ("merchantCity", T.StringType()),
    ("merchantState", T.StringType()),
    ("merchantZip", T.StringType()),
    ("cardPresent", T.BooleanType()),
    ("posOnPremises", T.StringType()),
    ("recurringAuthInd", T.StringType()),
    ("expirationDateKeyInFrame", T.BooleanType()),
    ("isFraud", T.BooleanType()),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Columns that a CSV round trip turns from digit text into integers.
INTEGER_TEXT_COLUMNS = ["posEntryMode", "posConditionCode", "cardCVV", "enteredCVV", "cardLast4Digits"]

# Typed raw table: the schema of a raw table read back from a CSV cache.
TYPED_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.IntegerType() if n in INTEGER_TEXT_COLUMNS else t) for n, t in RAW_FIELDS
]
TYPED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TYPED_FIELDS])

# Text tokens that pandas-style readers treat as missing values.
NA_TOKENS = ["NA", "N/A", "NULL", "null", "None", "nan"]
# The wider set accepted when reading a CSV cache.
CSV_NA_TOKENS = ["NA", "N/A", "NULL", "null", "None", "nan", "NaN", "#N/A"]

TXN_ID = "txnId"
EVENT_TIME = "transactionDateTime"
LABEL = "isFraud"
# The repeat key: records with the same account, merchant and amount.
REPEAT_KEY = ("accountNumber", "merchantName", "transactionAmount")
REVERSAL = "REVERSAL"
# Gaps above 0 and up to this many seconds mark a multi-swipe.
MULTI_SWIPE_SECONDS = 180
# Gaps below this many seconds count as a near repeat.
NEAR_REPEAT_SECONDS = 1800
# Columns whose values identify the account holder and must not reach the model.
LEAKAGE_COLUMNS = ["accountNumber", "customerId", "cardLast4Digits"]
# Columns kept in the feature table but left out of the model matrix.
MODEL_EXCLUDED_COLUMNS = [
    "transactionDateTime",
    "merchantName",
    "merchantCategoryCode",
    "currentExpDate",
    "accountOpenDate",
    "dateOfLastAddressChange",
]
