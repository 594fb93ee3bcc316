"""Building small raw-record tables for hand-written cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.schema import RAW_COLUMNS, RAW_SCHEMA

_DEFAULTS = {
    "accountNumber": 100000001,
    "customerId": 100000001,
    "creditLimit": 5000.0,
    "availableMoney": 1000.0,
    "transactionAmount": 10.0,
    "merchantName": "m",
    "acqCountry": "US",
    "merchantCountryCode": "US",
    "posEntryMode": "05",
    "posConditionCode": "01",
    "merchantCategoryCode": "fuel",
    "currentExpDate": "06/2027",
    "accountOpenDate": "2015-01-31",
    "dateOfLastAddressChange": "2015-01-31",
    "cardCVV": "012",
    "enteredCVV": "012",
    "cardLast4Digits": "0042",
    "transactionType": "PURCHASE",
    "echoBuffer": "",
    "currentBalance": 100.0,
    "merchantCity": "",
    "merchantState": "",
    "merchantZip": "",
    "cardPresent": True,
    "posOnPremises": "",
    "recurringAuthInd": "",
    "expirationDateKeyInFrame": False,
    "isFraud": False,
}


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw records from partial dicts; unspecified columns take made-up defaults."""
    full = []
    for r in rows:
        d = dict(_DEFAULTS)
        d.update(r)
        full.append(tuple(d.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


def ts(offset: int | None) -> str | None:
    if offset is None:
        return None
    import datetime as dt

    return (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=offset)).strftime("%Y-%m-%dT%H:%M:%S")
