"""Reference SQL (DuckDB dialect): what a CSV round trip of ``card_txns`` gives back."""

_NA = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'nan')"


def _text(c: str) -> str:
    return f"case when {c} in {_NA} then null else {c} end as {c}"


def _int(c: str) -> str:
    return f"try_cast(case when {c} in {_NA} then null else {c} end as int) as {c}"


CSV_ROUND_TRIP_SQL = (
    "select txnId, accountNumber, customerId, creditLimit, availableMoney, "
    + ", ".join(
        [
            _text("transactionDateTime"),
            "transactionAmount",
            _text("merchantName"),
            _text("acqCountry"),
            _text("merchantCountryCode"),
            _int("posEntryMode"),
            _int("posConditionCode"),
            _text("merchantCategoryCode"),
            _text("currentExpDate"),
            _text("accountOpenDate"),
            _text("dateOfLastAddressChange"),
            _int("cardCVV"),
            _int("enteredCVV"),
            _int("cardLast4Digits"),
            _text("transactionType"),
            _text("echoBuffer"),
            "currentBalance",
            _text("merchantCity"),
            _text("merchantState"),
            _text("merchantZip"),
            "cardPresent",
            _text("posOnPremises"),
            _text("recurringAuthInd"),
            "expirationDateKeyInFrame",
            "isFraud",
        ]
    )
    + " from card_txns"
)
