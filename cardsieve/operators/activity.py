"""Features that tell what was known about an account or merchant when a record took place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import blank_to_null, epoch_seconds
from cardsieve.operators.history import totals_before
from cardsieve.schema import EVENT_TIME, LABEL, TXN_ID

PERIODS = {"1h": 3_600, "24h": 86_400, "7d": 604_800}
LABEL_DELAY = 30 * 86_400
#: Amounts are added up as exact decimals, since differences of running totals show every rounding.
_AMOUNT = "decimal(20,6)"


def account_activity_before(cleaned: DataFrame, periods: dict[str, int] = PERIODS) -> DataFrame:
    """``txnId, accountNumber`` and, per period, the number and amount of the account's earlier records.

    A record's past goes back a period's seconds, the last one included, and ends
    before the record's own second. Copies of a record count once. A record
    without an event time has nulls and counts for no other.
    """
    amount = F.coalesce("transactionAmount", F.lit(0.0)).cast(_AMOUNT)
    rows = cleaned.dropDuplicates([TXN_ID]).select(TXN_ID, "accountNumber", epoch_seconds(F.col(EVENT_TIME)).alias("at"), F.lit(1).alias("n"), amount.alias("amount"))
    starts = F.explode(F.array(*[F.lit(s) for s in (0, *periods.values())]))
    points = rows.select("accountNumber", "at").distinct().select("accountNumber", "at", starts.alias("back"))
    totals = totals_before(rows, points.withColumn("at", F.col("at") - F.col("back")), "accountNumber", ["n", "amount"])

    def at_start(measure: str, seconds: int):
        return F.max(F.when(F.col("back") == seconds, F.col(measure)))

    past = totals.groupBy("accountNumber", (F.col("at") + F.col("back")).alias("at")).agg(
        *[(at_start("n", 0) - at_start("n", s)).cast("long").alias(f"n_{p}") for p, s in periods.items()],
        *[(at_start("amount", 0) - at_start("amount", s)).cast("double").alias(f"amount_{p}") for p, s in periods.items()],
    )
    columns = [f"{m}_{p}" for p in periods for m in ("n", "amount")]
    return rows.join(past, ["accountNumber", "at"], "left").select(TXN_ID, "accountNumber", *columns)


def merchant_fraud_known(cleaned: DataFrame, delay: int = LABEL_DELAY) -> DataFrame:
    """``txnId, merchantName, n_known, n_known_fraud, known_fraud_rate``: the merchant's record as known at the time.

    Whether a record is fraud becomes known ``delay`` seconds after it, the exact
    second included, so no later label reaches a record's features. Copies of a
    record count once. Records without an event time or merchant have nulls and
    count for no other; the rate is null while nothing is known.
    """
    fraud = F.coalesce(F.col(LABEL).cast("int"), F.lit(0))
    at = F.when(blank_to_null(F.col("merchantName")).isNotNull(), epoch_seconds(F.col(EVENT_TIME)))
    rows = cleaned.dropDuplicates([TXN_ID]).select(TXN_ID, "merchantName", at.alias("at"), F.lit(1).alias("n_known"), fraud.alias("n_known_fraud"))
    known_at = rows.withColumn("at", F.col("at") + delay)
    # One second later, so that labels that become known in the record's own second count.
    asked = rows.select("merchantName", (F.col("at") + 1).alias("at")).distinct()
    totals = totals_before(known_at, asked, "merchantName", ["n_known", "n_known_fraud"])
    found = rows.select(TXN_ID, "merchantName", "at").join(totals.withColumn("at", F.col("at") - 1), ["merchantName", "at"], "left")
    return found.select(
        TXN_ID, "merchantName", "n_known", "n_known_fraud", F.try_divide("n_known_fraud", "n_known").alias("known_fraud_rate")
    )
