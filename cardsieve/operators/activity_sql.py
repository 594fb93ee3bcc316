"""Reference SQL (DuckDB) for what was known about accounts and merchants before each record."""

from cardsieve.operators.cleaning_sql import CLEANED_TRANSACTIONS_SQL

_RECORDS = f"""
records as (
  select distinct on (txnId) txnId, accountNumber, merchantName, transactionDateTime as t, transactionAmount as amount, isFraud
  from ({CLEANED_TRANSACTIONS_SQL}) as cleaned
)"""


def _past(seconds: int) -> str:
    of = "from records p where p.accountNumber = r.accountNumber and p.t < r.t and p.t >= r.t - interval {0} second".format(seconds)
    return (
        f"case when r.t is not null then (select count(*) {of}) end, "
        f"case when r.t is not null then (select coalesce(sum(p.amount), 0) {of}) end"
    )


ACCOUNT_ACTIVITY_BEFORE_SQL = f"""
with {_RECORDS}
select txnId, accountNumber, n_1h, amount_1h, n_24h, amount_24h, n_7d, amount_7d from (
  select r.txnId, r.accountNumber, {_past(3600)}, {_past(86400)}, {_past(604800)} from records r
) as found(txnId, accountNumber, n_1h, amount_1h, n_24h, amount_24h, n_7d, amount_7d)
"""

MERCHANT_FRAUD_KNOWN_SQL = f"""
with {_RECORDS},
named as (select * from records where t is not null and trim(merchantName, ' \t\n\r\x0b\x0c') <> ''),
counted as (
  select r.txnId, count(p.txnId) as n, count(p.txnId) filter (where p.isFraud) as n_fraud
  from named r left join named p on p.merchantName = r.merchantName and p.t <= r.t - interval 2592000 second
  group by r.txnId
)
select r.txnId, r.merchantName, c.n as n_known, c.n_fraud as n_known_fraud,
       case when c.n > 0 then c.n_fraud / c.n end as known_fraud_rate
from records r left join counted c using (txnId)
"""

COMMON_PURCHASE_POINTS_SQL = f"""
with {_RECORDS},
named as (select * from records where t is not null and trim(merchantName, ' \t\n\r\x0b\x0c') <> ''),
customers as (
  select p.merchantName, p.accountNumber, bool_or(f.txnId is not null) as hit
  from named p left join named f
    on f.accountNumber = p.accountNumber and f.isFraud and f.merchantName <> p.merchantName
    and f.t > p.t and f.t <= p.t + interval 2592000 second
  where not p.isFraud
  group by p.merchantName, p.accountNumber
)
select merchantName, count(*) as n_customers, count(*) filter (where hit) as n_hit, n_hit / n_customers as hit_share
from customers group by merchantName
"""
