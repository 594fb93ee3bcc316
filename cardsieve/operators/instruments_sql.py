"""Reference SQL (DuckDB dialect) for the instrument screens over a view ``card_txns``."""

from cardsieve.operators.cleaning_sql import GAPS_CTE

_IDS = GAPS_CTE + r"""
, cleaned as (select * from fated where fate = 'kept'),
ids as (
  select txnId, accountNumber, t,
    coalesce(cast(try_cast(case when trim(cardLast4Digits) <> '' then cardLast4Digits end as bigint) as varchar), 'nan')
    || ':' || coalesce(cast(try_cast(case when trim(cardCVV) <> '' then cardCVV end as bigint) as varchar), 'nan')
    || ':' || (case when trim(currentExpDate) <> '' then currentExpDate end) as pid
  from cleaned
)
"""

INSTRUMENT_IDS_SQL = _IDS + "select txnId, accountNumber, pid as paymentInstrumentId from ids"

ACCOUNTS_PER_INSTRUMENT_SQL = _IDS + r"""
select pid as paymentInstrumentId, count(distinct accountNumber) as n_accounts,
       count(distinct accountNumber) > 1 as is_shared
from ids where pid is not null group by pid
"""

SHARED_INSTRUMENT_ACCOUNTS_SQL = _IDS + r"""
, shared as (select pid from ids where pid is not null group by pid having count(distinct accountNumber) > 1)
select pid as paymentInstrumentId, accountNumber, count(*) as n_txns, min(t) as first_time, max(t) as last_time
from ids where pid in (select pid from shared) group by pid, accountNumber
"""

MALFORMED_VALUES_SQL = r"""
with checks as (
  select txnId, 'transactionDateTime' as column_name, transactionDateTime as raw_value,
    regexp_full_match(transactionDateTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
      and try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') is not null as ok from card_txns
  union all select txnId, 'accountOpenDate', accountOpenDate,
    regexp_full_match(accountOpenDate, '\d{4}-\d{2}-\d{2}') and try_strptime(accountOpenDate, '%Y-%m-%d') is not null
    from card_txns
  union all select txnId, 'dateOfLastAddressChange', dateOfLastAddressChange,
    regexp_full_match(dateOfLastAddressChange, '\d{4}-\d{2}-\d{2}')
      and try_strptime(dateOfLastAddressChange, '%Y-%m-%d') is not null from card_txns
  union all select txnId, 'currentExpDate', currentExpDate,
    regexp_full_match(currentExpDate, '\d{1,2}/\d{4}')
      and cast(split_part(currentExpDate, '/', 1) as int) between 1 and 12 from card_txns
  union all select txnId, 'cardCVV', cardCVV, regexp_full_match(cardCVV, '\d{3}') from card_txns
  union all select txnId, 'enteredCVV', enteredCVV, regexp_full_match(enteredCVV, '\d{3}') from card_txns
  union all select txnId, 'cardLast4Digits', cardLast4Digits, regexp_full_match(cardLast4Digits, '\d{4}') from card_txns
)
select txnId, column_name, raw_value from checks
where raw_value is not null and trim(raw_value) <> '' and not coalesce(ok, false)
"""
