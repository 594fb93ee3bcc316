"""Reference SQL (DuckDB dialect) stating what the cleaning queries return.

Each constant is a complete query over a view ``card_txns``; the test suite runs
it and compares its rows with the Spark job's. It is the plain single-key
window formulation, so it also checks the bucketed plan the jobs use.
"""

# Parsed event time, normalised repeat key and the gap of every record.
GAPS_CTE = r"""
with parsed as (
  select *,
    case when regexp_full_match(transactionDateTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         then try_strptime(transactionDateTime, '%Y-%m-%dT%H:%M:%S') end as t,
    case when trim(merchantName) <> '' then merchantName end as mkey
  from card_txns
),
flagged as (
  select *,
    (transactionDateTime is not null and trim(transactionDateTime) <> '' and t is null) as malformed,
    (accountNumber is not null and mkey is not null and transactionAmount is not null) as in_group
  from parsed
),
gaps as (
  select *,
    case when not in_group or t is null then 0
         else coalesce(cast(epoch(t) - epoch(lag(t) over (
                partition by accountNumber, mkey, transactionAmount
                order by t asc nulls last, txnId asc)) as bigint), 0)
    end as gap
  from flagged where not malformed
),
fated as (
  select *,
    case when transactionType is not distinct from 'REVERSAL' then 'reversal'
         when gap = 0 or gap > 180 then 'kept'
         else 'multi_swipe' end as fate
  from gaps
),
all_fated as (
  select txnId, accountNumber, mkey, transactionAmount, transactionType, transactionDateTime, t, gap, fate
  from fated
  union all
  select txnId, accountNumber, mkey, transactionAmount, transactionType, transactionDateTime, t,
         null as gap, 'malformed_time' as fate
  from flagged where malformed
)
"""

RAW_COLUMN_LIST = (
    "txnId, accountNumber, customerId, creditLimit, availableMoney, t as transactionDateTime, "
    "transactionAmount, merchantName, acqCountry, merchantCountryCode, posEntryMode, posConditionCode, "
    "merchantCategoryCode, currentExpDate, accountOpenDate, dateOfLastAddressChange, cardCVV, enteredCVV, "
    "cardLast4Digits, transactionType, echoBuffer, currentBalance, merchantCity, merchantState, merchantZip, "
    "cardPresent, posOnPremises, recurringAuthInd, expirationDateKeyInFrame, isFraud"
)

CLEANED_TRANSACTIONS_SQL = GAPS_CTE + f"select {RAW_COLUMN_LIST} from fated where fate = 'kept'"

SWIPE_GAP_SECONDS_SQL = GAPS_CTE + "select txnId, gap as multiSwipeDiffSeconds from gaps"

RECURRENCE_COUNTS_SQL = r"""
select accountNumber, merchantName, transactionAmount, count(*) as merchantRecurrenceCount
from card_txns
where accountNumber is not null and trim(merchantName) <> '' and transactionAmount is not null
group by all
"""

ANNOTATED_RECURRENCE_SQL = GAPS_CTE + r"""
, counted as (
  select *, case when in_group then count(*) over (partition by accountNumber, mkey, transactionAmount) end as cnt
  from gaps
)
select txnId, cnt as merchantRecurrenceCount, gap as multiSwipeDiffSeconds,
       case when cnt > 1 then gap end as merchantRecurrenceDiffSeconds
from counted
"""

NEAR_REPEATS_SQL = GAPS_CTE + r"""
select txnId, accountNumber, merchantName, transactionAmount, t as transactionDateTime, transactionType,
       gap as multiSwipeDiffSeconds
from gaps where gap > 0 and gap < 1800
"""

CLEANING_REJECTS_SQL = GAPS_CTE + r"""
select txnId, fate as reason, gap as multiSwipeDiffSeconds, transactionDateTime
from all_fated where fate <> 'kept'
"""

CLEAN_SHAPE_REPORT_SQL = GAPS_CTE + r"""
select count(*) as input_rows, 30 as input_columns,
  cast(count_if(fate = 'malformed_time') as bigint) as malformed_rows,
  cast(count_if(fate = 'reversal') as bigint) as reversal_rows,
  cast(count_if(fate = 'multi_swipe') as bigint) as multi_swipe_rows,
  cast(count_if(fate = 'kept') as bigint) as output_rows, 30 as output_columns
from all_fated
"""

_FATE_COUNTS = r"""
  count(*) as input_rows,
  cast(count_if(fate = 'malformed_time') as bigint) as malformed_rows,
  cast(count_if(fate = 'reversal') as bigint) as reversal_rows,
  cast(count_if(fate = 'multi_swipe') as bigint) as multi_swipe_rows,
  cast(count_if(fate = 'kept') as bigint) as kept_rows
"""

CLEANING_BY_ACCOUNT_SQL = GAPS_CTE + f"select accountNumber, {_FATE_COUNTS} from all_fated group by accountNumber"

CLEANING_BY_MERCHANT_SQL = GAPS_CTE + f"select mkey as merchantName, {_FATE_COUNTS} from all_fated group by mkey"

DAILY_CLEANING_SUMMARY_SQL = GAPS_CTE + f"""
select cast(t as date) as day, {_FATE_COUNTS},
  coalesce(sum(case when fate = 'kept' then transactionAmount end), 0.0) as kept_amount
from all_fated group by cast(t as date)
"""

SORTED_TRANSACTIONS_SQL = GAPS_CTE + r"""
select row_number() over (order by accountNumber asc nulls last, mkey asc nulls last,
       transactionAmount asc nulls last, t asc nulls last, txnId asc nulls last) as position, txnId
from flagged
"""

MULTI_SWIPE_CHAINS_SQL = GAPS_CTE + r"""
, marked as (
  select *, case when gap = 0 or gap > 180 then 1 else 0 end as is_start
  from gaps where in_group and t is not null
),
numbered as (
  select *, sum(is_start) over (partition by accountNumber, mkey, transactionAmount
                                order by t, txnId rows between unbounded preceding and current row) as chain_no
  from marked
),
chains as (
  select accountNumber, mkey, transactionAmount, chain_no,
    arg_min(txnId, t) filter (where is_start = 1) as first_txn_id,
    min(t) as first_time, count(*) as n_rows, max(t) as last_time
  from numbered group by all
)
select accountNumber, mkey as merchantName, transactionAmount, first_txn_id, first_time, n_rows, last_time,
       cast(epoch(last_time) - epoch(first_time) as bigint) as span_seconds
from chains where n_rows > 1
"""

MULTI_SWIPE_ALERTS_SQL = GAPS_CTE + r"""
select txnId, accountNumber, merchantName, transactionAmount, t as transactionDateTime, gap as multiSwipeDiffSeconds
from fated where fate = 'multi_swipe'
"""
