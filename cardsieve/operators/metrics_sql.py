"""Reference SQL (DuckDB dialect) for the amount-baseline metrics over a view ``card_txns``."""

from cardsieve.operators.cleaning_sql import GAPS_CTE

_CLEANED = GAPS_CTE + ", cleaned as (select * from fated where fate = 'kept')\n"

AMOUNT_RULE_CONFUSION_SQL = _CLEANED + r"""
select cast(count_if(not isFraud and not coalesce(transactionAmount > 150, false)) as bigint) as tn,
       cast(count_if(not isFraud and coalesce(transactionAmount > 150, false)) as bigint) as fp,
       cast(count_if(isFraud and not coalesce(transactionAmount > 150, false)) as bigint) as fn,
       cast(count_if(isFraud and coalesce(transactionAmount > 150, false)) as bigint) as tp
from cleaned
"""

_CURVE = _CLEANED + r"""
, by_score as (
  select transactionAmount as s, count_if(isFraud) as pos, count_if(not isFraud) as neg
  from cleaned where transactionAmount is not null group by 1
),
cum as (
  select s, sum(pos) over (order by s desc) as tp, sum(neg) over (order by s desc) as fp,
         sum(neg) over (order by s asc rows between unbounded preceding and 1 preceding) as below_neg, pos, neg
  from by_score
),
totals as (select sum(pos) as P, sum(neg) as N from by_score)
"""

AMOUNT_PR_CURVE_SQL = _CURVE + r"""
select s as threshold, cast(tp as bigint) as tp, cast(fp as bigint) as fp, tp / (tp + fp) as precision,
       case when P > 0 then tp / P end as recall
from cum, totals
union all
select null, 0, 0, 1.0, 0.0
"""

AMOUNT_ROC_AUC_SQL = _CURVE + r"""
select case when P > 0 and N > 0 then sum(pos * (coalesce(below_neg, 0) + 0.5 * neg)) / (P * N) end as roc_auc
from cum, totals group by P, N
"""

AMOUNT_PR_AUC_SQL = _CURVE + r"""
, pts as (
  select case when P > 0 then tp / P end as r, tp / (tp + fp) as p from cum, totals
  union all select 0.0, 1.0
),
ordered as (select r, p, lag(r) over (order by r, p) as r0, lag(p) over (order by r, p) as p0 from pts)
select case when (select P from totals) > 0 and (select N from totals) > 0
            then sum((r - r0) * (p + p0) / 2) end as pr_auc
from ordered
"""
