"""Reference SQL (DuckDB dialect) for feature and profile queries over a view ``card_txns``."""

from cardsieve.operators.cleaning_sql import GAPS_CTE

_CLEANED = GAPS_CTE + ", cleaned as (select * from fated where fate = 'kept')\n"

CARD_DATES_SQL = _CLEANED + r"""
select txnId,
  case when regexp_full_match(accountOpenDate, '\d{4}-\d{2}-\d{2}')
       then cast(try_strptime(accountOpenDate, '%Y-%m-%d') as date) end as accountOpenDate,
  case when regexp_full_match(dateOfLastAddressChange, '\d{4}-\d{2}-\d{2}')
       then cast(try_strptime(dateOfLastAddressChange, '%Y-%m-%d') as date) end as dateOfLastAddressChange,
  case when regexp_full_match(currentExpDate, '\d{1,2}/\d{4}')
        and cast(split_part(currentExpDate, '/', 1) as int) between 1 and 12
       then make_date(cast(split_part(currentExpDate, '/', 2) as int), cast(split_part(currentExpDate, '/', 1) as int), 1)
  end as currentExpDate
from cleaned
"""

CVV_MATCH_SQL = _CLEANED + r"""
select txnId,
  coalesce(try_cast(case when trim(enteredCVV) <> '' then enteredCVV end as int)
           = try_cast(case when trim(cardCVV) <> '' then cardCVV end as int), false) as enteredCVVMatch
from cleaned
"""

_PARTS = _CLEANED + r"""
, parts as (
  select txnId, cast(day(t) as int) as txn_day_of_month, cast(isodow(t) - 1 as int) as txn_day_of_week,
         cast(month(t) as int) as txn_month_of_year
  from cleaned
),
maxima as (
  select max(txn_day_of_month) as mdom, max(txn_day_of_week) as mdow, max(txn_month_of_year) as mmoy from parts
)
"""

CALENDAR_PARTS_SQL = _PARTS + "select * from parts"

CYCLE_MAXIMA_SQL = _PARTS + (
    "select mdom as max_day_of_month, mdow as max_day_of_week, mmoy as max_month_of_year from maxima"
)

CYCLICAL_TIME_FEATURES_SQL = _PARTS + r"""
, angles as (
  select p.*,
    case when mdom > 0 then 2 * pi() * txn_day_of_month / mdom end as tdom_norm,
    case when mdow > 0 then 2 * pi() * txn_day_of_week / mdow end as tdow_norm,
    case when mmoy > 0 then 2 * pi() * txn_month_of_year / mmoy end as tmoy_norm
  from parts p, maxima
)
select txnId, txn_day_of_month, txn_day_of_week, txn_month_of_year, tdom_norm, tdow_norm, tmoy_norm,
  cos(tdom_norm) as cos_tdom, cos(tdow_norm) as cos_tdow, cos(tmoy_norm) as cos_tmoy,
  sin(tdom_norm) as sin_tdom, sin(tdow_norm) as sin_tdow, sin(tmoy_norm) as sin_tmoy
from angles
"""

TABLE_SHAPE_SQL = "select count(*) as n_rows, 30 as n_columns from card_txns"


def histogram_sql(values_cte: str, bins: int) -> str:
    """Equal-width histogram of the ``x`` values of a CTE named ``v`` (empty bins included)."""
    return values_cte + f"""
, r as (
  select case when min(x) = max(x) then min(x) - 0.5 else min(x) end as lo,
         case when min(x) = max(x) then max(x) + 0.5 else max(x) end as hi
  from v having count(x) > 0
),
w as (select lo, (hi - lo) / {bins} as width from r),
b as (select cast(least({bins - 1}, floor((x - lo) / width)) as int) as bin from v, w)
select cast(g.range as int) as bin, lo + g.range * width as lower, lo + (g.range + 1) * width as upper,
       (select count(*) from b where b.bin = g.range) as count
from range({bins}) g, w
"""


AMOUNT_HISTOGRAM_SQL = histogram_sql(
    "with v as (select transactionAmount as x from card_txns where transactionAmount is not null)", 100
)

GAP_HISTOGRAM_SQL = histogram_sql(
    GAPS_CTE + ", v as (select cast(gap as double) as x from gaps where gap > 0 and gap < 1800)", 300
)


def _profile_sql() -> str:
    from cardsieve.schema import RAW_FIELDS

    parts = []
    for name, dtype in RAW_FIELDS:
        t = dtype.simpleString()
        kind = "numeric" if t in ("bigint", "double", "int") else ("string" if t == "string" else "other")
        x = f"case when trim({name}) = '' then null else {name} end" if t == "string" else name
        parts.append(
            f"select '{name}' as column_name, '{t}' as data_type, '{kind}' as kind, "
            f"count({x}) as non_null, count(distinct {x}) as n_distinct from card_txns"
        )
    return "\nunion all\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

_NA = "('NA', 'N/A', 'NULL', 'null', 'None', 'nan')"
# Text columns that stay text after typing (the others become integers or dates).
_TEXT_AFTER_TYPING = [
    "merchantName", "acqCountry", "merchantCountryCode", "merchantCategoryCode", "transactionType",
    "echoBuffer", "merchantCity", "merchantState", "merchantZip", "posOnPremises", "recurringAuthInd",
]


def _norm(c: str) -> str:
    return f"case when trim({c}) = '' or {c} in {_NA} then null else {c} end"


def _empty_sql() -> str:
    from cardsieve.schema import LEAKAGE_COLUMNS, RAW_FIELDS

    parts = []
    for name, dtype in RAW_FIELDS:
        if name == "txnId" or name in LEAKAGE_COLUMNS:
            continue
        x = _norm(name) if dtype.simpleString() == "string" else name
        parts.append(f"select '{name}' as column_name, count({x}) as n from cleaned")
    return _CLEANED + ", counts as (\n" + "\nunion all\n".join(parts) + "\n)\nselect column_name from counts where n = 0"


EMPTY_COLUMNS_SQL = _empty_sql()

_TEXT_COUNTS = _CLEANED + ", text_counts as (\n" + "\nunion all\n".join(
    f"select '{c}' as column_name, count({_norm(c)}) as nn, count(distinct {_norm(c)}) as nd, "
    f"count(*) as n from cleaned"
    for c in _TEXT_AFTER_TYPING
) + "\n)\n"

CATEGORICAL_COLUMNS_SQL = _TEXT_COUNTS + r"""
select column_name, nd as n_distinct, case when nd <= 5 then 'one_hot' else 'high' end as category
from text_counts where nn > 0
"""

ONE_HOT_LEVELS_SQL = _TEXT_COUNTS + ", levels as (\n" + "\nunion all\n".join(
    f"select distinct '{c}' as source_column, {_norm(c)} as level from cleaned" for c in _TEXT_AFTER_TYPING
) + r"""
)
select l.source_column, l.level,
  cast(row_number() over (partition by l.source_column order by l.level asc nulls last) as int) as position,
  case when l.level is null then l.source_column || '_null'
       else l.source_column || '_' || regexp_replace(l.level, '[^A-Za-z0-9_]', '_', 'g') end as indicator
from levels l join text_counts t on l.source_column = t.column_name
where t.nn > 0 and t.nd <= 5
"""

ONE_HOT_INDICATORS_SQL = ONE_HOT_LEVELS_SQL.replace(
    "select l.source_column, l.level,", ", fitted as (select l.source_column, l.level,", 1
) + ")\n, vals as (\n" + "\nunion all\n".join(
    f"select txnId, '{c}' as source_column, {_norm(c)} as v from cleaned" for c in _TEXT_AFTER_TYPING
) + r"""
)
select vals.txnId, fitted.indicator,
  cast(case when fitted.level is null then vals.v is null else coalesce(vals.v = fitted.level, false) end as int) as value
from vals join fitted on vals.source_column = fitted.source_column
"""


def _extracted_sql() -> str:
    from cardsieve.operators.features import CYCLICAL_COLUMNS

    def rows(source: str, columns: dict[str, str]) -> list[str]:
        return [f"select txnId, '{c}' as feature, cast({x} as double) as num, null as text from {source}" for c, x in columns.items()]

    digits = {c: f"try_cast({_norm(c)} as int)" for c in ("posEntryMode", "posConditionCode", "cardCVV", "enteredCVV")}
    plain = {c: c for c in ("creditLimit", "availableMoney", "transactionAmount", "currentBalance")}
    flags = {c: f"cast({c} as int)" for c in ("cardPresent", "expirationDateKeyInFrame", "isFraud")}
    dates = {c: f"{c} - date '1970-01-01'" for c in ("accountOpenDate", "dateOfLastAddressChange", "currentExpDate")}
    parts = rows("cleaned", digits | plain | flags | {"transactionDateTime": "epoch(t)"})
    parts += rows(f"({CARD_DATES_SQL})", dates)
    parts += rows(f"({CVV_MATCH_SQL})", {"enteredCVVMatch": "cast(enteredCVVMatch as int)"})
    parts += rows(f"({CYCLICAL_TIME_FEATURES_SQL})", {c: c for c in CYCLICAL_COLUMNS})
    parts += [f"select txnId, indicator, cast(value as double), null from ({ONE_HOT_INDICATORS_SQL})"]
    parts += [
        f"select txnId, '{c}', null, {_norm(c)} from cleaned where '{c}' in (select column_name from high)" for c in _TEXT_AFTER_TYPING
    ]
    high = f"high as (select column_name from ({CATEGORICAL_COLUMNS_SQL}) where category = 'high')"
    return _CLEANED + f", {high}\n" + "\nunion all\n".join(parts)


EXTRACTED_FEATURES_SQL = _extracted_sql()

MODEL_MATRIX_SQL = f"""
select f.txnId, f.feature, f.num as value, cast(l.label as int) as label
from ({EXTRACTED_FEATURES_SQL}) f
join (select txnId, max(coalesce(cast(isFraud as int), 0)) as label from card_txns group by txnId) l on l.txnId = f.txnId
where f.feature not in ('isFraud', 'transactionDateTime', 'merchantName', 'merchantCategoryCode', 'currentExpDate',
                        'accountOpenDate', 'dateOfLastAddressChange')
"""
