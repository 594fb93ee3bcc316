"""Feature extraction: prune, type, derive CVV-match and cyclical calendar columns, one-hot encode.

Fitting and applying are separate, because the feature schema depends on the
data: ``fit_features`` profiles the cleaned records once (non-null counts and
calendar maxima in one aggregate, text cardinalities in one distinct of
``(column, value)`` pairs, then the few levels of low-cardinality columns) and
returns a small ``FeatureState``; ``apply_features`` is a single projection
that uses the state as literals, so scoring new records never refits.

Encoding rules. A text column with at most 5 distinct non-null values is
replaced by one 0/1 indicator per level: its distinct values in code-point
order, plus a null level last when the column had nulls. Indicator names are
``<column>_<level>`` with characters outside ``[A-Za-z0-9_]`` replaced by
``_`` (``<column>_null`` for the null level); a taken name gets ``_2``,
``_3``, ... A value not among the levels gives all zeros.

Cyclical rules. Each calendar part is divided by its observed maximum, not
its period, so with weekdays 0-6 Monday (0) and Sunday (6) share a point. A
null part, or a maximum of 0 or null, gives null angles.

``FeatureOptions`` changes what is extracted: true periods instead of observed
maxima, no helper columns, no constant columns, and learned vectors in place of
text with many values. The fitted state remembers the choice.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsieve.functions import day_of_month, day_of_week_monday0, epoch_seconds, month_of_year
from cardsieve.operators.embeddings import apply_embeddings
from cardsieve.operators.profile import distinct_counts
from cardsieve.operators.typing import cvv_match, type_cleaned
from cardsieve.schema import EVENT_TIME, LABEL, LEAKAGE_COLUMNS, MODEL_EXCLUDED_COLUMNS, TXN_ID

ONE_HOT_LIMIT = 5
CALENDAR_PARTS = [
    ("txn_day_of_month", "tdom", day_of_month, "max_day_of_month"),
    ("txn_day_of_week", "tdow", day_of_week_monday0, "max_day_of_week"),
    ("txn_month_of_year", "tmoy", month_of_year, "max_month_of_year"),
]
CYCLICAL_COLUMNS = (
    [p for p, _, _, _ in CALENDAR_PARTS]
    + [f"{s}_norm" for _, s, _, _ in CALENDAR_PARTS]
    + [f"cos_{s}" for _, s, _, _ in CALENDAR_PARTS]
    + [f"sin_{s}" for _, s, _, _ in CALENDAR_PARTS]
)
CVV_MATCH = "enteredCVVMatch"
PERIODS = {"max_day_of_month": 31, "max_day_of_week": 7, "max_month_of_year": 12}
#: Columns that only serve to compute the sines and cosines.
HELPER_COLUMNS = [p for p, _, _, _ in CALENDAR_PARTS] + [f"{s}_norm" for _, s, _, _ in CALENDAR_PARTS]


@dataclass(frozen=True)
class FeatureOptions:
    """``true_periods``: divide calendar parts by 31, 7 and 12, so that Monday and Sunday are neighbours, not one point.

    ``drop_helpers``: leave out the calendar parts and angles, but not their sines and cosines.
    ``drop_constant``: leave out input columns with fewer than two distinct non-null values.
    ``embed_text``: replace text with more than ``one_hot_limit`` values by learned vectors.
    """

    one_hot_limit: int = ONE_HOT_LIMIT
    true_periods: bool = False
    drop_helpers: bool = False
    drop_constant: bool = False
    embed_text: bool = False


@dataclass
class FeatureState:
    """Everything ``apply_features`` needs, learned from cleaned records."""

    input_columns: list[str]
    dropped_empty: list[str]
    maxima: dict[str, int | None]
    text_cardinality: dict[str, int]
    levels: dict[str, list[str | None]] = field(default_factory=dict)
    indicators: dict[str, list[str]] = field(default_factory=dict)
    dropped_constant: list[str] = field(default_factory=list)
    dropped_helpers: list[str] = field(default_factory=list)
    embedded: list[str] = field(default_factory=list)

    @property
    def one_hot_columns(self) -> list[str]:
        return list(self.levels)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))

    def save(self, spark, path: str) -> None:
        """Write the state as one JSON document at ``path`` (created once, never overwritten)."""
        from cardsieve.sources import fs

        if not fs.create_marker(spark, path, self.to_json()):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark, path: str) -> "FeatureState":
        from cardsieve.sources import fs

        return cls.from_json(fs.read_text(spark, path))


def _sanitise(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", text)


def indicator_names(column: str, levels: list[str | None], taken: set[str]) -> list[str]:
    names = []
    for level in levels:
        base = f"{column}_null" if level is None else f"{column}_{_sanitise(level)}"
        name, n = base, 1
        while name in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name)
        names.append(name)
    return names


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` without ``columns``; a name that is not a column raises (Spark's ``drop`` would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*columns)


def prepared(cleaned: DataFrame) -> DataFrame:
    """Typed cleaned records without the leakage columns, before empty columns are dropped."""
    return drop_columns(type_cleaned(cleaned), LEAKAGE_COLUMNS)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fit_features(cleaned: DataFrame, options: FeatureOptions = FeatureOptions()) -> FeatureState:
    """Profile cleaned records and return the fitted feature state."""
    df = prepared(cleaned)
    t = F.col(EVENT_TIME)
    inputs = [c for c in df.columns if c not in (TXN_ID, LABEL)] if options.drop_constant else []
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"nn_{c}") for c in df.columns],
        *[F.max(fn(t)).alias(m) for _, _, fn, m in CALENDAR_PARTS],
        *[(F.min(c) == F.max(c)).alias(f"same_{c}") for c in inputs],
    ).first()
    n_rows = stats["_rows"]
    empty = [c for c in df.columns if c != TXN_ID and stats[f"nn_{c}"] == 0]
    constant = [c for c in inputs if stats[f"same_{c}"]]
    maxima = PERIODS if options.true_periods else {m: stats[m] for _, _, _, m in CALENDAR_PARTS}
    kept = df.drop(*empty, *constant)
    text_cols = [c for c in _text_columns(kept) if c != TXN_ID]
    card = {r["column_name"]: int(r["n_distinct"]) for r in distinct_counts(kept, text_cols).collect()}
    low = [c for c in text_cols if card.get(c, 0) <= options.one_hot_limit]
    levels: dict[str, list[str | None]] = {}
    if low:
        pairs = (
            kept.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in low])).alias("p"))
            .select("p.c", "p.v")
            .where(F.col("v").isNotNull())
            .distinct()
            .collect()
        )  # at most one_hot_limit values per column
        for c in low:
            vals = sorted((r["v"] for r in pairs if r["c"] == c), key=lambda s: [ord(ch) for ch in s])
            if stats[f"nn_{c}"] < n_rows:
                vals.append(None)
            levels[c] = vals
    taken = set(kept.columns) - set(low)
    taken |= set(CYCLICAL_COLUMNS) | {CVV_MATCH}
    indicators = {c: indicator_names(c, levels[c], taken) for c in low}
    return FeatureState(
        input_columns=list(cleaned.columns),
        dropped_empty=empty,
        maxima=maxima,
        text_cardinality=card,
        levels=levels,
        indicators=indicators,
        dropped_constant=constant,
        dropped_helpers=HELPER_COLUMNS if options.drop_helpers else [],
        embedded=[c for c in text_cols if c not in low] if options.embed_text else [],
    )


def calendar_columns(t: Column) -> list[Column]:
    return [fn(t).alias(p) for p, _, fn, _ in CALENDAR_PARTS]


def cyclical_columns(state_maxima: dict[str, int | None]) -> list[Column]:
    """Angles, cosines and sines from the calendar part columns and fitted maxima."""
    angles = []
    for part, short, _, m in CALENDAR_PARTS:
        mx = state_maxima.get(m)
        if mx is None or mx == 0:
            angle = F.lit(None).cast("double")
        else:
            angle = F.lit(2 * math.pi) * F.col(part).cast("double") / F.lit(float(mx))
        angles.append((short, angle))
    out = [a.alias(f"{s}_norm") for s, a in angles]
    out += [F.cos(F.col(f"{s}_norm")).alias(f"cos_{s}") for s, _ in angles]
    out += [F.sin(F.col(f"{s}_norm")).alias(f"sin_{s}") for s, _ in angles]
    return out


def apply_features(cleaned: DataFrame, state: FeatureState, vectors: DataFrame | None = None) -> DataFrame:
    """The wide feature table: one row per cleaned record, in one projection.

    ``vectors`` are the learned ones of the text columns that the state embeds;
    each such column adds a join with its distinct values.
    """
    df = prepared(cleaned)
    df = df.withColumn(CVV_MATCH, cvv_match(df))
    df = df.select("*", *calendar_columns(F.col(EVENT_TIME)))
    df = df.select("*", *cyclical_columns(state.maxima)[:3])
    df = df.select("*", *cyclical_columns(state.maxima)[3:])
    # Last, since the new columns may come from an empty one.
    df = drop_columns(df, [*state.dropped_empty, *state.dropped_constant, *state.dropped_helpers])
    out = []
    for name in df.columns:
        if name in state.levels:
            src = F.col(name)
            for level, ind in zip(state.levels[name], state.indicators[name]):
                hit = src.isNull() if level is None else src.eqNullSafe(F.lit(level))
                out.append(hit.cast("int").alias(ind))
        else:
            out.append(F.col(name))
    df = df.select(*out)
    if not state.embedded:
        return df
    if vectors is None:
        raise ValueError(f"learned vectors are needed for {state.embedded}")
    return apply_embeddings(df, vectors, state.embedded)


def _num_text(f: T.StructField) -> tuple[Column, Column]:
    c = F.col(f.name)
    dt = f.dataType
    if isinstance(dt, T.StringType):
        return F.lit(None).cast("double"), c
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("double"), F.lit(None).cast("string")
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("double"), F.lit(None).cast("string")
    if isinstance(dt, T.TimestampNTZType):
        return epoch_seconds(c).cast("double"), F.lit(None).cast("string")
    return c.cast("double"), F.lit(None).cast("string")


def to_long(wide: DataFrame, id_col: str = TXN_ID, columns: list[str] | None = None) -> DataFrame:
    """``txnId, feature, num, text``: one row per record and column (booleans 1/0, dates as days, times as seconds)."""
    columns = columns if columns is not None else [c for c in wide.columns if c != id_col]
    structs = []
    for c in columns:
        num, text = _num_text(wide.schema[c])
        structs.append(F.struct(F.lit(c).alias("feature"), num.alias("num"), text.alias("text")))
    return wide.select(id_col, F.explode(F.array(*structs)).alias("p")).select(id_col, "p.feature", "p.num", "p.text")


def model_feature_columns(wide: DataFrame) -> list[str]:
    """Columns the classifier uses: everything but id, label, excluded, date, time and text columns."""
    out = []
    for f in wide.schema.fields:
        if f.name in (TXN_ID, LABEL) or f.name in MODEL_EXCLUDED_COLUMNS:
            continue
        if isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampNTZType, T.TimestampType)):
            continue
        out.append(f.name)
    return out


def model_matrix(wide: DataFrame) -> DataFrame:
    """``txnId, feature, value, label`` for every record and model feature."""
    feats = model_feature_columns(wide)
    structs = [
        F.struct(F.lit(c).alias("feature"), _num_text(wide.schema[c])[0].alias("value")) for c in feats
    ]
    return wide.select(
        TXN_ID, F.coalesce(F.col(LABEL).cast("int"), F.lit(0)).alias("label"), F.explode(F.array(*structs)).alias("p")
    ).select(TXN_ID, "p.feature", "p.value", "label")


def column_roles(cleaned_columns: list[str], wide: DataFrame, state: FeatureState) -> list[tuple[str, str]]:
    """Role of every cleaned and derived column: id, label, leakage, empty, constant, encoded, excluded or feature."""
    feats = set(model_feature_columns(wide))
    roles = []
    seen = set()
    for c in [*cleaned_columns, *wide.columns]:
        if c in seen:
            continue
        seen.add(c)
        if c == TXN_ID:
            role = "id"
        elif c == LABEL:
            role = "label"
        elif c in LEAKAGE_COLUMNS:
            role = "leakage"
        elif c in state.dropped_empty:
            role = "empty"
        elif c in state.dropped_constant:
            role = "constant"
        elif c in state.levels:
            role = "encoded"
        elif c in feats:
            role = "feature"
        else:
            role = "excluded"
        roles.append((c, role))
    return roles
