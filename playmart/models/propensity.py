"""Churn and upgrade propensity models, trained on user activity from one period earlier.

Both models use features from the period before a cutoff to predict the period after it. Training shifts
the cutoff back by one period, so events at or after the real cutoff cannot leak into the scores.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.conditions import IS_PLAY, IS_USER_EVENT
from playmart.functions.times import DAY_MS, midnight_ms
from playmart.warehouse import materialize

log = logging.getLogger(__name__)

# Event types counted per user and period.
_COUNT_CONDITIONS = {
    "events": "true",
    "plays": IS_PLAY,
    "free_events": "level = 'free'",
    "paid_events": "level = 'paid'",
    "likes": "page IN ('Thumbs Up', 'Add to Playlist')",
    "dislikes": "page = 'Thumbs Down'",
    "adverts": "page = 'Advert'",
    "errors": "status >= 400",
    "upgrade_views": "page = 'Upgrade'",
    "upgrades": "page = 'Submit Upgrade'",
    "downgrades": "page = 'Submit Downgrade'",
    "cancellations": "page = 'Submit Cancel'",
}

_FEATURES = {
    **{
        name: f"log1p({name})"
        for name in [*_COUNT_CONDITIONS, "active_days", "days_silent"]
    },
    "days_known": "double(days_known)",
    "paid_share": "paid_events / events",
    "like_rate": "likes / (events + 10)",
    "dislike_rate": "dislikes / (events + 10)",
    "upgrade_view_rate": "upgrade_views / (events + 10)",
}


@dataclass(frozen=True)
class PredictionTarget:
    """A prediction target, defined by SQL predicates over one period's event counts.

    Attributes:
        asked_of: Eligibility filter on the users active in the period before the cutoff.
        answer: Label expression, evaluated on the period after the cutoff.
    """

    outcome: str
    score: str
    asked_of: str
    answer: str


CHURN = PredictionTarget("churned", "risk", asked_of="true", answer="events = 0")
UPGRADE = PredictionTarget(
    "upgraded",
    "chance",
    asked_of="free_events > 0 AND paid_events = 0",
    answer="upgrades > 0",
)


def predict(
    events: DataFrame, target: PredictionTarget, cutoff: date, period_days: int = 28
) -> DataFrame:
    """Return each eligible user's predicted probability and the outcome observed so far in `events`."""
    periods = materialize(
        _aggregate_user_periods(
            events, midnight_ms(cutoff) - 2 * period_days * DAY_MS, period_days
        )
    )
    logit_sql = _fit(_build_examples(periods, target, 0))
    return _build_examples(periods, target, 1).selectExpr(
        "user_id",
        f"outcome AS {target.outcome}",
        # Round because the last digits of the fitted coefficients depend on task completion order.
        f"round(1 / (1 + exp(-({logit_sql}))), 6) AS {target.score}",
    )


def _aggregate_user_periods(
    events: DataFrame, start_ms: int, period_days: int
) -> DataFrame:
    """Aggregate each user's event counts and active days for periods 0, 1 and 2 from `start_ms` in one scan."""
    in_range = f"ts >= {start_ms} AND ts < {start_ms + 3 * period_days * DAY_MS}"
    return (
        events.filter(f"{IS_USER_EVENT} AND {in_range}")
        .groupBy("user_id", expr(f"(ts - {start_ms}) div {DAY_MS} AS day"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        .groupBy("user_id", expr(f"day div {period_days} AS period"))
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS),
            expr("count(*) AS active_days"),
            expr(f"{period_days} - min(day % {period_days}) AS days_known"),
            expr(f"{period_days - 1} - max(day % {period_days}) AS days_silent"),
        )
    )


def _build_examples(
    periods: DataFrame, target: PredictionTarget, period: int
) -> DataFrame:
    """Build features for the eligible users in `period`, labelled with their ``outcome`` in the next period."""
    feature_exprs = (f"{sql} AS x_{name}" for name, sql in _FEATURES.items())
    eligible_users = periods.filter(f"period = {period} AND {target.asked_of}")
    features = eligible_users.selectExpr("user_id", *feature_exprs)
    with_next_period = features.join(
        periods.filter(f"period = {period + 1}"), "user_id", "left"
    )
    zero_filled = with_next_period.fillna(0, list(_COUNT_CONDITIONS))
    return zero_filled.selectExpr(*features.columns, f"{target.answer} AS outcome")


def _fit(examples: DataFrame) -> str:
    """Fit a logistic regression and return SQL for its log-odds, or the base rate's if a class is missing."""
    examples = materialize(examples.withColumn("label", expr("double(outcome)")))
    n_positive, n_negative = examples.selectExpr(
        "count_if(outcome)", "count_if(NOT outcome)"
    ).first()
    if not n_positive or not n_negative:
        return f"{math.log((n_positive + 1) / (n_negative + 1))!r}D"
    feature_cols = [f"x_{name}" for name in _FEATURES]
    train_df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    # Regularisation acts as a fixed prior on the weights, so its effect shrinks as the training set grows.
    model = LogisticRegression(regParam=30 / (n_positive + n_negative), tol=1e-5).fit(
        train_df
    )
    terms = [
        f"({weight!r}D) * {col}"
        for weight, col in zip(model.coefficients.toArray().tolist(), feature_cols)
    ]
    return " + ".join([f"({model.intercept!r}D)", *terms])


def compute_held_out_auc(
    predictions: DataFrame, target: PredictionTarget
) -> float | None:
    """Log and return the ROC AUC: how often a positive outscores a negative, with ties counting half.

    Scores are rounded to six decimals, which limits the unpartitioned window to about a million rows.
    """
    counts_by_score = predictions.groupBy(target.score).agg(
        expr(f"count_if({target.outcome}) AS yes"),
        expr(f"count_if(NOT {target.outcome}) AS no"),
    )
    negatives_below = f"sum(no) OVER (ORDER BY {target.score}) - no / 2 AS beaten"
    auc_sql = "try_divide(sum(yes * beaten), double(sum(yes)) * sum(no))"
    auc, n_positive, n_negative = (
        counts_by_score.selectExpr("*", negatives_below)
        .selectExpr(auc_sql, "sum(yes)", "sum(no)")
        .first()
    )
    log.info(
        "%s: AUC %s on %s users with and %s without it",
        target.outcome,
        auc,
        n_positive,
        n_negative,
    )
    return auc
