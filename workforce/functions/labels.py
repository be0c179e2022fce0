"""Lookup tables and threshold labels used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review label -> numeric score, matched exactly (case and spaces count).
RATING_SCORES = {
    "Excellent": 5.0,
    "Outstanding": 5.0,
    "Exceeds Expectations": 5.0,
    "Good": 4.0,
    "Satisfactory": 3.0,
    "Meets Expectations": 3.0,
    "Needs Improvement": 2.0,
    "Below Expectations": 2.0,
    "Poor": 1.0,
}

# Score assumed for an unknown label when the review table carries no scores at all.
NO_SCORES_DEFAULT = 3.0

# Whole-number score -> rating word; every other value reads as "Good".
SCORE_WORDS = {1: "Poor", 2: "Needs Improvement", 3: "Satisfactory", 4: "Good", 5: "Excellent"}
SCORE_WORD_DEFAULT = "Good"

# Risk tiers on the 4-decimal leave probability.
RISK_HIGH = 0.65
RISK_MEDIUM = 0.35

# Pay gap (percent, rounded) beyond which an employee is below or above market.
MARKET_BAND_PCT = 10.0
SALARY_BANDS = ("Below Market", "At Market", "Above Market", "Unknown")

# Slope of the last reviews beyond which a trend is improving or declining.
TREND_THRESHOLD = "0.15"
TREND_WINDOW = 3
HIGH_SCORE = 4
LOW_SCORE = 2


def _map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def label_score(label: Column) -> Column:
    """Score of a review label, null for labels outside the table."""
    return F.try_element_at(_map_literal(RATING_SCORES), label)


def score_word(score: Column) -> Column:
    """Rating word of a whole-number score, 'Good' for anything else."""
    s = score.cast("decimal(10,2)")
    whole = F.when(s == F.floor(s), F.floor(s).cast("int"))
    return F.coalesce(F.try_element_at(_map_literal(SCORE_WORDS), whole), F.lit(SCORE_WORD_DEFAULT))


def risk_tier(score: Column) -> Column:
    s = score.cast("double")
    return (F.when(s >= RISK_HIGH, "High").when(s >= RISK_MEDIUM, "Medium").otherwise("Low"))


def salary_band(gap_pct: Column) -> Column:
    """Band of a rounded pay gap in percent; 'Unknown' when the gap is null."""
    return (F.when(gap_pct.isNull(), "Unknown")
            .when(gap_pct < -MARKET_BAND_PCT, "Below Market")
            .when(gap_pct > MARKET_BAND_PCT, "Above Market")
            .otherwise("At Market"))


def trend_direction(slope: Column) -> Column:
    """Improving / Declining beyond the threshold, compared as exact decimals."""
    t = F.lit(TREND_THRESHOLD).cast("decimal(10,4)")
    return (F.when(slope > t, "Improving").when(slope < -t, "Declining").otherwise("Stable"))


def risk_color(label: Column) -> Column:
    return F.when(label == "High", "red").when(label == "Medium", "orange").otherwise("green")


def trend_arrow(direction: Column) -> Column:
    return F.when(direction == "Improving", "▲").when(direction == "Declining", "▼").otherwise("●")
