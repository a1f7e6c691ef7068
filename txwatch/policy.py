"""Thresholds, label texts and tuning knobs of the monitoring rules.

Every number a rule, search or report depends on lives in one frozen
dataclass so a compliance team can review and change it in one place.
The defaults are the values the monitoring model is calibrated for.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Currency-transaction reporting limit and the adaptive structuring band
    # around it: L = limit if the ledger reaches it, else 95% of the largest
    # amount; the band is 90% to 99.9% of L.
    reporting_limit: float = 10000.0
    adaptive_limit_share: float = 0.95
    band_low_share: float = 0.90
    band_high_share: float = 0.999

    # Fixed band used to tag single transactions and by streaming alerts.
    tag_band_low: float = 9000.0
    tag_band_high: float = 9990.0
    # Default band of the what-if stress test.
    stress_lower: float = 8500.0
    stress_upper: float = 9999.0
    stress_min_rows: int = 3
    # Amount from which a transfer counts as a high-value spike.
    high_value_amount: float = 50000.0

    # High-risk jurisdictions (FATF-listed offshore centres in this model).
    high_risk_countries: tuple[str, ...] = ("KY", "PA", "AE")

    # Rapid cash-out: a withdrawal right after an inbound wire or deposit.
    cashout_inbound_types: tuple[str, ...] = ("Wire", "Deposit")
    cashout_outbound_type: str = "Withdrawal"
    cashout_max_gap_seconds: int = 2 * 3600
    # Width of the time slices that split one customer's history across
    # tasks when looking for the preceding transaction (skew control).
    cashout_slice_hours: int = 12

    # Rules.
    structuring_rule_min: int = 3
    velocity_rule_min: int = 1
    high_volume_quantile: float = 0.85
    fan_in_min_destinations: int = 8
    fan_in_min_transactions: int = 10

    # Composite score: weights per unit, and caps on the counted units.
    ml_weight: float = 0.4
    rule_hit_points: int = 6
    structuring_points: int = 3
    structuring_cap: int = 5
    high_risk_points: int = 5
    high_risk_cap: int = 3

    # Relative tiers from the composite distribution.
    high_quantile: float = 0.75
    medium_quantile: float = 0.40
    high_min_hits: int = 2

    # Model score used when no model is available.
    neutral_ml_score: float = 50.0
    # Searches.
    large_amount_quantile: float = 0.95
    volume_p95_quantile: float = 0.95
    fallback_size: int = 10
    evidence_size: int = 20
    default_window_days: int = 30
    # Fuzzy ID matching.
    fuzzy_min_similarity: float = 0.6


DEFAULT_POLICY = Policy()

# Recommended actions per tier.
ACTIONS = {
    "HIGH": "REPORT (File FinCEN SAR)",
    "MEDIUM": "REVIEW (Enhanced Due Diligence)",
    "LOW": "MONITOR (Routine Check)",
}

# Transaction pattern labels, in the order they are tested.
PATTERN_STRUCTURING = "CTR Structuring Band Evasion"
PATTERN_OFFSHORE = "FATF High-Risk Offshore ({code})"
PATTERN_CASH = "Rapid Cash Movement / Velocity"
PATTERN_HIGH_VALUE = "High-Value Transfer Spike"
PATTERN_BASELINE = "Anomalous Transaction Baseline"
