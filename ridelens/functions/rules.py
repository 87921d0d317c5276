"""Business rules as Catalyst expressions: tiers, surge curve, rewards, fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert severities in ascending order.
SEVERITY_ORDER = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}

# Alert rules: (alert type, minimum severity, minimum score, cooldown minutes, channels).
ALERT_RULES = [
    ("PAYMENT_SPIKE", "MEDIUM", 0.5, 15, ["slack", "webhook"]),
    ("SURGE_MISMATCH", "MEDIUM", 0.4, 30, ["slack"]),
    ("RATING_DRIFT", "LOW", 0.2, 60, ["email"]),
    ("DEMAND_FORECAST_RESIDUAL", "HIGH", 0.6, 20, ["slack", "webhook"]),
]

# Statuses that mean a driver has taken the ride.
ACCEPTED_RIDE_STATUSES = ["ASSIGNED", "EN_ROUTE_TO_PICKUP", "ARRIVED", "IN_TRIP", "COMPLETED"]
OPEN_RIDE_STATUSES = ["PENDING", "SEARCHING_DRIVER", "ASSIGNED", "EN_ROUTE_TO_PICKUP"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def severity_rank(col) -> Column:
    c = F.upper(_c(col))
    expr = F.when(c == "LOW", 0)
    for name, rank in SEVERITY_ORDER.items():
        if name != "LOW":
            expr = expr.when(c == name, rank)
    return expr


def fingerprint(*cols) -> Column:
    """First 12 hex characters of md5 over the parts joined by ':'."""
    return F.substring(F.md5(F.concat_ws(":", *[_c(c) for c in cols])), 1, 12)


def clamp(col, lo=None, hi=None) -> Column:
    """Clamp keeping nulls null (``greatest``/``least`` would skip them)."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def surge_curve(demand, supply) -> Column:
    """Piecewise-linear surge from demand over supply, each branch rounded to 2."""
    d = _c(demand).cast("double")
    s = _c(supply).cast("double")
    r = d / s
    value = (F.when(s <= 0, F.lit(3.0))
             .when(r < 0.5, F.lit(1.0))
             .when(r < 1.0, 1.0 + 0.4 * r)
             .when(r < 1.5, 1.4 + 0.6 * (r - 1.0))
             .when(r < 2.0, 1.7 + 0.6 * (r - 1.5))
             .when(r < 3.0, 2.0 + 0.4 * (r - 2.0))
             .otherwise(F.least(0.85 * r, F.lit(3.5))))
    return F.round(value, 2)


def psi_status(psi) -> Column:
    p = _c(psi)
    return F.when(p < 0.05, "stable").when(p < 0.10, "warning").otherwise("critical")


def risk_tier(prob) -> Column:
    p = _c(prob)
    return (F.when(p >= 0.75, "critical").when(p >= 0.50, "high")
            .when(p >= 0.25, "medium").otherwise("low"))


def dispatch_reward(status, distance_to_pickup_km) -> Column:
    """Reward of a dispatch decision from the ride's (upper-cased) status."""
    s = F.upper(_c(status))
    d = _c(distance_to_pickup_km)
    return (F.when(s.isin(ACCEPTED_RIDE_STATUSES),
                   1.0 + F.greatest(F.lit(0.0), 1.0 - F.coalesce(d, F.lit(0.0)) / 10.0))
            .when(s == "CANCELLED", F.lit(-0.8))
            .when(s == "SEARCHING_DRIVER", F.lit(-0.3))
            .otherwise(F.lit(0.0)))
