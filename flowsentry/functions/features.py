"""Model inputs: rate buckets, categorical evidence and the network's vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.schema import RATE_COLUMNS

# Bucket bounds for rates: below LOW_BOUND is LOW, below HIGH_BOUND MEDIUM, else HIGH.
LOW_BOUND = 0.33
HIGH_BOUND = 0.66

# Naive Bayes evidence: three categorical columns and one bucketed rate.
CATEGORICAL_FEATURES: list[str] = ["protocol_type", "service", "flag", "same_srv_rate"]
BUCKETED_FEATURES: set[str] = {"same_srv_rate"}

# Network input: four flags, the fifteen rates, then the protocol indicators.
VECTOR_FLAGS: list[str] = ["land", "logged_in", "root_shell", "is_guest_login"]
PROTOCOLS: list[str] = ["tcp", "udp", "icmp"]
VECTOR_COLUMNS: list[str] = VECTOR_FLAGS + RATE_COLUMNS + [f"is_{p}" for p in PROTOCOLS]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize_rate(c: str | Column, low: float = LOW_BOUND, high: float = HIGH_BOUND) -> Column:
    """LOW below ``low``, MEDIUM below ``high``, else HIGH; NaN is HIGH, null stays null."""
    rate = _col(c)
    return (
        F.when(rate.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(rate), F.lit("HIGH"))
        .when(rate < F.lit(low), F.lit("LOW"))
        .when(rate < F.lit(high), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def feature_value(name: str) -> Column:
    """The evidence value of one categorical feature: the text, or a rate's bucket."""
    if name in BUCKETED_FEATURES:
        return bucketize_rate(name)
    return F.col(name).cast("string")


def categorical_features(df: DataFrame, id_cols: list[str],
                         features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Long form evidence: one (feature, value) row per input row and feature."""
    wide = df.select(*id_cols, *[feature_value(f).alias(f) for f in features])
    return wide.unpivot(id_cols, features, "feature", "value")


def protocol_indicators(c: str | Column = "protocol_type") -> list[Column]:
    """1.0/0.0 indicators for tcp, udp, icmp; exact, case-sensitive text."""
    proto = _col(c)
    return [F.coalesce((proto == F.lit(p)).cast("double"), F.lit(0.0)) for p in PROTOCOLS]


def one_hot_protocol(c: str | Column = "protocol_type") -> list[Column]:
    """The protocol indicators as columns is_tcp, is_udp, is_icmp."""
    return [ind.alias(f"is_{p}") for ind, p in zip(protocol_indicators(c), PROTOCOLS)]


def feature_vector(protocol: str | Column = "protocol_type") -> Column:
    """The 22-value network input as array<double>; rates unscaled, NaN kept."""
    flags = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in VECTOR_FLAGS]
    rates = [F.col(r).cast("double") for r in RATE_COLUMNS]
    return F.array(*flags, *rates, *protocol_indicators(protocol))
