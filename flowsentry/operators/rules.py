"""Detection rules: named boolean predicates with a severity, composable and
evaluated together in one projection.

A rule's condition is a Spark ``Column``. A condition that comes out null
(a null input, or a comparison guarded against NaN) never matches, so rule
results are always true or false before they are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Severity names in rising order; the rank is the 1-based position.
SEVERITIES: list[str] = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
SEVERITY_RANK: dict[str, int] = {name: i + 1 for i, name in enumerate(SEVERITIES)}


def severity_name(rank: Column) -> Column:
    """Map an integer rank 1..4 back to its severity name; null stays null."""
    expr = F.when(rank.isNull(), F.lit(None).cast("string"))
    for name, r in SEVERITY_RANK.items():
        expr = expr.when(rank == F.lit(r), F.lit(name))
    return expr


def above(c: str, threshold: float) -> Column:
    """``c > threshold`` that is false for NaN (Spark orders NaN above all numbers)."""
    col = F.col(c)
    return (col > F.lit(threshold)) & (col <= F.lit(float("inf")))


@dataclass(frozen=True)
class Rule:
    """A named predicate over connection columns with a severity."""

    id: str
    description: str
    condition: Column
    severity: str

    def __post_init__(self) -> None:
        if self.severity not in SEVERITY_RANK:
            raise ValueError(f"unknown severity {self.severity!r}; expected one of {SEVERITIES}")

    @property
    def rank(self) -> int:
        return SEVERITY_RANK[self.severity]

    def matches(self) -> Column:
        """True or false, never null."""
        return F.coalesce(self.condition, F.lit(False))

    def and_(self, other: Rule) -> Rule:
        """Both match; the higher severity of the two."""
        return Rule(
            f"{self.id}_AND_{other.id}",
            f"({self.description}) and ({other.description})",
            self.condition & other.condition,
            SEVERITIES[max(self.rank, other.rank) - 1],
        )

    def or_(self, other: Rule) -> Rule:
        """Either matches; the composed rule carries the higher severity."""
        return Rule(
            f"{self.id}_OR_{other.id}",
            f"({self.description}) or ({other.description})",
            self.condition | other.condition,
            SEVERITIES[max(self.rank, other.rank) - 1],
        )

    def negate(self) -> Rule:
        """Matches exactly where this rule does not; same severity."""
        return Rule(f"NOT_{self.id}", f"not ({self.description})", ~self.matches(), self.severity)

    def filter(self, df: DataFrame) -> DataFrame:
        """Rows the rule matches."""
        return df.filter(self.condition)


def syn_flood(count_over: int = 50, serror_over: float = 0.5) -> Rule:
    return Rule(
        "R01_SYN_FLOOD", "many unanswered connection attempts (SYN flood)",
        (F.col("flag") == F.lit("S0")) & (F.col("count") > F.lit(count_over)) & above("serror_rate", serror_over),
        "HIGH",
    )


def port_scan(count_over: int = 50, diff_srv_over: float = 0.5) -> Rule:
    return Rule(
        "R02_PORT_SCAN", "many connections spread over services (port scan)",
        (F.col("count") > F.lit(count_over)) & above("diff_srv_rate", diff_srv_over),
        "HIGH",
    )


def brute_force(min_failed: int = 3) -> Rule:
    return Rule(
        "R03_BRUTE_FORCE_LOGIN", "repeated failed logins",
        F.col("num_failed_logins") >= F.lit(min_failed),
        "MEDIUM",
    )


def root_compromise(root_ops_over: int = 0) -> Rule:
    return Rule(
        "R04_ROOT_COMPROMISE", "root shell, or root operations after login",
        F.col("root_shell")
        | ((F.col("num_root") > F.lit(root_ops_over)) & F.col("logged_in")),
        "CRITICAL",
    )


def icmp_flood(srv_count_over: int = 100, same_srv_over: float = 0.9) -> Rule:
    return Rule(
        "R05_ICMP_FLOOD", "heavy ICMP traffic to one service",
        (F.col("protocol_type") == F.lit("icmp")) & (F.col("srv_count") > F.lit(srv_count_over))
        & above("same_srv_rate", same_srv_over),
        "HIGH",
    )


def guest_access(services: Sequence[str] = ("ftp", "telnet")) -> Rule:
    return Rule(
        "R06_GUEST_SENSITIVE_SERVICE", "guest login on a sensitive service",
        F.col("is_guest_login") & F.col("service").isin(list(services)),
        "LOW",
    )


def file_activity(creations_over: int = 0, hot_over: int = 0) -> Rule:
    return Rule(
        "R07_SUSPICIOUS_FILE_ACTIVITY", "file creation alongside hot indicators",
        (F.col("num_file_creations") > F.lit(creations_over)) & (F.col("hot") > F.lit(hot_over)),
        "MEDIUM",
    )


def default_rules() -> list[Rule]:
    """The seven default rules, in registration order."""
    return [syn_flood(), port_scan(), brute_force(), root_compromise(), icmp_flood(), guest_access(),
            file_activity()]


# Columns each default rule reads, for reports that show the evidence.
DEFAULT_RULE_COLUMNS: dict[str, list[str]] = {
    "R01_SYN_FLOOD": ["flag", "count", "serror_rate"],
    "R02_PORT_SCAN": ["count", "diff_srv_rate"],
    "R03_BRUTE_FORCE_LOGIN": ["num_failed_logins"],
    "R04_ROOT_COMPROMISE": ["root_shell", "num_root", "logged_in"],
    "R05_ICMP_FLOOD": ["protocol_type", "srv_count", "same_srv_rate"],
    "R06_GUEST_SENSITIVE_SERVICE": ["is_guest_login", "service"],
    "R07_SUSPICIOUS_FILE_ACTIVITY": ["num_file_creations", "hot"],
}


class RuleSet:
    """An ordered list of rules evaluated in one pass over the rows."""

    def __init__(self, rules: Sequence[Rule] | None = None) -> None:
        self.rules: list[Rule] = list(default_rules() if rules is None else rules)

    def add(self, rule: Rule) -> RuleSet:
        self.rules.append(rule)
        return self

    def triggered(self) -> Column:
        """Ids of the matching rules in registration order; empty, never null."""
        if not self.rules:
            return F.array().cast("array<string>")
        return F.array_compact(F.array(*[F.when(r.matches(), F.lit(r.id)) for r in self.rules]))

    def n_matched(self) -> Column:
        """Number of matching rules."""
        if not self.rules:
            return F.lit(0)
        total = F.lit(0)
        for r in self.rules:
            total = total + r.matches().cast("int")
        return total

    def any_match(self) -> Column:
        """At least one rule matches. An OR of the conditions, so it pushes down."""
        if not self.rules:
            return F.lit(False)
        expr = self.rules[0].matches()
        for r in self.rules[1:]:
            expr = expr | r.matches()
        return expr

    def max_rank(self) -> Column:
        """Highest severity rank among matching rules; null when none match."""
        ranks = [F.when(r.matches(), F.lit(r.rank)) for r in self.rules]
        if not ranks:
            return F.lit(None).cast("int")
        if len(ranks) == 1:
            return ranks[0]
        return F.greatest(*ranks)

    def max_severity(self) -> Column:
        return severity_name(self.max_rank())

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Add triggered, n_rules, is_suspicious, severity_rank and max_severity."""
        return (
            df.withColumns({
                "triggered": self.triggered(),
                "n_rules": self.n_matched(),
                "is_suspicious": self.any_match(),
                "severity_rank": self.max_rank(),
            })
            .withColumn("max_severity", severity_name(F.col("severity_rank")))
        )

    def suspicious(self, df: DataFrame) -> DataFrame:
        """Rows matching at least one rule. A filter drops null by itself, so the plain conditions can push down."""
        return df.filter(reduce(or_, [r.condition for r in self.rules], F.lit(False)))


OK_TEXT = "OK - ninguna regla activada"
ALERT_PREFIX = "ALERTA ["
ALERT_MIDDLE = "] - reglas activadas: "


def alert_text(triggered: Column, max_severity: Column) -> Column:
    """Readable alert line: the severity and each rule id followed by a space, or OK."""
    ids = F.concat(F.array_join(triggered, " "), F.lit(" "))
    return F.when(F.size(triggered) == 0, F.lit(OK_TEXT)).otherwise(
        F.concat(F.lit(ALERT_PREFIX), max_severity, F.lit(ALERT_MIDDLE), ids)
    )
