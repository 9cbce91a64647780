"""Rule jobs: each reads capture tables from ``data_dir`` and returns a DataFrame.

Every rule job is a single scan. Filters are the OR of rule conditions, so
Parquet can push them down; counts are one partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.features import VECTOR_FLAGS, bucketize_rate
from flowsentry.functions.labels import attack_family, is_attack
from flowsentry.operators import profile as P
from flowsentry.operators import rules as R
from flowsentry.operators.evaluation import confusion_aggs, metric_columns
from flowsentry.operators.mining import rule_candidates as find_conditions
from flowsentry.operators.timelines import group_by_gaps, latest_before
from flowsentry.schema import RATE_COLUMNS, RECORD_COLUMNS
from flowsentry.sources.tables import TEST_CAPTURE, TRAIN_CAPTURE, read_capture


def _detect(spark: SparkSession, data_dir: str, rule: R.Rule, table: str = TRAIN_CAPTURE) -> DataFrame:
    """Rows one rule matches, with conn_id and the columns the rule reads."""
    cols = R.DEFAULT_RULE_COLUMNS[rule.id]
    return rule.filter(read_capture(spark, data_dir, table)).select("conn_id", *cols)


def detect_syn_flood(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Rows that look like a SYN flood: many unanswered connection attempts."""
    return _detect(spark, data_dir, R.syn_flood(**thresholds))


def detect_port_scan(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Rows that look like a port scan: many connections spread over services."""
    return _detect(spark, data_dir, R.port_scan(**thresholds))


def detect_brute_force(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Rows with repeated failed logins."""
    return _detect(spark, data_dir, R.brute_force(**thresholds))


def detect_root_compromise(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Rows with a root shell, or root operations after login."""
    return _detect(spark, data_dir, R.root_compromise(**thresholds))


def detect_icmp_flood(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Rows of heavy ICMP traffic to one service."""
    return _detect(spark, data_dir, R.icmp_flood(**thresholds))


def detect_guest_access(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Guest logins on a sensitive service."""
    return _detect(spark, data_dir, R.guest_access(**thresholds))


def detect_file_activity(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """File creation alongside hot indicators."""
    return _detect(spark, data_dir, R.file_activity(**thresholds))


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection with the ids of the default rules it triggers, in order."""
    return read_capture(spark, data_dir).select("conn_id", R.RuleSet().triggered().alias("triggered"))


def flag_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections triggering at least one default rule, with the number matched."""
    rs = R.RuleSet()
    return rs.suspicious(read_capture(spark, data_dir)).select(
        "conn_id", "src_ip", rs.n_matched().alias("n_rules"))


def max_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection the highest severity among matching default rules."""
    rs = R.RuleSet()
    return (read_capture(spark, data_dir)
            .select("conn_id", rs.max_rank().alias("severity_rank"))
            .select("conn_id", R.severity_name(F.col("severity_rank")).alias("max_severity"), "severity_rank"))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable alert line per connection, or an OK line."""
    rs = R.RuleSet()
    return (read_capture(spark, data_dir)
            .select("conn_id", rs.triggered().alias("triggered"), rs.max_severity().alias("sev"))
            .select("conn_id", R.alert_text(F.col("triggered"), F.col("sev")).alias("alert")))


def large_upload_rule() -> R.Rule:
    """An example user rule: a large upload after login."""
    return R.Rule("LARGE_UPLOAD", "large upload after login",
                  (F.col("src_bytes") > F.lit(100000)) & F.col("logged_in"), "MEDIUM")


def _rule_rows(df: DataFrame, rule: R.Rule) -> DataFrame:
    return rule.filter(df).select("conn_id", F.lit(rule.id).alias("rule_id"), F.lit(rule.severity).alias("severity"))


def rule_match(spark: SparkSession, data_dir: str, rule: R.Rule | None = None) -> DataFrame:
    """Connections satisfying one user-given rule."""
    return _rule_rows(read_capture(spark, data_dir), rule or large_upload_rule())


def rule_and(spark: SparkSession, data_dir: str, a: R.Rule | None = None, b: R.Rule | None = None) -> DataFrame:
    """Connections where both rules match (default SYN flood and port scan)."""
    rule = (a or R.syn_flood()).and_(b or R.port_scan())
    return _rule_rows(read_capture(spark, data_dir), rule)


def rule_or(spark: SparkSession, data_dir: str, a: R.Rule | None = None, b: R.Rule | None = None) -> DataFrame:
    """Connections where either rule matches, with which side matched."""
    a = a or R.brute_force()
    b = b or R.root_compromise()
    rule = a.or_(b)
    return (rule.filter(read_capture(spark, data_dir))
            .select("conn_id", F.lit(rule.id).alias("rule_id"), F.lit(rule.severity).alias("severity"),
                    a.matches().alias("matched_a"), b.matches().alias("matched_b")))


def rule_not(spark: SparkSession, data_dir: str, a: R.Rule | None = None) -> DataFrame:
    """Connections where the rule does not match (default suspicious file activity)."""
    return _rule_rows(read_capture(spark, data_dir), (a or R.file_activity()).negate())


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per default rule and rows matching several, with attack matches."""
    rs = R.RuleSet()
    attack = F.col("attack")
    multi = F.col("n_rules") >= F.lit(2)
    aggs = []
    for i, r in enumerate(rs.rules):
        aggs += [F.count_if(F.col(f"r{i}")).alias(f"m{i}"), F.count_if(F.col(f"r{i}") & attack).alias(f"a{i}")]
    aggs += [F.count_if(multi).alias("m_multi"), F.count_if(multi & attack).alias("a_multi")]
    rows = [F.struct(F.lit(r.id).alias("rule_id"), F.lit(i + 1).alias("position"),
                     F.lit(r.severity).alias("severity"), F.col(f"m{i}").alias("matches"),
                     F.col(f"a{i}").alias("attack_matches"))
            for i, r in enumerate(rs.rules)]
    rows.append(F.struct(F.lit("MULTIPLE").alias("rule_id"), F.lit(len(rs.rules) + 1).alias("position"),
                         F.lit(None).cast("string").alias("severity"), F.col("m_multi").alias("matches"),
                         F.col("a_multi").alias("attack_matches")))
    verdicts = read_capture(spark, data_dir).select(
        F.coalesce(is_attack("label"), F.lit(False)).alias("attack"), rs.n_matched().alias("n_rules"),
        *[r.matches().alias(f"r{i}") for i, r in enumerate(rs.rules)])
    return verdicts.agg(*aggs).select(F.inline(F.array(*rows)))


def rule_confusion_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of each default rule used alone, on the test capture."""
    rs = R.RuleSet()
    actual = F.col("actual")
    aggs, rows = [], []
    for i, r in enumerate(rs.rules):
        cells = confusion_aggs(F.col(f"r{i}"), actual)
        aggs += [c.alias(f"{name}{i}") for c, name in zip(cells, ["tp", "fp", "tn", "fn"])]
        rows.append(F.struct(F.lit(r.id).alias("rule_id"),
                             *[F.col(f"{name}{i}").alias(name) for name in ["tp", "fp", "tn", "fn"]]))
    verdicts = read_capture(spark, data_dir, TEST_CAPTURE).select(
        is_attack("label").alias("actual"), *[r.matches().alias(f"r{i}") for i, r in enumerate(rs.rules)])
    return verdicts.agg(*aggs).select(F.inline(F.array(*rows)))


def rule_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven default rules as one detector on the test capture: counts and metrics."""
    rs = R.RuleSet()
    verdicts = read_capture(spark, data_dir, TEST_CAPTURE).select(
        rs.any_match().alias("pred"), is_attack("label").alias("actual"))
    counts = verdicts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pred")).alias("suspicious_rows"),
        *confusion_aggs(F.col("pred"), F.col("actual")),
    )
    return counts.select("*", *metric_columns())


def detection_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks per family in the test capture and how many the default rules catch."""
    rs = R.RuleSet()
    attacks = read_capture(spark, data_dir, TEST_CAPTURE).filter(is_attack("label"))
    return (attacks.groupBy(attack_family("label").alias("family"))
            .agg(F.count(F.lit(1)).alias("attacks"), F.count_if(rs.any_match()).alias("detected"))
            .withColumn("recall", F.col("detected") / F.col("attacks")))


def host_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host: connections, rule alerts, attacks, highest severity, time span."""
    rs = R.RuleSet()
    return (read_capture(spark, data_dir).filter(F.col("src_ip").isNotNull())
            .groupBy("src_ip")
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.count_if(rs.any_match()).alias("alerts"),
                 F.count_if(is_attack("label")).alias("attacks"),
                 F.max(rs.max_rank()).alias("rank"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .select("src_ip", "connections", "alerts", "attacks",
                    R.severity_name(F.col("rank")).alias("max_severity"), "first_ts", "last_ts"))


def alert_timeline(spark: SparkSession, data_dir: str, width: str = "1 hour") -> DataFrame:
    """Per tumbling window of event time over the training capture:
    connections, rows that trigger a default rule, attack rows and the
    highest alert severity. Late rows land in the window of their event time."""
    rs = R.RuleSet()
    rows = read_capture(spark, data_dir).select(
        F.window("ts", width).alias("w"), rs.any_match().alias("_alert"),
        F.coalesce(is_attack("label"), F.lit(False)).alias("_attack"), rs.max_rank().alias("_rank"))
    return (rows.groupBy("w")
            .agg(F.count(F.lit(1)).alias("connections"), F.count_if(F.col("_alert")).alias("alerts"),
                 F.count_if(F.col("_attack")).alias("attacks"), F.max("_rank").alias("_rank"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "connections",
                    "alerts", "attacks", R.severity_name(F.col("_rank")).alias("max_severity")))


def attack_incidents(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Each source host's alerts grouped into incidents, which end when no alert follows for ``gap_minutes`` of event time:
    targets, services, rules and highest severity of each."""
    rs = R.RuleSet()
    mask = sum((F.when(r.matches(), 1 << i).otherwise(0) for i, r in enumerate(rs.rules)), F.lit(0))
    alerts = rs.suspicious(read_capture(spark, data_dir)).where("src_ip is not null").select(
        "conn_id", "src_ip", "ts", F.col("dst_ip").alias("targets"), F.col("service").alias("services"), mask.alias("mask"), rs.max_rank().alias("rank"))
    found = group_by_gaps(P.dedupe(alerts), "src_ip", "ts", gap_minutes, ["targets", "services"], {"mask": F.bit_or, "rank": F.max})
    rules = F.array_compact(F.array(*[F.when(F.col("mask").bitwiseAND(1 << i) > 0, r.id) for i, r in enumerate(rs.rules)]))
    return found.select("src_ip", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), F.col("rows").alias("alerts"), "targets", "services",
                        rules.alias("rules"), R.severity_name(F.col("rank")).alias("max_severity"))


def staged_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root actions on a machine after a failed login there, after a scan by the same source host: the times of all three stages."""
    stages = {"scan": R.port_scan(), "login": R.brute_force(), "root": R.root_compromise()}
    rows = R.RuleSet(list(stages.values())).suspicious(read_capture(spark, data_dir)).where("src_ip is not null")
    rows = P.dedupe(rows.select("conn_id", "src_ip", "dst_ip", "ts", *[r.matches().alias(n) for n, r in stages.items()]))
    logins = latest_before(rows.where("login").select("src_ip", "dst_ip", "ts"), rows.where("scan"), ["src_ip"], "ts", "scan")
    logins = logins.where("scan is not null and dst_ip is not null").select("src_ip", "dst_ip", "ts", F.col("scan.ts").alias("scan_ts"))
    roots = latest_before(rows.where("root and dst_ip is not null").select("conn_id", "src_ip", "dst_ip", "ts"), logins, ["src_ip", "dst_ip"], "ts", "login", ["scan_ts"])
    return roots.where("login is not null").select("conn_id", "src_ip", "dst_ip", "login.scan_ts", F.col("login.ts").alias("login_ts"), F.col("ts").alias("root_ts"))


def rule_candidates(spark: SparkSession, data_dir: str, min_covered: float = 0.05, min_share: float = 0.9) -> DataFrame:
    """Proposals for new rules: the simplest conditions on categories, flags and rate buckets that mark attacks which the
    default rules miss."""
    texts = {"protocol_type", "service", "flag"}
    values = {c: F.col(c) if c in texts else bucketize_rate(c) if c in RATE_COLUMNS else F.col(c).cast("string")
              for c in RECORD_COLUMNS if c in {*texts, *VECTOR_FLAGS, *RATE_COLUMNS}}
    missed = read_capture(spark, data_dir).filter(F.col("label").isNotNull() & ~R.RuleSet().any_match())
    missed = P.dedupe(missed.select("conn_id", "label", *values))
    return find_conditions(missed, is_attack("label"), values, min_covered, min_share)
