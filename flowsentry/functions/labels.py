"""Ground truth from the label column: clean text, attack flag, class, family."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 count as white space at either end of a field.
_EDGE_SPACE = "".join(map(chr, range(0x21)))

# Attack names per family; the lower-cased clean label is looked up here.
ATTACK_FAMILIES: dict[str, list[str]] = {
    "dos": ["neptune", "smurf", "back", "teardrop", "pod", "land", "apache2", "udpstorm",
            "processtable", "mailbomb"],
    "probe": ["satan", "ipsweep", "nmap", "portsweep", "mscan", "saint"],
    "r2l": ["guess_passwd", "ftp_write", "imap", "phf", "multihop", "warezmaster", "warezclient",
            "spy", "xlock", "xsnoop", "snmpguess", "snmpgetattack", "sendmail", "named", "worm"],
    "u2r": ["buffer_overflow", "loadmodule", "rootkit", "perl", "sqlattack", "xterm", "ps",
            "httptunnel"],
}
FAMILIES: list[str] = ["dos", "probe", "r2l", "u2r", "unknown"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove characters <= U+0020 from both ends (Java's ``String.trim``)."""
    return F.btrim(_col(c), F.lit(_EDGE_SPACE))


def clean_label(c: str | Column = "label") -> Column:
    """Trimmed label with one trailing dot dropped; case kept; null stays null."""
    return F.regexp_replace(strip_edges(c), r"\.\z", "")


def is_attack(c: str | Column = "label") -> Column:
    """True unless the clean label is 'normal' in any case; null for a null label."""
    return F.lower(clean_label(c)) != F.lit("normal")


def attack_class(c: str | Column = "label") -> Column:
    """'attack' or 'normal'; null for a null label."""
    return F.when(is_attack(c), F.lit("attack")).when(~is_attack(c), F.lit("normal"))


def attack_target(c: str | Column = "label") -> Column:
    """1.0 for an attack, 0.0 for normal, null for a null label."""
    return is_attack(c).cast("double")


def attack_family(c: str | Column = "label") -> Column:
    """dos, probe, r2l, u2r, normal or unknown, from the lower-cased clean label."""
    name = F.lower(clean_label(c))
    expr = F.when(name.isNull(), F.lit(None).cast("string")).when(name == "normal", F.lit("normal"))
    for family, names in ATTACK_FAMILIES.items():
        expr = expr.when(name.isin(names), F.lit(family))
    return expr.otherwise(F.lit("unknown"))
