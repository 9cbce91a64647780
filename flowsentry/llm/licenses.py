"""License notices in documents, by ordered signature rules.

Texts are reduced to their lower-case words. Each license has patterns for its
name, and each way of citing one (identifier line, notice, grant, address,
plain mention) turns a name into a rule with its own priority and certainty.
A rule is tried only if the keywords of its license and its citation occur. Where detections overlap,
one that lies inside another of higher priority is suppressed. Within one
priority the longest name wins, as a short name can be part of another license's;
of two ways of citing one name, the longer wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from flowsentry.llm.textmap import WORD_BYTES, map_texts, per_worker

#: What may stand before a version number: "version 2", "v 2", "v2" or "2".
V = "(?: version| v)? ?v?"
#: Label, keyword, and the license's name as a pattern over lower-case words.
LICENSES = (
    ("afl-3.0", "academic", rf"academic free license(?:{V}3(?: 0)?)?"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license(?:{V}3(?: 0)?)?"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("apache-1.1", "apache", rf"apache software license{V}1 1"),
    ("apache-2.0", "apache", rf"apache(?: software)? license{V}2(?: 0)?"),
    ("apsl-2.0", "apple", rf"apple public source license(?:{V}2(?: 0)?)?"),
    ("artistic-2.0", "artistic", rf"artistic license(?:{V}2(?: 0)?)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd license"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd license"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd license"),
    ("bsl-1.0", "boost", rf"boost software license(?:{V}1(?: 0)?)?"),
    ("busl-1.1", "business", rf"business source license(?:{V}1 1)?"),
    ("cc-by-4.0", "commons", r"creative commons attribution(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc-by-nc-4.0", "commons", r"creative commons attribution non ?commercial(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc-by-nc-nd-4.0", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc-by-nc-sa-4.0", "commons", r"creative commons attribution non ?commercial share ?alike(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc-by-nd-4.0", "commons", r"creative commons attribution no ?deriv(?:ative)?s(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc-by-sa-4.0", "commons", r"creative commons attribution share ?alike(?: 4 0)?(?: international)?(?: public)? license"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "distribution", rf"common development and distribution license(?:{V}1(?: 0)?)?"),
    ("cecill-2.1", "cecill", rf"cecill(?: free software)? license(?: agreement)?(?:{V}2 1)?"),
    ("cpl-1.0", "common", rf"common public license(?:{V}1(?: 0)?)?"),
    ("ecl-2.0", "educational", rf"educational community license(?:{V}2(?: 0)?)?"),
    ("epl-2.0", "eclipse", rf"eclipse public license(?:{V}[12](?: 0)?)?"),
    ("eupl-1.2", "union", rf"european union public licen[cs]e(?:{V}1 2)?"),
    ("gfdl-1.3", "documentation", rf"(?:gnu )?free documentation license(?:{V}1 [123])?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license{V}2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license{V}3(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public license"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{V}2 1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{V}3(?: 0)?"),
    ("mit", "mit", r"(?:mit|expat) license"),
    ("mpl-2.0", "mozilla", rf"mozilla public license(?:{V}[12](?: [01])?)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? license"),
    ("odbl-1.0", "database", rf"open database license(?:{V}1(?: 0)?)?"),
    ("ofl-1.1", "font", rf"(?:sil )?open font license(?:{V}1 1)?"),
    ("osl-3.0", "open", rf"open software license(?:{V}3(?: 0)?)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("python-2.0", "python", rf"python(?: software foundation)? license(?:{V}2(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
)
#: Short and other usual forms that name a license wherever they stand.
SHORT_NAMES = (
    ("afl-3.0", "afl", rf"afl{V}3(?: 0)?"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl(?:{V}3(?: 0)?|(?!{V}\d))"),
    ("apache-1.1", "apache", rf"apache{V}1 1 licen[cs]ed?"),
    ("apache-2.0", "apache", rf"apache{V}2(?: 0)? licen[cs]ed?"),
    ("apsl-2.0", "apsl", rf"apsl{V}2(?: 0)?"),
    ("artistic-2.0", "artistic", rf"artistic{V}2(?: 0)? license"),
    ("bsd", "bsd", r"bsd licensed"),
    ("bsd-2-clause", "bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ("bsl-1.0", "bsl", rf"bsl{V}1 0"),
    ("bsl-1.0", "boost", rf"boost(?:{V}1(?: 0)?)? license"),
    ("busl-1.1", "busl", rf"busl(?:{V}1 1)?"),
    ("busl-1.1", "bsl", rf"bsl{V}1 1"),
    ("cc-by-4.0", "cc by", rf"cc by{V}4(?: 0)?"),
    ("cc-by-nc-4.0", "cc by nc", rf"cc by nc(?! nd | sa )(?:{V}4(?: 0)?|(?!{V}\d))"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", rf"cc by nc nd(?:{V}4(?: 0)?|(?!{V}\d))"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", rf"cc by nc sa(?:{V}4(?: 0)?|(?!{V}\d))"),
    ("cc-by-nd-4.0", "cc by nd", rf"cc by nd(?:{V}4(?: 0)?|(?!{V}\d))"),
    ("cc-by-sa-4.0", "cc by sa", rf"cc by sa(?:{V}4(?: 0)?|(?!{V}\d))"),
    ("cddl-1.0", "cddl", rf"cddl(?:{V}1(?: 0)?|(?!{V}\d))"),
    ("cecill-2.1", "cecill", rf"cecill{V}2(?: 1)?"),
    ("cpl-1.0", "cpl", rf"cpl{V}1 0"),
    ("ecl-2.0", "ecl", rf"ecl{V}2(?: 0)?"),
    ("epl-2.0", "epl", rf"epl{V}2(?: 0)?"),
    ("eupl-1.2", "eupl", rf"eupl(?:{V}1 2|(?!{V}\d))"),
    ("gfdl-1.3", "gfdl", rf"(?:gnu )?gfdl(?:{V}1 3|(?!{V}\d))"),
    ("gpl", "gpl", rf"(?:gnu )?gpl(?!{V}\d)"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{V}2(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{V}3(?: 0)?"),
    ("lgpl", "lgpl", rf"(?:gnu )?lgpl(?!{V}\d)"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{V}2 1"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{V}3(?: 0)?"),
    ("mit", "mit licensed", r"mit licensed"),
    ("mit", "expat", r"expat licensed?"),
    ("mpl-2.0", "mpl", rf"mpl{V}2(?: 0)?"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("odbl-1.0", "odbl", rf"odbl(?:{V}1(?: 0)?)?"),
    ("ofl-1.1", "ofl", rf"(?:sil )?ofl(?:{V}1 1)?"),
    ("osl-3.0", "osl", rf"osl{V}3(?: 0)?"),
    ("python-2.0", "psf", rf"psf license(?:{V}2(?: 0)?)?"),
)
#: Names that are also other things, so that they count only where something is put under them.
NAMES_IN_NOTICES = (
    ("apache-2.0", "apache", rf"apache{V}2(?: 0)?"),
    ("artistic-2.0", "artistic", rf"artistic{V}2(?: 0)?"),
    ("bsd", "bsd", r"bsd"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd"),
    ("bsl-1.0", "boost", rf"boost{V}1 0"),
    ("cc-by-4.0", "cc by", rf"cc by(?! nc | nd | sa )(?!{V}\d)"),
    ("isc", "isc ", r"isc"),
    ("mit", "mit ", r"mit"),
    ("mit", "expat", r"expat"),
    ("ncsa", "ncsa", r"ncsa"),
    ("zlib", "zlib", r"zlib"),
)
#: A way of citing: keyword, pattern around the license's name, priority (first wins) and certainty.
CITATIONS = (
    ("spdx", r"spdx license identifier {slug}", 0, 1.0),
    ("licensed", r"(?:is |are )?licensed (?:to you )?under (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the )?{name}", 1, 0.95),
    ("under", r"(?:released|distributed|available|published|redistributed|made available) under (?:the |an? )?(?:terms of )?(?:the )?{name}", 1, 0.9),
    ("under", r"(?:you may|permission) (?:\w+ ){{1,12}}under (?:the |an? )?(?:terms of )?(?:the )?{name}", 1, 0.9),
    ("licenses", r"(?:opensource org|spdx org) licenses {slug}", 2, 0.8),
    ("licen", r"licen[cs]e {name}", 2, 0.8),
    ("", r"{name}", 3, 0.6),
)
#: Phrases that always count, suppressed or not.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
DETECTIONS = "array<struct<label:string,start:bigint,end:bigint,score:double,phrase:boolean>>"


class Signature(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]
    priority: int
    score: float
    phrase: bool = False


def signatures() -> list[Signature]:
    """All rules: every license in every citation, then the plain phrases."""
    made = []
    for names, long in ((LICENSES, True), (SHORT_NAMES, False), (NAMES_IN_NOTICES, False)):
        for label, keyword, name in names:
            slug = re.sub(r"[^a-z0-9]+", " ", label)
            for cue, form, priority, score in CITATIONS:
                if "{slug}" in form and not long or form == "{name}" and names is NAMES_IN_NOTICES:
                    continue
                keys = [cue, slug.split()[0] if "{slug}" in form else keyword, "licen" if " license" in name and long else ""]
                pattern = rf" {form.format(name=f'({name})', slug=f'({slug})')}(?= )"
                made.append(Signature(label, tuple(f" {k}".encode() for k in keys if k), re.compile(pattern.encode()), priority, score))
    plain = [Signature(label, (f" {words} ".encode(),), re.compile(rf" ({words})(?= )".encode()), 4, 0.5, True) for label, words in PHRASES]
    return made + plain


def inside(spans: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which spans (start, end) lie within one of the others."""
    if not len(others) or not len(spans):
        return np.zeros(len(spans), bool)
    others = others[np.argsort(others[:, 0], kind="stable")]
    reach = np.maximum.accumulate(others[:, 1])
    before = np.searchsorted(others[:, 0], spans[:, 0], side="right") - 1
    return (before >= 0) & (reach[before] >= spans[:, 1])


def detect(text: bytes, rules: Iterable[Signature]) -> tuple[int, list[dict]]:
    """Word count of a text, and its detections by words (from 0, end exclusive)."""
    words = text.translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    present: dict[bytes, bool] = {}
    found = []
    for rule in rules:
        for keyword in rule.keywords:
            if keyword not in present:
                present[keyword] = keyword in line
            if not present[keyword]:
                break
        else:
            found += [(m.start(), m.end(), rule, m.span(1)) for m in rule.pattern.finditer(line)]
    if not found:
        return len(words), []
    spans = np.array([f[:2] for f in found], np.int64)
    names = np.array([f[3] for f in found], np.int64)
    priority = np.array([f[2].priority for f in found])
    phrase = np.array([f[2].phrase for f in found])
    widest: dict[tuple, int] = {}
    for start, _, rule, name in found:
        widest[rule.priority, name] = min(start, widest.get((rule.priority, name), start))
    dropped = np.array([start > widest[rule.priority, name] for start, _, rule, name in found])
    for p in np.unique(priority):
        level = np.flatnonzero((priority == p) & ~phrase)
        own = names[level]
        longer = inside(own - [1, 0], own) | inside(own + [0, 1], own)
        dropped[level] |= longer | inside(spans[level], spans[(priority < p) & ~dropped])
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    at = np.searchsorted(spaces, spans)
    return len(words), [{"label": f[2].label, "start": a, "end": b, "score": f[2].score, "phrase": f[2].phrase}
                        for f, (a, b), gone in zip(found, at.tolist(), dropped.tolist(), strict=True) if not gone]


def find_licenses(docs: DataFrame, keep: Sequence[str], text: str = "text", name: str = "licenses") -> DataFrame:
    """The columns `keep` of every document and the struct `name`: n_words and the detections.

    A detection has label, start and end in words, the certainty of its rule
    and whether it is one of the plain phrases. A null text has no words.
    """

    def work(texts: list[bytes]) -> tuple[list, list]:
        rules = per_worker("license-rules", signatures)
        return tuple(zip(*(detect(t, rules) for t in texts), strict=True))

    return map_texts(docs, text, keep, name, f"n_words bigint, found {DETECTIONS}", work)
