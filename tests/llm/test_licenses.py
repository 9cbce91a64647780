"""License notices: plain phrases against a word search, suppression on single texts."""

import pytest

from flowsentry.llm.licenses import detect, find_licenses, signatures

from .helpers import words


def labels(text):
    return [(d["label"], d["start"], d["end"]) for d in detect(text.encode(), signatures())[1] if not d["phrase"]]


def test_a_notice_suppresses_the_name_inside_it():
    assert labels("It is licensed under the Apache License, Version 2.0.") == [("apache-2.0", 1, 10)]
    assert labels("SPDX-License-Identifier: MIT") == [("mit", 0, 4)]
    assert labels("no notice here") == []


def test_a_longer_name_suppresses_the_name_inside_it():
    assert labels("GNU Lesser General Public License version 3") == [("lgpl-3.0", 0, 7)]
    assert labels("the GNU Affero General Public License version 3") == [("agpl-3.0", 1, 8)]
    assert [d["label"] for d in detect(b"GNU Lesser General Public License version 3", signatures())[1] if d["phrase"]] == ["gpl"]


def test_both_licenses_of_a_choice_are_found():
    assert {x[0] for x in labels("You may use it under the MIT License or under the Apache License, Version 2.0.")} == {"mit", "apache-2.0"}


FORMS = {
    "afl-3.0": ["AFL-3.0", "AFL v3.0", "Academic Free License v3.0"],
    "agpl-3.0": ["AGPLv3", "GNU AGPL", "AGPL-3.0", "GNU Affero General Public License v3.0"],
    "apache": ["Apache License", "Licensed under the Apache license."],
    "apache-1.1": ["Apache 1.1 license", "Apache Software License v1.1"],
    "apache-2.0": ["Apache 2.0 License", "Apache License v2.0", "Released under Apache-2.0", "License: Apache-2.0", "Apache 2 licensed"],
    "apsl-2.0": ["APSL 2.0"],
    "artistic-2.0": ["Artistic 2.0 license", "Licensed under Artistic-2.0"],
    "bsd": ["BSD license", "a BSD-style license", "License: BSD", "BSD licensed", "released under a BSD license"],
    "bsd-2-clause": ["BSD 2-Clause License", "BSD-2-Clause", "2-clause BSD", "Simplified BSD License"],
    "bsd-3-clause": ["BSD 3-Clause License", "BSD-3-Clause", "three-clause BSD license", "New BSD License", "Licensed under the modified BSD"],
    "bsd-4-clause": ["BSD 4-Clause License", "4-clause BSD"],
    "bsl-1.0": ["BSL-1.0", "Boost License 1.0", "Boost Software License v1.0", "License: Boost 1.0"],
    "busl-1.1": ["BUSL-1.1", "BSL 1.1"],
    "cc-by-4.0": ["CC BY 4.0", "CC-BY-4.0", "Licensed under CC BY."],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0.", "CC-BY-NC"],
    "cc-by-nc-nd-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nd-4.0": ["CC BY-ND 4.0"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "licensed under CC-BY-SA"],
    "cc0-1.0": ["CC0", "CC0 1.0 Universal"],
    "cddl-1.0": ["CDDL", "CDDL-1.0"],
    "cecill-2.1": ["CeCILL-2.1", "CeCILL v2.1"],
    "cpl-1.0": ["CPL-1.0"],
    "ecl-2.0": ["ECL-2.0"],
    "epl-2.0": ["EPL-2.0", "EPL v2", "Eclipse Public License v2.0"],
    "eupl-1.2": ["EUPL", "EUPL v1.2"],
    "gfdl-1.3": ["GFDL", "GNU GFDL 1.3"],
    "gpl": ["GNU GPL", "licensed under the GPL", "GNU General Public License"],
    "gpl-2.0": ["GPLv2", "GPL-2.0-only", "GNU General Public License v2.0"],
    "gpl-3.0": ["GPLv3", "GPLv3+", "GPL 3", "GNU GPL v3", "GPL-3.0-or-later", "GPL version 3", "GNU General Public License v3"],
    "isc": ["License: ISC", "released under ISC", "ISC License"],
    "lgpl": ["GNU LGPL", "GNU Lesser General Public License"],
    "lgpl-2.1": ["LGPLv2.1", "LGPL-2.1"],
    "lgpl-3.0": ["LGPLv3", "GNU LGPL version 3", "GNU Lesser General Public License v3.0"],
    "mit": ["MIT licensed", "License: MIT", "Released under MIT", "Expat license", "MIT License"],
    "mpl-2.0": ["MPL 2.0", "MPLv2", "Mozilla Public License v2.0"],
    "ms-pl": ["Ms-PL"],
    "ncsa": ["License: NCSA"],
    "odbl-1.0": ["ODbL", "ODbL v1.0"],
    "ofl-1.1": ["SIL OFL 1.1", "OFL-1.1"],
    "osl-3.0": ["OSL-3.0"],
    "postgresql": ["PostgreSQL License"],
    "python-2.0": ["PSF License", "Python Software Foundation License"],
    "unlicense": ["The Unlicense"],
    "wtfpl": ["WTFPL"],
    "zlib": ["License: zlib", "zlib License"],
}


@pytest.mark.parametrize("label", FORMS)
def test_every_written_form_has_its_label_only(label):
    assert [(form, {x[0] for x in labels(form)}) for form in FORMS[label]] == [(form, {label}) for form in FORMS[label]]


def test_names_with_other_meanings_need_a_notice():
    for text in ("It runs on Apache 2.0.", "a lab at MIT under a bridge", "CC by mail", "CC BY-SA 3.0", "CC BY-NC-SA 3.0", "linked with zlib"):
        assert labels(text) == [], text
