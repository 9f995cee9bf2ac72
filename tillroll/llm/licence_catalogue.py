"""Reference texts for common licences and licence notices, keyed by SPDX identifier."""

from itertools import product
from typing import NamedTuple


class LicenceVariant(NamedTuple):
    """A text variant that identifies a licence."""

    licence: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Full text for short licences; the first paragraph of the standard file header for long ones.
LICENCE_TERMS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0-or-later": _GPL_HEADER.format("Affero ", 3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_HEADER.format("", 2),
    "GPL-3.0-or-later": _GPL_HEADER.format("", 3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Licence names as they appear in titles and notices.
_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "Unlicense": ["Unlicense"],
}
_VERSIONED_NAMES = {
    "AGPL-3.0-only": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], 3),
    "Apache-2.0": (["Apache License", "Apache"], 2),
    "GPL-2.0-only": (["GNU General Public License", "GNU GPL", "GPL"], 2),
    "GPL-3.0-only": (["GNU General Public License", "GNU GPL", "GPL"], 3),
    "LGPL-3.0-only": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], 3),
    "MPL-2.0": (["Mozilla Public License", "MPL"], 2),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# The parts of a one-line notice, such as "This work is licensed under the MIT License".
_SUBJECTS = ["", "This work is", "This project is", "This software is"]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "a", "the", "the terms of the"]


def build_common_variants() -> list[LicenceVariant]:
    """Build each licence's variants: SPDX tag, one-line notices, and titled and untitled terms."""
    names = _build_licence_names()
    variants = [
        LicenceVariant("LicenseRef-All-Rights-Reserved", "All rights reserved.")
    ]
    for licence in sorted(LICENCE_TERMS.keys() | names.keys()):
        aliases = names.get(licence, [])
        notices = map(
            " ".join, product(_SUBJECTS, _VERBS, _ARTICLES, [licence, *aliases])
        )
        texts = [f"SPDX-License-Identifier: {licence}", *notices]
        if licence in LICENCE_TERMS:
            titles = ["", *aliases, *(f"The {name}" for name in aliases)]
            texts += (f"{title}\n{LICENCE_TERMS[licence]}" for title in titles)
        variants += (LicenceVariant(licence, text) for text in texts)
    return variants


def _build_licence_names() -> dict[str, list[str]]:
    names = dict(_NAMES)
    for licence, (titles, major_version) in _VERSIONED_NAMES.items():
        name_parts = product(
            titles, ["version", "v", ""], [f"{major_version}", f"{major_version}.0"]
        )
        names[licence] = list(map(" ".join, name_parts))
    for (code, title), version in product(_CREATIVE_COMMONS.items(), ["3.0", "4.0"]):
        suffixes = ["", "License", "International License", "Unported License"]
        names[f"CC-{code}-{version}"] = [
            f"Creative Commons {title} {version} {suffix}" for suffix in suffixes
        ]
    return names
