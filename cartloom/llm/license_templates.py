"""Templates for common licenses: notices, titles, file headers and short full texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX id, if there is one."""

    license: str
    family: str
    text: str


# Placeholder license id for text that reserves all rights and grants none.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# A notice is one of these prefixes followed by a license name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Maps each license id to its family, followed by the names used in notices.
_LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Artistic-1.0-Perl": ("permissive",),
    "BSL-1.0": ("permissive", "the Boost Software License, Version 1.0"),
    "EPL-2.0": ("copyleft", "the Eclipse Public License 2.0"),
    "MPL-1.1": ("copyleft", "the Mozilla Public License, version 1.1"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-1.0": ("copyleft", "the GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "the GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("copyleft", "CC BY-SA 4.0"),
    "CC-BY-ND-4.0": ("restricted", "CC BY-ND 4.0"),
    "CC-BY-NC-4.0": ("restricted", "CC BY-NC 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "CC0-1.0": ("public domain", "CC0 1.0 Universal"),
    "Unlicense": ("public domain",),
    ALL_RIGHTS_RESERVED: ("restricted",),
}

# Titles of licenses whose full text is too long to include here.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "Artistic-1.0-Perl": 'The "Artistic License"\n\nPreamble',
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal",
}

# Full names of the elements in a Creative Commons license id.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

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
this file except in compliance with the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of {name} as published by the Free Software Foundation, either {version} of the License, or
(at your option) any later version."""

_PASSAGES = (
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_TERMS}"),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", f"{_BSD_GRANT}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_HEADER),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)


def _build_standard_templates() -> tuple[LicenseTemplate, ...]:
    variants = [*_PASSAGES, *_TITLES.items()]
    for license_id, (_, *names) in _LICENSES.items():
        if license_id != ALL_RIGHTS_RESERVED:
            variants.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        if "GPL" in license_id:
            name, version = names[0].split(", ")
            variants.append(
                (license_id, _GNU_HEADER.format(name=name, version=version))
            )
        if license_id.startswith("CC-"):
            elements = "-".join(
                _CC_ELEMENTS[element] for element in license_id.split("-")[1:-1]
            )
            names.append(f"a Creative Commons {elements} 4.0 International License")
        for name in names:
            # Skip the longest prefix for two-word names: it would dominate the similarity score.
            prefixes = (
                _NOTICE_PREFIXES if name.count(" ") > 1 else _NOTICE_PREFIXES[:-1]
            )
            variants += [(license_id, f"{prefix} {name}.") for prefix in prefixes]
    return tuple(
        LicenseTemplate(name, _LICENSES[name][0], text) for name, text in variants
    )


TEMPLATES = _build_standard_templates()
