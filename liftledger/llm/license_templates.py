"""Templates for common license texts and notices, labeled by SPDX identifier where one exists."""

import re
from typing import NamedTuple

WORD = re.compile(r"[^\W_]+")


class LicenseTemplate(NamedTuple):
    """One variant of a license's text or notice.

    ``naming`` is a regex applied to a match's tokens (see ``tokenize_license_text``), each preceded by a space.
    """

    license: str
    text: str
    naming: str = ""


def tokenize_license_text(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    # Lowercasing a dotted capital I produces a combining mark, which would split the word in two.
    lowercased = text.replace("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "i").lower()
    return WORD.findall(lowercased.replace("licenc", "licens"))


def _build_name_pattern(name: str) -> str:
    """Build a regex that matches a license name with or without its leading article.

    A version suffix such as ", version 2" is optional, but must match if present.
    """
    title, _, version = re.sub("^(a|the) ", "", name).partition(", version ")
    title = " ".join(tokenize_license_text(title))
    version = " ".join(tokenize_license_text(version))
    no_minor_version = r"(?! [1-9]\b)" if re.search("version [0-9]+$", name) else ""
    if not version:
        return rf" {title}\b{no_minor_version}"
    return rf" {title}\b(?: (?:version |v ?)?{version}\b{no_minor_version}|(?! (?:version |v ?)?[0-9]))"


# Prefixes that precede the license name in one-sentence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
    "Distributed under the terms of",
)

# Creative Commons license terms and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Names used for each license in one-sentence notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPLv3"),
    "Apache-1.1": (
        "the Apache License, Version 1.1",
        "the Apache Software License, Version 1.1",
    ),
    "Apache-2.0": (
        "the Apache License, version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-clause BSD License"),
    "BSL-1.0": ("the Boost Software License, version 1.0",),
    **{
        f"CC-{abbreviation}-{version}": (
            f"CC {abbreviation} {version}",
            f"a Creative Commons {terms} {version}",
        )
        for abbreviation, terms in _CC_TERMS.items()
        for version in _CC_VERSIONS
    },
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License Version 1.1", "the MPL 1.1"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the MPL 2.0"),
}

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of {} of the License, or (at
your option) any later version."""

# The reference to each GNU license that is substituted into the header above.
_GNU_REFERENCES = {
    license_id: f"the GNU {variant} Public License as published by the Free Software Foundation, either version {version}"
    for license_id, variant, version in (
        ("AGPL-3.0", "Affero General", "3"),
        ("GPL-1.0", "General", "1"),
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
    )
}

# Opening headings from the full texts of long licenses.
_HEADINGS = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-1.0": "The Artistic License. Preamble. The intent of this document is to state the conditions",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code. CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1. 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0. 1. Definitions",
}

# Full texts of short licenses and standard file headers of longer ones.
_LICENSE_TEXTS = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

COMMON_LICENSES = (
    *(LicenseTemplate(license_id, text) for license_id, text in _LICENSE_TEXTS.items()),
    *(
        LicenseTemplate(license_id, text, _build_name_pattern(text))
        for license_id, text in _HEADINGS.items()
    ),
    *(
        LicenseTemplate(license_id, _GNU_HEADER.format(name), _build_name_pattern(name))
        for license_id, name in _GNU_REFERENCES.items()
    ),
    *(
        LicenseTemplate(
            license_id,
            f"SPDX-License-Identifier: {license_id}",
            _build_name_pattern(license_id),
        )
        for license_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(license_id, f"{prefix} {name}.", _build_name_pattern(name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
