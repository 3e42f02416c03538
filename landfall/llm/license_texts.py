"""Notice templates for detecting common licences, keyed by SPDX identifier.

Each licence has its usual one-line statements and, if it publishes one, its standard header or grant.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""


def _license_statements(name: str) -> list[str]:
    return [
        f"Licensed under {name}.",
        f"Released under {name}.",
        f"This work is licensed under {name}.",
    ]


def _gnu_notices(name: str, version: str) -> list[str]:
    header = _GNU_HEADER.format(name=name, version=version)
    full_header = f"{header} {_GNU_DISCLAIMER.format(name=name)}"
    return [
        *_license_statements(f"the {name}, version {version}"),
        f"{name} Version {version}",
        header,
        full_header,
    ]


def _creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        *_license_statements(f"CC {code} 4.0"),
        *_license_statements(f"a Creative Commons {name} 4.0 International License"),
    ]


NOTICES = {
    "Apache-2.0": [
        *_license_statements("the Apache License, Version 2.0"),
        "Apache License Version 2.0",
        _APACHE_HEADER,
    ],
    "BSD-2-Clause": [
        *_license_statements("the BSD 2-Clause License"),
        f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_license_statements("the BSD 3-Clause License"),
        f"{_BSD_GRANT} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC0-1.0": [
        *_license_statements("CC0 1.0 Universal"),
        "Dedicated to the public domain under CC0 1.0.",
    ],
    "ISC": [*_license_statements("the ISC License"), _ISC_GRANT],
    "MIT": [*_license_statements("the MIT License"), "MIT License", _MIT_GRANT],
    "MPL-2.0": [
        *_license_statements("the Mozilla Public License, Version 2.0"),
        _MOZILLA_HEADER,
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    **{
        spdx_id: _gnu_notices(*name_and_version)
        for spdx_id, name_and_version in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": _creative_commons_notices(code, name)
        for code, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = [
    *((spdx_id, notice) for spdx_id, notices in NOTICES.items() for notice in notices),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in NOTICES),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
]
