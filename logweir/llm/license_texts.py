"""Templates for licence detection: standard notices and common one-line statements."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence's SPDX identifier and one variant of its text."""

    license: str
    text: str


# Standard notices and short licence texts, as published by their stewards.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# GNU licences as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Creative Commons licences as (abbreviation, name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# One-line statements start at "under", since it may be preceded by "licensed", "released" or "available".
_LICENSE_TEXTS = (
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("MPL-2.0", _MOZILLA),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (f"{key}-or-later", _GNU.format(name=name, version=version))
        for key, name, version in _GNU_LICENSES
    ),
    *(
        (f"{key}-only", f"under the GNU {name}, version {version}")
        for key, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{key}-{major}.0", f"under CC {key} {major}.0")
        for key, _ in _CREATIVE_COMMONS
        for major in (3, 4)
    ),
    *(
        (f"CC-{key}-4.0", f"Creative Commons {name} 4.0 International")
        for key, name in _CREATIVE_COMMONS
    ),
)
TEMPLATES = tuple(LicenseTemplate(*entry) for entry in _LICENSE_TEXTS)

# Case-insensitive prefilter for candidate passages. Every template must contain a match.
LICENSE_CUE_PATTERN = r"licen[sc]|copyright|rights\s+reserved|permission|redistribut|public\s+domain|creative\s+commons|cc[\s-]+by"
