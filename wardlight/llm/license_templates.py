"""Text templates for common licenses and their short notices, labelled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice to match against documents.

    If only a word or two distinguishes it from another license or version, ``name`` holds that
    phrase, which a match must contain exactly.
    """

    license: str
    category: str
    text: str
    name: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_APACHE_NOTICE = "Licensed under the Apache License, Version 2.0."

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""

_NO_ENDORSEMENT_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

# (SPDX identifier, name, version) for each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# (short name, long name, category) for each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_gnu_templates(
    spdx_id: str, name: str, version: str
) -> list[LicenseTemplate]:
    notice_formats = (_GNU_HEADER, "licensed under the {name}, version {version}.")
    texts = [fmt.format(name=name, version=version) for fmt in notice_formats]
    return [
        LicenseTemplate(spdx_id, "copyleft", text, f"version {version}")
        for text in texts
    ]


def _build_creative_commons_templates(
    short_name: str, long_name: str, category: str
) -> list[LicenseTemplate]:
    notice_formats = {
        f"CC {short_name} 4.0": "Licensed under {}.",
        f"{long_name} 4.0": "licensed under a Creative Commons {} International License.",
    }
    spdx_id = f"CC-{short_name}-4.0"
    return [
        LicenseTemplate(spdx_id, category, fmt.format(name), name)
        for name, fmt in notice_formats.items()
    ]


TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License.", "MIT License"
    ),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "permissive", _APACHE_NOTICE, "Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD + _NO_ENDORSEMENT_CLAUSE),
    LicenseTemplate("Unlicense", "permissive", _UNLICENSE),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA),
    *(
        template
        for license in _GNU_LICENSES
        for template in _build_gnu_templates(*license)
    ),
    *(
        template
        for license in _CREATIVE_COMMONS_LICENSES
        for template in _build_creative_commons_templates(*license)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
    ),
)
