"""Built-in license texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Standard text of short licenses and file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the
License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

FULL_TEXTS = {
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "GPL-2.0-or-later": _GPL_HEADER.format(2),
    "GPL-3.0-or-later": _GPL_HEADER.format(3),
    "ISC": _ISC,
    "MIT": _MIT,
}

# Copies of a license often omit the guidance that follows the terms.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_FURTHER_READING = "For more information, please refer to"

# Names used for each license in notices.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "ISC": ["ISC"],
    "MIT": ["MIT"],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ],
    "Unlicense": ["Unlicense"],
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CC_FAMILIES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _NAMES.items()
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            version_variants = dict.fromkeys([version, str(float(version))])
            prefixes = [f"{name}, version ", f"{name} v", f"{family} v", f"{family}-"]
            names = [
                prefix + variant for prefix in prefixes for variant in version_variants
            ]
            yield f"{family}-{float(version)}-only", names
            yield f"{family}-{float(version)}-or-later", [
                f"{name} or later" for name in names
            ]
    for family, name in _CC_FAMILIES.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            title = f"Creative Commons {name} {version}"
            yield f"CC-{family}-{version}", [
                f"CC {family} {version}",
                title,
                f"{title} {scope}",
            ]


def load_long_license_texts() -> dict[str, str]:
    """Load bundled long licenses. GNU texts are '-only', as only a notice grants later versions."""
    license_dir = files("wreckon.llm") / "entire_licenses"
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in sorted(license_dir.iterdir(), key=lambda file: file.name)
    }


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield (license_id, text) pairs. Other notice prefixes normalize to 'Licensed under'."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, names in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in names:
            yield license_id, f"Licensed under {name}."
            yield license_id, f"Licensed under the {name} License."
    for license_id, text in FULL_TEXTS.items():
        names = _NAMES.get(license_id, [])
        titles = [f"{name} License" for name in names] + [
            f"The {name} License ({name})" for name in names
        ]
        for title in ("", *titles):
            yield license_id, f"{title}\n\n{text}"
            yield license_id, f"{title}\n\nAll rights reserved.\n\n{text}"
    for license_id, text in load_long_license_texts().items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for variant in dict.fromkeys(
            [text, terms, terms + end_marker, text.partition(_FURTHER_READING)[0]]
        ):
            yield license_id, variant
