"""Built-in licence catalogue: licence names, standard notices, and the full text of short licences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Fragments used to generate common one-sentence licence notices.
_SUBJECTS = (
    "",
    "This work is ",
    "This file is ",
    "This project is ",
    "This software is ",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")

# Official text of the short licences and standard licence headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_NO_ENDORSEMENT),
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
}

# The three paragraphs of the GNU header, and the current and historical addresses used in the last one.
_GNU_HEADER = (
    """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""",
    """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.""",
    "You should have received a copy of the {name} along with this {work}. If not, {address}.",
)
_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
)

# GNU licence families with their versions, and the terms that make up Creative Commons licences.
_GNU_FAMILIES = {
    "GPL": ("General", "2.0", "3.0"),
    "LGPL": ("Lesser General", "2.1", "3.0"),
    "AGPL": ("Affero General", "3.0"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {"BY": "permissive", "BY-SA": "copyleft"} | dict.fromkeys(
    ("BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), "restricted"
)


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield an (SPDX identifier, category, text) tuple for every built-in licence text."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for license_id, category, names in _iter_licenses():
        texts = [f"SPDX-License-Identifier: {license_id}"]
        notice_parts = product(_SUBJECTS, _VERBS, ("", "the "), (license_id, *names))
        texts += [
            f"{subject}{verb} {article}{name}."
            for subject, verb, article, name in notice_parts
        ]
        if license_id in _LICENSE_TEXTS:
            texts += [
                f"{title}\n{_LICENSE_TEXTS[license_id]}"
                for title in ("", names[0], f"The {names[0]} ({license_id})")
            ]
        yield from ((license_id, category, text) for text in texts)
    for (license_id, name, version), work_type in product(
        _iter_gnu_licenses(), ("program", "library")
    ):
        headers = (
            "\n".join(_GNU_HEADER[:num_paragraphs]).format(
                work=work_type, name=name, version=version, address=address
            )
            for num_paragraphs, address in product((3, 2, 1), _GNU_ADDRESSES)
        )
        yield from (
            (f"{license_id}-or-later", "copyleft", text)
            for text in dict.fromkeys(headers)
        )


def _iter_gnu_licenses() -> Iterator[tuple[str, str, str]]:
    for family, (variant, *versions) in _GNU_FAMILIES.items():
        yield from (
            (f"{family}-{version}", f"GNU {variant} Public License", version)
            for version in versions
        )


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        yield license_id, "permissive", [f"{license_id} License"]
    yield "Apache-2.0", "permissive", ["Apache License, Version 2.0"]
    yield "MPL-2.0", "copyleft", ["Mozilla Public License, Version 2.0"]
    yield "Unlicense", "public_domain", []
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"]
    for license_id, name, version in _iter_gnu_licenses():
        for id_suffix, name_suffix in {
            "": "",
            "-only": " only",
            "-or-later": " or later",
        }.items():
            yield license_id + id_suffix, "copyleft", [
                f"{name}, version {version}{name_suffix}"
            ]
    for (terms, category), version in product(_CC_CATEGORIES.items(), ("3.0", "4.0")):
        name = f"Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))} {version}"
        yield f"CC-{terms}-{version}", category, [name, f"{name} International License"]
