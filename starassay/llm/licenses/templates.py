"""Templates for common public licences and their notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A pattern in ``automata`` markup, with the label and confidence assigned to its matches."""

    label: str
    markup: str
    confidence: float = 1.0


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


def _optional(markup: str) -> str:
    return f"<<beginOptional>> {markup} <<endOptional>>"


def _repeated(markup: str) -> str:
    return f"<<beginRepeat>> {markup} <<endRepeat>>"


PHRASE_CONFIDENCE = 0.5

# Standalone phrases, which may be either a licence notice or just a mention.
PHRASES = (
    Template("cc-by", "CC BY", PHRASE_CONFIDENCE),
    Template("gpl", "General Public License", PHRASE_CONFIDENCE),
    Template("reserved", "All rights reserved", PHRASE_CONFIDENCE),
)

_NAME = '<<var;name="name";match=".+">>'
_LICENSE = _one_of("license", "licence")
_LICENSED_UNDER = f"""
    {_one_of("licensed", "licenced", "released", "distributed", "published", "available")} under
    {_optional("the terms of")} {_optional(_one_of("the", "a", "an"))}
"""

# GNU licences as (identifier, qualifier before "General Public License", version).
_GNU = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2 1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)
# Creative Commons licence conditions as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Notices that declare a work's licence. Labels are lowercase SPDX identifiers.
NOTICES = (
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    Template(
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_optional('Version')} 2.0",
    ),
    Template(
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_one_of('v', 'version')} 2.0",
    ),
    Template(
        "cc0-1.0",
        f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        Template(
            label,
            f"""{_LICENSED_UNDER} GNU {qualifier} General Public License
            {_optional("as published by the Free Software Foundation")} {_optional("either")}
            {_one_of(f"version {version}", f"v{version}")}""",
        )
        for label, qualifier, version in _GNU
    ),
    *(
        Template(
            f"cc-{abbrev}-4.0",
            f"{_LICENSED_UNDER} {_one_of(f'CC {abbrev}', f'Creative Commons {full_name}')} 4.0",
        )
        for abbrev, full_name in _CREATIVE_COMMONS
    ),
)

# SPDX identifiers recognised in tags, and the suffixes that indicate a different licence.
_SPDX_IDENTIFIERS = (
    *(
        "0bsd",
        "apache-2.0",
        "artistic-2.0",
        "bsd-2-clause",
        "bsd-3-clause",
        "bsl-1.0",
        "cc0-1.0",
    ),
    *("epl-1.0", "epl-2.0", "isc", "mit", "mit-0", "mpl-2.0", "unlicense", "zlib"),
    *(label for label, _, _ in _GNU),
    *(f"cc-{abbrev}-4.0" for abbrev, _ in _CREATIVE_COMMONS),
)
_NO_VARIANT = (
    '<<notBefore;match="0|acknowledgement|advertising|clear|cmu|lbnl|patent|views">>'
)
_SPDX_OPERAND = f"""
    {_one_of(*(label.replace(".", " ") for label in _SPDX_IDENTIFIERS))}
    {_optional(_one_of("only", "or-later"))}
    {_optional(_one_of("WITH Linux-syscall-note", "WITH LLVM-exception"))}
"""

# SPDX tags in source files. Each licence in an expression such as "MIT OR Apache-2.0" is matched.
SPDX_TAGS = tuple(
    Template(
        label,
        f"""SPDX-License-Identifier: {_repeated(_SPDX_OPERAND + _one_of("AND", "OR"))}
        {label} {_NO_VARIANT}""",
    )
    for label in _SPDX_IDENTIFIERS
)

_SOFTWARE = _one_of("Software", "Materials")
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED {_optional(f"BY {_NAME}")} "AS IS" AND ANY
    {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL {_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""

# Short licences that are usually included in full, from the grant to the end of the disclaimer.
LICENSE_TEXTS = (
    Template(
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE}
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit
        persons to whom the {_one_of("Software is", "Materials are")} furnished to do so, subject
        to the following conditions: The above copyright notice and this permission notice
        {_optional("(including the next paragraph)")} shall be included in all copies or
        substantial portions of the {_SOFTWARE}.
        THE {_one_of("SOFTWARE IS", "MATERIALS ARE")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO
        EVENT SHALL {_NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        {_SOFTWARE} OR THE USE OR OTHER DEALINGS IN THE {_SOFTWARE}.""",
    ),
    Template(
        "isc",
        f"""Permission to use, copy, modify, and {_optional("or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} {_one_of("DISCLAIMS", "DISCLAIM")} ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    Template("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_optional("3.")} Neither the name of {_NAME} nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission. {_BSD_DISCLAIMER}""",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES, *SPDX_TAGS, *LICENSE_TEXTS)
