"""Default licence notices and standard paragraphs used for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text template. Words in braces distinguish it from similar licences and must all match."""

    license: str
    text: str


# SPDX identifiers and the corresponding licence names used in one-line notices.
_LICENSE_NAMES = (
    ("AGPL-3.0", "the GNU {Affero} General Public License, version {3}"),
    ("Apache-2.0", "the {Apache} License, Version {2}.0"),
    ("BSD-2-Clause", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "the {BSD 3-Clause} License"),
    ("CC0-1.0", "the {CC0} 1.0 Universal"),
    ("EPL-2.0", "the {Eclipse} Public License, version {2}.0"),
    ("GFDL-1.3", "the GNU {Free Documentation} License, version {1.3}"),
    ("GPL-2.0", "the GNU {General Public} License, version {2}"),
    ("GPL-3.0", "the GNU {General Public} License, version {3}"),
    ("ISC", "the {ISC} License"),
    ("LGPL-2.1", "the GNU {Lesser} General Public License, version {2.1}"),
    ("LGPL-3.0", "the GNU {Lesser} General Public License, version {3}"),
    ("MIT", "the {MIT} License"),
    ("MPL-2.0", "the {Mozilla} Public License, version {2}.0"),
)

# Creative Commons licence conditions (abbreviation to full name) and commonly used versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = ("3.0", "4.0")

# Standard header paragraphs that these licences recommend including in each file.
_APACHE_HEADER = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s
Public License} as published by the Free Software Foundation, either version {%s} of the License, or (at your option)
any later version."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee}
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = """This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

STANDARD_TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *(Template(spdx_id, f"Licensed under {name}") for spdx_id, name in _LICENSE_NAMES),
    *(
        Template(f"CC-{short_name}-{version}", f"Licensed under {name}")
        for short_name, full_name in _CC_CONDITIONS.items()
        for version in _CC_VERSIONS
        for name in (
            f"{{CC {short_name} {version}}}",
            f"a Creative Commons {{{full_name} {version}}} License",
        )
    ),
    Template("AGPL-3.0", _GPL_HEADER % ("Affero General", "3")),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}"),
    Template("GPL-2.0", _GPL_HEADER % ("General", "2")),
    Template("GPL-3.0", _GPL_HEADER % ("General", "3")),
    Template("ISC", _ISC_GRANT),
    Template("LGPL-2.1", _GPL_HEADER % ("Lesser General", "2.1")),
    Template("LGPL-3.0", _GPL_HEADER % ("Lesser General", "3")),
    Template("MIT", _MIT_GRANT),
    Template("MPL-2.0", _MPL_HEADER),
    Template("Unlicense", _UNLICENSE_GRANT),
)
