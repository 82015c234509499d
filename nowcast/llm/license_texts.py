"""Wordings of well-known licences: whole texts by SPDX identifier, and notices that refer to one.

Long texts lie in ``known_licenses``, one file for each licence, named by its identifier.
"""

from importlib import resources
from itertools import product

MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_2 = """BSD 2-Clause License

Copyright (c) <year>, <copyright holders>

Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: What the three-clause BSD licence adds before the disclaimer.
BSD_NAMES_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.

"""

TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_2,
    "BSD-3-Clause": BSD_2.replace("BSD 2-Clause", "BSD 3-Clause").replace("THIS SOFTWARE IS PROVIDED", BSD_NAMES_CLAUSE + "THIS SOFTWARE IS PROVIDED"),
} | {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in resources.files("nowcast.llm").joinpath("known_licenses").iterdir() if file.name.endswith(".txt")
}

#: Parts of Creative Commons licences in their short and long names.
CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = {"4.0": "International", "3.0": "Unported"}

#: GNU licences: short name, long name and versions.
GNU_LICENSES = [
    ("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "Library General Public License", ["2.0"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "Affero General Public License", ["3.0"]),
]

#: What a sentence calls a licence.
NAMES = {
    "the Apache License, Version 2.0": "Apache-2.0",
    "the Apache License 2.0": "Apache-2.0",
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the Mozilla Public License, version 2.0": "MPL-2.0",
    "the Mozilla Public License 2.0": "MPL-2.0",
}
for short, long, versions in GNU_LICENSES:
    for version in versions:
        for number in {version, version.removesuffix(".0")}:
            NAMES |= {f"the GNU {long}, version {number}": f"{short}-{version}", f"the GNU {short} v{number}": f"{short}-{version}"}
for parts, (version, region) in product(CC_LICENSES, CC_VERSIONS.items()):
    long = "-".join(CC_PARTS[part] for part in parts.split("-"))
    for name in (f"CC {parts} {version}", *(f"{article} Creative Commons {long} {version} {region} License" for article in ("a", "the"))):
        NAMES[name] = f"CC-{parts}-{version}"

OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "This work is licensed under", "This file is licensed under",
    "This project is licensed under", "This software is licensed under",
]

#: Paragraphs at the head of source files.
HEADERS = {
    'Licensed under the Apache License, Version 2.0 (the "License")': "Apache-2.0",
    """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file
    distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under
    the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
    obtain a copy of the License at""": "Apache-2.0",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
    License. You may obtain a copy of the License at""": "Apache-2.0",
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""": "MPL-2.0",
} | {
    f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {long} as published by
    the Free Software Foundation; either version {number} of the License, or (at your option) any later version.""": f"{short}-{version}"
    for work in ("program", "library", "file", "software")
    for short, long, versions in GNU_LICENSES for version in versions for number in {version, version.removesuffix(".0")}
}

#: Lines and paragraphs that put a document under a licence.
NOTICES = (
    {f"{opening} {name}": license for opening in OPENINGS for name, license in NAMES.items()}
    | HEADERS
    | {
        f"SPDX-License-Identifier: {license}{suffix}": license
        for license in {*TEXTS, *NAMES.values()}
        for suffix in (("", "-only", "-or-later") if license.startswith(("GPL", "LGPL", "AGPL", "GFDL")) else ("",))
    }
)


def wordings(text: str) -> set[str]:
    """A licence as documents hold it: with or without its title, and what follows its terms."""
    end = "END OF TERMS AND CONDITIONS"
    terms, _, rest = text.partition(end)
    bodies = {text, terms, terms + end} if rest else {text}
    return bodies | {body.lstrip().split("\n\n", 1)[1] for body in bodies}
