"""The standard notices of common licences, as their publishers word and wrap them."""

import random

import pytest

from strata.llm.licences import RULES, match_rules, sentence_ids

APACHE = '''Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.'''
GNU = '''This program is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name} for more details.

You should have received a copy of the GNU {name}
along with this program.  If not, see <https://www.gnu.org/licenses/>.'''
LGPL = '''This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.'''
MPL = '''This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.'''
ISC = '''Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE.'''
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
NOTICES = [
    ("Apache-2.0", APACHE),
    ("GPL-3.0", GNU.format(mark=":", name="General Public License", version=3)),
    ("GPL-2.0", GNU.format(mark=";", name="General Public License", version=2)),
    ("AGPL-3.0", GNU.format(mark=":", name="Affero General Public License", version=3)),
    ("LGPL-3.0", GNU.format(mark=":", name="Lesser General Public License", version=3)),
    ("LGPL-2.1", LGPL),
    ("MPL-2.0", MPL),
    ("ISC", ISC),
    ("CC-BY-4.0", CC.format("")),
    ("CC-BY-NC-SA-4.0", CC.format("-NonCommercial-ShareAlike")),
]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("licence, notice", NOTICES, ids=[name for name, _ in NOTICES])
def test_standard_notices_are_recognised(licence, notice, mark):
    text = "\n".join((mark + line).rstrip() for line in ["Copyright 2020 The Authors", "", *notice.split("\n")])
    found, unknown = sentence_ids(text)
    assert (match_rules(found), unknown) == ([licence], 0)


def test_the_whole_apache_notice_is_known():
    assert sentence_ids(APACHE)[0] == ["apache2-name", "apache2-use", "apache2-copy", "apache2-warranty", "apache2-limits"]


BSD = '''Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
'''
THIRD = '''3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
'''


@pytest.mark.parametrize("text, licences", [
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint main() {", ["MIT", "Apache-2.0"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0", ["GPL-2.0"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details", ["MIT"]),
    ("This project is licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("This project is licensed under the GPLv3.", ["GPL-3.0"]),
    ("Licensed under LGPL-2.1+.", ["LGPL-2.1"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Released under the 3-clause BSD license.", ["BSD-3-Clause"]),
    ("This book is released to the public domain.", ["public domain"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This work is released under CC0.", ["CC0-1.0"]),
    (BSD + THIRD, ["BSD-3-Clause"]), (BSD, ["BSD-2-Clause"]),
    ("The river runs past the public house.", []), ("", []), (None, []),
])
def test_common_statements_name_their_licence(text, licences):
    found, unknown = sentence_ids(text)
    assert (match_rules(found), unknown) == (licences, 0)


def test_rules_match_like_replacements_in_a_string():
    rng = random.Random(1)
    letters = {name: chr(0x4E00 + i) for i, name in enumerate(dict.fromkeys(n for _, wanted in RULES for n in wanted))}
    common = [n for _, wanted in RULES if len(wanted) > 1 for n in wanted] + rng.sample(list(letters), 5)
    for _ in range(500):
        names = [rng.choice(common) for _ in range(rng.randrange(12))]
        text, places = "".join(letters[n] for n in names), {}
        for licence, wanted in RULES:
            part = "".join(letters[n] for n in wanted)
            while part in text:
                places[text.index(part)] = licence
                text = text.replace(part, "." * len(part), 1)
        assert match_rules(names) == list(dict.fromkeys(places[at] for at in sorted(places)))
