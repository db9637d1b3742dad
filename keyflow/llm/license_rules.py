"""Known licence sentences, and the rules that make up notices and licence texts from them.

Names of programs, authors and organisations vary, so ``SENTENCES`` leaves out
parts that begin with one, and ``WORDINGS`` makes names inside a sentence equal.
"""

from __future__ import annotations

#: Wordings that count as one, as regular expressions on texts in lower case; a space also stands for a line break.
WORDINGS = [
    (r"([\x01\x02]) (?:(?:this|the) (?:\w+ ){0,3}is )?(?:licensed|released|distributed|available|published) under (?:the terms of )?(?:the |a )?", "$1 licensed under "),
    ("(neither the names? of|software is provided by|software is provided as is and) .{1,200}? (may be used to endorse|as is and any express|disclaims? all warranties)", "$1 name $2"),
]

#: Sentences of common licence notices and texts, by identifier.
SENTENCES = {
    "reserved": "All rights reserved",
    "apache-notice-the-license": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-permissions": "See the License for the specific language governing permissions and limitations under the License",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "bsd-permit": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "isc-as-is": 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS',
    "mpl-2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "gnu-implied": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
}
#: The sentences that make up each notice or text, in order, with the licence's SPDX identifier.
RULES = [
    ("LicenseRef-all-rights-reserved", ["reserved"]),
    ("Apache-2.0", ["apache-notice-the-license", "apache-compliance", "apache-copy", "apache-as-is", "apache-permissions"]),
    ("Apache-2.0", ["apache-title"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-as-is"]),
    ("BSD-2-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is"]),
    ("BSD-4-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse", "bsd-as-is"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("ISC", ["isc-grant-and", "isc-as-is"]),
    ("0BSD", ["0bsd-grant", "isc-as-is"]),
    ("MPL-2.0", ["mpl-2-subject", "mpl-2-copy"]),
    ("Unlicense", ["unlicense"]),
]

#: Names that one-line notices give to licences.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0", "Apache License v2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal", "CC0"],
}
#: GNU licences: short name, name, and versions with the years of their texts.
GNU = [
    ("GPL", "General Public License", {"2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Library General Public License", {"2": "June 1991"}),
    ("LGPL", "Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", "Affero General Public License", {"3": "19 November 2007"}),
]
for short, name, versions in GNU:
    for version, date in versions.items():
        spdx = f"{short}-{version if '.' in version else version + '.0'}"
        later, only = f"{spdx}-or-later", f"{spdx}-only"
        for mark in (",", ";"):
            granted = f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation{mark}"
            for kind, ends in {
                later: [f"either version {version} of the License, or (at your option) any later version", f"either version {version}, or (at your option) any later version"],
                only: [f"version {version} of the License", f"version {version}"],
            }.items():
                for end in ends:
                    SENTENCES[f"{granted} {end}"] = f"{granted} {end}"
                    RULES.append((kind, [f"{granted} {end}", "gnu-implied"]))
        SENTENCES[f"{spdx}-title"] = f"GNU {name} Version {version}, {date}"
        RULES.append((only, [f"{spdx}-title"]))
        NAMES[only] = [f"GNU {name}, version {version}", f"GNU {name} v{version}", f"GNU {name} v{version}.0", f"{short}v{version}", f"{short}-{version}.0", spdx, only]
        NAMES[later] = [f"GNU {name}, version {version} or later", f"GNU {name}, version {version} or any later version", f"GNU {name} v{version} or later", f"{short}v{version} or later", later]

for terms, title in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for version, kind in {"4.0": "International", "3.0": "Unported"}.items():
        full = f"Creative Commons {title} {version}"
        NAMES[f"CC-{terms}-{version}"] = [f"CC {terms} {version}", f"{full} {kind} License", f"{full} {kind}", f"{full} License", full]

for licence, names in NAMES.items():
    for name in names:
        SENTENCES[name] = f"Licensed under the {name}"
        RULES.append((licence, [name]))

#: Identifiers of older SPDX lists that have a new name.
RENAMED = {f"{old}{sign}": f"{old}-{kind}" for old in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for sign, kind in (("", "only"), ("+", "or-later"))}
