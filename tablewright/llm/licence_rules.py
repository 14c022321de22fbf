"""Sentences of well-known licences and notices, the sentence orders that identify a licence, and licence names.

Sentences are written as in the published licences; a scan compares them without case and punctuation.
"""

from itertools import product

#: Identifier: sentence.
SENTENCES = {
    "mit-title": "MIT License",
    "mit-title-the": "The MIT License",
    "mit-title-osi": "The MIT License (MIT)",
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions""",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT""",
    "mit-mention": "Released under the MIT License",
    "mit-mention-licensed": "Licensed under the MIT License",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies""",
    "apache-mention": "Licensed under the Apache License, Version 2.0",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-terms": "you may not use this file except in compliance with the License",
    "gpl2-mention": "This work is licensed under the GNU General Public License, version 2",
    "gpl3-mention": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version""",
    "gpl2-free": "This program is free software",
    "gpl2-terms": """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software
        Foundation; either version 2 of the License, or (at your option) any later version""",
    "gpl3-terms": """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software
        Foundation, either version 3 of the License, or (at your option) any later version""",
    "bsd-grant": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met""",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
        in the documentation and/or other materials provided with the distribution""",
    "bsd-names": """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission""",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-liability": "In no event will the authors be held liable for any damages arising from the use of this software",
    "zlib-grant": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
        it and redistribute it freely, subject to the following restrictions""",
    "cc0-waiver": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
        software to the public domain worldwide""",
    "public-domain": "This work is in the public domain",
    "all-rights": "All rights reserved",
}

#: Creative Commons licences by their short names, each in every version, and how texts refer to them.
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CREATIVE_COMMONS_PHRASES = ("Licensed under CC {}", "This work is licensed under CC {}", "Released under CC {}")

#: Licence and its sentences in order. Of the rules that match at a place, the longest holds.
RULES = (
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-title-the",)),
    ("MIT", ("mit-title-osi",)),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-mention",)),
    ("MIT", ("mit-mention-licensed",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-mention",)),
    ("Apache-2.0", ("apache-grant", "apache-terms")),
    ("Apache-2.0", ("apache-grant",)),
    ("GPL-2.0", ("gpl2-mention",)),
    ("GPL-3.0", ("gpl3-mention",)),
    ("GPL-3.0", ("gpl-free",)),
    ("GPL-2.0", ("gpl2-free", "gpl2-terms")),
    ("GPL-3.0", ("gpl2-free", "gpl3-terms")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl2-terms",)),
    ("Zlib", ("zlib-warranty", "zlib-liability", "zlib-grant")),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense",)),
    ("Public-Domain", ("public-domain",)),
    ("All-Rights-Reserved", ("all-rights",)),
)

#: GNU licences: their names, and their versions.
GNU = {
    "GPL": (("General Public License",), ("1.0", "2.0", "3.0")),
    "LGPL": (("Lesser General Public License", "Library General Public License"), ("2.0", "2.1", "3.0")),
    "AGPL": (("Affero General Public License",), ("3.0",)),
}
#: The notice that the GNU licences ask for, as their second and third versions print it.
GNU_NOTICES = (
    """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
        Software Foundation; either version {version} of the License, or (at your option) any later version""",
    """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
        Software Foundation, either version {version} of the License, or (at your option) any later version""",
)

#: Licence and the names that mentions use, besides its identifier.
NAMES = {
    "0BSD": ("Zero-Clause BSD",),
    "AFL-3.0": ("Academic Free License 3.0",),
    "Apache-1.1": ("Apache Software License 1.1",),
    "Apache-2.0": ("Apache License 2.0", "Apache Software License 2.0", "ASL 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("2-Clause BSD", "BSD Two-Clause", "Two-Clause BSD", "Simplified BSD", "FreeBSD License"),
    "BSD-3-Clause": ("3-Clause BSD", "BSD Three-Clause", "Three-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"),
    "BSL-1.0": ("Boost Software License 1.0", "Boost License 1.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0 Universal"),
    "CDDL-1.0": ("Common Development and Distribution License 1.0",),
    "EPL-1.0": ("Eclipse Public License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "EUPL-1.2": ("European Union Public Licence 1.2",),
    "ISC": (),
    "MIT": ("MIT/X11", "X11/MIT", "Expat"),
    "MIT-0": ("MIT No Attribution",),
    "MPL-1.1": ("Mozilla Public License 1.1",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
    "MS-PL": ("Microsoft Public License",),
    "ODbL-1.0": ("Open Database License", "Open Database License 1.0", "Open Data Commons Open Database License"),
    "OFL-1.1": ("SIL Open Font License 1.1", "Open Font License 1.1"),
    "PostgreSQL": (),
    "Unlicense": (),
    "WTFPL": (),
    "Zlib": ("zlib/libpng",),
}
#: The parts of Creative Commons names, in the ways they are written.
CREATIVE_COMMONS_PARTS = {
    "BY": ("Attribution",),
    "SA": ("ShareAlike", "Share Alike"),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "No Derivatives", "NoDerivs"),
}


def licence_names() -> dict[str, str]:
    """Every written name of a licence, with the licence."""
    names = {name: licence for licence, others in NAMES.items() for name in (licence, *others)}
    for short, (full, versions) in GNU.items():
        for version in versions:
            for name in (short, f"GNU {short}", *full, *(f"GNU {n}" for n in full), *(f"GNU {n} ({short})" for n in full)):
                names[f"{name} {version}"] = f"{short}-{version}"
    for licence, version in product(CREATIVE_COMMONS, CREATIVE_COMMONS_VERSIONS):
        written = [" ".join(parts) for parts in product(*(CREATIVE_COMMONS_PARTS[p] for p in licence.split("-")))]
        for name in (f"CC {licence}", f"Creative Commons {licence}", *(f"Creative Commons {w}" for w in written)):
            names[f"{name} {version}"] = f"CC-{licence}-{version}"
    return names


def gnu_notices() -> dict[str, str]:
    """The notice of every GNU licence, with the licence."""
    return {notice.format(work=work, name=name, version=version.removesuffix(".0")): f"{short}-{version}"
            for short, (names, versions) in GNU.items()
            for notice, work, name, version in product(GNU_NOTICES, ("program", "library", "software", "file"), names, versions)}
