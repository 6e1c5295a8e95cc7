"""Reference notices for each licence family, and hard negatives that resemble them."""

# Licence names and aliases used in notices, by family.
LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache",
    ],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-style license", "BSD-2-Clause"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "CC-BY-ND": ["Creative Commons Attribution-NoDerivatives License", "CC BY-ND 4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0"],
    "GPL": [
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPLv3"],
    "MIT": ["MIT License", "MIT-style license", "Expat License", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL"],
    "public-domain": ["CC0 1.0 Universal Public Domain Dedication", "CC0", "Unlicense"],
}

# Common notice templates, each with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Standard clauses from licence texts and headers.
CLAUSES = {
    "Apache": [
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) 2020. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# Synthetic sentences that share vocabulary with notices but declare no known licence.
HARD_NEGATIVES = [
    "You need a license to drive on a public road.",
    "The general public may use the library free of charge.",
    "She studied computer science at MIT and wrote software there.",
    "The Apache web server was released in a new version.",
    "All seats are reserved, and the rights of all passengers are protected.",
    "The report on human rights was published by the foundation.",
    "The prisoner was released under the terms of an agreement.",
    "The restaurant is licensed under the local liquor act.",
    "The House of Commons praised the creative work of the international team.",
    "A gnu is a large antelope, and Mozilla makes a browser.",
    "This domain is available to the public.",
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under the Example Community License, version 2.",
    "Send a copy of the file by mail and cc the whole list.",
]

# Words with no signal on their own. N-grams made up only of these are not used as features.
STOP_WORDS = (
    """a all an and any are as at be by c can in into is it may must no not of or shall
that the this to v with without you""".split()
)


def templates() -> list[tuple[str, str]]:
    """Return all known (family, notice) pairs. A multi-word licence name is itself a notice."""
    aliases = [
        (family, name) for family, names in LICENSE_NAMES.items() for name in names
    ]
    return [
        *(
            (family, template.format(name))
            for family, name in aliases
            for template in NOTICE_TEMPLATES
        ),
        *((family, name) for family, name in aliases if " " in name),
        *(
            (family, clause)
            for family, clauses in CLAUSES.items()
            for clause in clauses
        ),
    ]
