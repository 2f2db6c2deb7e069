"""Reference texts for licence classification: licence family names and their standard notices."""

# Common names and SPDX identifiers for each licence family.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT Licence", "MIT", "Expat License"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "Simplified BSD License",
    ],
    "ISC": ["ISC License", "ISC"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0-only",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "LGPL",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPL",
    ],
    "MPL": ["Mozilla Public License", "Mozilla Public License, Version 2.0", "MPL-2.0"],
    "CC-BY": [
        "CC BY",
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
}

# Excerpts from published licence texts and standard notices, by family.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

# Licence grant sentences with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under a {} licence.",
    "Copyright (c) the authors. All rights reserved. Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Licences outside the known families, used to train the unknown class.
OTHER_LICENSE_NAMES = [
    "Eclipse Public License, Version 2.0",
    "European Union Public Licence",
    "Common Development and Distribution License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "GNU Free Documentation License",
    "Open Font License",
    "Open Government Licence, version 3",
    "zlib License",
    "EPL-2.0",
]

# Synthetic sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = [
    "She studied physics at MIT and then moved to Boston.",
    "Researchers at MIT released a study of public transport.",
    "The Apache helicopter landed under heavy fire.",
    "Version 2.0 of the Apache web server was released in spring.",
    "He lost his fishing license on the way to the lake.",
    "The restaurant is licensed to sell wine, and all tables are reserved.",
    "The general public may not use this entrance without permission.",
    "A gnu is a large antelope.",
    "Mozilla released a new version of its free software.",
    "The prisoners were released under the terms of the treaty.",
    "All people have equal rights.",
    "The House of Commons debated the creative industries.",
    "This work is part of an international project, and its source code is available.",
]
