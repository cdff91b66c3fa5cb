"""Public text of common licenses, used to train the scanner and validate its predictions.

Lists the names used to cite each license family in notices, and distinctive passages of its text.
"""

NAMES = {
    "MIT": (
        "MIT License",
        "MIT Licence",
        "Expat License",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU Library General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "MPL": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "Unlicense"),
    "proprietary": ("End User License Agreement",),
}

PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "to deal in the Software without restriction, including without limitation the rights",
        "shall be included in all copies or substantial portions of the Software",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software",
        "See the License for the specific language governing permissions and",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without",
        "Redistributions of source code must retain the above copyright notice",
        "Redistributions in binary form must reproduce the above copyright notice",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any",
        "purpose with or without fee is hereby granted",
    ),
    "GPL": ("You should have received a copy of the GNU General Public License",),
    "LGPL": ("You should have received a copy of the GNU Lesser General Public",),
    "AGPL": (
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public",
        "If a copy of the MPL was not distributed with this",
    ),
    "public-domain": (
        "This is free and unencumbered software",
        "released into the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
}

# Templates for notices that cite a license by name.
NOTICE_FORMS = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "The text is available under a {}; see the file for details.",
    "Copyright (c) 2019 The Authors. Use of this source code is governed by the {}.",
)
# Templates for the text surrounding a license passage.
PASSAGE_FORMS = (
    "{}",
    "# {}.",
    "Copyright 2021 The Authors. {}.",
    "(c) Example Press: {}",
)

# Negative examples: fictional license names and notice-like sentences that match no known family.
OTHER_NAMES = (
    "Harbour Community License",
    "Research Use License, Version 2.0",
    "Open Widget Public License, version 3",
    "General Software License 1.0",
    "Evaluation Agreement 4.0",
    "SPDX-License-Identifier: Custom",
)
OTHER_SENTENCES = (
    "She studied at MIT and later got a driving license.",
    "The Apache web server, version 2.0, was released in spring.",
    "The general public is not admitted without permission.",
    "All seats are reserved, and all rights of way stay open.",
    "The GNU project and BSD systems share much source code.",
    "Creative people met on the commons; attribution of the idea is disputed.",
    "Send a copy by mail and cc the user.",
    "This public web domain is free of charge.",
    "You should have received the file, with or without a notice.",
    "Mozilla released version 4.0 of its software library.",
)
