"""What licence notices say: names, usual notices and full texts of the common families."""

from __future__ import annotations

UNKNOWN = "unknown"
# Names that stand for a licence wherever they occur; only their first words, as a line may end there.
NAMES = {
    "AGPL": ["GNU Affero General Public", "Affero General Public", "AGPL", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache 2.0"],
    "Artistic": ["Artistic License", "Artistic 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "0BSD"],
    "Boost": ["Boost Software License", "BSL-1.0"],
    "CC": ["Creative Commons", "CC BY", "CC0"],
    "CDDL": ["Common Development and Distribution License", "CDDL"],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0", "EPL v2.0"],
    "EUPL": ["European Union Public Licence", "EUPL"],
    "GPL": ["GNU General Public", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public", "GNU Library General Public", "Lesser General Public", "LGPL", "LGPLv2",
             "LGPLv3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0", "MPL 2.0"],
    "OFL": ["SIL Open Font License", "Open Font License", "OFL-1.1"],
    "PSF": ["Python Software Foundation License", "PSF License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "zlib": ["zlib License", "zlib/libpng License"],
}
# Names that also mean something else; they stand for the licence only beside one of these words.
SHORT_NAMES = {"Apache": "Apache", "BSD": "BSD", "Boost": "Boost", "EPL": "EPL", "ISC": "ISC", "MIT": "MIT", "MPL": "MPL",
               "OFL": "OFL", "zlib": "zlib"}
BESIDE = ("{} licensed", "licensed {}", "license {}", "identifier {}", "under {}", "under the {}")
WORDINGS = ["Licensed under the {}.", "Released under the terms of the {} license.", "SPDX-License-Identifier: {}",
            "This project is distributed under the {}, see the file LICENSE.", "License: {}",
            "You can use this software under the {} license, version 2 or later."]
# Usual notices of each family, and notices that name no family.
TEMPLATES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
    ],
    "Artistic": [
        "This package is free software; you can redistribute it and/or modify it under the terms of the Artistic "
        "License 2.0.",
    ],
    "BSD": [
        "This software is released under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and "
        "transmit the Software.",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CDDL": [
        "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v2.0 which accompanies this distribution.",
    ],
    "EUPL": [
        "Licensed under the EUPL, Version 1.2 or later; you may not use this work except in compliance with the "
        "Licence.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "OFL": [
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    ],
    "PSF": [
        "Licensed to PSF under a Contributor Agreement; see the Python Software Foundation License.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "WTFPL": [
        "This program is free software. It comes without any warranty. You can redistribute it under the terms of the "
        "WTFPL, Version 2.",
    ],
    "zlib": [
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ],
    UNKNOWN: [
        "All rights reserved.",
        "Use of this software is governed by the license agreement that comes with it.",
        "This document is licensed to its owner only and may not be copied without permission.",
    ],
}
# Clauses that several families end with; alone they tell no family.
AS_IS = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the '
    "warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or "
    "copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or "
    "otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.")
BY_HOLDERS = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, '
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, "
    "whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of "
    "this software, even if advised of the possibility of such damage.")
BY_AUTHOR = (
    'The software is provided "as is" and the author disclaims all warranties with regard to this software including all '
    "implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, "
    "indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an "
    "action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of "
    "this software.")
DISCLAIMERS = (AS_IS, BY_HOLDERS, BY_AUTHOR)


def _gnu(name: str, subject: str) -> list[str]:
    """The three paragraphs that files under a GNU licence begin with."""
    return [
        f"This {subject} is free software; you can redistribute it and/or modify it under the terms of the {name} as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        f"This {subject} is distributed in the hope that it will be useful, but without any warranty; without even the implied "
        f"warranty of merchantability or fitness for a particular purpose. See the {name} for more details.",
        f"You should have received a copy of the {name} along with this {subject}; if not, see "
        "<https://www.gnu.org/licenses/>.",
    ]


# Whole notices by paragraph, without titles and copyright lines.
FULL_TEXTS = {
    "AGPL": _gnu("GNU Affero General Public License", "program"),
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, without warranties or conditions of any kind, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        BY_HOLDERS,
    ],
    "GPL": _gnu("GNU General Public License", "program"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        BY_AUTHOR,
    ],
    "LGPL": _gnu("GNU Lesser General Public License", "library"),
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.",
        AS_IS,
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:",
        "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. "
        "If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is "
        "not required.",
        "2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
        "software.",
        "3. This notice may not be removed or altered from any source distribution.",
    ],
}
