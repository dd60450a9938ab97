"""Text templates for common public licenses and license notices, keyed by SPDX identifier."""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details.
"""

# SPDX identifier, abbreviation, title and version.
_GNU_LICENSES = [
    ("GPL-2.0", "GPL", "GNU General Public License", "2"),
    ("GPL-3.0", "GPL", "GNU General Public License", "3"),
    ("LGPL-2.1", "LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "AGPL", "GNU Affero General Public License", "3"),
]

# Creative Commons license terms, keyed by abbreviation.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        _MIT,
        "the MIT License",
        "under MIT License",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [_ISC, "the ISC License", "SPDX-License-Identifier: ISC"],
    "BSD-2-Clause": [_BSD_TWO_CLAUSES, "BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": [
        _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
        "BSD 3-Clause",
        "3-Clause BSD",
    ],
    "Apache-2.0": [
        _APACHE,
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MPL-2.0": [
        _MOZILLA,
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": [_UNLICENSE, "under the Unlicense"],
    **{
        spdx_id: [
            _GNU.format(title=title, version=version),
            f"{title}, version {version}",
            f"{title} v{version}",
            f"{abbreviation} version {version}",
            f"SPDX-License-Identifier: {spdx_id}",
        ]
        for spdx_id, abbreviation, title, version in _GNU_LICENSES
    },
    **{
        f"CC-{abbreviation}-{version}": [
            f"CC {abbreviation} {version}",
            f"Creative Commons {terms} {version}",
        ]
        for abbreviation, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    },
    "CC0-1.0": ["CC0 1.0", "CC0 Public Domain Dedication"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
