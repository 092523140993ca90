"""Standard text of common public licenses and their notices, keyed by SPDX identifier."""

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    **{
        f"CC-{terms}-4.0": f"CC {terms} 4.0"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU = """
This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""

TEMPLATES = (
    *(
        (spdx_id, f"{verb} under {name}.")
        for spdx_id, name in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released")
    ),
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    ("GPL-2.0-or-later", _GNU.format("program", "General", "2")),
    ("GPL-3.0-or-later", _GNU.format("program", "General", "3")),
    ("LGPL-2.1-or-later", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("program", "Lesser General", "3")),
    ("AGPL-3.0-or-later", _GNU.format("program", "Affero General", "3")),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Word prefixes that mark a candidate block. Every template must contain at least one.
LICENSE_KEYWORDS = ("licen", "released", "rights", "permission", "redistribut")

# Words whose presence or absence changes which license terms apply.
NEGATIONS = frozenset({"no", "not", "never"})
QUALIFIERS = frozenset({"nc", "nd", "sa", "lesser", "affero", "only"})
