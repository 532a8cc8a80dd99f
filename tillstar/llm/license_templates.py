"""Text templates for the notices of common public licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Matches must include the ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


# SPDX identifier, the name used in a one-line notice, and the required words.
_LICENSE_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "the Apache 2.0 License", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
]
# SPDX identifier, full name, version, and the required words.
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2", "GNU 2"),
    ("GPL-3.0", "GNU General Public License", "3", "GNU 3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "Lesser 2 1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "Lesser 3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "Affero 3"),
]
# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License grant paragraphs and standard headers.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_LICENSE_PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

STANDARD_TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(spdx, f"under {name}", required)
        for spdx, name, required in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx, paragraph)
        for spdx, paragraph in _LICENSE_PARAGRAPHS.items()
    ),
    *(
        LicenseTemplate(spdx, notice.format(name=name, version=version), required)
        for spdx, name, version, required in _GNU_LICENSES
        for notice in ("under the {name}, version {version}", _GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-4.0", notice, required)
        for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
        for notice, required in (
            (f"under CC {short_name} 4.0", f"CC {short_name} 4"),
            (
                f"under a Creative Commons {full_name} 4.0 International License",
                f"{full_name} 4",
            ),
        )
    ),
)
