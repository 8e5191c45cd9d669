"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

# The usual one-line notices, plus the grant clause or standard header of each license.
_LICENSE_TEXTS = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer. Redistributions in binary form must reproduce the above copyright notice,"
        " this list of conditions and the following disclaimer in the documentation and/or other"
        " materials provided with the distribution.",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
}

# The clause that BSD-3-Clause adds to BSD-2-Clause.
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)

# Title and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Creative Commons conditions and the licenses that combine them.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _generate_templates() -> Iterator[tuple[str, str]]:
    for spdx_id, texts in _LICENSE_TEXTS.items():
        yield from ((spdx_id, text) for text in texts)
    yield "BSD-3-Clause", "under the BSD 3-Clause License"
    yield "BSD-3-Clause", f"{_LICENSE_TEXTS['BSD-2-Clause'][-1]} {_BSD_THIRD_CLAUSE}"
    for spdx_id, (title, version) in _GNU_LICENSES.items():
        yield spdx_id, f"under the GNU {title}, version {version}"
        header = (
            f"you can redistribute it and/or modify it under the terms of the GNU {title} as"
            f" published by the Free Software Foundation, either version {version} of the License"
        )
        yield spdx_id, header
    for code in _CREATIVE_COMMONS:
        title = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        yield f"CC-{code}-4.0", f"CC {code} 4.0"
        yield f"CC-{code}-4.0", f"Creative Commons {title} 4.0 International"


# (SPDX identifier, template text) pairs. A license can have several templates.
COMMON_LICENSES = tuple(_generate_templates())
