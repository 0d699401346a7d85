"""Notices of common licenses, by SPDX identifier."""

from __future__ import annotations

#: Names under which a license is granted in one sentence.
TITLES = {
    "0BSD": ["the Zero-Clause BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the terms of the Eclipse Public License 2.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
    "Zlib": ["the zlib License"],
}
#: Words before a name that is too short to be searched for alone.
GRANTS = ("Licensed", "Released", "Distributed", "Available", "Published")

#: License texts, or the notice that a license asks for.
TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
        and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
        execute, and transmit the Software""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the public domain worldwide. This software is distributed without any warranty.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public License
        2.0 which is available at""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be
        misrepresented; you must not claim that you wrote the original software.""",
}

BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

GNU = {"GPL-2.0": "General", "GPL-3.0": "General", "LGPL-2.1": "Lesser General", "LGPL-3.0": "Lesser General", "AGPL-3.0": "Affero General"}
GNU_NOTICE = """you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free
    Software Foundation, """

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def license_notices() -> dict[str, list[str]]:
    """The notices of each license: its text or notice, and the sentences that grant it by name."""
    out = {name: [text] for name, text in TEXTS.items()}
    out["BSD-2-Clause"], out["BSD-3-Clause"] = [BSD_TWO], [f"{BSD_TWO} {BSD_THIRD}"]
    for name, titles in TITLES.items():
        for title in titles:
            grants = GRANTS if len(title.split()) < 4 else ("",)
            out.setdefault(name, []).extend(f"{grant} under {title}" for grant in grants)
    for name, kind in GNU.items():
        version = name.split("-")[1]
        short = version.removesuffix(".0")
        notice = GNU_NOTICE.format(kind=kind)
        later = f"{notice} either version {short} of the License, or (at your option) any later version"
        titles = [f"GNU {kind} Public License{mark}{v}" for mark in (" version ", " v") for v in {short, version}]
        out[name] = [later, f"{notice} version {short} of the License", *titles]
    for code, title in CREATIVE_COMMONS.items():
        for version, place in (("4.0", "International"), ("3.0", "Unported")):
            short = [f"under {the}CC {code} {version}" for the in ("", "a ", "the ")]
            out[f"CC-{code}-{version}"] = [f"Creative Commons {title} {version} {place} License", *short]
    return out
