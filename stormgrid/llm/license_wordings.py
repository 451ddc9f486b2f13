"""The wordings by which works state their licence: sentences, recommended notices and full texts."""

from __future__ import annotations

from importlib import resources
from itertools import product

# Notices that licences or their publishers recommend, and sentences by which a licence is known.
NOTICES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    *(
        (f"MPL-{v}", f'The contents of this file are subject to the Mozilla Public License Version {v} (the "License"); you may not use this file except in compliance with the License')
        for v in ("1.0", "1.1")
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL", 'The accompanying program is provided under the terms of this Eclipse Public License ("Agreement")'),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)

# Licence, name in its notices, and version if they state one.
GNU = (
    *(("GPL" + v, "General Public", n) for v, n in (("", None), ("-1.0", "1"), ("-2.0", "2"), ("-3.0", "3"))),
    *(("LGPL" + v, "Lesser General Public", n) for v, n in (("", None), ("-2.1", "2.1"), ("-3.0", "3"))),
    *(("LGPL" + v, "Library General Public", n) for v, n in (("", None), ("-2.0", "2"))),
    *(("AGPL" + v, "Affero General Public", n) for v, n in (("", None), ("-1.0", "1"), ("-3.0", "3"))),
)
NAMES = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD", "BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    *((f"Apache-{v}", f"Apache License, Version {v}") for v in ("1.0", "1.1", "2.0")),
    ("Apache-2.0", "Apache 2.0 License"),
    *((f"MPL-{v}", f"Mozilla Public License{mark} {v}") for v in ("1.0", "1.1", "2.0") for mark in (", v.", ", Version", "")),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("Zlib", "zlib License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((name, f"GNU {title} License" + (f", version {version}" if version else "")) for name, title, version in GNU),
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
REALMS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
LEADS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under")


def _gnu() -> list[tuple[str, str]]:
    found = []
    for (name, title, version), work in product(GNU, ("program", "library")):
        text = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} License"
        if version:
            text += f" as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
        found.append((name, text))
    return found


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for (short, long), (version, realm) in product(CREATIVE_COMMONS.items(), REALMS.items()):
        name = f"CC-{short}-{version}"
        found += [(name, f"{lead} CC {short} {version}") for lead in LEADS]
        found += [(name, f"{lead} a Creative Commons {long} {version} {realm} License") for lead in LEADS]
        found.append((name, f"{LEADS[0]} the Creative Commons {long} {version} License"))
        if version == "4.0":  # how the licence itself begins
            begin = "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this"
            found.append((name, f"{begin} Creative Commons {long} {version} {realm} Public License"))
    return found


def _full_texts() -> list[tuple[str, str]]:
    files = (resources.files("stormgrid.llm") / "licenses").iterdir()
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files, key=lambda f: f.name)]


def wordings() -> list[tuple[str, str]]:
    """(licence, wording) of every known notice."""
    articles = ("the ", "", "the terms of the ")
    plain = [(name, f"{lead} {article}{title}") for (name, title), lead, article in product(NAMES, LEADS, articles)]
    known = [*NOTICES, *plain, *_gnu(), *_creative_commons(), *_full_texts()]
    # Identifiers in source files; those of one word, such as MIT, are too short to be told from other text.
    return known + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]
