"""License names and notice texts used to train the license classifier and validate its predictions."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's `names` for notice templates, SPDX `identifiers` and `passages` of standard license text."""

    names: tuple[str, ...]
    identifiers: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_gnu_family(title: str, acronym: str) -> LicenseFamily:
    names = (
        f"the GNU {title}",
        f"the GNU {acronym}",
        f"the {acronym}",
        f"{acronym}v2",
        f"{acronym}v3",
    )
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        "as published by the Free Software Foundation"
    )
    return LicenseFamily(
        names,
        (f"{acronym}-2.0-only", f"{acronym}-3.0-or-later", f"{acronym}-3.0"),
        (notice,),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    base_names = [
        name
        for code, title in variants
        for name in (f"CC {code}", f"a Creative Commons {title}")
    ]
    names = tuple(
        f"{base_name}{suffix}"
        for base_name in base_names
        for suffix in ("", " 4.0", " 3.0", " 4.0 International License")
    )
    return LicenseFamily(names, tuple(f"CC-{code}-4.0" for code, _ in variants))


# The license families that the classifier distinguishes, with their common names and standard notices.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("the MIT License", "the Expat License", "MIT"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "the Apache License",
            "the Apache License, Version 2.0",
            "Apache 2.0",
            "the Apache Software License",
        ),
        ("Apache-2.0",),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "the BSD License",
            "the BSD 3-Clause License",
            "the 2-clause BSD license",
            "a BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    "ISC": LicenseFamily(
        ("the ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "the MPL"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "GPL": _build_gnu_family("General Public License", "GPL"),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL"),
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "Released into the public domain",
            "Dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced",
        ),
    ),
}

# Templates for license notices. The placeholder takes a license name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is made available under {}",
    "Text is available under {}; additional terms may apply",
    "Use of this source code is governed by {} that can be found in the LICENSE file",
    "Licensed under {}; you may not use this file except in compliance with the License",
    "License: {}",
)
SPDX_TEMPLATE = "SPDX-License-Identifier: {}"

# Common text before and after a notice that does not affect its classification.
NOTICE_PREFIXES = (
    "",
    "",
    "Copyright 2019 Example Ltd.",
    "Copyright (c) 2021 the authors.",
)
NOTICE_SUFFIXES = (
    "",
    "",
    "version 2",
    "version 3",
    "version 1.1 or later",
    "see the file for details",
)

# Licenses outside the supported families. Their notices are training examples for the "unknown" class.
OTHER_LICENSES = (
    "the Artistic License",
    "the Eclipse Public License",
    "the European Union Public Licence",
    "the Boost Software License",
    "the Open Database License",
    "the GNU Free Documentation License",
    "the SIL Open Font License",
    "the zlib License",
    "a commercial license",
    "the end user license agreement",
)

# Sentences that share vocabulary with license notices but are not notices.
HARD_NEGATIVES = (
    "She studied at MIT and works under a well-known professor",
    "The Apache helicopter was released from the hangar",
    "He lost his driving license last year",
    "The bar is licensed to sell wine to the general public",
    "The prisoner was released under strict conditions",
    "Das ist mit der neuen Version 2.0 nicht mehr nötig",
    "All seats are reserved, and all passengers have the same rights",
    "The House of Commons praised the creative industries",
    "This work is part of a project on the use of open source software",
    "Under the terms of the deal, the goods are distributed free of charge",
    "The server runs Apache on BSD with the GNU tools",
    "The text is available in the file for details",
    "Send a copy by mail and cc the office",
    "The following conditions are met by any person with or without permission",
)
