"""License notice reference data: templates for confirming findings and sentences for training the classifier."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A license matched by any of its `names`. An optional match in `versions` is appended to the SPDX identifier."""

    family: str
    spdx: str
    names: tuple[str, ...]
    versions: tuple[str, ...] = ()


class Statement(NamedTuple):
    family: str
    spdx: str
    text: str


PROPRIETARY = "proprietary"

# License families, ordered from most to least restrictive.
FAMILIES = (
    PROPRIETARY,
    "CC-BY-NC",
    "CC-BY-ND",
    "AGPL",
    "GPL",
    "CC-BY-SA",
    "LGPL",
    "MPL",
    "CC-BY",
    "Apache",
    "BSD",
    "MIT",
    "public-domain",
)

# Creative Commons condition abbreviations and their full names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}


def _build_cc_license(conditions: str) -> License:
    full_name = "-".join(
        _CC_CONDITIONS[condition] for condition in conditions.split("-")
    )
    names = (
        f"CC {conditions}",
        f"Creative Commons {conditions}",
        f"Creative Commons {full_name}",
        f"CC {full_name}",
    )
    return License(
        f"CC-{conditions[:5]}",
        f"CC-{conditions}",
        names,
        ("1.0", "2.0", "2.5", "3.0", "4.0"),
    )


LICENSES = (
    License("MIT", "MIT", ("MIT License", "MIT-style", "under MIT", "under the MIT")),
    License(
        "Apache",
        "Apache",
        ("Apache License", "Apache Software License", "under Apache"),
    ),
    License("Apache", "Apache-2.0", ("Apache License, Version 2.0", "Apache 2.0")),
    License("BSD", "BSD", ("BSD",), ("2-Clause", "3-Clause")),
    License("MPL", "MPL", ("Mozilla Public License", "MPL"), ("1.1", "2.0")),
    License(
        "GPL", "GPL", ("GNU General Public License", "GNU GPL", "GPL"), ("2.0", "3.0")
    ),
    License(
        "LGPL", "LGPL", ("GNU Lesser General Public License", "LGPL"), ("2.1", "3.0")
    ),
    License("AGPL", "AGPL", ("GNU Affero General Public License", "AGPL"), ("3.0",)),
    License("public-domain", "CC0-1.0", ("CC0", "Creative Commons Zero")),
    *map(_build_cc_license, ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")),
)

# A license name match is confirmed only if the paragraph also contains one of these phrases.
GRANT_PHRASES = (
    "under",
    "licensed",
    "governed by",
    "covered by",
    "subject to",
    "terms of",
)

# Fixed boilerplate notices, mostly quoted from the license texts.
STATEMENTS = (
    Statement(PROPRIETARY, "all-rights-reserved", "All rights reserved."),
    Statement(PROPRIETARY, "all-rights-reserved", "Alle Rechte vorbehalten."),
    Statement(PROPRIETARY, "all-rights-reserved", "Tous droits réservés."),
    Statement(PROPRIETARY, "all-rights-reserved", "Todos los derechos reservados."),
    Statement(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    Statement(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    Statement(
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Statement(
        "public-domain", "public-domain", "This work is dedicated to the public domain."
    ),
)

# (pattern, replacement) pairs that normalize spelling in lowercase text and strip negated grants.
SPELLING_RULES = (
    (r"(?:spdx-)?license(?:-identifier)?\s*:", "licensed under "),
    (r"non[- ]commercial", "noncommercial"),
    (r"share[- ]alike", "sharealike"),
    (r"\bno[- ]?deriv(?:s|atives|ative works)", "noderivatives"),
    (r"gplv(?=\d)", "gpl "),
    (
        r"(?:\bnot|n't|\bnever|\bno longer)\s+(?:licensed|released|distributed|available|covered|under)\b"
        r"(?s:.*?)(?=[.;]\s|\bbut\b|\Z)",
        " ",
    ),
)

# (pattern, replacement) pairs for name matching, applied to tokens joined by single spaces. They strip filler between
# a name and its version, and join each distinguishing qualifier to the adjacent token so names without it don't match.
NAME_NORMALIZATION_RULES = (
    (
        r"(?: (?:license|as published by the free software foundation|either|version|v)){1,4}(?= [1-4] )",
        "",
    ),
    (r"(?<= [1-4]) 0(?= )", ""),
    (r" (?=(?:nc|sa|nd|noncommercial|sharealike|noderivatives) )", "+"),
    (r"(?<=lesser|affero) ", "+"),
)

# Synthetic positive training examples: sentences that grant a license.
NOTICE_TEMPLATES = (
    "This work is licensed under a {} International License.",
    "Licensed under the {}; you may not use this file except in compliance with it.",
    "Released under {}.",
    "The package is distributed under the {}, see the file COPYING for details.",
    "Except where otherwise noted, content on this site is made available under {}.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "License: {}",
    "Use of this source code is governed by a {} license that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "All examples were published under the {} by their authors.",
    "Text is available under the {}; additional terms may apply.",
    "The code is licensed under the {} and the data under other terms.",
    "These images are covered by the {}.",
    "An open access article, provided under the terms of the {} license, which permits reuse.",
    "We share our results under a {} license.",
    "Copyright 2021 The Authors. Licensed under {}.",
    "You may copy and adapt it under {}.",
    "The software is free and open source, offered under the {}.",
)

# Synthetic hard negatives: sentences that mention a license or use notice vocabulary but are not notices.
NEGATIVE_TEMPLATES = (
    "We compared the {} with other licenses.",
    "What is the difference between the {} and its rivals?",
    "The history of the {} began long ago.",
    "Critics say that the {} is too long.",
    "Which license to choose is a hard question.",
    "The {} is under discussion in the forum.",
    "She renewed her driving license last week.",
    "The bar is licensed to sell wine under the new rules.",
    "The prisoner was released under the terms of the treaty.",
    "Seats are reserved for the general public.",
    "All of these rights belong to the people.",
    "The goods were distributed under the eyes of the international press.",
    "Researchers at MIT released version 2.0 of their study.",
    "The Apache helicopter is available in a new version.",
    "Creative work is common in this domain.",
    "Permission was granted to any person who asked.",
    "The software is free of charge and in wide use.",
    "The island is governed by a council and subject to its laws.",
)
