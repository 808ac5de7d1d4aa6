"""Text templates for license detection."""

import re
import string
from dataclasses import dataclass

# Word separator: a run of ASCII characters other than digits and the letters a-z.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATOR, text.translate(_LOWER_CASE)) if word]


@dataclass(frozen=True)
class LicenseTemplate:
    """A license's standard wording, with braces around the key phrases that must match exactly.

    The first key phrase anchors the match. That is sufficient for a *name* template; any other
    template is a notice, which also requires enough of its remaining words to appear nearby.
    """

    label: str
    wording: str
    is_name: bool = False

    def __post_init__(self):
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"The template of {self.label} needs a key phrase in braces."
            )

    @property
    def words(self) -> list[str]:
        return tokenize_words(self.wording)

    @property
    def key_phrases(self) -> list[list[str]]:
        return [
            tokenize_words(phrase)
            for phrase in re.findall(r"\{(.*?)\}", self.wording, re.DOTALL)
        ]

    @property
    def n_leading_words(self) -> int:
        """Number of words before the first key phrase."""
        return len(tokenize_words(self.wording.partition("{")[0]))


_GPL_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
    " {GNU General Public License} as published by the Free Software Foundation, either "
)

# Names of four license families, followed by standard notices and identifiers of common licenses.
TEMPLATES = (
    LicenseTemplate(
        "gpl", "licensed under the {GNU General Public License}", is_name=True
    ),
    LicenseTemplate("apache", "licensed under the {Apache License}", is_name=True),
    LicenseTemplate("cc-by", "licensed under {CC BY}", is_name=True),
    LicenseTemplate("mit", "released under the {MIT License}", is_name=True),
    LicenseTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseTemplate("gpl-2.0", _GPL_NOTICE + "{version 2}"),
    LicenseTemplate("gpl-3.0", _GPL_NOTICE + "{version 3}"),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate("epl", "under the terms of the {Eclipse Public License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose"
        " {with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "{free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by", "licensed under a {Creative Commons Attribution}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nc-sa", "{CC BY-NC-SA}"),
    LicenseTemplate("cc-by-nc-nd", "{CC BY-NC-ND}"),
    LicenseTemplate("cc-by-sa", "Creative Commons {Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nc", "Creative Commons {Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "Creative Commons {Attribution-NoDerivatives}"),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
