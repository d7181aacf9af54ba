"""Default templates for licence scanning."""

from itertools import product
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    COPYLEFT,
    NO_DERIVATIVES,
    NON_COMMERCIAL,
    RESERVED,
) = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    """Reference text for a licence, with keywords that distinguish it from near-identical ones."""

    license: str  # SPDX identifier
    terms: str | None  # None if the text mentions the licence without granting it
    text: str
    required: str = ""  # words a match must contain, in any order; "a|b" accepts either
    excluded: str = (
        ""  # words that indicate another licence when directly after a required word
    )


def _gnu_aliases(title: str, abbreviation: str, version: str) -> list[str]:
    full_version = version if "." in version else f"{version}.0"
    return [
        f"GNU {title}, version {version}",
        f"GNU {title} v{version}",
        f"GNU {abbreviation} v{version}",
        f"{abbreviation}v{version}",
        f"{abbreviation}-{full_version}",
    ]


def _creative_commons_aliases(title: str, abbreviation: str) -> list[str]:
    return [f"Creative Commons {title} 4.0", f"CC {abbreviation} 4.0"]


# Maps each SPDX identifier to its terms and the aliases used in licence notices.
_LICENSES = {
    "MIT": (PERMISSIVE, ["MIT License"]),
    "ISC": (PERMISSIVE, ["ISC License"]),
    "BSD-2-Clause": (PERMISSIVE, ["BSD 2-Clause", "2-Clause BSD"]),
    "BSD-3-Clause": (PERMISSIVE, ["BSD 3-Clause", "3-Clause BSD"]),
    "Apache-2.0": (
        PERMISSIVE,
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    ),
    "MPL-2.0": (
        COPYLEFT,
        ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    ),
    "GPL-2.0": (COPYLEFT, _gnu_aliases("General Public License", "GPL", "2")),
    "GPL-3.0": (COPYLEFT, _gnu_aliases("General Public License", "GPL", "3")),
    "LGPL-2.1": (
        COPYLEFT,
        _gnu_aliases("Lesser General Public License", "LGPL", "2.1"),
    ),
    "LGPL-3.0": (COPYLEFT, _gnu_aliases("Lesser General Public License", "LGPL", "3")),
    "AGPL-3.0": (COPYLEFT, _gnu_aliases("Affero General Public License", "AGPL", "3")),
    "CC-BY-4.0": (PERMISSIVE, _creative_commons_aliases("Attribution", "BY")),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        _creative_commons_aliases("Attribution-ShareAlike", "BY-SA"),
    ),
    "CC-BY-ND-4.0": (
        NO_DERIVATIVES,
        _creative_commons_aliases("Attribution-NoDerivatives", "BY-ND"),
    ),
    "CC-BY-NC-4.0": (
        NON_COMMERCIAL,
        _creative_commons_aliases("Attribution-NonCommercial", "BY-NC"),
    ),
    "CC-BY-NC-SA-4.0": (
        NON_COMMERCIAL,
        _creative_commons_aliases("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    ),
    "CC-BY-NC-ND-4.0": (
        NON_COMMERCIAL,
        _creative_commons_aliases(
            "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
        ),
    ),
    "CC0-1.0": (PUBLIC_DOMAIN, ["CC0 1.0", "Creative Commons Zero"]),
    "Unlicense": (PUBLIC_DOMAIN, ["Unlicense"]),
}

# Accepted spellings for each part of an SPDX identifier. Unlisted parts match only themselves.
_SPELLINGS = {
    "MPL": "mpl|mozilla",
    "GPL": "gpl|gplv2|gplv3|gnu",
    "LGPL": "lgpl|lgplv2|lgplv3|lesser|library",
    "AGPL": "agpl|agplv3|affero",
    "CC0": "cc0|zero",
    "BY": "by|attribution",
    "SA": "sa|sharealike|share",
    "ND": "nd|noderivatives|noderivative|noderivs|no",
    "NC": "nc|noncommercial|non|commercial",
    "2.0": "2|v2|gplv2",
    "2.1": "2|v2|lgplv2 1",
    "3.0": "3|v3|gplv3|lgplv3|agplv3",
    "4.0": "4|v4",
    # These parts do not distinguish between licences.
    "CC": "",
    "Clause": "",
    "1.0": "",
}

# Identifier parts that indicate a variant of the licence with different terms.
_VARIANTS = {"GPL": ("LGPL", "AGPL"), "BY": ("SA", "ND", "NC")}

# Phrases that precede a licence name in notices and in compatibility statements, respectively.
_LEAD_INS = ("licensed under", "licensed under the", "under the terms of the")
_COMPARISONS = ("compatible with", "compatible with the")

# Headings of licences with long full texts.
_HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "CC0-1.0": "CC0 1.0 Universal",
}

# The standard wording of licence grants and file headers, without the warranty disclaimers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{}, or (at your option) any later version."""


def _named_license_template(license_id: str, text: str) -> Template:
    """Build a template whose matches must contain the licence name and version."""
    parts = license_id.split("-")
    variants = [
        variant
        for part in parts
        for variant in _VARIANTS.get(part, ())
        if variant not in parts
    ]
    required = " ".join(
        filter(None, (_SPELLINGS.get(part, part.lower()) for part in parts))
    )
    excluded = " ".join(_SPELLINGS[variant].replace("|", " ") for variant in variants)
    return Template(license_id, _LICENSES[license_id][0], text, required, excluded)


def _comparison_template(license_id: str, text: str) -> Template:
    template = _named_license_template(license_id, text)
    return template._replace(
        terms=None, required=f"compatible|incompatible {template.required}"
    )


def _gnu_header_template(license_id: str, title: str, version: str) -> Template:
    publisher = "as published by the Free Software Foundation"
    name = f"GNU {title} {publisher}, either version {version} of the License"
    return _named_license_template(license_id, _GNU_HEADER.format(name))


def default_templates() -> list[Template]:
    templates = [
        Template("MIT", PERMISSIVE, _MIT),
        Template("ISC", PERMISSIVE, _ISC),
        Template("BSD-2-Clause", PERMISSIVE, _BSD_2),
        Template("BSD-3-Clause", PERMISSIVE, _BSD_3),
        _named_license_template("Apache-2.0", _APACHE),
        Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
        _gnu_header_template("GPL-2.0", "General Public License", "2"),
        _gnu_header_template("GPL-3.0", "General Public License", "3"),
        _gnu_header_template("LGPL-2.1", "Lesser General Public License", "2.1"),
        _gnu_header_template("LGPL-3.0", "Lesser General Public License", "3"),
        _gnu_header_template("AGPL-3.0", "Affero General Public License", "3"),
        Template("LicenseRef-Reserved", RESERVED, "All rights reserved"),
    ]
    for license_id, (_, aliases) in _LICENSES.items():
        labels = filter(
            None, [f"SPDX-License-Identifier: {license_id}", _HEADINGS.get(license_id)]
        )
        notices = [f"{prefix} {alias}" for alias, prefix in product(aliases, _LEAD_INS)]
        templates += [
            _named_license_template(license_id, text) for text in (*labels, *notices)
        ]
        for alias, prefix in product(aliases, _COMPARISONS):
            templates.append(_comparison_template(license_id, f"{prefix} {alias}"))
    return templates
