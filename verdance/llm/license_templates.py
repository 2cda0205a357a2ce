"""Text templates for detecting notices and mentions of well-known licenses."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text pattern. Braces in ``text`` mark key phrases, which a match must contain in order.

    The last key phrase must not be followed by a word in ``not_before``, as that would indicate a different license.
    """

    label: str
    text: str
    not_before: tuple[str, ...] = ()


# Name-only mentions of three license families.
MENTION_TEMPLATES = (
    LicenseTemplate("mit", "{MIT License}"),
    LicenseTemplate("apache", "{Apache License}"),
    LicenseTemplate("gpl", "{General Public License}"),
)

# Common identifiers from the SPDX license list.
_SPDX_IDS = """
    0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-3.0 ISC
    LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 Unlicense Zlib""".split()

# GNU licenses as (short name, qualifier in the full name, versions).
_GNU_LICENSES = (
    ("gpl", "", ("2", "3")),
    ("lgpl", "Lesser", ("2.1", "3")),
    ("agpl", "Affero", ("3",)),
)

# Creative Commons license elements (abbreviation to full name), their combinations, and the license versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The opening words of each license's published text, or its recommended standard notice.
_TEXT_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("apache-2.0", "{Apache License 2.0}"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the {Apache License, Version 2.0} (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "{Neither the name} of the copyright holder nor the names of its contributors {may be used to endorse or "
        "promote products} derived from this software without specific prior written permission",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"
    ),
    LicenseTemplate("cc0", "This work is marked with {CC0 1.0} Universal"),
    LicenseTemplate(
        "epl", "made available under the terms of the {Eclipse Public License}"
    ),
    LicenseTemplate(
        "gfdl",
        "modify this document under the terms of the {GNU Free Documentation License}",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), {to deal in the Software without restriction}, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate(
        "zlib",
        "{Permission is granted to anyone to use this software} for any purpose, including commercial "
        "applications, and to {alter it and redistribute it freely}",
    ),
)


def _spdx_tag_templates() -> Iterator[LicenseTemplate]:
    """Yield templates matching an SPDX identifier directly after the tag or later in an OR/AND expression."""
    for spdx_id in _SPDX_IDS:
        excluded_suffixes = tuple(
            other_id[len(spdx_id) + 1 :].lower()
            for other_id in _SPDX_IDS
            if other_id.startswith(f"{spdx_id}-")
        )
        for separator in (" ", "} {OR ", "} {AND "):
            yield LicenseTemplate(
                spdx_id.lower(),
                f"{{SPDX-License-Identifier:{separator}{spdx_id}}}",
                excluded_suffixes,
            )


def _gnu_notice_templates() -> Iterator[LicenseTemplate]:
    for family, qualifier, versions in _GNU_LICENSES:
        name = f"GNU {qualifier} General Public License"
        if qualifier:
            yield LicenseTemplate(family, f"under the terms of the {{{name}}}")
        for version in versions:
            label = f"{family}-{float(version)}"
            yield LicenseTemplate(
                label, f"licensed under the {{{name}, version {version}}}"
            )
            yield LicenseTemplate(label, f"{{{name} v{version}}}")
            yield LicenseTemplate(label, f"{{{family}v{version}}}")
            yield LicenseTemplate(
                label,
                f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the "
                f"{{Free Software Foundation}}; either {{version {version} of the License}}",
            )


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    excluded_suffixes = tuple(
        word.lower()
        for word in (
            *_CC_ELEMENTS.values(),
            "NC",
            "ND",
            "SA",
            "NoDerivs",
            "Non",
            "Share",
        )
    )
    for short_name in _CC_LICENSES:
        label = f"cc-{short_name.lower()}"
        full_name = "-".join(map(_CC_ELEMENTS.get, short_name.split("-")))
        for name in dict.fromkeys(
            [full_name, full_name.replace("NoDerivatives", "NoDerivs")]
        ):
            yield LicenseTemplate(
                label,
                f"This work is licensed under a {{Creative Commons {name}}} License",
                excluded_suffixes,
            )
        # "cc by" also occurs in ordinary prose, so require a version to avoid false positives.
        for version in _CC_VERSIONS if short_name == "BY" else ("",):
            yield LicenseTemplate(
                label,
                f"Licensed under {{CC {short_name} {version}}}",
                () if version else excluded_suffixes,
            )


NOTICE_TEMPLATES = (
    *_TEXT_TEMPLATES,
    *_gnu_notice_templates(),
    *_creative_commons_templates(),
    *_spdx_tag_templates(),
)
