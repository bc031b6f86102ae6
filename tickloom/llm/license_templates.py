"""Default notice templates for license scanning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard text of a license notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that explicitly name a license, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# SPDX identifiers mapped to this project's license labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
    "CC0-1.0": "cc0",
    "Unlicense": "unlicense",
}

# Creative Commons license terms and versions.
_COMMONS_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _exact_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, (text,))


def _gnu_templates(family: str, name: str, version: str) -> tuple[LicenseTemplate, ...]:
    label = f"{family}-{version}"
    key_phrases = (name, f"version {version}")
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version {version} of "
        "the License, or (at your option) any later version."
    )
    short = f"licensed under the {name}, version {version}"
    return LicenseTemplate(label, header, key_phrases), LicenseTemplate(
        label, short, key_phrases
    )


def _creative_commons_templates(code: str) -> Iterator[LicenseTemplate]:
    """Yield name and URL templates for each version of a license such as ``by-nc``.

    The version must directly follow the terms so that a license never matches one with fewer terms.
    """
    terms = "-".join(_COMMONS_TERMS[term] for term in code.split("-"))
    for version in _COMMONS_VERSIONS:
        name = terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        yield _exact_template(f"cc-{code}", f"Creative Commons {name} {version}")
        yield _exact_template(
            f"cc-{code}", f"creativecommons.org/licenses/{code}/{version}"
        )


# Standard notices for common public licenses, in their official wording.
TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("apache license", "except in compliance"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice",
        ("redistribution and use in source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    *_gnu_templates("gpl", "GNU General Public License", "2"),
    *_gnu_templates("gpl", "GNU General Public License", "3"),
    *_gnu_templates("lgpl", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl", "GNU Affero General Public License", "3"),
    *_creative_commons_templates("by"),
    *_creative_commons_templates("by-sa"),
    *_creative_commons_templates("by-nd"),
    *_creative_commons_templates("by-nc"),
    *_creative_commons_templates("by-nc-sa"),
    *_creative_commons_templates("by-nc-nd"),
    _exact_template("cc-by-sa", "CC BY-SA"),
    _exact_template("cc0", "CC0 1.0 Universal"),
    _exact_template("all-rights-reserved", "All rights reserved"),
    *(
        _exact_template(label, f"SPDX-License-Identifier: {name}")
        for name, label in _SPDX_LABELS.items()
    ),
)
