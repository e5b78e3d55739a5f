"""Default notice templates for licence scanning.

Templates cover each licence's names, abbreviations and URL, in every version format, and its
official header. The text preceding a name does not affect matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
# Applies unless another licence grants more rights.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
# Words that distinguish otherwise similar licences: versions and restrictions.
_REQUIRED_WORD_PATTERN = re.compile(
    r"\b(?:\w*[0-9]|Affero|Lesser|Library|NC|ND|SA|\w*Commercial|\w*Alike|NoDeriv\w+)\b"
)


class Template(NamedTuple):
    """One wording of a licence notice, labelled with its SPDX identifier where available.

    Partial matches are allowed, but must include the ``decisive`` words and their neighbours.
    """

    license: str
    terms: str
    text: str
    decisive: str = ""


# Unversioned licences: (identifier, category, names).
_UNVERSIONED_LICENSES = (
    ("MIT", "permissive", "MIT"),
    ("ISC", "permissive", "ISC"),
    ("Zlib", "permissive", "zlib"),
    ("BSD", "permissive", "BSD|BSD-style"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause|2-Clause BSD|Simplified BSD"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD"),
    ("Unlicense", "public_domain", "Unlicense"),
)
# Licence families: (abbreviation, category, versions, full names).
_VERSIONED_LICENSES = (
    ("Apache", "permissive", "1.1 2.0", "Apache License|Apache Software License"),
    ("BSL", "permissive", "1.0", "Boost Software License"),
    ("MPL", "copyleft", "1.1 2.0", "Mozilla Public License"),
    ("EPL", "copyleft", "1.0 2.0", "Eclipse Public License"),
    ("EUPL", "copyleft", "1.1 1.2", "European Union Public License"),
    ("ODbL", "copyleft", "1.0", "Open Database License"),
    ("GPL", "copyleft", "1.0 2.0 3.0", "GNU General Public License"),
    ("LGPL", "copyleft", "2.0 2.1 3.0", "GNU Lesser General Public License"),
    ("LGPL", "copyleft", "2.0", "GNU Library General Public License"),
    ("AGPL", "copyleft", "1.0 3.0", "GNU Affero General Public License"),
    ("GFDL", "copyleft", "1.1 1.2 1.3", "GNU Free Documentation License"),
)
# Creative Commons licences: (code, category, name), followed by their versions.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# A short name is ambiguous on its own, so it must appear in one of these formats.
_NOTICE_FORMATS = (
    "{} License",
    "License: {}",
    "{} licensed",
    "Identifier: {}",
    "org/licenses/{}",
)
_SPELLING_VARIANTS = {
    "License": "Licence",
    "NonCommercial": "Non-Commercial",
    "ShareAlike": "Share Alike",
    "NoDerivatives": "NoDerivs",
}

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either version {}"
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
# Opening lines and standard phrases from the official licence texts.
_BOILERPLATE_TEMPLATES = (
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "permissive", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    *[
        Template("CC0-1.0", "public_domain", text)
        for text in (
            "CC0 1.0",
            "under CC0",
            "License: CC0",
            "org/publicdomain/zero/1.0",
        )
    ],
    Template("Apache-2.0", "permissive", "apache.org/licenses/LICENSE-2.0"),
    Template(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."),
)


def _build_unversioned_templates() -> Iterator[Template]:
    for identifier, category, names in _UNVERSIONED_LICENSES:
        for fmt, name in product(
            (*_NOTICE_FORMATS, "licensed under {}"), names.split("|")
        ):
            yield Template(identifier, category, fmt.format(name))


def _build_versioned_templates() -> Iterator[Template]:
    """Yield templates per licence family, using its abbreviation as the id when unversioned."""
    for abbrev, category, versions, names in _VERSIONED_LICENSES:
        yield Template(abbrev, category, f"licensed under the {abbrev}")
        for name, version in product(names.split("|"), versions.split()):
            yield Template(abbrev, category, f"under the {name}", "under")
            yield Template(abbrev, category, f"terms of the {name}", "terms")
            for number in {version, version.removesuffix(".0")}:
                version_variants = (
                    number,
                    f"v{number}",
                    f"v. {number}",
                    f"version {number}",
                )
                texts = [
                    " ".join(pair) for pair in product((name, abbrev), version_variants)
                ]
                if "." not in number:
                    # Require licence context: 'Apache 2' alone refers to the web server.
                    texts.remove(f"{abbrev} {number}")
                    texts += [
                        fmt.format(f"{abbrev} {number}") for fmt in _NOTICE_FORMATS
                    ]
                texts += [
                    fmt.format(f"{abbrev}v{number}")
                    for fmt in (*_NOTICE_FORMATS, "under {}")
                ]
                texts += [f"{prefix} {abbrev}v{number}" for prefix in ("the", "GNU")]
                texts += [_GNU_HEADER.format(name, number)] * abbrev.endswith("GPL")
                yield from (
                    Template(f"{abbrev}-{version}", category, text) for text in texts
                )


def _build_creative_commons_templates() -> Iterator[Template]:
    for (code, category, name), version in product(
        _CREATIVE_COMMONS, _CREATIVE_COMMONS_VERSIONS
    ):
        for text in (
            f"CC {code} License",
            f"under CC {code}",
            f"Creative Commons {name}",
        ):
            yield Template(f"CC-{code}", category, text)
        for text in (
            f"CC {code}",
            name,
            f"Creative Commons {code}",
            f"org/licenses/{code}",
        ):
            yield Template(f"CC-{code}-{version}", category, f"{text} {version}")


def _expand_spelling_variants(templates: set[Template]) -> tuple[Template, ...]:
    for canonical, variant in _SPELLING_VARIANTS.items():
        templates |= {
            t._replace(text=t.text.replace(canonical, variant)) for t in templates
        }
    return tuple(
        t._replace(
            decisive=" ".join([t.decisive, *_REQUIRED_WORD_PATTERN.findall(t.text)])
        )
        for t in sorted(templates)
    )


COMMON_TEMPLATES = _expand_spelling_variants(
    {
        *_BOILERPLATE_TEMPLATES,
        *_build_unversioned_templates(),
        *_build_versioned_templates(),
        *_build_creative_commons_templates(),
    }
)
