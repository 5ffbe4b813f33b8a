"""Notice templates and key phrases for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Templates in a family are similar, so only the best match labels a document.

    Short notices are mostly generic boilerplate, so a template matches only if all of its ``names`` appear verbatim.
    """

    family: str
    label: str
    text: str
    names: tuple[str, ...] = ()


# Maps lowercase phrases that identify a license to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Licenses cited by name and version, as (family, label, name, version).
_VERSIONED_LICENSES = (
    ("apache", "apache-2.0", "Apache License", "2.0"),
    ("mpl", "mpl-2.0", "Mozilla Public License", "2.0"),
    ("epl", "epl-1.0", "Eclipse Public License", "1.0"),
    ("epl", "epl-2.0", "Eclipse Public License", "2.0"),
    ("gnu", "gpl-2.0", "GNU General Public License", "2"),
    ("gnu", "gpl-3.0", "GNU General Public License", "3"),
    ("gnu", "lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("gnu", "lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("gnu", "agpl-3.0", "GNU Affero General Public License", "3"),
)
# Maps each Creative Commons version to the jurisdiction term in its full title.
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Maps each Creative Commons license abbreviation to its full name.
_CREATIVE_COMMONS_VARIANTS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices for common licenses.
TEMPLATES = (
    *[
        LicenseTemplate(
            family,
            label,
            f"Licensed under the {name}, version {version}",
            (name, version),
        )
        for family, label, name, version in _VERSIONED_LICENSES
    ],
    LicenseTemplate("mit", "mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    *[
        LicenseTemplate(
            family,
            label,
            _GNU_GRANT.format(name, version),
            (name, f"version {version}"),
        )
        for family, label, name, version in _VERSIONED_LICENSES
        if family == "gnu"
    ],
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "cc0", "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0",)
    ),
    *[
        LicenseTemplate(
            "cc", f"cc-{abbreviation}-{version}", notice_format.format(name), (name,)
        )
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
        for version, jurisdiction in _CREATIVE_COMMONS_VERSIONS.items()
        for notice_format, name in (
            ("Licensed under {}", f"CC {abbreviation} {version}"),
            (f"Creative Commons {{}} {jurisdiction} License", f"{full_name} {version}"),
        )
    ],
    LicenseTemplate(
        "reserved", "all-rights-reserved", "All rights reserved", ("rights reserved",)
    ),
)
