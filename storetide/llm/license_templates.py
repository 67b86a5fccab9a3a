"""Default notice templates for the licence scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a licence notice and the key phrases required for a fuzzy match.

    A template without key phrases is a base phrase: all its words must match consecutively.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Standard notice text used to declare each of these public licences.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    LicenseTemplate(
        "gpl",
        "licensed under the GNU General Public License",
        ("GNU General Public License",),
    ),
    LicenseTemplate(
        "gpl",
        "under the terms of the GNU General Public License",
        ("GNU General Public License",),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("GNU Lesser General Public License",),
    ),
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("GNU Affero General Public License",),
    ),
    LicenseTemplate(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "bsl-1",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("cc-by", "under CC BY 4.0", ("CC BY 4.0",)),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-sa", "under CC BY-SA", ("CC BY-SA",)),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike",
        ("Creative Commons Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc-by-nd", "under CC BY-ND", ("CC BY-ND",)),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial",
        ("Creative Commons Attribution-NonCommercial",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
