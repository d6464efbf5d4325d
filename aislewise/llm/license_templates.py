"""License notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its label. Key phrases in braces are required; other words only increase the score."""

    label: str
    text: str


# Standalone phrases that match regardless of the surrounding text.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "{cc by}"),
    LicenseTemplate("gpl", "{general public license}"),
    LicenseTemplate("reserved", "{all rights reserved}"),
)

# Standard notices for common licenses, with labels based on their SPDX identifiers.
LICENSE_NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}"
    ),
    LicenseTemplate("cc-by", "licensed under a {Creative Commons Attribution} License"),
    LicenseTemplate("cc-by-nc", "Licensed under {CC BY-NC}"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate("cc-by-nd", "Licensed under {CC BY-ND}"),
    LicenseTemplate(
        "cc-by-nd", "licensed under a {Creative Commons Attribution-NoDerivatives}"
    ),
    LicenseTemplate("cc-by-sa", "Licensed under {CC BY-SA}"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate("cc0-1.0", "{CC0 1.0} Universal"),
    LicenseTemplate("epl", "under the terms of the {Eclipse Public License}"),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 2}",
    ),
    LicenseTemplate("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 3}",
    ),
    LicenseTemplate("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any purpose",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate("mit", "Released {under the MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
