"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies the license ``label``.

    The ``wording`` may match approximately, but ``key_phrases`` must match exactly. If there are no key phrases, the
    entire wording must match exactly.
    """

    name: str
    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Name-only templates for the three most common licenses.
LICENSE_NAMES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

# Opening sentences of the standard notices, plus common short forms of other licenses.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("apache", "except in compliance"),
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        ("gnu general public", "redistribute it"),
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-tag", "apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl-tag", "gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd-tag", "bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc0-short", "cc0", "CC0 1.0"),
    LicenseTemplate("cc-by-short", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc-short", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-short", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa-short", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-name", "cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("rights-reserved", "all-rights-reserved", "All rights reserved"),
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
