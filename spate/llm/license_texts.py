"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. ``exact`` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


# The names of the four most common license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
)

# Names that specify a version or a restriction.
SPECIFIC_NAMES = (
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", exact=True),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", exact=True),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
)

# Grant clauses from the standard notices, in the wording each license prescribes.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *SPECIFIC_NAMES, *NOTICES)
