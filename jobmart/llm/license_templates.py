"""Search templates for common licences: their names and the standard notices that their publishers recommend."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text that indicates a licence. A span matches it when their similarity is at least ``min_score``."""

    label: str
    text: str
    min_score: float = 1.0


# Baseline phrases, which a scan reports separately.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Names require an exact match, because different licences can differ by a single word.
LICENSE_NAMES = (
    LicenseTemplate("agpl-3", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2.0"),
)

# Notices use fuzzy matching, because they are often slightly reworded or include a project name.
LICENSE_NOTICES = tuple(
    LicenseTemplate(label, text, min_score=0.7)
    for label, text in {
        "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
            in compliance with the License. You may obtain a copy of the License at""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met""",
        "gpl-2": """is free software; you can redistribute it and/or modify it under the terms of the GNU General
            Public License as published by the Free Software Foundation; either version 2 of the License""",
        "gpl-3": """is free software: you can redistribute it and/or modify it under the terms of the GNU General
            Public License as published by the Free Software Foundation, either version 3 of the License""",
        "agpl-3": """is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
            General Public License as published by the Free Software Foundation, either version 3 of the License""",
        "lgpl": """is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
            General Public License as published by the Free Software Foundation; either version""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
            fee is hereby granted, provided that the above copyright notice and this permission notice appear""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction""",
        "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
            of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": "This is free and unencumbered software released into the public domain",
    }.items()
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
