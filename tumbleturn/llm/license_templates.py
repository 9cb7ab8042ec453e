"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and its template text. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# Names of the three most common software licenses.
COMMON_NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
}

# Other names and identifiers. Matched exactly, since one different word can mean another license.
OTHER_LICENSE_NAMES = {
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache": "apache",
    "SPDX-License-Identifier: GPL": "gpl",
    "SPDX-License-Identifier: BSD": "bsd",
    "CC0 1.0": "cc0",
    "CC BY 3.0": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "All rights reserved": "all-rights-reserved",
}

# The opening of each license's grant or standard notice. Fuzzy-matched, since copies often vary.
LICENSE_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl": """is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "lgpl": """is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation""",
    "agpl": """is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *(
        LicenseTemplate(label, name, exact=True)
        for name, label in (COMMON_NAMES | OTHER_LICENSE_NAMES).items()
    ),
    *(
        LicenseTemplate(label, " ".join(text.split()))
        for label, text in LICENSE_NOTICES.items()
    ),
)
