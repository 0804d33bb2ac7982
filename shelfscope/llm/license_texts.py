"""License detection templates: common notices and excerpts from public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text and the SPDX identifier of the license it indicates."""

    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common one-line notices.
_NOTICES = (
    Template(ALL_RIGHTS_RESERVED, "All rights reserved"),
    Template("MIT", "under the MIT License"),
    Template("ISC", "under the ISC License"),
    Template("BSD-2-Clause", "BSD 2-Clause License"),
    Template("BSD-3-Clause", "BSD 3-Clause License"),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache License 2.0"),
    Template("MPL-2.0", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "Mozilla Public License Version 2.0"),
    Template("CC0-1.0", "CC0 1.0 Universal"),
)

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# The grant clause or standard header of each license.
_PASSAGES = (
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template("BSD-2-Clause", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_NOTICE_FORMATS = (
    "{name}, version {version}",
    "{name} v{version}",
    "{name} as published by the Free Software Foundation, either version {version} of the License",
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *_NOTICES,
    *_PASSAGES,
    *(
        Template(identifier, notice_format.format(name=name, version=version))
        for identifier, name, version in _GNU_LICENSES
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        Template(f"CC-{abbreviation}-{version}", f"{name} {version}")
        for abbreviation, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
)
