"""Reference notices and passages used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text and its license: an SPDX identifier, or a license family if the wording is shared."""

    name: str
    license: str
    text: str


# Widely used licenses, as they appear in SPDX-License-Identifier tags in source files.
_SPDX_TAG_IDS = """0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 BUSL-1.1 CC0-1.0 CDDL-1.0 EPL-1.0
    EPL-2.0 EUPL-1.2 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 OFL-1.1 SSPL-1.0 Unlicense Zlib""".split()

# Creative Commons term names, valid term combinations and versions.
_CC_NAMES = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _build_cc_templates(terms: str, version: str) -> tuple[Template, ...]:
    """Build templates for a Creative Commons license's abbreviation, full name and URL tokens."""
    spdx_id = f"CC-{terms}-{version}"
    name = "-".join(_CC_NAMES[term] for term in terms.split("-"))
    variants = {
        "notice": f"CC {terms} {version}",
        "name": f"Creative Commons {name if version >= '4' else name.replace('Derivatives', 'Derivs')} {version}",
        "link": f"creativecommons.org licenses {terms} {version}",
    }
    return tuple(
        Template(f"{spdx_id.lower()}-{kind}", spdx_id, text)
        for kind, text in variants.items()
    )


# The standard wording of each license's notice or operative paragraph.
TEMPLATES = (
    Template(
        "rights-reserved", "LicenseRef-All-Rights-Reserved", "All rights reserved"
    ),
    Template("mit-notice", "MIT", "under the MIT License"),
    Template("apache-2.0-notice", "Apache-2.0", "Apache License, Version 2.0"),
    Template("gpl-2.0-notice", "GPL-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0-notice", "GPL-3.0", "GNU General Public License, version 3"),
    Template("lgpl-notice", "LGPL", "GNU Lesser General Public License"),
    Template("agpl-notice", "AGPL-3.0", "GNU Affero General Public License"),
    Template("mpl-2.0-notice", "MPL-2.0", "Mozilla Public License, v. 2.0"),
    Template("cc0-notice", "CC0-1.0", "CC0 1.0 Universal"),
    Template("gfdl-notice", "GFDL", "GNU Free Documentation License"),
    Template("epl-notice", "EPL", "Eclipse Public License"),
    Template("bsl-1.0-notice", "BSL-1.0", "Boost Software License"),
    Template("odbl-notice", "ODbL-1.0", "Open Database License"),
    *(
        template
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
        for template in _build_cc_templates(terms, version)
    ),
    *(
        Template(
            f"{spdx_id.lower()}-tag", spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id in _SPDX_TAG_IDS
    ),
    Template(
        "mit-grant",
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    ),
    Template(
        "isc-grant",
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    Template(
        "bsd-grant",
        "BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer""",
    ),
    Template(
        "apache-2.0-disclaimer",
        "Apache-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License""",
    ),
    Template(
        "gpl-grant",
        "GPL",
        """is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
    ),
    Template(
        "unlicense-grant",
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means""",
    ),
)
