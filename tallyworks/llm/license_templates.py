"""Templates for the published grants and notices of common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple

# Sentinel for templates whose license identifier is parsed from the text following the match.
DECLARED_LICENSE = ""
# Matches a suffix that makes a GNU license reference mean a different version or include all later versions.
OTHER_VERSIONS_PATTERN = r"(?i)(\.0)?\+|\.[1-9]|(\.0)?[^.]{0,40}\bor\b[^.]{0,40}\b(later|newer|higher|above)\b"


class LicenseTemplate(NamedTuple):
    """One text variant of a license.

    To distinguish similar licenses, a match must contain the ``required`` phrases and must not be immediately
    followed by text matching the ``unless_before`` regex.
    """

    license: str
    text: str
    required: tuple[str, ...] = ()
    unless_before: str = ""


# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
}
# The name, version and date of each GNU license.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Grant clauses from the license texts, or the standard notices those licenses prescribe.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)
GNU_CITATIONS = (
    "{name} as published by the Free Software Foundation, {either}version {version} of the License",
    "{name} version {version} as published by the Free Software Foundation",
)
GNU_LATER_VERSIONS = (
    "or (at your option) any later version",
    "or any later version",
    "or later",
)
UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

# Opening lines of the full license texts, and the introduction to the sample notice in the GNU licenses.
LICENSE_HEADERS = {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
        USE, REPRODUCTION, AND DISTRIBUTION""",
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
        entity that creates, contributes to the creation of, or owns Covered Software.""",
    "CC0-1.0": """Statement of Purpose The laws of most jurisdictions throughout the world automatically confer
        exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all,
        an "owner") of an original work of authorship""",
}
GNU_HEADER = (
    """{name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc."""
)
GNU_SAMPLE_NOTICE = """one line to give the program's name and a brief idea of what it does.> Copyright (C) <year>
<name of author> This program"""


def common_templates() -> list[LicenseTemplate]:
    """Return templates for the grants, notices and headers above, plus SPDX tags and "All rights reserved"."""
    templates = [
        LicenseTemplate(DECLARED_LICENSE, "SPDX-License-Identifier"),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        LicenseTemplate("MIT", MIT_GRANT, ("notice", "included")),
        LicenseTemplate(
            "MIT-0",
            MIT_GRANT.partition(", subject to")[0],
            ("to do so",),
            r"(?i)\W*(subject|provided)\b",
        ),
        LicenseTemplate("ISC", ISC_GRANT),
        LicenseTemplate("BSD-2-Clause", BSD_GRANT),
        LicenseTemplate(
            "BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", ("endorse or promote",)
        ),
        LicenseTemplate("Apache-2.0", APACHE_NOTICE, ("Apache License, Version 2.0",)),
        LicenseTemplate("MPL-2.0", MOZILLA_NOTICE, ("2.0",)),
        LicenseTemplate("Unlicense", UNLICENSE_GRANT),
        *(
            LicenseTemplate(spdx_id, header)
            for spdx_id, header in LICENSE_HEADERS.items()
        ),
    ]
    for spdx_id, names in LICENSE_NAMES.items():
        templates += _one_line_notices(spdx_id, names)
    for spdx_id, metadata in GNU_LICENSES.items():
        templates += _gnu_templates(spdx_id, *metadata)
    for terms in CREATIVE_COMMONS_LICENSES:
        expanded_terms = " ".join(
            CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for version in ("3.0", "4.0"):
            names = [
                f"CC {terms} {version}",
                f"Creative Commons {expanded_terms} {version}",
            ]
            templates += _one_line_notices(f"CC-{terms}-{version}", names)
    return templates


def _gnu_templates(
    spdx_id: str, name: str, version: str, date: str
) -> list[LicenseTemplate]:
    """Build the templates for one GNU license.

    Full notices map to the ``-only`` or ``-or-later`` identifier. The bare identifier leaves that unspecified.
    """
    required = (name, f"version {version}")
    or_later_id = f"{spdx_id}-or-later"
    sample_notice = f"{GNU_GRANT} {GNU_CITATIONS[0]}, {GNU_LATER_VERSIONS[0]}"
    templates = [
        LicenseTemplate(spdx_id, GNU_HEADER, (f"{name} Version {version}, {date}",)),
        LicenseTemplate(
            spdx_id,
            f"{GNU_SAMPLE_NOTICE} {sample_notice}",
            (*required, "name of author"),
        ),
    ]
    for citation in GNU_CITATIONS:
        notice = f"{GNU_GRANT} {citation}"
        templates.append(
            LicenseTemplate(
                f"{spdx_id}-only",
                notice.replace("{either}", ""),
                required,
                OTHER_VERSIONS_PATTERN,
            )
        )
        for suffix in GNU_LATER_VERSIONS:
            or_later_phrase = (
                "any later version"
                if "any" in suffix
                else f"{citation.split()[-1]} {suffix}"
            )
            templates.append(
                LicenseTemplate(
                    or_later_id, f"{notice}, {suffix}", (*required, or_later_phrase)
                )
            )
    names = [f"{name}, version {version}", f"{name} v{version}"]
    format_args = {"name": name, "version": version, "date": date, "either": "either "}
    return [
        *(
            template._replace(text=template.text.format(**format_args))
            for template in templates
        ),
        *_one_line_notices(spdx_id, names, OTHER_VERSIONS_PATTERN),
        *_one_line_notices(
            or_later_id,
            [
                f"{full_name} {suffix}"
                for full_name in names
                for suffix in GNU_LATER_VERSIONS
            ],
        ),
    ]


def _one_line_notices(
    spdx_id: str, names: list[str], unless_before: str = ""
) -> list[LicenseTemplate]:
    """Build one-line notice templates, requiring the word "under" so that a mere mention does not match."""
    article = "" if spdx_id.startswith("CC") else "the "
    return [
        LicenseTemplate(
            spdx_id, f"{prefix} {article}{name}", ("under", name), unless_before
        )
        for name in names
        for prefix in ("Licensed under", "Released under", "under the terms of")
    ]
