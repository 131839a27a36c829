"""Templates for the standard text of common licences and their notices. See `automata` for the syntax."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence pattern (`wording`) and the `label` assigned to text that matches it."""

    label: str
    wording: str


# Common names of the main licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_FSF = "[as published by the Free Software Foundation] [either]"

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    {bullet:1} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {bullet:1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

# Creative Commons conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licences, keyed by abbreviation and version.
_GNU_LICENSES = {
    "gpl-2.0": f"GNU General Public License {_FSF} version 2[.0]",
    "gpl-3.0": f"GNU General Public License {_FSF} version 3[.0]",
    "lgpl-2.1": f"GNU Lesser General Public License {_FSF} version 2.1",
    "lgpl-3.0": f"GNU Lesser General Public License {_FSF} version 3[.0]",
    "agpl-3.0": f"GNU Affero General Public License {_FSF} version 3[.0]",
}

_GRANT = "[[This {work:4} is] [licensed] [released] [distributed] under [the terms of] [the] [a]]"

# Notices that grant a specific licence or reserve all rights, labelled by SPDX identifier where one exists.
NOTICES = (
    *(
        Template(label, f"{_GRANT} {name} [of the License]")
        for label, name in _GNU_LICENSES.items()
    ),
    *(
        Template(f"cc-{code}-4.0", f"{_GRANT} CC {code} 4.0 [International]")
        for code in _CC_CONDITIONS
    ),
    *(
        Template(
            f"cc-{code}-4.0",
            f"{_GRANT} Creative Commons {name} 4.0 [International] [Public] [License]",
        )
        for code, name in _CC_CONDITIONS.items()
    ),
    Template("cc0-1.0", f"{_GRANT} CC0 1.0 [Universal]"),
    Template(
        "apache-2.0",
        f"""{_GRANT} Apache License, [Version] 2.0 [(the "License"); you may not use this {{file:2}} except in
        compliance with the License. [You may obtain a copy of the License at]]""",
    ),
    Template(
        "mit",
        "[This {work:4} is] [licensed] [released] [distributed] under [the terms of] the MIT License",
    ),
    Template(
        "mit",
        """[Copyright {holder:16}] Permission is hereby granted, free of charge, to any person obtaining a copy of
        this {work:10} to deal in the {work:2} without restriction""",
    ),
    Template(
        "bsd-2-clause",
        f"{_BSD_CLAUSES} This software is provided by {{holder:12}} as is",
    ),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CLAUSES} {{bullet:1}} Neither the name of {{holder:12}} nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    Template(
        "mpl-2.0",
        "[This Source Code Form is subject to the terms of the] Mozilla Public License, {v:1} 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "[Copyright {holder:16}] All rights reserved"),
)

IDENTIFIER_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {label}")
    for label in sorted({notice.label for notice in NOTICES})
)
