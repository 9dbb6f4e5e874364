"""Names and standard notice templates for common licence families."""

from dataclasses import dataclass

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {}.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
)

# Sentences stating that a licence does not apply.
NEGATED_GRANT_TEMPLATES = (
    "This file is not licensed under the {}.",
    "This work isn't released under the {}.",
    "It is no longer distributed under the terms of the {}.",
    "The content was never available under {}.",
    "Not covered by the {}.",
)

# Ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught at Berkeley.",
    "Version 2.0 of the Apache web server was released in the spring.",
    "You must show your driving license and proof of insurance.",
    "The gnu is a large antelope, well known to the general public.",
    "The tables were reserved, and all the guests knew their rights.",
    "Mozilla has released a new version of its browser to the public.",
    "The House of Commons debated support for the creative industries.",
    "This work is part of a program that is distributed over three years.",
    "He was released under the terms of the agreement.",
    "The software is provided with a warranty of two years.",
)


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family: the `names` used in its grants and its standard `notices`."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()

    @property
    def templates(self) -> list[str]:
        return [
            *(grant.format(name) for name in self.names for grant in GRANT_TEMPLATES),
            *self.notices,
        ]


def _build_gnu_family(
    title: str, acronym: str, versions: tuple[str, ...]
) -> LicenceFamily:
    names = [title, acronym, f"GNU {acronym}"]
    for version in versions:
        names += [
            f"{title}, version {version}",
            f"{acronym}v{version}",
            f"{acronym}-{float(version)}",
        ]
    return LicenceFamily(
        tuple(names),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {title} as published by the Free Software Foundation.",
            f"You should have received a copy of the {title} along with this program.",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    name_formats = (
        "CC {0}",
        "CC {0} 3.0",
        "CC {0} 4.0",
        "Creative Commons {1} 4.0 International License",
    )
    return LicenceFamily(
        tuple(fmt.format(*variant) for variant in variants for fmt in name_formats)
    )


LICENCE_FAMILIES = {
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache 2.0 license",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
            "ANY KIND, either express or implied.",
        ),
    ),
    "MIT": LicenceFamily(
        ("MIT", "MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "MPL": LicenceFamily(
        (
            "Mozilla Public License",
            "Mozilla Public License, version 2.0",
            "MPL-1.1",
            "MPL-2.0",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _build_gnu_family("GNU General Public License", "GPL", ("2", "3")),
    "LGPL": _build_gnu_family(
        "GNU Lesser General Public License", "LGPL", ("2.1", "3")
    ),
    "AGPL": _build_gnu_family("GNU Affero General Public License", "AGPL", ("3",)),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    "all-rights-reserved": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced or transmitted in any form or by any "
            "means without the prior written permission of the publisher.",
        ),
    ),
}
