"""Default training data for the licence classifier: licence names and their standard notices."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's common names (two or more words each) and sentences from its published notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_family(title: str, acronym: str) -> LicenseFamily:
    return LicenseFamily(
        (
            f"GNU {title} Public License",
            f"GNU {acronym}",
            f"{acronym} license",
            f"{acronym}-2.0",
            f"{acronym}-3.0",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {title} Public License as published by the Free Software Foundation.",
            f"You should have received a copy of the GNU {title} Public License along with this program.",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = (
        (
            f"CC {code}",
            f"Creative Commons {title}",
            f"creativecommons.org/licenses/{code.lower()}",
        )
        for code, title in variants
    )
    return LicenseFamily(sum(names, ()))


LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
            "apache.org/licenses",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0", "mozilla.org/MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
            "MPL was not distributed with this file, You can obtain one.",
        ),
    ),
    "GPL": _build_gnu_family("General", "GPL"),
    "LGPL": _build_gnu_family("Lesser General", "LGPL"),
    "AGPL": _build_gnu_family("Affero General", "AGPL"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Copyright by the authors. All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
}

# Templates for sentences stating that a named licence applies.
GRANT_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "This work is licensed under a {} 4.0 International License.",
    "Released under the {}, version 2.0.",
    "Distributed under the terms of the {}, version 3 or later.",
    "Text is available under the {}; see the LICENSE file for details.",
)

# Licences outside the listed families, which must be classified as unknown.
OTHER_LICENSES = (
    "Eclipse Public License",
    "European Union Public Licence",
    "Artistic License",
    "Boost Software License",
    "Open Government Licence",
    "SIL Open Font License",
    "GNU Free Documentation License",
    "Open Database License",
    "same terms as before",
)

# Synthetic sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "You need a license to fish in this lake.",
    "Her driving licence was suspended for 3 months.",
    "The restaurant is fully licensed and all tables are reserved.",
    "Researchers at MIT released a study of software teams.",
    "Er kam mit dem Zug und alle waren da.",
    "Tous les droits de l'homme, y todos los derechos humanos.",
    "The Apache web server reached version 2.0 long ago.",
    "A gnu is a large antelope.",
    "The garden is open to the general public free of charge.",
    "The House of Commons debated the creative industries.",
    "Please cc me on all copies of the notice.",
    "Mozilla published a new version of its browser.",
    "BSD and other systems are distributed in source and binary forms.",
    "Human rights apply to any person without restriction.",
    "The domain name is available to the public.",
    "Permission to publish the file was granted by the authors.",
    "Smoking is strictly prohibited in this part of the building.",
    "They moved from Raleigh, NC to Fargo, ND.",
    "The weather stayed fine.",
)
