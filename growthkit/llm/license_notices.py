"""Licence notices and texts of known wording, as (licence, text); a licence may have several.

Full texts lie in the folder ``licenses``, one file per licence. Notices that differ
only in the licence's name and version are made from common sentences, so that each
version has its own and a passage fits that of its own licence best.
"""

from importlib.resources import files

GNU = [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]
GNU_NOTICES = [
    "licensed under the {name}, version {version}",
    "licensed under the {name} v{version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation; version {version} of the License",
    "you can redistribute it and/or modify it under the terms of the {name} version {version} as published by the Free Software Foundation",
]

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_4 = [
    "licensed under a Creative Commons {name} 4.0 International License",
    "licensed under the Creative Commons {name} 4.0 International License",
    "terms and conditions of this Creative Commons {name} 4.0 International Public License",
]
CREATIVE_COMMONS_OLDER = ["licensed under a Creative Commons {name} {version}", "licensed under the Creative Commons {name} {version}"]

OTHERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EUPL-1.1", "Licensed under the EUPL, Version 1.1"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("GFDL-1.1", "under the terms of the GNU Free Documentation License, Version 1.1 or any later version"),
    ("GFDL-1.2", "under the terms of the GNU Free Documentation License, Version 1.2 or any later version"),
    ("GFDL-1.3", "under the terms of the GNU Free Documentation License, Version 1.3 or any later version"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _notices() -> list[tuple[str, str]]:
    made = list(OTHERS)
    for short, name, versions in GNU:
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            made += [(licence, text.format(name=name, version=version)) for text in GNU_NOTICES]
    for short, name in CREATIVE_COMMONS.items():
        made += [(f"CC-{short}-4.0", text.format(name=name)) for text in CREATIVE_COMMONS_4]
        made += [(f"CC-{short}-{version}", text.format(name=name, version=version)) for version in ("2.0", "2.5", "3.0") for text in CREATIVE_COMMONS_OLDER]
        made += [(f"CC-{short}-{version}", f"Licensed under CC {short} {version}") for version in ("2.0", "2.5", "3.0", "4.0")]
    texts = (f for f in files("growthkit.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt"))
    return made + [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in sorted(texts, key=lambda f: f.name)]


NOTICES = _notices()
