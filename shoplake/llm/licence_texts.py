"""Wording of common licence notices by family: the templates that the licence scan knows."""

#: Notices as they stand at the head of files and texts, short forms first.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        "Distributed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "Released into the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
    "proprietary": (
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of "
        "the publisher. All rights reserved.",
    ),
}

#: Identifiers of the SPDX licence list by family.
SPDX = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "Apache-2.0": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.0", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "MPL-2.0": ("MPL-2.0",),
    "CC-BY": ("CC-BY-3.0", "CC-BY-4.0"),
    "CC-BY-SA": ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    "CC-BY-NC": ("CC-BY-NC-3.0", "CC-BY-NC-4.0"),
    "public-domain": ("CC0-1.0", "Unlicense"),
    "proprietary": (),
}
_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License", "Apache License, Version 2.0"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License"),
    "GPL": ("GNU General Public License",),
    "LGPL": ("GNU Lesser General Public License",),
    "AGPL": ("GNU Affero General Public License",),
    "MPL-2.0": ("Mozilla Public License",),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "public-domain": ("CC0 1.0 Universal", "The Unlicense"),
    "proprietary": ("All rights reserved",),
}
#: Titles and SPDX tags that name a licence in a line of their own.
TITLES = {family: (*names, *(f"SPDX-License-Identifier: {i}" for i in SPDX[family])) for family, names in _NAMES.items()}

#: Sentences that speak of licences without granting one: examples of the unknown class.
MENTIONS = (
    "We do not accept code under the GNU Affero General Public License in this product.",
    "Ask the legal team before you copy anything that is under the GNU Lesser General Public License.",
    "The committee compared the MIT License with the Apache License and chose neither of them.",
    "Many projects moved from the BSD License to the Mozilla Public License in those years.",
    "Her talk explained how a Creative Commons licence differs from the public domain.",
    "The last page of the old book said all rights reserved in very small letters.",
)
