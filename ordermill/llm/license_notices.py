"""Reference phrases and notices used for license detection."""

# License names, matched as consecutive words, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences from the standard notices of public licenses, mapped to their labels.
# Creative Commons licenses get one label for each of their conditions.
NOTICES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met": "bsd",
    "Distributed under the Boost Software License": "bsl",
    "Creative Commons Attribution": "cc-by",
    "Licensed under CC BY": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-nc",
    "Licensed under CC BY-NC": "cc-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-nd",
    "Licensed under CC BY-ND": "cc-nd",
    "Creative Commons Attribution-ShareAlike": "cc-sa",
    "Licensed under CC BY-SA": "cc-sa",
    "CC0 Public Domain Dedication": "cc0",
    "Available under the terms of the Eclipse Public License": "epl",
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    " is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
