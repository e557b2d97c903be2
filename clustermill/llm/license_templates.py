"""Phrase and notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license, and the fraction of its words that must match in order."""

    label: str
    text: str
    min_score: float = 1.0


# Short phrases that identify a license family.
KEY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Standard names of common licenses.
LICENSE_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mpl-2.0", "Mozilla Public License Version 2.0"),
)

# Opening text of standard license notices. Copies are often slightly reworded, so matching is fuzzy.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.7,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = (*KEY_PHRASES, *LICENSE_NAMES, *NOTICES)
