"""Default templates for license detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _gpl_notices(version: int) -> dict[str, tuple[str, ...]]:
    """Map the "or later" and "only" notices of a GPL version to their distinguishing phrases."""
    name = "GNU General Public License as"
    prefix = f"{name} published by the Free Software Foundation,"
    return {
        f"{prefix} either version {version} of the License": (
            name,
            f"either version {version}",
        ),
        f"{prefix} version {version}": (name, f"Foundation, version {version}"),
    }


# Keyed by template text. GNU notices differ by only a word or digit, so containment alone cannot
# distinguish them.
REQUIRED_PHRASES = _gpl_notices(2) | _gpl_notices(3)

# Keyed by SPDX identifier: each license's common names and distinctive text and notice excerpts.
LICENSE_WORDING = {
    "AGPL-3.0": ("GNU Affero General Public License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    "BSD": (
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": (
        "CC0 1.0",
        "has waived all copyright and related or neighboring rights to",
        "dedicated all copyright and related and neighboring rights to this software to the public "
        "domain worldwide",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        *_gpl_notices(2),
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        *_gpl_notices(3),
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "LicenseRef-Proprietary": ("All rights reserved.",),
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return `LICENSE_WORDING` as a DataFrame of `license`, `text` and `required` phrases."""
    rows = [
        F.struct(
            F.lit(name).alias("license"),
            F.lit(text).alias("text"),
            F.lit(list(REQUIRED_PHRASES.get(text, ())))
            .cast("array<string>")
            .alias("required"),
        )
        for name, texts in LICENSE_WORDING.items()
        for text in texts
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
