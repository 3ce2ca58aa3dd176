"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Patterns apply to normalized sentences: lowercase words and version numbers separated by single
spaces, with spelling variants standardized by ``NORMALIZATION_RULES``.
"""

from typing import NamedTuple

# Prefilter: only sentences containing one of these stems or phrases can be part of a notice.
KEYWORDS = (
    *"licen copyright © permission warrant redistribut liable endorse advertising gpl cc0".split(),
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "under the terms",
    "released under",
    "distributed under",
    "available under",
)

# (pattern, replacement) pairs that standardize equivalent spellings, applied in order.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"©", " copyright "),
    (r"[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d)", " "),
    (r" +", " "),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
    (r"(?<=\d)\.0\b", ""),
    (r"\baffero (?:general public license|gpl)", "agpl"),
    (r"\b(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\bgeneral public license", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"\bcreative commons", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
)

# Prefix that distinguishes a license grant from a mere mention of the license name.
_GRANT_PATTERN = (
    r"(?:(?<!not |no longer |never )"
    r"(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|governed by|subject to|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_PUBLISHED_BY_PATTERN = r"(?: license| [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
_NO_VERSION_PATTERN = rf"(?!{_PUBLISHED_BY_PATTERN} \d)"

# Patterns for each license's name as it appears in a single-sentence grant.
_LICENSE_NAME_PATTERNS = {
    "AGPL-3.0": "agpl",
    "Apache-2.0": r"apache(?: software)?(?: license)? 2",
    "BSD": r"bsd(?! \d clause)",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSL-1.0": r"(?:boost software license|bsl 1(?!\.))",
    "CC-BY": r"cc by(?! nc\b| sa\b| nd\b| 4\b)",
    "CC-BY-4.0": r"cc by 4",
    "CC-BY-NC": r"cc by nc(?! sa\b| nd\b| 4\b)",
    "CC-BY-NC-4.0": r"cc by nc 4",
    "CC-BY-NC-ND": r"cc by nc nd",
    "CC-BY-NC-SA": r"cc by nc sa",
    "CC-BY-ND": r"cc by nd",
    "CC-BY-SA": r"cc by sa(?! 4\b)",
    "CC-BY-SA-4.0": r"cc by sa 4",
    "CC0-1.0": r"(?:cc )?(?:cc0|cc zero)",
    "EPL-2.0": r"(?:eclipse public license|epl) 2",
    "GPL": rf"gpl{_NO_VERSION_PATTERN}",
    "GPL-2.0": rf"gpl{_PUBLISHED_BY_PATTERN} 2",
    "GPL-3.0": rf"gpl{_PUBLISHED_BY_PATTERN} 3",
    "ISC": "isc",
    "LGPL": rf"lgpl(?!{_PUBLISHED_BY_PATTERN} (?:2\.1|3))",
    "LGPL-2.1": rf"lgpl{_PUBLISHED_BY_PATTERN} 2\.1",
    "LGPL-3.0": rf"lgpl{_PUBLISHED_BY_PATTERN} 3",
    "MIT": "mit",
    "MPL-2.0": r"(?:mozilla public license|mpl) 2",
    "Unlicense": "unlicense",
}

SENTENCE_PATTERNS = {
    f"grant:{name}": _GRANT_PATTERN + pattern
    for name, pattern in _LICENSE_NAME_PATTERNS.items()
} | {
    "any-later": r"(?:any later version|\d or later)",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "as-is": r"(?:provided|distributed)(?: \S+){0,8} as is",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"be used to endorse or promote products derived from this software",
    "bsd-permission": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "copyright": r"copyright(?: c| copyright)? \d{4}",
    "isc-permission": r"permission to use copy modify and(?: or)? distribute this software for any",
    "liability": r"in no event shall",
    "mit-notice": r"the above copyright notice and this permission notice",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining",
    "public-domain": (
        r"(?:(?:released|placed|dedicated) (?:in|into|to)|this \S+ is in) the public domain"
    ),
    "reserved": r"all rights reserved",
    "unencumbered": r"this is free and unencumbered software",
}

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class Rule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a license.

    An entry ending in ``?`` is optional, and may list several ids that must match as a group.
    """

    license: str
    category: str
    sentences: tuple[str, ...]


def _get_category(name: str) -> str:
    if "-NC" in name or "-ND" in name:
        return "restricted"
    if "PL" in name or "-SA" in name:
        return "copyleft"
    return "public-domain" if name in ("CC0-1.0", "Unlicense") else "permissive"


_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")
_COPYRIGHT_NOTICE = "copyright reserved?"
_OR_LATER_LICENSES = ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")

# The first matching rule wins, so a longer notice must precede the one it extends. A leading
# "all rights reserved" is treated as part of the notice rather than as a separate license.
RULES = (
    Rule("BSD-4-Clause", "permissive", ("reserved?", *_BSD_CLAUSES, "bsd-advertising")),
    Rule("BSD-3-Clause", "permissive", ("reserved?", *_BSD_CLAUSES, "bsd-endorse")),
    Rule("BSD-2-Clause", "permissive", ("reserved?", *_BSD_CLAUSES)),
    Rule("MIT-0", "permissive", ("reserved?", "mit-permission", "as-is")),
    Rule("MIT", "permissive", ("reserved?", "mit-permission", "mit-notice?")),
    Rule("ISC", "permissive", ("reserved?", "isc-permission")),
    Rule(
        "Apache-2.0",
        "permissive",
        ("reserved?", "grant:Apache-2.0", "apache-compliance"),
    ),
    Rule("Unlicense", "public-domain", ("unencumbered", "public-domain")),
    *(
        Rule(
            f"{name}-or-later",
            "copyleft",
            (_COPYRIGHT_NOTICE, f"grant:{name}", "any-later"),
        )
        for name in _OR_LATER_LICENSES
    ),
    *(
        Rule(name, _get_category(name), (_COPYRIGHT_NOTICE, f"grant:{name}"))
        for name in _LICENSE_NAME_PATTERNS
    ),
    Rule("Public-Domain", "public-domain", ("public-domain",)),
    Rule("All-Rights-Reserved", "proprietary", ("reserved",)),
)
