"""Known licence sentence patterns, and the rules that map sequences of them to licences.

The patterns are based on the licences' published notices and on common one-line declarations.
"""

from enum import IntEnum
from typing import NamedTuple


class Terms(IntEnum):
    """How much a licence restricts reuse, from least to most."""

    PUBLIC_DOMAIN = 1
    PERMISSIVE = 2
    COPYLEFT = 3
    NO_DERIVATIVES = 4
    NON_COMMERCIAL = 5
    RESERVED = 6


class Rule(NamedTuple):
    """A licence matching rule.

    ``sentences`` is a regex over space-separated sentence ids. A rule with an empty ``license`` consumes
    its match without reporting a licence.
    """

    license: str
    terms: Terms | None
    sentences: str


# A lower-cased sentence is treated as legal text if it contains one of these stems.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "warrant",
    "redistribut",
    "public domain",
    "provided",
    "advertising",
    "liable",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "apache",
    "mpl-",
    "under mit",
)

# Regex replacements applied in order to normalise a lower-cased sentence.
NORMALISATION_RULES = (
    (r"©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b(?:version|ver|v)|(?<=gpl)v) ?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"\b(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"\b(?:gnu )?affero general public license", "agpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"\bmozilla public license", "mpl"),
    (r"\bcreative commons attribution", "cc by"),
    (r"\bcreative commons zero", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (
        r"\b(?:released|distributed|published|provided|available) under\b",
        "licensed under",
    ),
    (r"\bspdx license identifier\b", "licensed under"),
    (r"\bunder (?:the terms of )?(?:the |an? )?", "under "),
    (r" +", " "),
)

_GNU_VERSIONS = {"agpl": ("3",), "lgpl": ("2", "2.1", "3"), "gpl": ("2", "3")}
_CREATIVE_COMMONS = {
    "by nc nd": Terms.NON_COMMERCIAL,
    "by nc sa": Terms.NON_COMMERCIAL,
    "by nc": Terms.NON_COMMERCIAL,
    "by nd": Terms.NO_DERIVATIVES,
    "by sa": Terms.COPYLEFT,
    "by": Terms.PERMISSIVE,
}
_GNU_LICENSES = [
    (family, version, f"{family.upper()}-{float(version)}")
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
]

# Licences that a single sentence can declare, mapped to (terms, normalised name pattern).
_NAMED_LICENSES = {
    "Apache-2.0": (Terms.PERMISSIVE, "apache (?:software )?(?:license )?2"),
    "MIT": (Terms.PERMISSIVE, "mit"),
    "ISC": (Terms.PERMISSIVE, "isc"),
    "BSD-3-Clause": (Terms.PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD-2-Clause": (Terms.PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "MPL-2.0": (Terms.COPYLEFT, "mpl 2"),
    "CC0-1.0": (Terms.PUBLIC_DOMAIN, "cc0(?: 1)?"),
    "Unlicense": (Terms.PUBLIC_DOMAIN, "unlicense"),
    **{
        f"{name}-or-later": (Terms.COPYLEFT, f"{family} {version} or later")
        for family, version, name in _GNU_LICENSES
    },
    **{
        f"{name}-only": (Terms.COPYLEFT, f"{family} {version}(?: only)?")
        for family, version, name in _GNU_LICENSES
    },
    **{family.upper(): (Terms.COPYLEFT, family) for family in _GNU_VERSIONS},
    **{
        f"CC {variant}{spdx_version}".upper().replace(" ", "-"): (
            terms,
            f"cc {variant}{version}",
        )
        for variant, terms in _CREATIVE_COMMONS.items()
        for version, spdx_version in ((" 4", " 4.0"), (" 3", " 3.0"), ("", ""))
    },
}
# A licence name follows "licensed under" or continues from the previous match, as in "MIT or Apache 2.0".
_DECLARATION_PATTERN = r"(?:licensed under|\G (?:license )?(?:or|and)(?: the)?)"

# Sentence id -> normalised sentence pattern. If two match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    "denial": r"(?:not|never|no longer|isn t|formerly|previously)(?: be| been)? licensed under",
    **{
        f"under-{name.lower()}": f"{_DECLARATION_PATTERN} (?:{pattern})"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-grant": "licenses this file to you under apache license 2",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice (?:[a-z]+ ){0,4}shall be included",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "mpl-notice": "this source code form is subject to the terms of the mpl 2",
    **{
        f"{family}-grant": f"you can redistribute it and or modify it under {family}"
        for family in _GNU_VERSIONS
    },
    **{
        f"fsf-{version}-or-later": f"foundation either {version}(?: of the license)? or at your option any"
        for _, version, _ in _GNU_LICENSES
    },
    **{
        f"fsf-{version}-only": f"(?:foundation {version}|{version} as published by)"
        for _, version, _ in _GNU_LICENSES
    },
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:dedicated to|placed in|released into|(?:work|file|code) is in) the public domain",
    "no-warranty": "is provided (?:[a-z]+ ){0,8}as is|without any warranty|without warranties or conditions",
    "no-liability": "in no event (?:shall|will)",
    "rights-reserved": "all rights reserved",
    "copyright": r"(?:copyright ){1,2}(?:c )?\d{4}",
}

# Rules are applied in order, so the longer of two overlapping rules must come first.
RULES = (
    Rule(
        "BSD-4-Clause",
        Terms.PERMISSIVE,
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        Terms.PERMISSIVE,
        "bsd-grant bsd-source bsd-binary bsd-endorsement",
    ),
    Rule("BSD-2-Clause", Terms.PERMISSIVE, "bsd-grant bsd-source bsd-binary"),
    Rule("MIT", Terms.PERMISSIVE, "mit-grant mit-notice"),
    Rule("MIT-0", Terms.PERMISSIVE, "mit-grant no-warranty"),
    Rule("ISC", Terms.PERMISSIVE, "isc-grant no-warranty"),
    Rule("Apache-2.0", Terms.PERMISSIVE, "apache-grant apache-use"),
    Rule("MPL-2.0", Terms.COPYLEFT, "mpl-notice"),
    *(
        Rule(
            f"{name}-{suffix}", Terms.COPYLEFT, f"{family}-grant fsf-{version}-{suffix}"
        )
        for family, version, name in _GNU_LICENSES
        for suffix in ("or-later", "only")
    ),
    *(
        Rule(family.upper(), Terms.COPYLEFT, f"{family}-grant")
        for family in _GNU_VERSIONS
    ),
    *(
        Rule(name, terms, f"under-{name.lower()}")
        for name, (terms, _) in _NAMED_LICENSES.items()
    ),
    Rule("Unlicense", Terms.PUBLIC_DOMAIN, "unlicense-grant"),
    Rule("Public-Domain", Terms.PUBLIC_DOMAIN, "public-domain"),
    # Directly before a licence, "all rights reserved" is part of the copyright line and adds no restriction.
    Rule("", None, "copyright rights-reserved(?= <)"),
    Rule("All-Rights-Reserved", Terms.RESERVED, "rights-reserved"),
)
