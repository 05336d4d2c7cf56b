"""What licence notices look like: sentences that name a licence, standard headers, titles and full texts.

Every entry is a label, the words of the notice, and the phrase in it that must not be missing.
"""

from __future__ import annotations

from functools import lru_cache
from importlib.resources import files

from starforge.llm.text import alphanumeric_words

Notice = tuple[str, str, str]

_GRANTS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "provided under",
    "covered by",
    "under the terms of",
    "subject to the terms of",
)
_NAMES = {
    "apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0"),
    "mit": ("mit license", "mit licence"),
    "isc": ("isc license", "isc licence"),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd license", "3 clause bsd license"),
    "mpl-2.0": ("mozilla public license v 2 0", "mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "lgpl": ("gnu lesser general public license", "gnu lgpl", "lgpl 2 1", "lgpl 3 0", "lgplv3"),
    "agpl-3.0": ("gnu affero general public license", "gnu agpl", "agpl 3 0", "agplv3"),
    "epl-2.0": (
        "eclipse public license v 2 0",
        "eclipse public license version 2 0",
        "eclipse public license 2 0",
        "eclipse public license v2 0",
        "epl 2 0",
    ),
    "bsl-1.0": ("boost software license version 1 0", "boost software license 1 0", "bsl 1 0"),
    "cc0-1.0": ("cc0", "cc0 1 0", "creative commons zero", "creative commons cc0"),
    "unlicense": ("unlicense",),
}
for _version in "23":
    _NAMES[f"gpl-{_version}.0"] = (
        f"gnu general public license version {_version}",
        f"gnu general public license v{_version}",
        f"gnu gpl version {_version}",
        f"gnu gpl v{_version}",
        f"gpl {_version} 0",
        f"gplv{_version}",
        f"version {_version} of the gnu general public license",
    )
for _version in "34":
    _NAMES[f"cc-by-{_version}.0"] = (f"cc by {_version} 0", f"creative commons attribution {_version} 0")
    for _short, _forms in (("nc", ("noncommercial", "non commercial")), ("sa", ("sharealike", "share alike"))):
        _NAMES[f"cc-by-{_short}-{_version}.0"] = (
            f"cc by {_short} {_version} 0",
            *(f"creative commons attribution {form} {_version} 0" for form in _forms),
        )

# Names in machine-readable identifier lines, besides those above that end in a version.
_IDENTIFIERS = (("mit", "mit"), ("isc", "isc"), ("lgpl", "lgpl 2 1"), ("unlicense", "unlicense"))

# Titles and opening sentences.
_TITLES = (
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("bsl-1.0", "boost software license version 1 0 august 17th 2003"),
    ("epl-2.0", "eclipse public license v 2 0 the accompanying program is provided under the terms of this eclipse public license"),
    ("cc0-1.0", "creative commons legal code cc0 1 0 universal"),
    ("apache-2.0", "apache license version 2 0 january 2004"),
    ("gpl-2.0", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "gnu general public license version 3 29 june 2007"),
    ("lgpl", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl", "gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3.0", "gnu affero general public license version 3 19 november 2007"),
    ("cc-by-4.0", "this creative commons attribution 4 0 international public license"),
    ("cc-by-nc-4.0", "this creative commons attribution noncommercial 4 0 international public license"),
    ("cc-by-sa-4.0", "this creative commons attribution sharealike 4 0 international public license"),
)
_GNU_HEADER = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation {}"
_GNU_HEADERS = (
    ("gpl-2.0", "gnu general public license", "version 2"),
    ("gpl-3.0", "gnu general public license", "version 3"),
    ("lgpl", "gnu lesser general public license", "version 2 1"),
    ("lgpl", "gnu lesser general public license", "version 3"),
    ("agpl-3.0", "gnu affero general public license", "version 3"),
)
# Full texts by file. The Affero licence repeats most of GPL 3 under its own name, so
# there only passages with the name tell which one it is.
_TEXTS = {
    "apache-2.0": ("apache-2.0", ""),
    "bsd": ("bsd", ""),
    "gpl-1.0": ("gpl-1.0", ""),
    "gpl-2.0": ("gpl-2.0", ""),
    "gpl-3.0": ("gpl-3.0", "gnu general public license"),
    "isc": ("isc", ""),
    "lgpl-2.0": ("lgpl", ""),
    "lgpl-2.1": ("lgpl", ""),
    "lgpl-3.0": ("lgpl", ""),
    "mit": ("mit", ""),
    "mpl-1.1": ("mpl-1.1", ""),
    "mpl-2.0": ("mpl-2.0", ""),
}
_PASSAGE_WORDS = 30
_GRAM = 4
# Share of a passage's word runs that another licence may have too.
_MAX_SHARED = 0.3


def _grams(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(_GRAM))))


def _passages() -> list[Notice]:
    """The full texts in passages, without those that licences of other labels share."""
    folder = files("starforge.llm") / "licences"
    texts = {name: (folder / f"{name}.txt").read_text("utf-8") for name in _TEXTS}
    paragraphs = {
        name: [[w.decode() for w in alphanumeric_words(part.encode())] for part in text.split("\n\n")] for name, text in texts.items()
    }
    grams = {name: _grams([word for part in parts for word in part]) for name, parts in paragraphs.items()}
    found = []
    for name, (label, key) in _TEXTS.items():
        others = set().union(*(grams[other] for other, (other_label, _) in _TEXTS.items() if other_label != label))
        for part in paragraphs[name]:
            for start in range(0, max(1, len(part) - _PASSAGE_WORDS // 2), _PASSAGE_WORDS):
                passage = part[start : start + _PASSAGE_WORDS]
                own = _grams(passage)
                if len(passage) >= _PASSAGE_WORDS // 2 and len(own & others) <= _MAX_SHARED * len(own) and key in " ".join(passage):
                    found.append((label, " ".join(passage), key))
    return found


@lru_cache(maxsize=1)
def notices() -> tuple[Notice, ...]:
    """All notices to look for."""
    named = [
        (label, f"{grant}{article} {name}", name)
        for label, names in _NAMES.items()
        for name in names
        for grant in _GRANTS
        for article in ("", " the")
    ]
    identifiers = [*_IDENTIFIERS, *((label, name) for label, names in _NAMES.items() for name in names if name.endswith(" 0"))]
    named += [(label, f"spdx license identifier {name}", f"identifier {name}") for label, name in identifiers]
    # Package metadata, such as "License: GPL-3.0-or-later". Names without a version are too close to plain sentences.
    named += [(label, f"license {name}", f"license {name}") for label, name in identifiers if name.endswith(" 0")]
    headers = []
    for label, name, version in _GNU_HEADERS:
        for start in ("either ", ""):
            end = f"{start}{version} of the license"
            headers.append((label, _GNU_HEADER.format(name, end), f"{name} as published by the free software foundation {end}"))
    return tuple(dict.fromkeys([*named, *headers, *((label, title, title) for label, title in _TITLES), *_passages()]))
