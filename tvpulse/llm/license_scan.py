"""Finds licence notices in documents.

Templates are whole licence texts (``license_texts``), standard file headers and
short forms such as "under the MIT License" or an SPDX line. Words lie in
overlapping windows, sized to hold a template whole. MinHash values of a window's
five-word shingles retrieve the templates it may contain; the number of values is
set so that a window with a template misses all of them less than once in ten
thousand times. Each retrieved template is then confirmed by the share of its
shingles that the window really holds. Templates of one shingle are looked up.

Licences of one family share most of their words. Where templates of two such
licences lie in one place, the one that fits better counts. A name without
version, such as GPL, is given only if the document names no version of it.

Case and punctuation do not matter. Null and empty texts hold no notice. Short
forms need all their words. The whole text of the AGPL, which is close to that of
the GPL, is told by its title and its clause on network use.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.wordhash import find_words, mix, shingles, text_slices

WIDTH = 5
CONTAINMENT = 0.8
MISS = 1e-4

#: Notices as authors put them into texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Reserved": "All rights reserved.",
}

_FSF = "{} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_FSF_ONLY = "under the terms of the {} version {} only, as published by the Free Software Foundation."
_GPL, _LGPL, _AGPL = "GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"

#: Standard file headers and characteristic passages.
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    *[
        (f"{short}-{v}", form.format(name, v.removesuffix(".0")))
        for short, name, versions in (("GPL", _GPL, ("2.0", "3.0")), ("LGPL", _LGPL, ("2.1", "3.0")), ("AGPL", _AGPL, ("3.0",)))
        for v in versions
        for form in (_FSF, _FSF_ONLY)
    ],
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("LGPL-2.0", _FSF.format("GNU Library General Public License", "2")),
    ("AGPL-3.0", "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Names that follow a lead such as "under the"; names with a version first.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0"],
    "Apache": ["Apache License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License", "BSD-style license"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "BSD-3-Clause", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License", "BSL-1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0-1.0", "Creative Commons Zero"],
    "EPL": ["Eclipse Public License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL 2.0", "EPL-2.0"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "MPL": ["Mozilla Public License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0"],
    "OFL-1.1": ["SIL Open Font License", "OFL-1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
for _short, _long, _versions in (("GPL", _GPL, ("2", "3")), ("LGPL", _LGPL, ("2.1", "3")), ("AGPL", _AGPL, ("3",))):
    NAMES[_short] = [_long, _short, f"GNU {_short}"]
    for _v in _versions:
        _forms = [f"{_long}{_by}{_v}{_end}" for _by in (" v", " version ", " ") for _end in ("", "" if "." in _v else ".0")]
        _id = _v if "." in _v else f"{_v}.0"
        NAMES[f"{_short}-{_id}"] = [*_forms, *(f"{_gnu}{_short}{_by}{_v}" for _gnu in ("", "GNU ") for _by in ("v", " v", " ", " version ", "-")), f"{_short}-{_id}", f"{_short}-{_id}-only", f"{_short}-{_id}-or-later"]
for _kind, _long in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives")):
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-BY{_kind}-{_v}"] = [f"CC BY{_kind} {_v}", f"CC-BY{_kind}-{_v}", f"CC-BY{_kind} {_v}", f"Creative Commons Attribution{_long} {_v}"]
LEADS = ["under {}", "under the {}", "under a {}", "under an {}", "terms of the {}", "copy of the {}", "SPDX-License-Identifier: {}"]
#: Identifiers that are ordinary words or names elsewhere, so only these leads make them a notice.
BARE = [("MIT", "MIT"), ("BSD", "BSD"), ("Zlib", "Zlib")]
BARE_LEADS = ["licensed under {}", "licensed under the {}", "released under {}", "SPDX-License-Identifier: {}"]


def templates() -> tuple[tuple[str, str, bool], ...]:
    """(licence, text, whether all of it is needed) of every known wording."""
    files = sorted(resources.files("tvpulse.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    texts = [*sorted(NOTICES.items()), *HEADERS, *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)]
    short = [(k, lead.format(name)) for k, names in NAMES.items() for name in names for lead in LEADS]
    short += [(k, lead.format(name)) for k, name in BARE for lead in BARE_LEADS]
    return *((k, text, False) for k, text in texts), *((k, text, True) for k, text in dict.fromkeys(short))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[ord(c) for c in ".,;:!?()[]\"'"]] = 32


def bands_for(similarity: float, miss: float = MISS) -> int:
    """MinHash values needed so that sets of this similarity share none with chance ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def _slots(values: np.ndarray) -> np.ndarray:
    """Which low 16 bits occur: a quick test before the exact one."""
    held = np.zeros(1 << 16, dtype=bool)
    held[values & np.uint64(0xFFFF)] = True
    return held


class NoticeFinder:
    """Templates grouped by size; a group shares its windows and bands."""

    def __init__(self, known: tuple[tuple[str, str, bool], ...]):
        self.names, self.sets, self.needed = [], [], []
        self.single: dict[int, dict[int, set[int]]] = {}  # words -> shingle -> templates
        self.groups: dict[int, list[int]] = {}
        for name, text, whole in known:
            raw = _FOLD[np.frombuffer(text.encode(), dtype=np.uint8)]
            words = find_words(raw, np.array([0, len(raw)]))
            if not len(words.starts):
                continue
            k, width = len(self.sets), min(len(words.starts), WIDTH)
            self.names.append(name)
            self.needed.append(1.0 if whole else CONTAINMENT)
            self.sets.append(np.unique(shingles(words.hashes(), words.first, width)[0]))
            if len(self.sets[k]) == 1:
                self.single.setdefault(width, {}).setdefault(int(self.sets[k][0]), set()).add(k)
            else:
                self.groups.setdefault(1 << (len(self.sets[k]) - 1).bit_length(), []).append(k)
        bands = 0
        for half, members in self.groups.items():
            least = min(len(self.sets[k]) for k in members)
            bands = max(bands, bands_for(CONTAINMENT * least / (2 * half + (1 - CONTAINMENT) * least)))
        self.factors = mix(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
        self.minima = [{half: self._minima(members, f) for half, members in self.groups.items()} for f in self.factors]
        long = [k for members in self.groups.values() for k in members if self.needed[k] < 1]
        alike = lambda a, b: len(np.intersect1d(a, b, assume_unique=True)) >= min(len(a), len(b)) / 2 and max(len(a), len(b)) <= 2 * min(len(a), len(b))
        self.rivals = {k: [r for r in long if self.names[r] != self.names[k] and alike(self.sets[k], self.sets[r])] for k in long}

    def _minima(self, members: list[int], factor: np.uint64) -> tuple[np.ndarray, dict[int, list[int]]]:
        found: dict[int, list[int]] = {}
        for k in members:
            found.setdefault(int((self.sets[k] * factor).min()), []).append(k)
        return _slots(np.array(list(found), dtype=np.uint64) >> np.uint64(8)), found

    def _retrieve(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Windows (half size, number) and templates that share a MinHash value.

        Minima of blocks are halved step by step, so one product serves all sizes.
        """
        found: set[tuple[int, int, int]] = set()
        for factor, minima in zip(self.factors, self.minima, strict=True):
            least, half = hashes * factor, 1
            while half <= max(minima):
                if half in minima:
                    slots, known = minima[half]
                    window = np.append(np.minimum(least[:-1], least[1:]), least[-1])
                    likely = np.flatnonzero(slots[(window >> np.uint64(8)) & np.uint64(0xFFFF)])
                    for w, value in zip(likely.tolist(), window[likely].tolist(), strict=True):
                        found.update((half, w, k) for k in known.get(value, ()))
                if len(least) % 2:
                    least = np.append(least, least[-1])
                least, half = np.minimum(least[::2], least[1::2]), half * 2
        return found

    def _outdone(self, k: int, share: float, hashes: np.ndarray, at: int, end: int, text: slice) -> bool:
        """Whether a similar template of another licence fits this place better."""
        for r in self.rivals.get(k, ()):
            around = hashes[max(at - len(self.sets[r]), text.start) : min(end + len(self.sets[r]), text.stop)]
            if np.isin(self.sets[r], around).mean() > share:
                return True
        return False

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, str], tuple[float, int]]:
        """(text, licence) -> (containment, first word of the window), the best window of each."""
        found: dict[tuple[int, str], tuple[float, int]] = {}
        words = find_words(_FOLD[data], offsets)
        own = words.hashes()

        def add(text: int, k: int, share: float, word: int) -> None:
            before = found.get((text, self.names[k]), (0.0, 0))
            found[text, self.names[k]] = max(before, (share, word), key=lambda x: (x[0], -x[1]))

        for width, known in self.single.items():
            hashes, begin = shingles(own, words.first, width)
            slots = _slots(np.array(list(known), dtype=np.uint64))
            for at in np.flatnonzero(slots[hashes & np.uint64(0xFFFF)]).tolist():
                for k in known.get(int(hashes[at]), ()):
                    text = int(np.searchsorted(begin, at, "right")) - 1
                    add(text, k, 1.0, at - int(begin[text]))
        hashes, begin = shingles(own, words.first, WIDTH)
        for half, w, k in self._retrieve(hashes) if len(hashes) and self.groups else ():
            # A window may run over the end of a text: judge each text's part.
            at, stop = w * half, min((w + 2) * half, len(hashes))
            while at < stop:
                text = int(np.searchsorted(begin, at, "right")) - 1
                end = min(stop, int(begin[text + 1]))
                share = float(np.isin(self.sets[k], hashes[at:end]).mean())
                if share >= self.needed[k] and not self._outdone(k, share, hashes, at, end, slice(int(begin[text]), int(begin[text + 1]))):
                    add(text, k, share, at - int(begin[text]))
                at = end
        versioned = {(text, re.sub(r"-\d.*", "", name)) for text, name in found if re.search(r"-\d", name)}
        return {key: best for key, best in found.items() if key not in versioned}


@functools.lru_cache(maxsize=1)
def _finder(known: tuple[tuple[str, str, bool], ...]) -> NoticeFinder:
    return NoticeFinder(known)


def find_notices(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``near_word`` for every licence noted in a document."""
    known = templates()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(known)
        for batch in batches:
            keys = batch["doc_id"]
            for row, data, offsets in text_slices(batch["text"]):
                rows = sorted((row + text, name, *best) for (text, name), best in finder.find(data, offsets).items())
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([r[1] for r in rows], pa.string()),
                        pa.array([r[2] for r in rows], pa.float64()),
                        pa.array([r[3] for r in rows], pa.int64()),
                    ],
                    ["doc_id", "license", "containment", "near_word"],
                )

    schema = "doc_id long, license string, containment double, near_word long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(scan, schema)
