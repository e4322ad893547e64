"""Licenses that documents contain: their whole texts, and notices that name one.

A document's words are read in overlapping windows. The MinHash values of a window
are combined in bands, and a window that has a band in common with one of a known
license makes that license a candidate for the document. The known texts are cut at
every word, so an unchanged copy is found wherever its windows begin. A notice is
shorter than such a window; there, its last three words make a candidate.

Each candidate is then measured exactly: its share is that of its distinct shingles
(runs of three words) that a stretch of the document about as long as the license
holds. A text counts from a share of 0.8 on, as names and years are filled in and
sentences left out; a notice counts in full only, as a single word tells versions
apart. Case, punctuation and the signs before lines of a comment do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import table
from encore.llm.textarrays import BASE, chain, grams_per_text, mix, slices, word_hashes

TEXTS = Path(__file__).with_name("license_texts")
WORDS = 3
TEXT_SHARE = 0.8
FILTER_BITS = 22

# How licenses are named in notices.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT Licence"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", "123"), ("AGPL", "GNU Affero General Public License", "3"),
                                 ("LGPL", "GNU Lesser General Public License", ("2.1", "3"))):
    for _v in _versions:
        _id = f"{_short}-{_v}" if "." in _v else f"{_short}-{_v}.0"
        NAMES[_id] = [f"{_name}{_version}" for _name in (_long, f"GNU {_short}", _short)
                      for _version in (f" version {_v}", f" v{_v}", f" {_v}")] + [f"{_short}v{_v}", f"GNU {_short}v{_v}"]
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _long = "-".join({"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}[x]
                     for x in _terms.split("-"))
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_terms}-{_v}"] = [f"CC {_terms} {_v}", f"Creative Commons {_terms} {_v}", f"Creative Commons {_long} {_v}"]
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
PUBLISHED = "{} as published by the Free Software Foundation, {}version {} of the License"


@dataclass(frozen=True)
class Windows:
    """How windows are compared: their length in shingles, how far apart they begin in
    a document, the number of bands, and the MinHash values in each."""
    length: int
    step: int
    bands: int
    rows: int


# Equal windows share all bands. With a word in fifteen changed, a window still shares one
# of the four in 92 of 100 cases, and even the shortest license text has six apart.
TEXT_WINDOWS, NOTICE_WINDOWS = Windows(16, 4, 4, 2), Windows(1, 1, 1, 1)


@dataclass
class Known:
    """A license text or notice to look for: its number of shingles in order, and the
    distinct ones sorted."""
    license: str
    kind: str
    length: int
    shingles: np.ndarray


@lru_cache(maxsize=1)
def letters_and_digits() -> np.ndarray:
    """Class 1 for ASCII letters and digits and all bytes of other characters."""
    classes = np.zeros(256, np.uint8)
    classes[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
    return classes


def shingles_of(part) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text of a slice in order, and where each text's begin (one
    more at the end)."""
    words, first = word_hashes(part, lower=True, classes=letters_and_digits())
    starts, counts = grams_per_text(first, WORDS)
    return chain(words, WORDS)[starts], np.concatenate(([0], np.cumsum(counts)))


def band_keys(shingles: np.ndarray, how: Windows, step: int) -> list[np.ndarray]:
    """For each band, a key of every ``step``-th window."""
    out = []
    for band in range(how.bands):
        key = np.full(1, band, np.uint64)
        for row in range(how.rows):
            least = mix(shingles * np.uint64(BASE) + np.uint64(1 + band * how.rows + row))
            reach = 1
            while reach < how.length:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            key = mix(key * np.uint64(BASE) + least[::step])
        out.append(key)
    return out


class Index:
    """Which of the known licenses have a band key."""

    def __init__(self, known: list[tuple[int, np.ndarray]], how: Windows):
        self.how = how
        pairs = [(key, number) for number, shingles in known for key in band_keys(shingles, how, 1)]
        keys = np.concatenate([key for key, _ in pairs])
        numbers = np.repeat([number for _, number in pairs], [len(key) for key, _ in pairs])
        order = np.lexsort((numbers, keys))
        keys, numbers = keys[order], numbers[order]
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (numbers[1:] != numbers[:-1])))
        self.keys, self.numbers = keys[new], numbers[new]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, shingles: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and a known license that share a band."""
        out = set()
        if len(shingles) < self.how.length:
            return out
        for key in band_keys(shingles, self.how, self.how.step):
            at = np.flatnonzero(self.filter[key >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.keys, key[at], side) for side in ("left", "right"))
            texts = np.searchsorted(first, at * self.how.step, side="right") - 1
            for text, a, b in set(zip(texts[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist())):
                out.update((text, number) for number in self.numbers[a:b].tolist())
        return out


def largest_share(shingles: np.ndarray, known: Known) -> float:
    """The largest share of a license's distinct shingles that one stretch of a text
    holds. Stretches are half as long again as the license and begin at every quarter
    of its length, so a copy that has grown by a quarter still lies within one."""
    place = np.minimum(np.searchsorted(known.shingles, shingles), len(known.shingles) - 1)
    at = np.flatnonzero(known.shingles[place] == shingles)
    if not len(at):
        return 0.0
    quarter = -(-known.length // 4)
    stretch = (at // quarter)[:, None] + np.arange(6)
    held = np.unique(stretch * len(known.shingles) + place[at][:, None])
    return float(np.bincount(held // len(known.shingles)).max() / len(known.shingles))


class Catalogue:
    """The licenses to look for: ``texts`` and ``notices`` are (license, text) pairs.
    Texts need 18 words at least, notices three."""

    def __init__(self, texts: list[tuple[str, str]], notices: list[tuple[str, str]]):
        self.known: list[Known] = []
        self.indexes = []
        for kind, pairs, how in (("text", texts, TEXT_WINDOWS), ("notice", notices, NOTICE_WINDOWS)):
            listed = []
            for name, text in pairs:
                shingles, _ = shingles_of(next(slices(pa.array([text]))))
                if len(shingles) < how.length:
                    raise ValueError(f"the {kind} of {name} is too short")
                listed.append((len(self.known), shingles if kind == "text" else shingles[-1:]))
                self.known.append(Known(name, kind, len(shingles), np.unique(shingles)))
            if listed:
                self.indexes.append(Index(listed, how))

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The licenses in each text, those with the largest share first."""
        out: list[list[dict]] = []
        for part in slices(texts):
            shingles, first = shingles_of(part)
            found: list[dict[tuple[str, str], float]] = [{} for _ in range(len(part))]
            for text, number in set().union(*[i.candidates(shingles, first) for i in self.indexes]):
                known = self.known[number]
                share = largest_share(shingles[first[text]:first[text + 1]], known)
                if share >= (TEXT_SHARE if known.kind == "text" else 1):
                    key = known.license, known.kind
                    found[text][key] = max(share, found[text].get(key, 0))
            out += [[{"license": name, "kind": kind, "share": share} for (name, kind), share in
                     sorted(x.items(), key=lambda item: (-item[1], item[0]))] for x in found]
        return out


def usual_licenses() -> Catalogue:
    """The license texts beside this module, and notices in the usual wordings."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    notices = [(license, f"{verb} under {the}{name}") for license, names in NAMES.items() for name in names
               for verb in VERBS for the in ("", "the ", "a ", "the terms of the ")]
    notices += [(license, f"SPDX-License-Identifier: {license}{end}") for license in NAMES
                for end in (("-only", "-or-later") if "GPL" in license else ("",))]
    notices += [(license, PUBLISHED.format(names[0].split(" version")[0], either, license.split("-")[1].removesuffix(".0")))
                for license, names in NAMES.items() if "GPL" in license for either in ("", "either ")]
    return Catalogue(texts, notices)


FOUND = pa.list_(pa.struct([("license", pa.string()), ("kind", pa.string()), ("share", pa.float64())]))


def with_licenses(docs: DataFrame, catalogue: Catalogue, text: str = "text", licenses: str = "licenses") -> DataFrame:
    """``docs`` with the licenses that each whole text contains (in place of a column of
    that name): name, kind (``text`` or ``notice``) and share. Versions of a license that
    differ little are all listed, the best one first. Null counts as empty."""
    @F.arrow_udf("array<struct<license:string,kind:string,share:double>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(catalogue.find(texts), FOUND)
    return docs.withColumn(licenses, found(F.col(text)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses in every document of ``folder``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_licenses(docs, usual_licenses()).select("doc_id", "licenses")
