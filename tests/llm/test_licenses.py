import random

import pytest

from caremart.llm.license_templates import COMMON_TEMPLATES, Template
from caremart.llm.licenses import LicenseIndex, MatchingConfig, scan_licenses
from caremart.llm.queries import license_findings
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset

# Realistic synthetic notices mapped to the expected license ID, or None for no match.
COMMON_LICENSE_CASES = {
    "licensed under the Creative Commons Attribution-NonCommercial 4.0 International License": (
        "CC-BY-NC-4.0"
    ),
    "License: CC BY-NC 4.0": "CC-BY-NC-4.0",
    "a Creative Commons Attribution-Share Alike 3.0 Unported licence": "CC-BY-SA-3.0",
    "Photo: J. Doe (CC-BY-2.0)": "CC-BY-2.0",
    "Text is available under the Creative Commons Attribution-ShareAlike License;": "CC-BY-SA",
    "see https://creativecommons.org/licenses/by-nc-nd/3.0/deed.es": "CC-BY-NC-ND-3.0",
    "Creative Commons Attribution-NonCommercial-NoDerivs 2.5 Generic": "CC-BY-NC-ND-2.5",
    "Licensed under GPLv3": "GPL-3.0",
    "GNU General Public License, version 1": "GPL-1.0",
    "You may copy it under the GNU GPL v2 or later.": "GPL-2.0",
    "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "covered by the GNU Lesser General Public License v2.1": "LGPL-2.1",
    "This server is AGPLv3 licensed.": "AGPL-3.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0"
    ),
    "the GNU Free Documentation License, Version 1.3 or any later version": "GFDL-1.3",
    "obtain a copy at http://www.apache.org/licenses/LICENSE-2.0": "Apache-2.0",
    "The code is open source (Apache 2.0).": "Apache-2.0",
    "The MIT License (MIT)": "MIT",
    '{"name": "demo", "license": "ISC"}': "ISC",
    "governed by a BSD-style license that can be found in the LICENSE file": "BSD",
    "made available under the 3-clause BSD licence": "BSD-3-Clause",
    "Dedicated to the public under CC0.": "CC0-1.0",
    "She studied at MIT, has a driving license and drove a GPL truck in 2003.": None,
    "Apache 2 is a web server, and version 3 of the commons is by far the best.": None,
}


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


def test_each_template_matches_itself_at_any_offset():
    rng = random.Random(0)
    index = LicenseIndex(COMMON_TEMPLATES)
    for template in COMMON_TEMPLATES:
        words_before = rng.randrange(70)
        words_after = rng.choice([0, 40])
        text = f"{generate_text(rng, words_before)}\n{template.text.upper()} {generate_text(rng, words_after)}"
        ((licenses, terms, (notice,)),) = index.scan([text.encode()])
        assert (licenses, terms) == ([template.license], template.terms)
        assert (notice[1], notice[3]) == (words_before, 1.0)


def test_edited_notice_detection_matches_brute_force():
    rng = random.Random(1)
    template_words = [
        [f"w{n}x{i}" for i in range(size)]
        for n, size in enumerate([3, 7, 19, 40, 67, 300])
    ]
    templates = [
        Template(str(n), "permissive", " ".join(words))
        for n, words in enumerate(template_words)
    ]
    index = LicenseIndex(templates, MatchingConfig(shingle_words=3))
    expected_matches = []
    for _ in range(400):
        template_id = rng.randrange(len(template_words))
        edited_words = [
            "other" if rng.random() < 0.07 else word
            for word in template_words[template_id]
        ]
        template_shingles = shingles(template_words[template_id])
        expected_matches.append(
            len(template_shingles & shingles(edited_words))
            >= 0.8 * len(template_shingles)
        )
        text = " ".join(
            [
                generate_text(rng, rng.randrange(600)),
                *edited_words,
                generate_text(rng, 50),
            ]
        )
        assert (
            index.scan([text.encode()])[0][0]
            == [str(template_id)] * expected_matches[-1]
        )
    assert 100 < sum(expected_matches) < 300


@pytest.mark.parametrize(("size", "window"), [(1, 2), (5, 16), (65, 256)])
def test_lsh_band_count_meets_target_miss_rate(size, window):
    config = MatchingConfig()
    similarity = config.required(size) / (size + window - config.required(size))
    band_miss_probability = 1 - similarity**config.band_rows
    assert band_miss_probability ** config.bands(size, window) <= config.miss_rate


def test_handles_multiple_notices_and_edge_cases_without_cross_document_matches(texts):
    notices = "Released under the “MIT” License. Licensed under CC\xa0BY-NC 4.0."
    docs_df = texts(
        (1, f"{generate_text(random.Random(2), 300_000)} {notices}"),
        (2, "All rights"),
        (3, "reserved. The GNU General Public License is long."),
        (4, None),
        (5, ""),
    )
    assert to_multiset(
        scan_licenses(docs_df).select("doc_id", "licenses", "terms")
    ) == to_multiset(
        [
            (1, ["CC-BY-NC-4.0", "MIT"], "restricted"),
            *[(n, [], "none") for n in range(2, 6)],
        ]
    )


def test_detects_all_notices_in_samples(spark, samples):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    license_by_phrase |= {
        "License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    assert to_multiset(
        license_findings(spark, samples).select("doc_id", "licenses")
    ) == to_multiset(
        (
            row["doc_id"],
            sorted(
                license_id
                for phrase, license_id in license_by_phrase.items()
                if phrase in row["text"]
            ),
        )
        for row in read_table_rows(samples, "documents")
    )


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="needs 2 words"):
        LicenseIndex([Template("X", "permissive", "word")])


def test_identifies_licenses_in_common_notices():
    results = LicenseIndex(COMMON_TEMPLATES).scan(
        [text.encode() for text in COMMON_LICENSE_CASES]
    )
    assert {
        text: licenses for text, (licenses, *_) in zip(COMMON_LICENSE_CASES, results)
    } == {
        text: [license_id] * bool(license_id)
        for text, license_id in COMMON_LICENSE_CASES.items()
    }


def test_license_grant_overrides_all_rights_reserved():
    notices = [
        b"All rights reserved. Licensed under the MIT License.",
        b"All rights reserved.",
    ]
    results = LicenseIndex(COMMON_TEMPLATES).scan(notices)
    assert [terms for _, terms, _ in results] == ["permissive", "proprietary"]


def test_partitioning_template_catalog_preserves_results(texts):
    docs_df = texts(*enumerate(COMMON_LICENSE_CASES), (None, None))
    catalog_size = sum(len(template.text) for template in COMMON_TEMPLATES)
    assert to_multiset(
        scan_licenses(docs_df, part_bytes=catalog_size // 3)
    ) == to_multiset(scan_licenses(docs_df))
