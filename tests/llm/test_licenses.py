"""Test license detection on small synthetic source trees."""

import random
import re
import textwrap
from collections import Counter
from math import hypot, log

import pytest

from flowtide.llm import licenses
from flowtide.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from flowtide.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from flowtide.runtime import create_literal_df
from tests.llm.corpus import apply_random_edits, with_conflicting_columns
from tests.support import collect_sorted_rows

NOTICES = dict(reversed(TEMPLATES))
CODE = "def main():\n    return compute(1, 2)\n"


def files(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id bigint, path string, text string"
    ).repartition(3)


def scan_license_names(spark, texts: list[str]) -> list[str | None]:
    scanned = scan_licenses(
        files(spark, [(n, f"{n}.py", text) for n, text in enumerate(texts)])
    )
    return [
        name for _, name in collect_sorted_rows(scanned.select("doc_id", "license"))
    ]


def make_code_with_header(notice: str) -> str:
    lines = [
        "Copyright 2020 Made Up Ltd.",
        "All rights reserved.",
        "",
        *textwrap.wrap(notice, 90),
    ]
    return "".join(f"# {line}\n" for line in lines) + f"\n{CODE}"


def test_detects_every_template_in_comment_header(spark):
    headers = [make_code_with_header(text) for _, text in TEMPLATES]
    assert scan_license_names(spark, headers) == [name for name, _ in TEMPLATES]


def test_license_acronym_overrides_inherited_license(spark):
    rows = [
        (1, "LICENSE", "MIT License"),
        (2, "a.py", f"# Released under the GNU GPL v3.\n{CODE}"),
        (3, "b.py", f"# This file is distributed under MPL 2.0.\n{CODE}"),
        (
            4,
            "lib/COPYING",
            "Distributed under the terms of the GNU GPL, version 2 or later.",
        ),
        (5, "lib/c.py", CODE),
    ]
    actual = collect_sorted_rows(
        scan_licenses(files(spark, rows)).select("doc_id", "license")
    )
    assert actual == [
        (1, "MIT"),
        (2, "GPL-3.0"),
        (3, "MPL-2.0"),
        (4, "GPL-2.0"),
        (5, "GPL-2.0"),
    ]


def test_custom_templates_support_arbitrary_vocabulary(spark):
    rows = [(1, "f", f"{CODE}Frei für alle.")]
    assert (
        scan_licenses(files(spark, rows), [("A", "frei für alle")]).first().license
        == "A"
    )


def test_passage_pruning_does_not_change_results(spark, monkeypatch):
    # Deliberately corrupt the notices so that many score near the cosine similarity threshold.
    rng, texts = random.Random(1), []
    for _, notice in TEMPLATES * 3:
        tokens = apply_random_edits(
            rng, notice.split(), rng.randint(0, len(notice.split()) // 2)
        )
        texts.append(
            "".join(
                w + ("\n\n" if rng.random() < 3 / len(tokens) else " ") for w in tokens
            )
        )
    files_df = files(spark, [(n, f"{n}.py", text) for n, text in enumerate(texts)])
    result_with_pruning = collect_sorted_rows(scan_licenses(files_df))
    find_candidates = licenses._possible_notices
    monkeypatch.setattr(
        licenses, "_possible_notices", lambda *args: find_candidates(*args[:2], 0.0)
    )
    assert result_with_pruning == collect_sorted_rows(scan_licenses(files_df))
    assert 0 < sum(row[2] is None for row in result_with_pruning) < len(texts)


def test_detects_notice_among_other_comment_paragraphs(spark):
    filler = "Made-up module that frobnicates widgets, gadgets and sprockets of every colour."
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    headers = [
        [filler * 9, *re.split(r"\.\s(?=[TY])", NOTICES[name]), filler]
        for name in names
    ]
    texts = [
        " *\n".join(f" * {paragraph}\n" for paragraph in header) for header in headers
    ]
    interleaved_texts = [f"\n\n{filler}\n\n".join(header) for header in headers]
    assert scan_license_names(spark, texts + interleaved_texts) == names * 2


def test_detects_short_notices_anywhere_and_ignores_incidental_mentions(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Made by us. Licensed under CC BY 4.0. Have fun with it.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public Licence, version 2.": "GPL-2.0",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "They lost their driving license and asked for permission to walk.": None,
        "License": None,
        "Er kam mit dem Rad.": None,
    }
    texts = [f"{CODE * 5000}{notice}\n{CODE}" for notice in notices]
    assert scan_license_names(spark, texts) == list(notices.values())


def test_cosine_similarity_matches_reference_tf_idf(spark):
    templates = [
        ("A", "license red red green"),
        ("B", "license blue"),
        ("B", "license green"),
    ]
    text = "license red green pink pink"

    def count_terms(notice):
        words = notice.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(notice):
        licenses_by_term = {
            t: {n for n, template in templates if t in count_terms(template)}
            for t in count_terms(notice)
        }
        idf = {
            term: log(1 + 2 / (len(names) or 1))
            for term, names in licenses_by_term.items()
        }
        return {
            term: (1 + log(n)) * idf[term] for term, n in count_terms(notice).items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    dot_product = sum(
        text_vector[term] * template_vector.get(term, 0) for term in text_vector
    )
    cosine = (
        dot_product / hypot(*text_vector.values()) / hypot(*template_vector.values())
    )
    result = scan_licenses(files(spark, [(1, "f", text)]), templates, 0.1).first()
    assert (result.license, result.cosine) == ("A", pytest.approx(cosine))


def test_files_inherit_from_the_nearest_licensed_ancestor(spark, as_if_large):
    rows = [
        (
            1,
            "repo/LICENSE",
            f"MIT License\n\nCopyright (c) Made Up\n\n{NOTICES['MIT']}",
        ),
        (2, "/repo//src/./deep/a.py", CODE),
        (3, "repo/vendor/COPYING.txt", NOTICES["GPL-3.0"]),
        (4, "repo/vendor/lib/b.py", None),
        (5, "repo/vendor/lib/c.py", make_code_with_header(NOTICES["Apache-2.0"])),
        (6, "repo/vendored/d.py", "Needs permission to run."),
        (7, "repo/private/License.md", "Ask us first."),
        (8, "repo/private/license.py", ""),
        (9, "repository/f.py", CODE),
        (10, None, CODE),
        (11, "", NOTICES["ISC"]),
        (12, "repo/vendor/LICENSE-MIT", "MIT License"),
        *[(None, "repo/g.py", CODE)] * 50,
    ]
    scanned = scan_licenses(with_conflicting_columns(files(spark, rows)))
    assert collect_sorted_rows(
        scanned.select("doc_id", "license", "origin", "evidence_id")
    ) == [
        *[(None, "MIT", "inherited", 1)] * 50,
        (1, "MIT", "license_file", 1),
        (2, "MIT", "inherited", 1),
        (3, "GPL-3.0", "license_file", 3),
        (4, "GPL-3.0", "inherited", 3),
        (5, "Apache-2.0", "header", 5),
        (6, "MIT", "inherited", 1),
        (7, UNKNOWN_LICENSE, "license_file", 7),
        (8, UNKNOWN_LICENSE, "inherited", 7),
        (9, None, None, None),
        (10, None, None, None),
        (11, "ISC", "header", 11),
        (12, "MIT", "license_file", 12),
    ]


def test_identical_root_license_files_resolve_to_lowest_evidence_id(spark):
    rows = [
        (2, "LICENSE", "MIT License"),
        (1, "COPYING", "MIT License"),
        (3, "a/b/c", CODE),
    ]
    nested_file = scan_licenses(files(spark, rows)).filter("doc_id = 3").first()
    assert (nested_file.license, nested_file.evidence_id) == ("MIT", 1)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).count() == 0
