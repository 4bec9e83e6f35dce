"""Tests for licence scanning. All notices and tags are synthetic and do not apply to this file."""

from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.licence_expressions import (
    LICENCE_FAMILY_TERMS,
    LicenceTerms,
    parse_expression,
)
from playmart.llm.licence_scan import (
    CORE_LICENCE_PHRASES,
    LICENCE_PHRASES,
    scan_licences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    extract_terms,
)
from tests.support import data_dir

LICENCES = {
    "CC0-1.0": LicenceTerms.PUBLIC_DOMAIN,
    "mit": LicenceTerms.PERMISSIVE,
    "Apache-2.0 WITH LLVM-exception": LicenceTerms.PERMISSIVE,
    "GPL-2.0+ with Classpath-exception-2.0": LicenceTerms.WEAK_COPYLEFT,
    "GPL-3.0-only WITH Other-exception": LicenceTerms.COPYLEFT,
    "LicenseRef-mine": LicenceTerms.UNKNOWN,
    "CC-BY-NC-4.0": LicenceTerms.RESTRICTED,
}


def alternatives(
    options: list[list[tuple[str, LicenceTerms]]],
) -> tuple[str, LicenceTerms]:
    """Return the text and licence terms of an OR of ANDs, which needs no inner parentheses."""
    text = " OR ".join(
        " and ".join(operand for operand, _ in option) for option in options
    )
    return f"({text})", min(max(terms for _, terms in option) for option in options)


EXPRESSIONS = st.recursive(
    st.sampled_from(list(LICENCES.items())),
    lambda children: st.lists(
        st.lists(children, min_size=1, max_size=3), min_size=1, max_size=3
    ).map(alternatives),
    max_leaves=12,
)


def joined(
    operator: str, left: tuple[str, list], right: tuple[str, list]
) -> tuple[str, list]:
    """Combine two expressions, returning the text and every licence set that satisfies it."""
    conjunctions = [
        left_set | right_set for left_set, right_set in product(left[1], right[1])
    ]
    return f"({left[0]} {operator} {right[0]})", (
        left[1] + right[1] if operator == "OR" else conjunctions
    )


EXPRESSIONS_WITH_ALTERNATIVES = st.recursive(
    st.sampled_from(["mit", "isc", "mpl", "gpl", "busl"]).map(
        lambda name: (name, [{name}])
    ),
    lambda children: st.builds(
        joined, st.sampled_from(["AND", "OR"]), children, children
    ),
    max_leaves=10,
)


def find_phrase_positions(
    text: str | None, phrases: dict[str, str]
) -> list[tuple[int, str]]:
    words = extract_terms(text)
    phrase_tokens = [phrase.split() for phrase in phrases]
    starts = range(len(words))
    return sorted(
        (n, " ".join(p))
        for p in phrase_tokens
        for n in starts
        if words[n : n + len(p)] == p
    )


@given(EXPRESSIONS)
def test_parsed_terms_match_expression_tree(expression):
    text, terms = expression
    parsed = parse_expression(f"{text} */ OR MIT".encode())
    assert (parsed.terms, parsed.end) == (terms, len(text))


@given(
    EXPRESSIONS_WITH_ALTERNATIVES,
    st.dictionaries(
        st.sampled_from(["mit", "gpl", "busl"]), st.sampled_from(LicenceTerms)
    ),
)
def test_binding_licences_are_a_least_restrictive_alternative(expression, overrides):
    (text, licence_sets), policy = expression, LICENCE_FAMILY_TERMS | overrides
    parsed = parse_expression(text.encode(), policy=policy)
    assert parsed.binding in licence_sets and parsed.terms == max(
        map(policy.get, parsed.binding)
    )
    assert parsed.terms == min(
        max(map(policy.get, licences)) for licences in licence_sets
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "()",
        "OR MIT",
        "MIT AND\nISC",
        "(MIT",
        "(MIT) WITH x",
        "MIT WITH (x)",
        "a WITH b WITH c",
    ],
)
def test_malformed_expressions_return_none(text):
    assert parse_expression(text.encode()) is None


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert parse_expression(
        b"(" * 50_000 + b"BSD-3-Clause" + b")" * 50_001
    ).families == {"bsd"}


def test_labels_terms_and_spans(spark):
    cases = {
        "é// SPDX-License-Identifier: MIT OR GPL-2.0\nand so": (
            "gpl,mit",
            "permissive",
        ),
        '"spdx_license_identifier": "ISC AND MPL-2.0"': ("isc,mpl", "weak_copyleft"),
        "SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT.": (
            "cc-by,cc-by-nc,mit",
            "permissive",
        ),
        "SPDX-License-Identifier: (MIT": ("", "unknown"),
        "Add an SPDX license identifier to each file": ("", None),
        "GNU Lesser\n * General Public License": ("gpl,lgpl", "weak_copyleft"),
        "All rights reserved. Under the BSD license.": ("bsd,reserved", "permissive"),
        "ALL RIGHTS RESERVED": ("reserved", "restricted"),
        "MIT License; pictures CC BY-NC": ("cc-by,cc-by-nc,mit", "restricted"),
        "submit license, acc by, cc byé": ("", None),
    }
    rows = collect_sorted_rows(scan_licences(documents(spark, list(cases))))
    assert [(",".join(row["labels"]), row["terms"]) for row in rows] == list(
        cases.values()
    )
    (tag,) = rows[0]["notices"]
    assert (
        rows[0]["text"][tag["start"] : tag["end"]]
        == "SPDX-License-Identifier: MIT OR GPL-2.0"
    )
    assert rows[0]["score"] > rows[7]["score"] > rows[9]["score"] == 0


def test_package_metadata_fields_with_custom_policy(spark):
    cases = {
        '{"name": "x", "license": "(GPL-3.0 OR MIT) AND ISC"}': (
            "isc,mit",
            "permissive",
        ),
        'license = "MPL-2.0 OR GPL-2.0"': ("gpl", "copyleft"),
        "Name: x\nLicense-Expression: LicenseRef-House": (
            "licenseref-house",
            "permissive",
        ),
        "Licence: GPLv3\nAll rights reserved": ("gpl", "copyleft"),
        "the Mozilla Public Licence": ("mpl", "restricted"),
        "SPDX-License-Identifier: DocumentRef-license:X OR MIT": ("mit", "permissive"),
        "Driving licence: required. license = load()": ("", None),
        "license:a OR " * 20_000: ("", None),
    }
    policy = {
        "MPL-2.0": LicenceTerms.RESTRICTED,
        "LicenseRef-House": LicenceTerms.PERMISSIVE,
    }
    rows = collect_sorted_rows(
        scan_licences(documents(spark, list(cases)), policy=policy)
    )
    assert [(",".join(row["binding"]), row["terms"]) for row in rows] == list(
        cases.values()
    )
    assert rows[0]["labels"] == ["gpl", "isc", "mit"]


def test_phrase_positions_match_brute_force_and_never_span_documents(spark):
    rng = random.Random(0)
    fragments = [
        *LICENCE_PHRASES,
        "CC",
        "cc",
        "by",
        "By",
        "all rights",
        "reserved",
        "nc",
        "é",
        "K",
    ] * 2
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "_\n# ", "", " "])
            for _ in range(n)
        )
        for n in [1, 2, 30] * 40
    ]
    texts += ["by cc"] * 9 + EDGE_CASE_TEXTS + ["word " * 300_000 + "cc by cc by"]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(("labels", "score"), F.lit("x"))
    )
    for row, text in zip(collect_sorted_rows(scan_licences(docs)), texts, strict=True):
        matches = find_phrase_positions(
            text, LICENCE_PHRASES if len(text or "") < 100_000 else CORE_LICENCE_PHRASES
        )
        assert sorted((n["word"], n["phrase"]) for n in row["notices"]) == matches
        assert row["labels"] == sorted(
            {LICENCE_PHRASES[phrase] for _, phrase in matches}
        )
        assert row["n_words"] == len(extract_terms(text)) and (
            0 < row["score"] <= 1
        ) == bool(matches)
        for notice in row["notices"]:
            assert (
                extract_terms(text[notice["start"] : notice["end"]])
                == notice["phrase"].split()
            )


def test_custom_phrases_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, ["Tous droits, réservés"] * 2, [None] * 2)
    rows = scan_licences(docs, {"DROITS réservés!": "fr"}).collect()
    assert [(row.labels, row.terms) for row in rows] == [(["fr"], "unknown")] * 2
    assert not scan_licences(documents(spark, [])).collect()
    with pytest.raises(ValueError, match="one word"):
        scan_licences(docs, {"(!)": "none"})


def test_job_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    docs = collect_sorted_rows(jobs.read_table(spark, input_dir, "documents"))
    rows = collect_sorted_rows(jobs.licence_findings(spark, input_dir))
    for row, doc in zip(rows, docs, strict=True):
        matches = find_phrase_positions(doc["text"], CORE_LICENCE_PHRASES)
        starts = [n for n, _ in matches] or [None]
        labels = {CORE_LICENCE_PHRASES[p] for _, p in matches}
        assert (row["n_words"], row["n_base"]) == (
            len(extract_terms(doc["text"])),
            len(matches),
        )
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
    assert {"mit", "apache", "gpl", "reserved"} <= {row["labels"] for row in rows}
