"""Tests for license detection, using a brute-force phrase search and notices modified for testing."""

import random

import pytest

from tests.building import values
from tests.llm.corpus import (
    documents,
    create_numbered_docs,
    extract_normalized_words,
    generate_prose,
    with_conflicting_columns,
)
from wardhouse.llm import licenses
from wardhouse.llm.license_templates import (
    LICENSE_NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from wardhouse.llm.licenses import scan_licenses

MIT = extract_normalized_words(NOTICES[0].text)


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_phrase_search_matches_brute_force(
    spark, as_if_huge, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "BROADCAST_WORDS", broadcast_words)
    rng = random.Random(6)
    templates = (
        *LICENSE_NAMES,
        LicenseTemplate("one", "x", "é"),
        LicenseTemplate("five", "x", "mit mit license mit mit"),
    )
    fragments = [
        "MIT ",
        "mit-",
        "License, ",
        "apache\n",
        "General Public ",
        "é ",
        "É ",
        "licensed ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(40)]

    def find_expected_matches(text):
        words = extract_normalized_words(text)
        phrases = [
            (template, extract_normalized_words(template.text))
            for template in templates
        ]
        return sorted(
            (start, start + len(phrase), template.name, template.label, 1.0)
            for template, phrase in phrases
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        )

    expected = [
        (doc_id, len(extract_normalized_words(text)), find_expected_matches(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        values(scan_licenses(create_numbered_docs(spark, texts), templates)) == expected
    )


def test_merges_diagonals_for_edited_notices_and_rejects_scrambled_notices(spark):
    edited = [
        *MIT[:12],
        "three",
        "extra",
        "words",
        *MIT[12:25],
        *MIT[27:38],
        "other",
        *MIT[39:],
    ]
    scrambled = [
        word
        for i in range(0, len(MIT), 8)
        for word in (*MIT[i + 4 : i + 8], *MIT[i : i + 4])
    ]
    word_lists = [["before", *edited, "after"], MIT * 2, MIT[:15], scrambled]
    actual = values(
        scan_licenses(
            create_numbered_docs(spark, [" ".join(words) for words in word_lists])
        ),
        "doc_id",
        "matches",
    )
    assert [
        [(match.start, match.end, match.label, match.score) for match in matches]
        for _, matches in actual
    ] == [
        [(1, 1 + len(edited), "mit", (len(MIT) - 3) / len(edited))],
        [(0, len(MIT), "mit", 1.0), (len(MIT), 2 * len(MIT), "mit", 1.0)],
        [],
        [],
    ]


def test_each_notice_matches_only_its_own_template(spark):
    docs = create_numbered_docs(spark, [notice.text for notice in NOTICES])
    actual = values(scan_licenses(docs, NOTICES), "doc_id", "matches.name")
    assert [names for _, names in actual] == [[notice.name] for notice in NOTICES]


def test_detects_license_clauses_without_opening_paragraph(spark):
    excerpts = {
        "mit": "This permission notice shall be included in all copies or substantial portions of the Software.",
        "apache": "See the License for the specific language governing permissions and limitations under the License.",
        "bsd": """Neither the name of the University nor the names of its contributors may be used to endorse or
            promote products derived from this software without specific prior written permission.""",
        "gpl": """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
            even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    }
    docs = create_numbered_docs(
        spark,
        [
            f"{generate_prose(30, seed=1)} {text} {generate_prose(30, seed=3)}"
            for text in excerpts.values()
        ],
    )
    actual = values(scan_licenses(docs), "doc_id", "matches.label")
    assert [labels for _, labels in actual] == [[label] for label in excerpts]


def test_paragraphs_and_full_notices_match_only_their_own_label(spark):
    paragraphs = [
        (template.label, template.text)
        for template in TEMPLATES
        if template.min_score < 1
    ]
    full_notices = [
        (
            notice.label,
            " ".join(text for label, text in paragraphs if label == notice.label),
        )
        for notice in NOTICES
    ]
    expected_labels, texts = zip(*paragraphs, *full_notices)
    actual = values(
        scan_licenses(create_numbered_docs(spark, texts)), "doc_id", "matches.label"
    )
    assert [set(labels) for _, labels in actual] == [
        {label} for label in expected_labels
    ]


def test_scans_edge_case_rows_independently(spark):
    rows = [
        (None, None),
        (None, "mit license"),
        (1, ""),
        (1, "MIT license"),
        (1, "MIT license"),
    ]
    docs = with_conflicting_columns(
        documents(spark, *rows, (2, generate_prose(120_000, seed=1) + " CC BY-NC"))
    )
    assert values(scan_licenses(docs), "doc_id", "n_words", "matches.label") == [
        (None, 0, []),
        (None, 2, ["mit"]),
        (1, 0, []),
        (1, 2, ["mit"]),
        (1, 2, ["mit"]),
        (2, 120_003, ["cc-by-nc"]),
    ]
    assert scan_licenses(documents(spark)).collect() == []
