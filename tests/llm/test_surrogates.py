"""Test that surrogates preserve entity type, gender, script, format, coreference and uniqueness.

All people, addresses, numbers, secrets and keys here are synthetic test data.
"""

import ipaddress
import random
import re

import pyarrow as pa
import pytest
import regex

from askmill.llm import queries, surrogates
from askmill.llm.entities import generate_surrogate, find_mentions, format_surrogate
from askmill.llm.names import GIVEN_NAMES
from askmill.llm.surrogates import assign_surrogates, replace_personal_data
from askmill.sources.tables import create_small_table
from tests.llm.corpora import documents, generate_text, read_rows

KEY = b"made-up key"


def apply_surrogates(text, key=KEY):
    for start, end, kind, value in reversed(find_mentions(pa.array([text]))[0]):
        surrogate = format_surrogate(
            kind, generate_surrogate(key, kind, value, 0), text[start:end]
        )
        text = text[:start] + surrogate + text[end:]
    return text


def given_name_pattern(script, gender):
    return f"({'|'.join(GIVEN_NAMES[script][gender])})"


@pytest.mark.parametrize(
    ("text", "shape"),
    [
        (
            "to jo.b7@mail.example.org.",
            r"to [a-z]{2}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.org\.",
        ),
        ("ИВАН@EXAMPLE.COM!!", r"\p{Cyrillic}{4}@[A-Z]{7}\.COM!!"),
        ("+1 (017) 555-0123 or", r"\+1 \(\d{3}\) \d{3}-\d{4} or"),
        ("+49 30 1234 5678", r"\+49 \d\d \d{4} \d{4}"),
        ("٥٥٥-٠١٠-١٢٣٤", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("id 000-12-3456", r"id \d{3}-\d\d-\d{4}"),
        ("at 192.0.2.17.", r"at (\d{1,3}\.){4}"),
        ('TOKEN = "00AB12CD34EF56AB"', r'TOKEN = "(\d\d[A-F]{2}){4}"'),
        ("key ASIAMADEUPFORTHETEST", r"key ASIA[A-Z]{16}"),
        ("at 2001:db8::0a:1.", r"at 2001:[0-9a-f]{3}::0[1-9a-f]:[1-9a-f]\."),
        ("2001:DB8:0:0:8:800:200C:417A", r"2001:[0-9A-F]{3}:0:0(:[0-9A-F]{1,4}){4}"),
        ("ES00 0000 1111 2222 3333 4444 EUR", r"ES\d\d( \d{4}){5} EUR"),
        ("GB00TEST11112222333344", r"GB\d\d[A-Z]{4}\d{14}"),
        (
            "Frau Dr. Wiebke Quill",
            r"Frau Dr\. " + given_name_pattern("LATIN", "female") + " [A-Z][a-z]+",
        ),
        (
            "Anna van der Quill",
            given_name_pattern("LATIN", "female") + " van der [A-Z][a-z]+",
        ),
        (
            "John Paul Quill",
            2 * (given_name_pattern("LATIN", "male") + " ") + "[A-Z][a-z]+",
        ),
        ("Mary J. Quill", given_name_pattern("LATIN", "female") + r" J\. [A-Z][a-z]+"),
        (
            "Mr. Zebulon O'Hara",
            r"Mr\. " + given_name_pattern("LATIN", "male") + " [A-Z][a-z]+",
        ),
        (
            "Ольга Петрова",
            given_name_pattern("CYRILLIC", "female") + r" \p{Cyrillic}+(ва|на|ая)",
        ),
        (
            "Иван Петров",
            given_name_pattern("CYRILLIC", "male") + r" \p{Cyrillic}+(ов|ин|ий)",
        ),
        ("Ελένη Παππά", given_name_pattern("GREEK", "female") + r" \p{Greek}+"),
    ],
)
def test_surrogate_preserves_format_and_depends_on_key(text, shape):
    assert regex.fullmatch(shape, apply_surrogates(text))
    assert (
        len(
            {
                text,
                apply_surrogates(text),
                apply_surrogates(text),
                apply_surrogates(text, b"another"),
            }
        )
        == 3
    )


def test_card_surrogates_pass_luhn_check():
    for number in ("4111111111111111", "378282246310005", "9807915762804490"):
        weighted_digits = [
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(apply_surrogates(number)[::-1])
        ]
        assert sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def test_iban_surrogates_have_valid_check_digits_in_any_format():
    spaced, compact = apply_surrogates(
        "GB00 TEST 1111 2222 3333 44|GB00TEST11112222333344"
    ).split("|")
    assert spaced.replace(" ", "") == compact
    assert (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def test_equivalent_ipv6_notations_get_same_surrogate():
    notations = "2001:db8::a:1 2001:DB8:0:0:0:0:A:1 2001:0db8:0000::000a:0001"
    (surrogate,) = set(map(ipaddress.IPv6Address, apply_surrogates(notations).split()))
    assert surrogate != ipaddress.IPv6Address("2001:db8::a:1")


@pytest.mark.parametrize(
    "name", ["Juan Carlos Quillo Zebra", "Иван Петрович Сидоров", "Dr. J. R. Quill"]
)
def test_replaces_all_parts_of_long_names(name):
    assert not set(regex.findall(r"\w{3,}", name)) & set(apply_surrogates(name).split())


def test_infers_given_name_gender_from_later_title():
    mentions = find_mentions(pa.array(["Dr. Robin Quill, or Ms. Robin Quill"]))[0]
    assert [mention.kind for mention in mentions] == ["female_name", "family_name"] * 2


def test_inferred_gender_propagates_across_documents(spark):
    texts = ["Dr. Robin Quill", "Ms. Robin Quill", "Mr. Sasha Quill", "Ms. Sasha Quill"]
    result = replace_personal_data(
        documents(spark, list(enumerate(texts))), KEY
    ).orderBy("doc_id")
    doctor, same_person, man, woman = (row.text.split()[1] for row in result.collect())
    assert doctor == same_person != woman
    assert {doctor, woman} <= set(GIVEN_NAMES["LATIN"]["female"])
    assert man in GIVEN_NAMES["LATIN"]["male"]


def test_ignores_timestamps_code_and_headings():
    text = "2020:10:30:45, std::vector, 3a:4b:5c:6d:7e:8f, NO12 WAY OUT OF HERE, Maria de nuevo"
    assert apply_surrogates(text) == text


def test_ignores_ordinary_numbers_and_capitalized_words():
    text = "Apache License, Version 2.0 of 2004-01-15: 1.2.3.4.5, 999.1.1.1, 3.14159265358979323"
    assert apply_surrogates(text) == text


def test_preserves_coreference_across_formats_rows_and_edge_cases(spark):
    filler = generate_text(random.Random(1), 200_000)
    rows = [
        (1, "John Smith|JO@EXAMPLE.COM|(555) 010-1234|SMITH|John"),
        (2, f"{filler}|Dr. Smith|jo@example.com|555.010.1234"),
        *[(3, "ann@example.com")] * 2,
        (3, "same id, other text"),
        (None, "jo@example.com"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    result = replace_personal_data(docs, KEY)
    assert result.columns == [*docs.columns, "n_entities", "entities"]
    ordered = result.orderBy("doc_id", "n_entities").collect()
    (
        null_id_row,
        first_row,
        long_row,
        no_pii_row,
        *duplicates,
        null_text_row,
        empty_text_row,
    ) = ordered

    name, email, phone, upper_surname, given_name = first_row.text.split("|")
    surname = name.split()[1]
    digits = re.findall(r"\d+", phone)
    assert (upper_surname, given_name) == (
        surname.upper(),
        name.split()[0],
    ) and surname != "Smith"
    assert long_row.text == f"{filler}|Dr. {surname}|{email.lower()}|{'.'.join(digits)}"
    assert null_id_row.text == email.lower() != duplicates[0].text
    assert (
        duplicates[0] == duplicates[1]
        and duplicates[0].text.split("@")[1] == null_id_row.text.split("@")[1]
    )
    assert [row.text for row in (no_pii_row, null_text_row, empty_text_row)] == [
        "same id, other text",
        None,
        "",
    ]
    for row, count in ((first_row, 6), (long_row, 3)):
        assert row.n_entities == count
        assert all(
            row.text[entity.start : entity.end] == entity.surrogate
            for entity in row.entities
        )


def test_retries_collisions_until_surrogates_are_unique(spark):
    values = [f"{letter}@example.com" for letter in "abcdefghijklmnopqrst"]
    assert len({generate_surrogate(KEY, "email", value, 0) for value in values}) < len(
        values
    )
    entities = [("email", value) for value in values]
    entities += [
        ("female_name", name.lower()) for name in GIVEN_NAMES["GREEK"]["female"]
    ]

    entities_df = create_small_table(spark, entities * 2, "kind string, value string")
    rows = assign_surrogates(entities_df, KEY).collect()
    assert sorted(row[:2] for row in rows) == sorted(entities)
    assert len(
        {row.surrogate for row in rows} | {row.value for row in rows}
    ) == 2 * len(entities)


def test_punctuation_only_secret_is_extended_on_retry():
    assert generate_surrogate(KEY, "secret", "-" * 16, 0) != generate_surrogate(
        KEY, "secret", "-" * 16, 3
    )


def test_raises_on_exhausted_surrogates_or_empty_key(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 2)
    phones_df = create_small_table(
        spark, [("phone", str(n)) for n in range(10)], "kind string, value string"
    )
    with pytest.raises(RuntimeError, match="every phone"):
        assign_surrogates(phones_df, KEY)
    with pytest.raises(ValueError, match="secret key"):
        replace_personal_data(documents(spark, []), b"")


def test_query_changes_only_documents_with_pii(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\) 555-\d{4}|\d{16}|(?:\d+\.){3}\d+|(?i:[0-9a-f]{40})"
    )
    before = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    after = dict(
        queries.surrogate_documents(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert after.keys() == before.keys()
    for doc_id, text in before.items():
        matches = pii_pattern.findall(text)
        assert (after[doc_id] != text) == bool(matches) and not any(
            match in after[doc_id] for match in matches
        )


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert queries.surrogate_documents(spark, empty_corpus_dir).isEmpty()
