"""Test PII detection against reference regexes, and disclosure risk on a corpus with known leaks.

All addresses, numbers and names in this module are synthetic.
"""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from cratewise.llm import personal_data, plans
from cratewise.llm.personal_data import DisclosurePolicy, find_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_texts,
)
from tests.sessions import NO_BROADCAST, configured


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def true_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789 -.+@()_%😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "255.",
        "256.",
        "0001.",
        "+1 (555) 010-",
    ]
    fragments += ["4111 1111 1111 1111", "0000000", "10.0.0.1"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    actual = collect_by_id(
        find_personal_data(
            make_documents_df(spark, texts), DisclosurePolicy(threshold=2)
        )
    )
    spans = {
        doc_id: [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        for doc_id, row in actual.items()
    }
    assert spans == dict(enumerate(map(true_spans, texts)))
    assert {
        span[0] for doc_spans in spans.values() for span in doc_spans
    } == REFERENCE_DETECTORS.keys()
    for doc_id, text in enumerate(texts):
        redacted_offsets = {
            offset for _, start, end in spans[doc_id] for offset in range(start, end)
        }
        remaining_text = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", actual[doc_id]["text"]) == remaining_text


def test_handles_edge_cases_long_runs_and_overlapping_entity_types(spark):
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 200_000,
        "1 " * 100_000,
        "a@" * 100_000,
        "+1" + " " * 200_000,
    ]
    expected_redactions = {
        "é 10.0.0.1@example.com 😀 10.0.0.2!": "é [EMAIL] 😀 [IP]!",
        "é a@b.cd, " * 20_000: "é [EMAIL], " * 20_000,
    }
    actual = collect_by_id(
        find_personal_data(
            make_documents_df(spark, [*expected_redactions, *unchanged_texts])
        )
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        *expected_redactions.values(),
        *(t or "" for t in unchanged_texts),
    ]
    assert [span["kind"] for span in actual[0]["spans"]] == ["email", "ip", "ip"]


@pytest.fixture(scope="module")
def leaky_texts() -> list[str]:
    """Return texts in which two names co-occur with one email address.

    One name shares its prefix with a common word; the other has a unique prefix.
    """
    cooccurring = [
        f"{random_text(2, n)} Marwick of Qqxton at jo@example.com {random_text(30, 50 + n)} MARWICK"
        for n in range(20)
    ]
    duplicates = [f"{random_text(3, 99)} is at 10.1.2.3 today"] * 10
    unrelated = [f"market of {random_text(9, 200 + n)} at" for n in range(300)]
    return [*cooccurring, *duplicates, "I met Marwick at the market.", *unrelated]


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_risky_terms_are_generalised_or_removed(
    spark, leaky_texts, monkeypatch, most_broadcast
):
    monkeypatch.setattr(personal_data, "_MOST_BROADCAST_TERMS", most_broadcast)
    actual = collect_by_id(find_personal_data(make_documents_df(spark, leaky_texts)))
    for n in range(20):
        assert (
            actual[n]["text"]
            == f"{random_text(2, n)} mar* of [REMOVED] at [EMAIL] {random_text(30, 50 + n)} mar*"
        )
        assert [
            leaky_texts[n][span["start"] : span["end"]] for span in actual[n]["spans"]
        ][:2] == ["Marwick", "Qqxton"]
    assert actual[20]["text"] == f"{random_text(3, 99)} is at [IP] today"
    assert [
        actual[doc_id]["text"] for doc_id in range(30, len(leaky_texts))
    ] == leaky_texts[30:]


def test_identifier_cooccurring_with_entity_is_redacted_unless_common(spark):
    texts = [
        "al@example.com holds account KX204815 on plan BASIC2031. Quote KX204815.",
        "Order QZ771204 is late.",
    ]
    texts += [f"Plan BASIC2031 suits {random_text(1, n)}." for n in range(20)]
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)))
    assert (
        actual.pop(0)["text"]
        == "[EMAIL] holds account kx2* on plan BASIC2031. Quote kx2*."
    )
    assert not any(row["spans"] for row in actual.values())


def test_signature_in_distinct_texts_is_redacted_but_duplicates_count_once(spark):
    footer = (
        "Sent from the market office, which is open on all working days of the week. {} "
        * 2
    )
    signed = [
        f"{random_text(20, n)}\n\n{footer.format('Marwick, Qqxton, jo@example.com', '')}"
        for n in range(3)
    ]
    duplicates = [
        f"{random_text(20, 10 + n % 2)}\n\n{footer.format('Zzyburn, 10.1.2.3', '')}"
        for n in range(10)
    ]
    unsigned = [
        f"{random_text(20, 20 + n)}\n\n{footer.format('', '')}" for n in range(40)
    ]
    actual = collect_by_id(
        find_personal_data(make_documents_df(spark, [*signed, *duplicates, *unsigned]))
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        *(
            text.replace("Marwick, Qqxton, jo@example.com", "mar*, [REMOVED], [EMAIL]")
            for text in signed
        ),
        *(text.replace("10.1.2.3", "[IP]") for text in duplicates),
        *unsigned,
    ]


def test_detects_risky_terms_several_paragraphs_from_entity(spark):
    bodies = [
        "\n\n".join(random_text(40, 10 * n + paragraph) for paragraph in range(4))
        for n in range(4)
    ]
    texts = [f"Marwick\n\n{body}\n\njo@example.com" for body in bodies[:3]]
    texts += [
        f"10.1.2.3\n\n{bodies[3]}\n\nKX204815",
        *(f"market {random_text(5, 100 + n)}" for n in range(30)),
    ]
    actual = collect_by_id(personal_data.sanitise(make_documents_df(spark, texts)))
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        *(f"mar*\n\n{body}\n\n[EMAIL]" for body in bodies[:3]),
        f"[IP]\n\n{bodies[3]}\n\nkx2*",
        *texts[4:],
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_risky_terms_match_brute_force_cooccurrence_counts(spark, threshold):
    rng = random.Random(1)
    rows = [[f"w{int(rng.paretovariate(0.5))}" for _ in range(30)] for _ in range(200)]
    for n in range(40):
        entity_rows = rng.sample(rows, rng.choice([1, 2, 3, 5, 8, 60]))
        for row in entity_rows:
            row += [f"10.0.{n}.{host}" for host in range(1 + n % 2)]
        for row in entity_rows[rng.randint(0, 1) :] + rng.sample(
            rows, rng.randint(0, 4)
        ):
            row.insert(0, f"name{n}" if n % 3 else f"account{n}")
    texts = [" ".join(row) for row in rows + rows[:10] * 2]
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index.setdefault(word, set()).add(doc_id)
    expected = {
        (doc_id, term)
        for entity, entity_docs in inverted_index.items()
        for term, term_docs in inverted_index.items()
        if "." in entity
        and "." not in term
        and (shared_docs := entity_docs & term_docs)
        if len({texts[doc_id] for doc_id in shared_docs}) >= 3 or len(term) >= 8
        if 1
        + math.log(len(shared_docs) / len(term_docs))
        / math.log(len(texts) / len(entity_docs))
        >= threshold
        for doc_id in shared_docs
    }
    actual = collect_by_id(
        find_personal_data(make_documents_df(spark, texts), DisclosurePolicy(threshold))
    )
    term_spans = [
        (doc_id, span)
        for doc_id, row in actual.items()
        for span in row["spans"]
        if span["kind"] == "term"
    ]
    assert (
        expected
        and {
            (doc_id, texts[doc_id][span["start"] : span["end"]])
            for doc_id, span in term_spans
        }
        == expected
    )


def test_document_frequency_is_computed_only_for_candidate_terms(spark, monkeypatch):
    requested_terms = []
    original_holders = personal_data._holders

    def holders_spy(texts_df, terms_df, prefix_length):
        requested_terms.extend(row["term"] for row in terms_df.collect())
        return original_holders(texts_df, terms_df, prefix_length)

    monkeypatch.setattr(personal_data, "_holders", holders_spy)
    texts = [
        f"Marwick sells {fruit} today jo@example.com"
        for fruit in ("figs", "limes", "plums")
    ]
    texts += [
        "al@example.com has KX204815 today",
        *["10.1.2.3 is down today"] * 5,
        *["market sells all"] * 30,
    ]
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)))
    assert [actual[doc_id]["text"] for doc_id in (0, 3, 4)] == [
        "mar* sells figs today [EMAIL]",
        "[EMAIL] has kx2* today",
        "[IP] is down today",
    ]
    assert set(requested_terms) == {
        "marwick",
        "mar*",
        "sells",
        "sel*",
        "jo",
        "jo*",
        "kx204815",
    }


def test_risky_terms_are_located_without_extra_corpus_scan(
    spark, leaky_texts, tmp_path, monkeypatch
):
    make_documents_df(spark, leaky_texts).withColumnRenamed(
        "text", "body"
    ).write.parquet(str(tmp_path / "corpus"))
    executed_plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        executed_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with configured(spark, NO_BROADCAST):
        result_df = find_personal_data(
            spark.read.parquet(str(tmp_path / "corpus")).withColumnRenamed(
                "body", "text"
            )
        )
    assert collect_by_id(result_df)[0]["text"].endswith(" mar*")
    # One scan each to detect entities, materialise the texts that contain one, and count terms.
    assert len(re.findall(r"FileScan parquet \[\S*body#", "".join(executed_plans))) == 3


def test_null_and_duplicate_ids_add_no_support_but_duplicate_texts_count_in_document_frequency(
    spark,
):
    signed = [
        f"Marwick {fruit} jo@example.com" for fruit in ("fig", "lime", *["plum"] * 20)
    ]
    rows = [
        (n, f"Zzyburn {word} 10.1.2.3")
        for n, word in [(-1, "a"), (-1, "b"), (-2, "c"), (None, "d")]
    ]
    rows += [
        (-3, None),
        (-4, ""),
        *enumerate([*signed, "Marwick", *["market fig lime plum"] * 100]),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    actual = collect_by_id(find_personal_data(documents_df))
    expected = ["", "", "Zzyburn c [IP]", "Zzyburn b [IP]", "mar* fig [EMAIL]"]
    assert [actual[doc_id]["text"] for doc_id in range(-4, 1)] == expected
    assert len(actual) == len(rows) - 2
    assert find_personal_data(documents_df.limit(0)).isEmpty()


def test_generalisation_does_not_leak_part_of_entity(spark):
    actual = collect_by_id(
        find_personal_data(
            make_documents_df(
                spark, ["4111111111111111exp", "x5555555555554444", "other"]
            )
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(2)] == [
        "[CARD][REMOVED]",
        "[REMOVED]",
    ]


@pytest.mark.parametrize(("threshold", "name"), [(0.98, "mar*"), (0.985, "Marwick")])
def test_threshold_applies_to_fraction_of_information_disclosed(
    spark, leaky_texts, threshold, name
):
    """The name's disclosure score is 1 + log(20 / 21) / log(331 / 20) = 0.9826."""
    actual = collect_by_id(
        find_personal_data(
            make_documents_df(spark, leaky_texts),
            DisclosurePolicy(threshold, everywhere=True),
        )
    )
    assert actual[30]["text"] == f"I met {name} at the market."


def test_plan_counts_and_hashes_spans(spark, small_folder):
    actual = collect_by_id(plans.personal_data_spans(spark, small_folder))
    for doc_id, text in read_texts(small_folder).items():
        spans, row = true_spans(text), actual[doc_id]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert (
            ",".join(
                span for span in row["spans"].split(",") if not span.startswith("term")
            )
            == serialised_spans
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
