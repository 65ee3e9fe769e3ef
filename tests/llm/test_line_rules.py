"""Tests for line-level cleaning: counts against a Python reference, rules by example, and filtering against labels."""

import random
import re
from collections import Counter

from cratewise.llm import plans
from cratewise.llm.line_rules import clean_lines, line_fault
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_texts,
)
from tests.rows import apply_column_function, read_rows


def true_counts(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def test_counts_match_python_reference(spark, small_folder):
    rng = random.Random(0)
    fragments = ["a ", "a\x01 ", "ab ", "1 ", "10 ", "\n", "\r\n", "|", "😀\t", "\xa0"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", *read_texts(small_folder).values()]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)
    ]
    counts_df = clean_lines(make_documents_df(spark, texts)).select(
        "doc_id", *true_counts("")
    )
    assert collect_by_id(counts_df) == dict(enumerate(map(true_counts, texts)))


def test_reports_first_failed_rule_per_line(spark):
    failed_rule_by_line = {
        "A plain sentence.": None,
        'She said "stop!"  \r': None,
        "これは文です。": None,
        "One sentence ends here. The next was cut off in the": None,
        "We compared a | b with b | a, and found that the two never differed by much.": None,
        "NASA and the ESA paid $5 & more.": None,
        f"{random_text(60, 1)} and read the privacy policy.": None,
        "Home | Our products | Contact us.": "navigation",
        "  Read more »": "navigation",
        "This site uses cookies.": "boilerplate",
        "buy### now$$$ please.": "symbols",
        "BUY THIS NOW!!": "capitals",
        "cheap flights hotels cars": "punctuation",
    }
    assert apply_column_function(spark, line_fault, list(failed_rule_by_line)) == list(
        failed_rule_by_line.values()
    )


def test_drops_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    valid_line = f"{random_text(60, 2)}."
    same_length_invalid_line = "x" * len(valid_line.replace(" ", ""))
    texts = [
        f"Home\n{valid_line}\n\nIt is so.\nAll rights reserved.\nIt is so.",
        f"{valid_line}\n{same_length_invalid_line}",
        f"{valid_line}\n{same_length_invalid_line}x",
    ]
    results = collect_by_id(
        clean_lines(make_documents_df(spark, [*texts, "Too short.", None]))
    )
    assert [results[doc_id]["kept"] for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert [results[doc_id]["text"] for doc_id in range(5)] == [
        f"{valid_line}\nIt is so.",
        valid_line,
        valid_line,
        "Too short.",
        "",
    ]
    assert (
        results[0]["n_navigation_lines"],
        results[0]["n_boilerplate_lines"],
        results[0]["lost_chars"],
    ) == (1, 1, 29)


def test_filter_matches_labels_for_documents_passing_base_rules(spark, medium_folder):
    results = collect_by_id(plans.line_quality(spark, medium_folder))
    eligible_labels = [
        row
        for row in read_rows(medium_folder, "labels")
        if not results[row["doc_id"]]["base_failed"]
    ]
    assert {row["quality"] for row in eligible_labels} == {0, 1}
    assert sum(
        results[row["doc_id"]]["kept"] == row["quality"] for row in eligible_labels
    ) >= 0.99 * len(eligible_labels)
