import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from leadrank.llm.line_dedup import remove_repeated_lines
from leadrank.llm.suffix_array import build_lcp_array, suffix_array
from leadrank.llm.text import WHITE_SPACE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_concurrently,
    documents,
    generate_text,
)
from tests.support import make_df

RNG = random.Random(5)
LINES = ["a", "bb", " a\r", "", "cc é", "a longer line"]
BLOCK = [f"line {number}" for number in range(21)]


def generate_multiline_text():
    lines = RNG.choices(LINES, [6, 4, 1, 1, 1, 1], k=RNG.randint(1, 14))
    start = RNG.randrange(8)
    position = RNG.randrange(len(lines))
    extra_lines = RNG.choice(
        [[], [f"once {RNG.random()}"], BLOCK[start : start + RNG.randint(1, 21)]]
    )
    return "\n".join(lines[:position] + extra_lines + lines[position:])


TEXTS = dict(
    enumerate(
        [generate_multiline_text() for _ in range(70)]
        + EDGE_CASE_TEXTS * 2
        + ["z\n" * 12],
        -5,
    )
)
PASSAGE = generate_text(RNG, 60).replace("\n", " ")

# Synthetic pages that share a short footer. Two also share a reply, and one repeats a word.
FOOTER = "All rights reserved."
SITE_PAGES = {number: f"Page {number}\n{FOOTER}" for number in range(300)}
SITE_PAGES |= {300: f"Yes.\n{FOOTER}", 301: f"Yes.\n{FOOTER}", 302: "No.\n" * 6}


def get_non_blank_lines(text):
    stripped = [line.strip(WHITE_SPACE) for line in (text or "").split("\n")]
    return [(line_number, line) for line_number, line in enumerate(stripped) if line]


def brute_force_dedup(texts, min_lines, min_chars):
    """Deduplicate runs of lines by comparing each suffix with every earlier suffix."""
    seen_suffixes, deduplicated = [], {}
    line_sets = (
        {line for _, line in get_non_blank_lines(text)} for text in texts.values()
    )
    doc_frequency = Counter(line for lines in line_sets for line in lines)
    for doc_id, text in sorted(texts.items()):
        non_blank_lines, removed_indices = get_non_blank_lines(text), set()
        for position in range(len(non_blank_lines)):
            suffix = [line for _, line in non_blank_lines[position:]]
            run = max(
                (commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(map(len, run)) < min_chars:
                run = list(takewhile(lambda line: doc_frequency[line] >= 5, run))
            if len(run) >= min_lines:
                removed_indices |= set(
                    range(
                        non_blank_lines[position][0],
                        non_blank_lines[position + len(run) - 1][0] + 1,
                    )
                )
            seen_suffixes.append(suffix)
        retained_lines = [
            line
            for n, line in enumerate((text or "").split("\n"))
            if n not in removed_indices
        ]
        deduplicated[doc_id] = text and "\n".join(retained_lines)
    return deduplicated


SYMBOL_SEQUENCES = [
    [0] * 14,
    *(RNG.choices([0, 1, 7], [5, 2, 1], k=n % 12 + 1) for n in range(25)),
]
SUFFIXES = {
    (doc_id, position): symbols[position:]
    for doc_id, symbols in enumerate(SYMBOL_SEQUENCES)
    for position in range(len(symbols))
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [*TEXTS.items(), *list(TEXTS.items())[:9], (None, "a\nbb")]
    corpus_df = documents(
        spark, rows, ["place", "row", "edit", "_matches", "removed_runs"]
    )
    pages = list(
        enumerate(
            template % PASSAGE for template in ("Yes.\n%s", "Yes.\nNew.\n%s\nEnd.")
        )
    )
    pages.append((2, f"Yes.\n\n{PASSAGE}"))
    symbols_df = make_df(
        spark,
        doc_id=[doc_id for doc_id, _ in SUFFIXES],
        place=[position for _, position in SUFFIXES],
        symbol=[suffix[0] for suffix in SUFFIXES.values()],
        remaining=[len(suffix) for suffix in SUFFIXES.values()],
    )
    return collect_concurrently(
        spark,
        {
            "tiny slices": lambda: remove_repeated_lines(
                corpus_df, 2, 5, suffixes_per_task=7
            ),
            "usual": lambda: remove_repeated_lines(documents(spark, pages)),
            "site": lambda: remove_repeated_lines(documents(spark, SITE_PAGES.items())),
            "no rows": lambda: remove_repeated_lines(documents(spark, [])),
            "array": lambda: build_lcp_array(suffix_array(symbols_df)),
        },
    )


def test_suffix_array_is_sorted_with_correct_lcp_values(results):
    rows = sorted(results["array"])
    suffixes = [SUFFIXES[row.doc_id, row.place] for row in rows]
    assert [row.rank for row in rows] == list(range(1, len(SUFFIXES) + 1))
    assert suffixes == sorted(SUFFIXES.values())
    common_prefixes = map(commonprefix, zip([[], *suffixes], suffixes))
    assert [row.lcp for row in rows] == list(map(len, common_prefixes))


def test_removes_duplicates_and_keeps_first_occurrence(results):
    expected = brute_force_dedup(TEXTS, 2, 5) | {None: "a\nbb"}
    assert len(results["tiny slices"]) == len(TEXTS) + 10
    for row in results["tiny slices"]:
        assert row.text == expected[row.doc_id]
        original_text = TEXTS.get(row.doc_id, row.text)
        assert row.n_removed_lines == len(get_non_blank_lines(original_text)) - len(
            get_non_blank_lines(row.text)
        )
        assert row.place == row.row == row.edit == row["_matches"] == "extra"


def test_removed_runs_reference_earlier_occurrences(results):
    def get_run_lines(doc_id, position, length):
        return [
            line
            for _, line in get_non_blank_lines(TEXTS[doc_id])[
                position : position + length
            ]
        ]

    runs = [
        (row.doc_id, *run) for row in results["tiny slices"] for run in row.removed_runs
    ]
    assert max(length for _, _, length, *_ in runs) > 16
    for doc_id, position, length, *source in runs:
        assert source < [doc_id, position]
        assert get_run_lines(*source, length) == get_run_lines(doc_id, position, length)


def test_short_line_is_removed_only_within_longer_duplicate_run(results):
    texts = [row.text for row in sorted(results["usual"])]
    assert texts == [f"Yes.\n{PASSAGE}", "Yes.\nNew.\nEnd.", ""]
    assert results["no rows"] == []


def test_short_boilerplate_line_is_kept_only_in_first_document(results):
    first_page, *pages, reply, duplicate_reply, repetitive_page = sorted(
        results["site"]
    )
    assert (first_page.text, repetitive_page.text) == (SITE_PAGES[0], SITE_PAGES[302])
    assert [row.text for row in pages] == [f"Page {number}" for number in range(1, 300)]
    assert reply.text == duplicate_reply.text == "Yes."
    for row in (*pages, reply, duplicate_reply):
        (run,) = row.removed_runs
        assert (row.n_removed_lines, run.place, run.length, run.source_place) == (
            1,
            1,
            1,
            1,
        )
        assert run.source_doc < row.doc_id
