from collections import defaultdict
from hashlib import sha256

from pacegate.llm.lines import drop_common_lines
from pacegate.llm.queries import common_line_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    assign_ids,
    read_texts,
)

BOILERPLATE_LINE = "This notice has exactly forty characters"


def expected_line_dedup(texts):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = {i: (text or "").split("\n") for i, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        return (
            len(normalize(line)) < 40
            or len(doc_ids_by_line[normalize(line)]) < 5
            or max(doc_ids_by_line[normalize(line)]) == doc_id
        )

    retained_lines = {
        i: [line for line in lines if should_keep(line, i)]
        for i, lines in lines_by_doc.items()
    }
    return {
        i: (len(lines_by_doc[i]), len(lines_by_doc[i]) - len(lines), "\n".join(lines))
        for i, lines in retained_lines.items()
    }


def run_line_dedup(spark, texts):
    rows = collect_by_id(drop_common_lines(documents(spark, texts)))
    return {
        doc_id: (row.n_lines, len(row.dropped), row.text)
        for doc_id, row in rows.items()
    }


def test_line_shared_by_five_documents_is_kept_only_in_highest_doc_id(spark):
    texts = [
        f"a\n{BOILERPLATE_LINE}\nb",
        f"\t{BOILERPLATE_LINE.upper()} \r",
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n",
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    ]
    assert run_line_dedup(spark, dict(enumerate(texts))) == {
        0: (3, 1, "a\nb"),
        1: (1, 1, ""),
        2: (3, 2, ""),
        3: (1, 1, ""),
        4: (2, 0, texts[4]),
    }


def test_length_frequency_and_casing_edge_cases_match_reference(spark, as_if_large):
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *[f"{BOILERPLATE_LINE[1:]}\n{'😀' * 39}\n{'🙂' * 40}"] * 6,
            *[f"Four {BOILERPLATE_LINE}\nFour {BOILERPLATE_LINE}"] * 4,
            *[f"É{BOILERPLATE_LINE}"] * 3,
            *[f"é{BOILERPLATE_LINE}"] * 3,
            *[f" {BOILERPLATE_LINE}"] * 2,
            *[f"own line {i}\n{BOILERPLATE_LINE}" for i in range(60)],
            "\n".join([BOILERPLATE_LINE, "short"] * 20_000),
            BOILERPLATE_LINE,
        ]
    )
    assert run_line_dedup(spark, texts) == expected_line_dedup(texts)


def test_report_matches_reference_on_sample(spark, sample):
    expected = {
        doc_id: (doc_id, n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, (n_lines, n_dropped, text) in expected_line_dedup(
            read_texts(sample)
        ).items()
    }
    assert collect_by_id(common_line_report(spark, sample)) == expected
    assert any(row[2] for row in expected.values())
