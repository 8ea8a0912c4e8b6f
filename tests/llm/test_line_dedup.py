import pytest

from pagesift.llm.line_dedup import drop_repeated_lines, without_repeated_lines
from tests.llm.tables import documents, rows


def plain(made, min_words):
    """Delete each line inside a stretch of at least ``min_words`` words that was seen at an earlier place."""
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(made, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        units = [(i, tuple(line.encode().split())) for i, line in enumerate(lines) if line.encode().split()]
        gone = set()
        for a in range(len(units)):
            held = 0
            for b in range(a, len(units)):
                held += len(units[b][1])
                if held >= min_words:
                    run = tuple(words for _, words in units[a:b + 1])
                    if run in seen:
                        gone |= set(range(units[a][0], units[b][0] + 1))
                    seen.add(run)
        result[doc_id] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return result


@pytest.mark.parametrize("min_words,extra", [(8, True), (30, False)])
def test_matches_looking_at_every_stretch(spark, min_words, extra):
    made = rows(90)
    got = drop_repeated_lines(documents(spark, made, extra), min_words).collect()
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in got} == plain(made, min_words)


def test_repeats_inside_one_text_and_short_lines(spark):
    made = [(2, "a b c\n\nd e f\nx\na b c\n d e  f", None, None, 9), (3, "a b c\nd e\nf", None, None, 9), (1, None, None, None, None)]
    docs = documents(spark, made)
    got = {r["doc_id"]: r for r in without_repeated_lines(docs, 6).collect()}
    assert got[2]["text"] == "a b c\n\nd e f\nx" and got[2]["n_chars"] == 14 and got[3]["text"] == made[1][1] and got[1]["text"] is None
    assert without_repeated_lines(docs).columns == docs.columns


def test_equal_rows_and_no_rows(spark):
    line = "one two three four five six seven eight nine"
    made = [(4, line, None, None, 1)] * 2 + [(9, line, None, None, 1), (None, line + "\nz", None, None, 1)]
    assert sorted(r["text"] for r in drop_repeated_lines(documents(spark, made)).collect()) == ["", "", "", line + "\nz"]
    assert drop_repeated_lines(documents(spark, [])).count() == 0
