"""Odd inputs of the page and quality operators. All pages and texts here are made up for the tests."""

from __future__ import annotations

import time

import pytest

from fleetspark.llm import extraction, quality_rules

WORDS = " ".join(f"word{i}" for i in range(60))


@pytest.mark.parametrize("end", ['<a href="' + """ x="1' '""" * 10_000, "<a " * 30_000, "<!x" * 30_000, """<a ">" '""" * 10_000])
def test_page_that_ends_inside_a_tag(end):
    start = time.process_time()
    assert extraction.main_text(f"<article><p>{WORDS}</p></article>{end}").startswith(WORDS)
    assert time.process_time() - start < 2


def test_quotes_in_tags():
    page = f"""<article><p title="a > b">{WORDS}</p><p title='it"s >'>{WORDS}</p></article>"""
    assert extraction.main_text(page) == f"{WORDS}\n{WORDS}"


def test_quality_stage_keeps_columns_of_any_name(spark):
    names = ["host", "host_rate", "host_documents", "kept", "base_failed"]
    rows = [(1, WORDS, "en", "a", 1, *"vwxyz"), (2, "short", "en", "a", 1, *"vwxyz"), (3, WORDS + " more", None, None, None, *[None] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
