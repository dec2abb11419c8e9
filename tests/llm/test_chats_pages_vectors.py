"""Chats, pages and vectors on small rows made up for the tests."""

import hashlib
import time

import pytest

from granary.llm import chat, pages, vector_duplicates

CHAT = "conv_id long, turn long, role string, text string, example int"


def test_chats_read_back_exactly(spark):
    tricky = "\\l \\b </turn>\n<turn:assistant> ### ok \\"
    turns = [(1, 2, "assistant", tricky), (1, 1, "user", tricky), (1, 3, "a>b", None), (1, 4, "assistant", "é😀"), (2, 1, "user", "hi"), (3, None, None, "x"), (3, None, None, "x")]
    examples = chat.chat_examples(spark.createDataFrame([(*t, 9) for t in turns], CHAT))
    assert {(r.conv_id, r.example, r.loss_chars > 0) for r in examples.collect()} == {(1, 1, True), (1, 2, True), (2, 1, False), (3, 1, False)}
    read = {r.conv_id: r for r in chat.summarise_examples(examples).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (read[1].n_turns, read[1].loss_chars, read[1].loss_sha256) == (4, len(tricky) + 2, digest(tricky + "é😀"))
    assert read[1].turns_sha256 == digest(f"user\n{tricky}\nassistant\n{tricky}\na>b\n\nassistant\né😀\n")
    assert (read[3].n_turns, read[3].loss_chars) == (2, 0)
    assert chat.chat_examples(examples.sparkSession.createDataFrame([], CHAT)).count() == 0


def test_page_layout():
    page = """<title>no</title><h1>A &amp; b</h1><p>One<b> two</b>
    three<p>Four<br>five<ul><li>a<li>b<ul><li>c</ul></ul><p hidden>gone</p>
    <table><tr><th>Name<th>N<tr><td>alpha<td>1</table><script>"</p>"</script>end"""
    assert pages.visible_text(page) == "A & b\n\nOne two three\n\nFour\nfive\n\n- a\n- b\n  - c\n\nName   N\nalpha  1\n\nend"
    assert pages.visible_text("<div>" * 5000 + "deep") == "deep" and pages.visible_text("a < b") == "a < b"


def test_only_real_attributes_hide():
    shown = """<div class="menu hidden md:block">a</div><p title="A hidden gem">b<p data-x='display: none'>c<p style="display:none;display:block">d<p data-hidden>e"""
    assert pages.visible_text(shown).split() == list("abcde")
    gone = """<p class="x"hidden>a<p HIDDEN="">b<p style='color:red; Display : none !important; display:block'>c<p style=display:none>d<p style="visibility:hidden">e<b style="visibility:visible">f</b>"""
    assert pages.visible_text(gone) == "f"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>T</title><body><p>Hello", "Hello"),
        ("<head><meta charset=x><script>s</script>Hello<p>you", "Hello\n\nyou"),
        ("<head><link rel=x><div>a</div></head><p>b", "a\n\nb"),
        ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
        ("<details>no<summary>More <b>here</b></summary><p>no</details><details open><summary>s</summary>yes</details>", "More here\ns\nyes"),
    ],
)
def test_what_a_page_shows(page, text):
    assert pages.visible_text(page) == text


def test_work_and_text_grow_with_the_page():
    """Pages made up to be slow: unclosed tags, deep lists, and one wide cell among many."""
    start = time.monotonic()
    assert pages.visible_text("<b><div>" * 60_000 + "deep") == "deep"
    assert len(pages.visible_text("<ul><li>x" * 4000)) < 200_000
    wide = "<table><tr><td>" + "w" * 50_000 + "<td>b" + "<tr><td>a<td>b" * 3000 + "</table>"
    assert len(pages.visible_text(wide)) < 400_000
    assert time.monotonic() - start < 20


def test_null_and_empty_pages(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x")], "page_id long, html string")
    assert [r.text for r in pages.extract_text(table).orderBy("page_id").collect()] == [None, "", "x"]


def test_vector_links(spark):
    one, near, far, nan = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [float("nan"), 1.0, 0.0]
    given = [(1, one, 1), (2, one, 1), (3, near, 1), (4, far, 1), (5, one, 2), (6, one, None), (7, None, 1), (8, [0.0] * 3, 1), (9, nan, 1), (10, [1.0, None, 0.0], 1), (11, [2.0, 0.0], 1)]
    table = spark.createDataFrame(given, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in range(4, 12)}
    assert vector_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0
