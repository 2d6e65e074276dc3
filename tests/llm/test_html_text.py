"""Pages made up for the tests."""

import time

import pytest

from screenspark.llm.html_text import main_text

TEXT = "The text of the page is long enough to be told apart from what is around it, and it goes on for a while."


@pytest.mark.parametrize("unclosed", ["<a ", "if x <y and ", '<a b="', "<script ", "<!x ", "</", "<a '\"", "<p x='>' "])
def test_a_megabyte_of_unclosed_tags_takes_seconds(unclosed):
    began = time.perf_counter()
    main_text(f"<p>{TEXT}</p>" + unclosed * (1_000_000 // len(unclosed)))
    assert time.perf_counter() - began < 5


def test_names_alone_never_drop_text_of_their_subject():
    for name in ('id="related-work"', 'id="search-strategy"', "class=social-science", 'class="entry has-sidebar"'):
        assert main_text(f"<article><p>{TEXT}</p><section {name}><p>{TEXT}</p></section></article>") == f"{TEXT}\n\n{TEXT}"
    for name in ('class="related-posts"', "id=comments", 'class="box side-bar"', "id='cookie-notice'", 'class="ad ad-300"'):
        assert main_text(f"<article><p>{TEXT}</p><section {name}><p>{TEXT}</p></section></article>") == TEXT


def test_heading_that_is_a_link_stays_with_its_text():
    page = f"<h2><a href=x>Chapter one</a></h2><p>{TEXT}</p><h3><a href=y>Elsewhere</a></h3><ul><li><a>More</a></ul>"
    assert main_text(page) == f"Chapter one\n\n{TEXT}"
