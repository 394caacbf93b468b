"""Which text of a page is inside its article; all pages are made up for the tests."""

import time

import pytest

from tickflow.llm.html_blocks import blocks


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p style="overflow:hidden">kept</p></article>', ["kept"]),
        ('<article><p>see <a href="/hidden-gems">hidden gems</a> here</p></article>', ["see hidden gems here"]),
        ('<article><p title="a class=ad b" data-id="share">kept</p><p hidden>gone</p></article>', ["kept"]),
        ('<div class="has-sidebar"><div id=nav>menu</div><article>story</article></div>', ["story"]),
        ('<form id=page><div class="nav-fixed"><main class="with-sidebar">story</main></div></form>', ["story"]),
        ('<article class="post category-social">story</article><div id=comments><article class=comment>no</article></div>', ["story"]),
        ('<main>story</main><div class="related"><article>teaser</article></div>', ["story"]),
        ('<div>post</div><div id=comments><article class=comment>no</article></div>', []),
        ('<aside><article>teaser</article></aside><div>post</div>', []),
    ],
)
def test_text_inside_the_article(page, text):
    assert blocks(page)[0] == text


@pytest.mark.parametrize("part", ["<a ", "<", "</", "<!", "<a b='", '<a b="', "<a \"'>", "<p>", "<!--", "<script>", "<a b=\">'"])
def test_long_broken_pages_take_linear_time(part):
    def seconds(page):
        begun = time.process_time()
        blocks(page)
        return time.process_time() - begun

    page = part * (200_000 // len(part))
    assert seconds(page * 8) < 24 * max(seconds(page), 0.01)


def test_a_tag_without_an_end():
    assert blocks("<article>story <b>1 < 2</b></article><div class=menu")[0] == ["story 1 < 2"]
