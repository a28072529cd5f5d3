"""Elements whose names only begin like those that are left out."""

import pytest

from savant.llm.page_text import Page


@pytest.mark.parametrize("element", ["<svg-icon></svg-icon>", "<button-group>", "<template-x></template-x>", "<svg width='1' title='>'/>", "<svg/>"])
def test_text_after_an_element_stays(element):
    assert [text for _, text in Page(f"<p>One</p>{element}<p>Two</p><svg ><text>drawn</text></svg><p>Three</p>").blocks] == ["One", "Two", "Three"]


def test_a_drawing_with_closed_parts_is_left_out():
    assert [text for _, text in Page("<p>One<svg a=1><path d='x'/><text>drawn</text></svg></p><p>Two</p>").blocks] == ["One", "Two"]


def test_unclosed_elements_and_stray_quotes_lose_no_text():
    # Made-up pages: a button or list that is never closed, and an apostrophe in an unquoted attribute.
    for html, text in [
        ("<article><p>One two.</p><div><button>Menu</div><p>Three four.</p></article>", ["One two.", "Three four."]),
        ("<article><p>One.<select><option>a<p>Two.</p><button>x</button><p>Three.</p></article>", ["One.", "Two.", "Three."]),
        ("<article><p title=it's>One two.</p><p>It's three.</p></article>", ["One two.", "It's three."]),
        ("<article><p title='a > b'>One.</p><button><div>Menu</div></button><svg viewBox='0'/><p>Two.</p></article>", ["One.", "Two."]),
    ]:
        assert [t for _, t in Page(html).blocks] == text, html
