"""A word and a stem with the same letters."""

import pytest

from savant.llm.toxicity import Lexicon, hits


@pytest.mark.parametrize("terms", [("idiot", "idiot*"), ("idiot*", "idiot")])
def test_a_word_and_its_stem_are_both_found(terms):
    automaton = Lexicon(dict.fromkeys(terms, 1.0)).automaton()
    assert [term for term, _ in hits("idiot and idiots", automaton)] == ["idiot", "idiot*"]
