"""Whole license texts and repeated notices."""

from savant.llm.licenses import TEMPLATES, LicenseIndex

INDEX = LicenseIndex(TEMPLATES)


def test_whole_texts_are_found_from_start_to_end():
    for name, text in ((name, " ".join(text.split())) for name, text in TEMPLATES):
        if len(text.split()) > 100:
            before = "a few words of our own come first "
            found = INDEX.scan(f"{before}{text} and others follow", 0.8)
            assert [x[2] for x in found] == [name]
            assert found[0][0] <= len(before) + 20 and found[0][1] >= len(before) + len(text) - 20
    assert {"MIT", "BSD", "LGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0"} <= {name for name, text in TEMPLATES if len(text.split()) > 100}


def test_a_notice_that_starts_again_at_once_is_found_each_time():
    notice = "Released under the MIT License."
    found = INDEX.scan("\n".join([notice] * 3), 0.8)
    assert [(start, name) for start, _, name, _ in found] == [(0, "MIT"), (32, "MIT"), (64, "MIT")]


def test_close_relatives_keep_their_own_names():
    # Made from the stored texts by changing the words in which the relatives differ.
    whole = {name: text for name, text in TEMPLATES if len(text) > 2_000}
    for text, name in [
        (whole["CC-BY-4.0"], "CC-BY-4.0"),
        (whole["CC-BY-4.0"].replace("Attribution", "Attribution-NonCommercial"), "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "CC-BY-NC-ND-4.0"),
        (whole["GPL-3.0"], "GPL-3.0"),
        (whole["GPL-3.0"].replace("GNU General", "GNU Affero General"), "AGPL-3.0"),
    ]:
        assert {found[2] for found in INDEX.scan(text, 0.8)} == {name}
