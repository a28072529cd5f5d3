"""Keys that stand late in a long token; all of them are made up."""

import random
import string

import pytest

from savant.llm import secrets

from .rows import documents

KEY = "9aZk3LmQ8rTyX2vB7nWc4JpDfG6hSe1U"  # made up


@pytest.mark.parametrize("path", ["projects/alpha/environments/production/", "team-settings-for-the-public-archive-of-the-library-"])
def test_a_key_at_the_end_of_a_path_is_redacted(spark, path):
    harmless = f"read {path}chapters/2024 before you start"
    rows = secrets.redact_secrets(documents(spark, [f"read {path}{KEY} before you start", harmless])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["read [secret] before you start", harmless]


def test_keys_of_letters_only_are_found_and_long_words_are_not(spark):
    rng = random.Random(3)  # all keys are made up
    keys = ["".join(rng.choice(string.ascii_letters) for _ in range(32)) for _ in range(50)]
    words = ["Donaudampfschifffahrtsgesellschaft", "read-the-manual-before-you-start", "internationalization", "----------------------------", "AbstractFactoryProviderBean"]
    rows = secrets.find_secrets(documents(spark, [f"send {token} to them" for token in keys + words])).orderBy("doc_id").collect()
    assert sum(bool(r.secrets) for r in rows[:50]) >= 48 and not any(r.secrets for r in rows[50:])
