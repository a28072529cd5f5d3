"""Redaction changes the found passages and nothing else; all data in the rows is made up."""

import pytest

from savant.llm.personal_data import redact_personal_data
from savant.llm.secrets import redact_secrets

from .rows import odd_documents

SCHEMA = "doc_id long, text string, `own column` struct<`a b`: long>, seen timestamp, big long"


@pytest.mark.parametrize(
    ("redact", "text", "expected"),
    [
        (redact_personal_data, "Write to ann@example.org or +49 30 1234567, today.", "Write to [personal data] or [personal data], today."),
        (redact_personal_data, "Mail ann@example.org", "Mail [personal data]"),
        (redact_secrets, "Set password = hunter2hunter2 first.", "Set [secret] first."),
    ],
)
def test_only_findings_change(spark, redact, text, expected):
    large = 2**53 + 1
    docs = spark.createDataFrame([(1, text, (large,), None, large), (None, None, None, None, None), (3, "", (None,), None, 1)], SCHEMA)
    found = redact(docs)
    assert found.schema == docs.schema
    assert found.collect() == [(1, expected, (large,), None, large), (None, None, None, None, None), (3, "", (None,), None, 1)]


def test_odd_rows_stay(spark):
    docs = odd_documents(spark)
    assert redact_personal_data(docs).exceptAll(docs).count() == 0 and redact_personal_data(docs).count() == docs.count()
    assert redact_personal_data(docs.limit(0)).count() == 0
