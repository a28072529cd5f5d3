"""Line classification: made-up lines covering each outcome and reason."""

from savant.sources import parse as S

from .golden import line_table

POST_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    "",
    '  <row Id="1" PostTypeId="1" OwnerUserId="5" CreationDate="2014-04-17T00:10:00.000" Tags="&lt;a&gt;&lt;b&gt;" />',
    '  <row Id="2" PostTypeId="2" CreationDate="2014-04-18T00:10:00.000" ParentId="1" />',
    "  <row />",
    '  <row Id="x3" PostTypeId="1" CreationDate="2014-04-18T00:10:00.000" />',
    '  <row Id="4" PostTypeId="1" CreationDate="2014-02-30T00:10:00.000" />',
    '  <row Id="5" PostTypeId="1" CreationDate="20',
    '  & " Id= <row "',
    '  <row Id="6" id="7" PostTypeId="1" CreationDate="2014-04-18T00:10:00.000" Body="a Id=" />',
    "</posts>",
]


def test_post_outcomes(spark):
    c = S.classify_posts(line_table(spark, "posts-1.xml", POST_LINES))
    got = {r.line_no: (r.outcome, r.reason) for r in c.collect()}
    assert got == {
        1: ("skipped", None), 2: ("skipped", None), 3: ("skipped", None),
        4: ("row", None), 5: ("row", None), 6: ("rejected", "missing_date"),
        7: ("rejected", "bad_number"), 8: ("rejected", "bad_date"), 9: ("rejected", "malformed"),
        10: ("rejected", "malformed"), 11: ("row", None), 12: ("skipped", None),
    }
    posts = {r.post_id: r for r in S.parse_posts(line_table(spark, "posts-1.xml", POST_LINES)).collect()}
    assert posts[1].tags == ["a", "b"] and posts[1].user_id == 5
    assert posts[2].user_id is None and posts[2].tags == [] and posts[2].accepted_id == -1
    assert posts[6].post_type == 1


def test_attributes_of_plain_and_other_rows(spark):
    """However a row is quoted and spaced, its values are the same; text in a value is never read as an attribute."""
    plain = '<row Body="x PostTypeId=" Id="1" Title=" Id=" PostTypeId="2" Tags="" CreationDate="2014-04-17T00:10:00.000" />'
    lines = [
        plain,
        plain.replace(' Id="1"', "\t Id = '1'"),
        plain.replace("/>", "></row>"),
        plain.replace('"2"', "'2'").replace('"x ', '"it\'s '),
        plain.replace("Title", "Id"),
        plain.replace('"x ', '"x &bad; '),
    ]
    c = S.classify_posts(line_table(spark, "posts-1.xml", lines)).orderBy("line_no").collect()
    assert [(r.outcome, r.post_id, r.post_type, r.tags) for r in c[:4]] == [("row", 1, 2, [])] * 4
    assert [(r.outcome, r.reason) for r in c[4:]] == [("rejected", "malformed")] * 2


def test_looking_up_attributes_compiles(spark):
    """A generated method of over 8,000 bytes is never compiled by the JVM, which makes parsing several times slower."""
    c = S.classify_posts(line_table(spark, "posts-1.xml", POST_LINES))
    plan = c._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position(_names") <= 4


def test_committers(spark):
    lines = ["dev1\t\tOne\tp1, p2,,p1", "dev2\tTwo", "", "dev3\tThree\t  ,x\textra"]
    got = sorted((r.committer_id, r.project) for r in S.parse_committers(line_table(spark, "c.tsv", lines)).collect())
    assert got == [("dev1", "p1"), ("dev1", "p1"), ("dev1", "p2"), ("dev3", ""), ("dev3", "x")]
    rejected = [(r.line_no, r.reason) for r in S.rejected_from(S.classify_committers(line_table(spark, "c.tsv", lines))).collect()]
    assert rejected == [(2, "too_few_fields")]


ODD_ROWS = [
    # Made-up lines for the test: single quotes, references in tags, spacing around '='.
    "  <row Id='21' PostTypeId=\"1\" OwnerUserId=\"3\" CreationDate=\"2014-04-17T00:10:00.000\" Tags='&lt;caf&#xE9;&gt;&lt;c&amp;d&gt;' />",
    '  <row Id = "22" PostTypeId="1" OwnerUserId="3" CreationDate="2014-04-17T00:10:00.000" Tags="&lt;a&gt;&lt;a&gt;&lt;A&gt;" />',
    '  <row Id="23" PostTypeId="1" OwnerUserId="3" CreationDate="2014-04-17T00:10:00.000" ViewCount="" />',
    '  <row Id="24" PostTypeId="1" OwnerUserId="3" CreationDate="2014-04-17T00:10:00.000" Tags="&lt;a&gt;" Body="x < y" />',
    '  <row Id="25" PostTypeId="1" OwnerUserId="99999999999999999999" CreationDate="2014-04-17T00:10:00.000" />',
    "<other Id=\"26\" />",
]


def test_odd_rows(spark):
    c = S.classify_posts(line_table(spark, "posts-2.xml", ODD_ROWS))
    got = {r.line_no: (r.outcome, r.reason, r.post_id, r.tags) for r in c.collect()}
    assert got[1] == ("row", None, 21, ["café", "c&d"])
    assert got[2] == ("row", None, 22, ["a", "a", "A"])
    assert got[3][:2] == ("rejected", "bad_number")
    assert got[4][:2] == ("rejected", "malformed")
    assert got[5][:2] == ("rejected", "bad_number")
    assert got[6][:2] == ("rejected", "malformed")


def test_character_references_and_repeated_attributes(spark):
    """Made-up lines: only references to allowed characters and unique attributes make a row."""
    row = '<row Id="{}" DisplayName="{}"{} />'
    names = ["&#0000000233;", "&#x0000E9;", "&#0;", "&#xD800;", "&#x110000;", "&#9999999;", "&#x1F600;"]
    lines = [row.format(i, name, "") for i, name in enumerate(names)] + [row.format(9, "x", ' Id="10"')]
    classified = S.classify_users(line_table(spark, "users-1.xml", lines)).orderBy("line_no").collect()
    assert [r.outcome for r in classified] == ["row", "row", "rejected", "rejected", "rejected", "rejected", "row", "rejected"]
    assert {r.reason for r in classified if r.outcome == "rejected"} == {"malformed"}
    assert [r.name for r in classified if r.outcome == "row"] == ["\u00e9", "\u00e9", "\U0001F600"]
