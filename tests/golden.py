"""A small hand-worked dump: posts, votes, users, roster and accounts.

All rows are made up for the tests.  Expected results were worked out by hand.
"""

import datetime

POSTS = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" OwnerUserId="4" CreationDate="2014-04-17T00:10:00.000" AcceptedAnswerId="2" ViewCount="10" Tags="&lt;java&gt;&lt;spark&gt;" />',
    '  <row Id="2" PostTypeId="2" OwnerUserId="9" CreationDate="2014-04-18T09:00:00.000" ParentId="1" />',
    '  <row Id="3" PostTypeId="2" OwnerUserId="7" CreationDate="2014-04-18T10:00:00.000" ParentId="1" />',
    '  <row Id="4" PostTypeId="1" OwnerUserId="4" CreationDate="2014-04-17T23:59:59.999" AcceptedAnswerId="99" ViewCount="5" Tags="&lt;java&gt;" />',
    '  <row Id="5" PostTypeId="2" OwnerUserId="9" CreationDate="2014-04-19T08:00:00.000" ParentId="4" />',
    '  <row Id="6" PostTypeId="1" CreationDate="2014-04-19T08:00:00.000" ViewCount="50" Tags="&lt;sql&gt;" />',
    '  <row Id="7" PostTypeId="2" OwnerUserId="9" CreationDate="2014-04-20T08:00:00.000" ParentId="6" />',
    '  <row Id="8" PostTypeId="1" OwnerUserId="-1" CreationDate="2014-04-20T08:00:00.000" ViewCount="3" Tags="&lt;sql&gt;" />',
    '  <row Id="9" PostTypeId="2" OwnerUserId="7" CreationDate="2014-04-21T08:00:00.000" ParentId="8" />',
    '  <row Id="10" PostTypeId="2" OwnerUserId="7" CreationDate="2014-04-21T09:00:00.000" ParentId="1" Tags="&lt;scala&gt;" />',
    '  <row Id="11" PostTypeId="5" OwnerUserId="4" CreationDate="2014-04-21T09:00:00.000" />',
    "</posts>",
]
VOTES = [
    "<votes>",
    '  <row Id="1" PostId="1" VoteTypeId="2" CreationDate="2014-04-18T00:00:00.000" />',
    '  <row Id="2" PostId="2" VoteTypeId="2" CreationDate="2014-04-18T00:00:00.000" />',
    '  <row Id="3" PostId="2" VoteTypeId="2" CreationDate="2014-04-18T00:00:00.000" />',
    '  <row Id="4" PostId="2" VoteTypeId="1" CreationDate="2014-04-19T00:00:00.000" />',
    '  <row Id="5" PostId="3" VoteTypeId="3" CreationDate="2014-04-19T00:00:00.000" />',
    '  <row Id="6" PostId="5" VoteTypeId="2" CreationDate="2014-04-20T00:00:00.000" />',
    '  <row Id="7" PostId="1" VoteTypeId="5" CreationDate="2014-04-20T00:00:00.000" />',
    '  <row Id="8" PostId="7" VoteTypeId="2" CreationDate="2014-04-21T00:00:00.000" />',
    '  <row Id="9" PostId="8" VoteTypeId="2" CreationDate="2014-04-21T00:00:00.000" />',
    '  <row Id="10" PostId="10" VoteTypeId="2" CreationDate="2014-04-22T00:00:00.000" />',
    '  <row Id="11" PostId="404" VoteTypeId="2" CreationDate="2014-04-22T00:00:00.000" />',
    "</votes>",
]
USERS = [
    "<users>",
    '  <row Id="4" Reputation="50" DisplayName="Four" />',
    '  <row Id="7" Reputation="10" DisplayName="Seven" />',
    '  <row Id="9" Reputation="120" DisplayName="Nine" />',
    '  <row Id="9" Reputation="300" DisplayName="Nine" />',
    "</users>",
]
COMMITTERS = ["dev9\tDev Nine\tspark, hive,spark", "dev7\tDev Seven"]
ACCOUNTS = [("a4", "4", "dev4"), ("a7", "7", "dev7"), ("a9", "9", "dev9"), ("a0", "1000", "dev0")]


def line_table(spark, name: str, lines: list[str], minute: int = 0):
    when = datetime.datetime(2017, 1, 1, 0, minute)
    rows = [(name, when, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, file_time timestamp_ntz, line_no bigint, line string")


def tables(spark) -> dict:
    created = datetime.datetime(2015, 1, 1)
    accounts = spark.createDataFrame(
        [(a, f"Account {a}", created, q, c, None) for a, q, c in ACCOUNTS],
        "account_id string, name string, created_at timestamp_ntz, qa_user_id string, committer_id string, other_id string",
    )
    return {
        "post_lines": line_table(spark, "posts-0.xml", POSTS),
        "vote_lines": line_table(spark, "votes-0.xml", VOTES),
        "user_lines": line_table(spark, "users-0.xml", USERS),
        "committer_lines": line_table(spark, "committers-0.tsv", COMMITTERS),
        "accounts": accounts,
    }
