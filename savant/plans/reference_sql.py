"""Reference SQL for the batch queries, written for DuckDB over the same input tables.

Each ``*_SQL`` constant restates one query directly from its definition, with its own
parsing and joins, so that tests can compare the Spark plans with an independent
calculation.  The input tables are registered as views under their own names
(``post_lines``, ``vote_lines``, ``user_lines``, ``committer_lines``, ``accounts``).
Percentages use the same double operations in the same order as the Spark code.
"""

from __future__ import annotations

_NAME = r"[A-Za-z_:][-A-Za-z0-9_:.]*"
_REF = r"&(lt|gt|amp|quot|apos|#[0-9]{1,7}|#x[0-9A-Fa-f]{1,6});"
_ROW = (
    r"^\s*<row(\s+" + _NAME + r"\s*=\s*(\"[^\"<&]*(" + _REF + r"[^\"<&]*)*\"|'[^'<&]*(" + _REF + r"[^'<&]*)*'))*"
    r"\s*(/>|>\s*</row\s*>)\s*$"
)
_ATTR = r"\s(" + _NAME + r")\s*=\s*(\"[^\"]*\"|'[^']*')"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _shape(line: str = "line") -> str:
    return f"""CASE WHEN regexp_matches({line}, '^\\s*$') THEN 'blank'
         WHEN regexp_matches({line}, {_q(_ROW)}) THEN 'row'
         WHEN regexp_matches({line}, '^\\x{{FEFF}}?\\s*<\\?xml\\b[^>]*\\?>\\s*$') THEN 'declaration'
         WHEN regexp_matches({line}, '^\\x{{FEFF}}?\\s*</?[A-Za-z][A-Za-z0-9_]*\\s*>\\s*$')
              AND NOT regexp_matches({line}, '^\\x{{FEFF}}?\\s*</?row\\s*>\\s*$') THEN 'wrapper'
         ELSE 'malformed' END"""


def _raw(attr: str) -> str:
    pos = f"list_position(names, '{attr}')"
    return f"CASE WHEN {pos} IS NOT NULL THEN substr(vals[{pos}], 2, length(vals[{pos}]) - 2) END"


def _text(attr: str) -> str:
    v = _raw(attr)
    return (
        f"replace(replace(replace(replace(replace({v}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
        f"'&apos;', ''''), '&amp;', '&')"
    )


def _int(attr: str, dtype: str) -> str:
    t = _text(attr)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {dtype}) END"


def _attrs(table: str) -> str:
    return f"""SELECT *, CASE WHEN shape = 'row' THEN regexp_extract_all(line, {_q(_ATTR)}, 1) ELSE [] END AS names,
              CASE WHEN shape = 'row' THEN regexp_extract_all(line, {_q(_ATTR)}, 2) ELSE [] END AS vals
       FROM (SELECT file_name, file_time, line_no, line, {_shape()} AS shape FROM {table})"""


def _typed(numbers, texts: dict[str, str], dated: bool) -> tuple[str, str]:
    cols, bad = [], []
    for attr, name, dtype, default in numbers:
        d = "NULL" if default is None else str(default)
        cols.append(f"CASE WHEN {_raw(attr)} IS NULL THEN CAST({d} AS {dtype}) ELSE {_int(attr, dtype)} END AS {name}")
        bad.append(f"({_raw(attr)} IS NOT NULL AND {_int(attr, dtype)} IS NULL)")
    for name, attr in texts.items():
        cols.append(f"{_text(attr)} AS {name}")
    reason = "CASE WHEN shape = 'malformed' THEN 'malformed'"
    if dated:
        day_text = f"split_part({_text('CreationDate')}, 'T', 1)"
        day = f"CASE WHEN regexp_matches({day_text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({day_text} AS DATE) END"
        cols.append(f"{day} AS day")
        reason += f" WHEN {_raw('CreationDate')} IS NULL THEN 'missing_date' WHEN ({day}) IS NULL THEN 'bad_date'"
    reason += f" WHEN {' OR '.join(bad)} THEN 'bad_number' END"
    return ",\n              ".join(cols), reason


def _classified(table: str, kind: str, numbers, texts, dated) -> str:
    cols, reason = _typed(numbers, texts, dated)
    return f"""SELECT '{kind}' AS kind, file_name, file_time, line_no, line,
              CASE WHEN shape IN ('blank', 'declaration', 'wrapper') THEN 'skipped'
                   WHEN ({reason}) IS NULL THEN 'row' ELSE 'rejected' END AS outcome,
              CASE WHEN shape NOT IN ('blank', 'declaration', 'wrapper') THEN {reason} END AS reason,
              {cols}
       FROM ({_attrs(table)})"""


_POST_NUMBERS = [
    ("Id", "post_id", "BIGINT", -1), ("PostTypeId", "post_type", "INTEGER", -1), ("ParentId", "parent_id", "BIGINT", -1),
    ("AcceptedAnswerId", "accepted_id", "BIGINT", -1), ("OwnerUserId", "user_id", "BIGINT", None),
    ("Score", "score", "BIGINT", 0), ("AnswerCount", "answer_count", "BIGINT", 0), ("ViewCount", "view_count", "BIGINT", 0),
    ("CommentCount", "comment_count", "BIGINT", 0), ("FavoriteCount", "favorite_count", "BIGINT", 0),
]
_VOTE_NUMBERS = [("Id", "vote_id", "BIGINT", -1), ("PostId", "post_id", "BIGINT", -1), ("VoteTypeId", "vote_type", "INTEGER", -1)]
_USER_NUMBERS = [("Id", "user_id", "BIGINT", -1), ("Reputation", "reputation", "BIGINT", 0), ("Age", "age", "INTEGER", -1)]

_TAGS = """list_filter(list_transform(string_split(coalesce(raw_tags, ''), '><'),
                   lambda x: regexp_replace(regexp_replace(trim(x), '^<', ''), '>$', '')), lambda x: x <> '')"""

_COMMITTERS = """SELECT 'committer' AS kind, file_name, file_time, line_no, line,
              CASE WHEN regexp_matches(line, '^\\s*$') THEN 'skipped'
                   WHEN len(fields) < 3 OR len(projects) = 0 THEN 'rejected' ELSE 'row' END AS outcome,
              CASE WHEN regexp_matches(line, '^\\s*$') THEN NULL WHEN len(fields) < 3 THEN 'too_few_fields'
                   WHEN len(projects) = 0 THEN 'no_projects' END AS reason,
              fields[1] AS committer_id, projects
       FROM (SELECT *, list_transform(list_filter(string_split(fields[3], ','), lambda x: x <> ''), lambda x: trim(x)) AS projects
             FROM (SELECT *, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS fields FROM committer_lines))"""

BASE_CTES = f"""
classified_posts AS (
  SELECT * EXCLUDE (raw_tags), {_TAGS} AS tags FROM (
    {_classified('post_lines', 'post', _POST_NUMBERS, {'raw_tags': 'Tags'}, True)})),
classified_votes AS ({_classified('vote_lines', 'vote', _VOTE_NUMBERS, {}, True)}),
classified_users AS ({_classified('user_lines', 'user', _USER_NUMBERS, {'name': 'DisplayName', 'location': 'Location', 'email': 'EmailHash'}, False)}),
classified_committers AS ({_COMMITTERS}),
posts AS (SELECT * FROM classified_posts WHERE outcome = 'row'),
votes AS (SELECT * FROM classified_votes WHERE outcome = 'row'),
users AS (SELECT * FROM classified_users WHERE outcome = 'row'),
committers AS (SELECT file_name, line_no, committer_id, unnest(projects) AS project FROM classified_committers WHERE outcome = 'row'),
owned AS (SELECT * FROM posts WHERE post_type IN (1, 2) AND user_id IS NOT NULL),
questions AS (
  SELECT post_id, tags FROM (
    SELECT post_id, tags, row_number() OVER (PARTITION BY post_id ORDER BY day DESC, user_id DESC, tags DESC) AS rn
    FROM owned WHERE post_type = 1) WHERE rn = 1),
resolved AS (
  SELECT file_name, line_no, post_id, post_type, user_id, parent_id, accepted_id, day, tags, false AS inherited
  FROM owned WHERE post_type = 1 OR len(tags) > 0
  UNION ALL
  SELECT o.file_name, o.line_no, o.post_id, o.post_type, o.user_id, o.parent_id, o.accepted_id, o.day, q.tags, true
  FROM owned o JOIN questions q ON o.parent_id = q.post_id WHERE o.post_type = 2 AND len(o.tags) = 0),
post_index AS (
  SELECT post_id, post_type, user_id, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY day DESC, user_id DESC, tags DESC, post_type DESC) AS rn
    FROM resolved WHERE post_type = 1 OR inherited) WHERE rn = 1),
post_tags AS (
  SELECT user_id, tag, day, post_type FROM (
    SELECT user_id, unnest(tags) AS tag, day, post_type FROM resolved WHERE user_id > 0) WHERE tag <> ''),
attribute_votes AS (
  SELECT user_id, tag, day, post_type, vote_type FROM (
    SELECT i.user_id, unnest(i.tags) AS tag, v.day, i.post_type, v.vote_type
    FROM votes v JOIN post_index i ON v.post_id = i.post_id WHERE i.user_id <> -1) WHERE tag <> ''),
attribute_accepted AS (
  SELECT user_id, tag, day FROM (
    SELECT i.user_id, unnest(q.tags) AS tag, q.day
    FROM owned q JOIN post_index i ON q.accepted_id = i.post_id WHERE q.post_type = 1 AND i.user_id > 0) WHERE tag <> ''),
daily_post_counts AS (SELECT day, user_id, tag, post_type, count(*) AS cnt FROM post_tags GROUP BY ALL),
daily_accepted_counts AS (SELECT day, user_id, tag, count(*) AS cnt FROM attribute_accepted GROUP BY ALL),
daily_vote_counts AS (SELECT day, user_id, tag, post_type, vote_type, count(*) AS cnt FROM attribute_votes GROUP BY ALL),
tag_user_answers AS (SELECT tag, user_id, CAST(sum(cnt) AS BIGINT) AS cnt FROM daily_post_counts WHERE post_type = 2 GROUP BY ALL),
topic_post_counts AS (
  SELECT user_id, tag, CAST(coalesce(sum(cnt) FILTER (WHERE post_type = 1), 0) AS BIGINT) AS questions,
         CAST(coalesce(sum(cnt) FILTER (WHERE post_type = 2), 0) AS BIGINT) AS answers
  FROM daily_post_counts GROUP BY ALL),
topic_accepted_counts AS (SELECT user_id, tag, CAST(sum(cnt) AS BIGINT) AS accepted FROM daily_accepted_counts GROUP BY ALL),
topic_vote_matrix AS (
  SELECT user_id, tag,
         CAST(coalesce(sum(cnt) FILTER (WHERE post_type = 1 AND vote_type = 2), 0) AS BIGINT) AS q_up,
         CAST(coalesce(sum(cnt) FILTER (WHERE post_type = 1 AND vote_type <> 2), 0) AS BIGINT) AS q_non_up,
         CAST(coalesce(sum(cnt) FILTER (WHERE post_type = 2 AND vote_type = 2), 0) AS BIGINT) AS a_up,
         CAST(coalesce(sum(cnt) FILTER (WHERE post_type = 2 AND vote_type <> 2), 0) AS BIGINT) AS a_non_up
  FROM daily_vote_counts GROUP BY ALL),
user_totals AS (
  SELECT user_id, CAST(sum(questions) AS BIGINT) AS questions, CAST(sum(answers) AS BIGINT) AS answers,
         CAST(sum(accepted) AS BIGINT) AS accepted, CAST(sum(up) AS BIGINT) AS up, CAST(sum(non_up) AS BIGINT) AS non_up
  FROM (SELECT user_id, questions, answers, 0 AS accepted, 0 AS up, 0 AS non_up FROM topic_post_counts
        UNION ALL SELECT user_id, 0, 0, accepted, 0, 0 FROM topic_accepted_counts
        UNION ALL SELECT user_id, 0, 0, 0, q_up + a_up, q_non_up + a_non_up FROM topic_vote_matrix) GROUP BY user_id),
topic_summary AS (
  SELECT m.user_id, m.tag, CAST(m.q_up + m.q_non_up AS BIGINT) AS question_votes,
         CAST(m.a_up + m.a_non_up AS BIGINT) AS answer_votes, CAST(coalesce(a.accepted, 0) AS BIGINT) AS accepted
  FROM topic_vote_matrix m LEFT JOIN topic_accepted_counts a USING (user_id, tag)),
memberships AS (SELECT DISTINCT committer_id, project FROM committers),
committer_projects AS (
  SELECT committer_id, count(*) AS projects, array_to_string(list_sort(list(project)), ', ') AS project_list
  FROM memberships GROUP BY committer_id),
reputation_min AS (SELECT user_id, min(reputation) AS reputation FROM users GROUP BY user_id),
first_accounts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY created_at) AS rn FROM accounts) WHERE rn = 1),
link_accounts AS (
  SELECT a.account_id, a.name, a.created_at,
         coalesce(CASE WHEN regexp_matches(trim(a.qa_user_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(a.qa_user_id) AS BIGINT) END, 0) AS qa_user_id,
         coalesce(a.committer_id, '') AS committer_id
  FROM first_accounts a),
linked AS (
  SELECT l.*, CAST(coalesce(r.reputation, 0) AS BIGINT) AS reputation, CAST(coalesce(p.projects, 0) AS BIGINT) AS projects
  FROM link_accounts l LEFT JOIN reputation_min r ON l.qa_user_id = r.user_id
  LEFT JOIN committer_projects p ON l.committer_id = p.committer_id),
profile_headline AS (
  SELECT l.account_id, l.qa_user_id, l.committer_id, CAST(l.reputation + 100 * l.projects AS BIGINT) AS score, l.projects,
         coalesce(p.project_list, '') AS project_list,
         CAST(coalesce(t.questions, 0) AS BIGINT) AS questions, CAST(coalesce(t.answers, 0) AS BIGINT) AS answers,
         CAST(coalesce(t.accepted, 0) AS BIGINT) AS accepted, CAST(coalesce(t.up, 0) AS BIGINT) AS up,
         CAST(coalesce(t.non_up, 0) AS BIGINT) AS non_up
  FROM linked l LEFT JOIN committer_projects p ON l.committer_id = p.committer_id
  LEFT JOIN user_totals t ON l.qa_user_id = t.user_id AND l.qa_user_id <> 0),
rejected_lines AS (
  SELECT kind, file_name, line_no, reason, line FROM classified_posts WHERE outcome = 'rejected'
  UNION ALL SELECT kind, file_name, line_no, reason, line FROM classified_votes WHERE outcome = 'rejected'
  UNION ALL SELECT kind, file_name, line_no, reason, line FROM classified_users WHERE outcome = 'rejected'
  UNION ALL SELECT kind, file_name, line_no, reason, line FROM classified_committers WHERE outcome = 'rejected')
"""


def _with(body: str) -> str:
    return "WITH " + BASE_CTES.strip() + "\n" + body.strip() + "\n"


def _tag_votes(post_type: int, vote_type: int) -> str:
    return _with(
        f"SELECT tag, user_id, CAST(sum(cnt) AS BIGINT) AS cnt FROM daily_vote_counts "
        f"WHERE post_type = {post_type} AND vote_type = {vote_type} GROUP BY ALL"
    )


PARSE_POSTS_SQL = _with(
    "SELECT file_name, line_no, post_id, post_type, user_id, parent_id, accepted_id, day, tags, score, answer_count, "
    "view_count, comment_count, favorite_count FROM posts"
)
PARSE_VOTES_SQL = _with("SELECT file_name, line_no, vote_id, post_id, vote_type, day FROM votes")
PARSE_USERS_SQL = _with("SELECT file_name, line_no, user_id, reputation, name, location, email, age FROM users")
PARSE_COMMITTERS_SQL = _with("SELECT file_name, line_no, committer_id, project FROM committers")
REJECTED_LINES_SQL = _with("SELECT * FROM rejected_lines")
REJECTION_SUMMARY_SQL = _with("SELECT kind, reason, count(*) AS n FROM rejected_lines GROUP BY ALL")
OWNED_POSTS_SQL = _with("SELECT file_name, line_no, post_id, post_type, user_id, parent_id, accepted_id, day, tags FROM owned")
INHERIT_TAGS_SQL = _with("SELECT * FROM resolved")
POST_INDEX_SQL = _with("SELECT * FROM post_index")
POST_TAGS_SQL = _with("SELECT * FROM post_tags")
ATTRIBUTE_VOTES_SQL = _with("SELECT * FROM attribute_votes")
ATTRIBUTE_ACCEPTED_SQL = _with("SELECT * FROM attribute_accepted")
UNRESOLVED_REFERENCES_SQL = _with(
    """SELECT 'answer' AS kind, o.post_id AS id, o.parent_id AS target FROM owned o
       WHERE o.post_type = 2 AND len(o.tags) = 0 AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.post_id = o.parent_id)
       UNION ALL
       SELECT 'accepted', o.post_id, o.accepted_id FROM owned o
       WHERE o.post_type = 1 AND o.accepted_id <> -1 AND NOT EXISTS (SELECT 1 FROM post_index i WHERE i.post_id = o.accepted_id)
       UNION ALL
       SELECT 'vote', v.vote_id, v.post_id FROM votes v WHERE NOT EXISTS (SELECT 1 FROM post_index i WHERE i.post_id = v.post_id)"""
)
MISMATCHED_ACCEPTED_ANSWERS_SQL = _with(
    """SELECT q.post_id AS question_id, q.accepted_id, i.user_id AS credited_user
       FROM owned q JOIN post_index i ON q.accepted_id = i.post_id
       WHERE q.post_type = 1 AND (i.post_type = 1 OR (i.post_type = 2 AND NOT EXISTS (
         SELECT 1 FROM resolved r WHERE r.post_id = q.accepted_id AND r.parent_id = q.post_id)))"""
)
CONFLICTING_POST_IDS_SQL = _with(
    """SELECT post_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM (
         SELECT post_id, post_type, user_id, parent_id, accepted_id, day, tags, score, answer_count, view_count,
                comment_count, favorite_count, count(*) AS n FROM posts GROUP BY ALL)
       GROUP BY post_id HAVING count(*) >= 2"""
)
ASCII_TAG_LABELS_SQL = _with(
    """SELECT tag, label, count(*) OVER (PARTITION BY label) > 1 AS collides FROM (
         SELECT tag, regexp_replace(tag, '[^\\x00-\\x7F]', '', 'g') AS label FROM (SELECT DISTINCT tag FROM post_tags))"""
)
DAILY_QUESTION_VIEWS_SQL = _with(
    "SELECT day, user_id, CAST(sum(view_count) AS BIGINT) AS views FROM owned WHERE post_type = 1 GROUP BY ALL"
)
DAILY_POST_COUNTS_SQL = _with("SELECT * FROM daily_post_counts")
DAILY_ACCEPTED_COUNTS_SQL = _with("SELECT * FROM daily_accepted_counts")
DAILY_VOTE_COUNTS_SQL = _with("SELECT * FROM daily_vote_counts")
ACTIVITY_TIMELINE_SQL = _with(
    """SELECT user_id, tag, post_type, day, cnt,
              CAST(row_number() OVER (PARTITION BY user_id, tag, post_type ORDER BY day DESC) AS INTEGER) AS pos
       FROM daily_post_counts"""
)
TAG_VOTE_TIMELINE_SQL = _with(
    """SELECT tag, post_type, vote_type, day, cnt,
              CAST(row_number() OVER (PARTITION BY tag, post_type, vote_type ORDER BY day DESC) AS INTEGER) AS pos
       FROM (SELECT tag, post_type, vote_type, day, CAST(sum(cnt) AS BIGINT) AS cnt FROM daily_vote_counts GROUP BY ALL)"""
)
QUESTION_VIEW_TIMELINE_SQL = _with(
    """SELECT user_id, day, views, CAST(row_number() OVER (PARTITION BY user_id ORDER BY day DESC) AS INTEGER) AS pos
       FROM (SELECT day, user_id, CAST(sum(view_count) AS BIGINT) AS views FROM owned WHERE post_type = 1 GROUP BY ALL)"""
)
TAG_DAILY_ACTIVITY_SQL = _with(
    """SELECT tag, day, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answers,
              CAST(sum(v) AS BIGINT) AS votes, CAST(sum(acc) AS BIGINT) AS accepted FROM (
         SELECT tag, day, CASE WHEN post_type = 1 THEN cnt ELSE 0 END AS q, CASE WHEN post_type = 2 THEN cnt ELSE 0 END AS a,
                0 AS v, 0 AS acc FROM daily_post_counts
         UNION ALL SELECT tag, day, 0, 0, cnt, 0 FROM daily_vote_counts
         UNION ALL SELECT tag, day, 0, 0, 0, cnt FROM daily_accepted_counts)
       GROUP BY ALL HAVING sum(q) > 0 OR sum(a) > 0 OR sum(v) > 0 OR sum(acc) > 0"""
)
USER_ACTIVITY_COHORT_SQL = _with(
    "SELECT * FROM daily_post_counts WHERE user_id IN (SELECT qa_user_id FROM link_accounts WHERE qa_user_id > 0)"
)
TAG_USER_QUESTIONS_SQL = _with(
    "SELECT tag, user_id, CAST(sum(cnt) AS BIGINT) AS cnt FROM daily_post_counts WHERE post_type = 1 GROUP BY ALL"
)
TAG_USER_ANSWERS_SQL = _with("SELECT * FROM tag_user_answers")
TAG_QUESTION_UPVOTES_SQL = _tag_votes(1, 2)
TAG_QUESTION_DOWNVOTES_SQL = _tag_votes(1, 3)
TAG_ANSWER_UPVOTES_SQL = _tag_votes(2, 2)
TAG_ANSWER_DOWNVOTES_SQL = _tag_votes(2, 3)
TOPIC_POST_COUNTS_SQL = _with("SELECT * FROM topic_post_counts")
TOPIC_ACCEPTED_COUNTS_SQL = _with("SELECT * FROM topic_accepted_counts")
TOPIC_VOTE_MATRIX_SQL = _with("SELECT * FROM topic_vote_matrix")
TOPIC_POPULATION_SQL = _with("SELECT tag, count(*) AS answerers FROM tag_user_answers GROUP BY tag")
USER_TOTALS_SQL = _with("SELECT * FROM user_totals")
TOPIC_SUMMARY_SQL = _with("SELECT * FROM topic_summary")
TOPIC_SHARE_SQL = _with(
    """SELECT user_id, tag, CAST(100.0 AS DOUBLE) * answers / sum(answers) OVER (PARTITION BY user_id) AS share
       FROM topic_post_counts WHERE answers > 0"""
)
ANSWER_PERCENTILE_SQL = _with(
    """SELECT a.tag, a.user_id, a.cnt,
              CAST(100.0 AS DOUBLE) * (SELECT count(*) FROM tag_user_answers b WHERE b.tag = a.tag AND b.cnt < a.cnt)
              / (SELECT count(*) FROM tag_user_answers c WHERE c.tag = a.tag) AS percentile
       FROM tag_user_answers a"""
)
VOTE_PERCENTILE_SQL = _with(
    """SELECT m.user_id, m.tag,
              CASE WHEN below > 0 THEN CAST(100.0 AS DOUBLE) * below / total ELSE 0.0 END AS percentile FROM (
         SELECT m.user_id, m.tag,
                (SELECT count(*) FROM tag_user_answers b WHERE b.tag = m.tag AND b.cnt < m.a_up + m.a_non_up) AS below,
                (SELECT count(*) FROM tag_user_answers c WHERE c.tag = m.tag) AS total
         FROM topic_vote_matrix m WHERE m.a_up + m.a_non_up > 0) m"""
)
BLENDED_SHARE_SQL = _with(
    """SELECT s.user_id, s.tag, CAST(100.0 AS DOUBLE) * (s.answer_votes + s.accepted) / (t.answers + t.accepted) AS share
       FROM topic_summary s JOIN user_totals t USING (user_id)
       WHERE s.answer_votes + s.accepted > 0 AND t.answers + t.accepted > 0"""
)
TOPIC_LEADERBOARD_SQL = _with(
    """SELECT tag, rank, user_id, cnt FROM (
         SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id, cnt
         FROM tag_user_answers) WHERE rank <= 10"""
)
OPEN_QUESTION_EXPERTS_SQL = _with(
    """, leaders AS (SELECT tag, user_id FROM tag_user_answers
                     QUALIFY row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, user_id) <= 10),
       asked AS (SELECT DISTINCT i.post_id, i.user_id AS owner, unnest(i.tags) AS tag FROM post_index i
                 WHERE i.post_type = 1 AND NOT EXISTS (
                   SELECT 1 FROM owned o WHERE o.post_type = 1 AND o.post_id = i.post_id AND o.accepted_id <> -1)),
       candidates AS (SELECT DISTINCT a.post_id, l.user_id FROM asked a JOIN leaders l USING (tag) WHERE l.user_id <> a.owner)
       SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY answers DESC, user_id) AS INTEGER) AS rank, user_id, answers
       FROM (SELECT c.post_id, c.user_id, CAST(sum(t.cnt) AS BIGINT) AS answers
             FROM candidates c JOIN asked a USING (post_id) JOIN tag_user_answers t ON t.tag = a.tag AND t.user_id = c.user_id
             GROUP BY ALL)"""
)
EXPERT_SUGGESTION_BACKTEST_SQL = _with(
    """, cases AS (SELECT row_number() OVER () AS id, o.day, q.user_id AS asker, a.user_id AS expected,
                         CASE WHEN q.post_type = 1 THEN list_distinct(q.tags) ELSE [] END AS tags
                  FROM owned o JOIN post_index q ON o.post_id = q.post_id JOIN post_index a ON o.accepted_id = a.post_id
                  WHERE o.post_type = 1 AND o.accepted_id <> -1 AND a.user_id > 0 AND a.user_id <> q.user_id),
       asked AS (SELECT id, day, asker, unnest(tags) AS tag FROM cases),
       earlier AS (SELECT a.tag, a.day, d.user_id, sum(d.cnt) AS cnt FROM (SELECT DISTINCT tag, day FROM asked) a
                   JOIN daily_post_counts d ON d.tag = a.tag AND d.post_type = 2 AND d.day < a.day GROUP BY ALL),
       leaders AS (SELECT * FROM earlier QUALIFY row_number() OVER (PARTITION BY tag, day ORDER BY cnt DESC, user_id) <= 10),
       candidates AS (SELECT DISTINCT a.id, l.user_id FROM asked a JOIN leaders l USING (tag, day) WHERE l.user_id <> a.asker),
       ranked AS (SELECT c.id, c.user_id, row_number() OVER (PARTITION BY c.id ORDER BY sum(e.cnt) DESC, c.user_id) AS rank
                  FROM candidates c JOIN asked a USING (id) JOIN earlier e ON e.tag = a.tag AND e.day = a.day AND e.user_id = c.user_id
                  GROUP BY c.id, c.user_id)
       SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS questions, count(r.rank) AS hits,
              count(*) FILTER (WHERE r.rank = 1) AS firsts
       FROM cases c LEFT JOIN ranked r ON r.id = c.id AND r.user_id = c.expected GROUP BY ALL"""
)
PROJECT_TOPIC_EXPERTISE_SQL = _with(
    """SELECT project, tag, count(*) AS experts, CAST(sum(cnt) AS BIGINT) AS answers, CAST(coalesce(sum(accepted), 0) AS BIGINT) AS accepted
       FROM (SELECT DISTINCT m.project, l.qa_user_id AS user_id FROM link_accounts l JOIN memberships m USING (committer_id)
             WHERE l.qa_user_id > 0)
       JOIN tag_user_answers USING (user_id) LEFT JOIN topic_accepted_counts USING (user_id, tag) GROUP BY ALL"""
)
RELATED_TOPICS_SQL = _with(
    """, pairs AS (SELECT a.tag, b.tag AS related, count(*) AS shared FROM tag_user_answers a JOIN tag_user_answers b USING (user_id)
                   WHERE a.tag <> b.tag GROUP BY ALL),
       sizes AS (SELECT tag, count(*) AS n FROM tag_user_answers GROUP BY tag),
       compared AS (SELECT p.tag, p.related, shared, CAST(shared AS DOUBLE) / (a.n + b.n - shared) AS similarity
                    FROM pairs p JOIN sizes a ON p.tag = a.tag JOIN sizes b ON p.related = b.tag)
       SELECT tag, related, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related) AS INTEGER) AS rank, shared, similarity
       FROM compared"""
)


def _name(text: str) -> str:
    return f"lower(trim(regexp_replace({text}, '[ \\t\\r\\n]+', ' ', 'g')))"


SUGGEST_ACCOUNT_LINKS_SQL = _with(
    f""", roster AS (SELECT DISTINCT committer_id, {_name("list_filter(string_split(line, chr(9)), lambda x: x <> '')[2]")} AS name
                    FROM classified_committers WHERE outcome = 'row'),
       people AS (SELECT DISTINCT user_id, {_name('name')} AS name FROM users WHERE user_id > 0),
       matches AS (SELECT committer_id, user_id, min(levenshtein(r.name, p.name)) AS distance FROM roster r JOIN people p
                   ON abs(length(r.name) - length(p.name)) <= 1 AND r.name <> '' AND p.name <> '' AND levenshtein(r.name, p.name) <= 1
                   GROUP BY ALL),
       found AS (SELECT * FROM matches m WHERE NOT EXISTS (
                   SELECT 1 FROM link_accounts l WHERE l.committer_id = m.committer_id AND l.qa_user_id = m.user_id))
       SELECT committer_id, user_id, CAST(distance AS INTEGER) AS distance,
              count(*) OVER (PARTITION BY committer_id) + count(*) OVER (PARTITION BY user_id) - 2 AS rivals FROM found"""
)
TOPIC_LEADERBOARD_ALL_SQL = _with(
    """SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id, cnt
       FROM tag_user_answers"""
)
QUESTION_VIEW_LEADERBOARD_SQL = _with(
    """SELECT month, rank, user_id, views FROM (
         SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY views DESC, user_id) AS INTEGER) AS rank, user_id, views FROM (
           SELECT CAST(date_trunc('month', day) AS DATE) AS month, user_id, CAST(sum(views) AS BIGINT) AS views
           FROM (SELECT day, user_id, CAST(sum(view_count) AS BIGINT) AS views FROM owned WHERE post_type = 1 GROUP BY ALL) GROUP BY ALL))
       WHERE rank <= 10"""
)
VOTE_LEADERBOARDS_SQL = _with(
    """SELECT board, tag, rank, user_id, cnt FROM (
         SELECT board, tag, CAST(row_number() OVER (PARTITION BY board, tag ORDER BY cnt DESC, user_id) AS INTEGER) AS rank,
                user_id, cnt FROM (
           SELECT CASE WHEN post_type = 1 AND vote_type = 2 THEN 'question_up' WHEN post_type = 1 THEN 'question_down'
                       WHEN vote_type = 2 THEN 'answer_up' ELSE 'answer_down' END AS board,
                  tag, user_id, CAST(sum(cnt) AS BIGINT) AS cnt
           FROM daily_vote_counts WHERE vote_type IN (2, 3) GROUP BY ALL))
       WHERE rank <= 10"""
)
TOP_ANSWERERS_WITH_PERCENTILE_SQL = _with(
    """SELECT tag, rank, user_id, cnt,
              CAST(100.0 AS DOUBLE) * (SELECT count(*) FROM tag_user_answers b WHERE b.tag = l.tag AND b.cnt < l.cnt)
              / (SELECT count(*) FROM tag_user_answers c WHERE c.tag = l.tag) AS percentile
       FROM (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id, cnt
             FROM tag_user_answers) l WHERE rank <= 10"""
)
COMMITTER_PROJECTS_SQL = _with("SELECT * FROM committer_projects")
USER_REPUTATION_SQL = _with("SELECT * FROM reputation_min")
LINK_ACCOUNTS_SQL = _with(
    "SELECT account_id, name, created_at, qa_user_id, committer_id, reputation, projects FROM linked"
)
EXPERTISE_SCORE_SQL = _with("SELECT account_id, CAST(reputation + 100 * projects AS BIGINT) AS score FROM linked")
EXPERTISE_RANKING_SQL = _with(
    """SELECT account_id, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM (
         SELECT account_id, CAST(reputation + 100 * projects AS BIGINT) AS score FROM linked)"""
)
PROFILE_HEADLINE_SQL = _with("SELECT * FROM profile_headline")
ACCOUNT_PROFILE_LOOKUP_SQL = _with(
    "SELECT * FROM profile_headline WHERE account_id = (SELECT min(account_id) FROM accounts)"
)
DUMP_FILE_MANIFEST_SQL = _with(
    """SELECT kind, file_name, file_time,
              CAST(row_number() OVER (PARTITION BY kind ORDER BY file_time, file_name) AS INTEGER) AS seq,
              lines, parsed, rejected, lines - parsed - rejected AS skipped FROM (
         SELECT kind, file_name, file_time, count(*) AS lines, count(*) FILTER (WHERE outcome = 'row') AS parsed,
                count(*) FILTER (WHERE outcome = 'rejected') AS rejected
         FROM (SELECT kind, file_name, file_time, outcome FROM classified_posts
               UNION ALL SELECT kind, file_name, file_time, outcome FROM classified_votes
               UNION ALL SELECT kind, file_name, file_time, outcome FROM classified_users
               UNION ALL SELECT kind, file_name, file_time, outcome FROM classified_committers)
         GROUP BY ALL)"""
)
DUPLICATE_DUMP_ROWS_SQL = _with(
    """SELECT kind, line, count(*) AS copies, count(DISTINCT file_name) AS files FROM (
         SELECT kind, line, file_name FROM classified_posts WHERE regexp_matches(line, """ + _q(_ROW) + """)
         UNION ALL SELECT kind, line, file_name FROM classified_votes WHERE regexp_matches(line, """ + _q(_ROW) + """)
         UNION ALL SELECT kind, line, file_name FROM classified_users WHERE regexp_matches(line, """ + _q(_ROW) + """))
       GROUP BY ALL HAVING count(*) >= 2"""
)

POST_FILES_JOB_SQL = DAILY_POST_COUNTS_SQL
VOTE_FILES_JOB_SQL = DAILY_VOTE_COUNTS_SQL
TAG_VOTE_LAYOUT_SQL = DAILY_VOTE_COUNTS_SQL
FULL_REFRESH_JOB_SQL = PROFILE_HEADLINE_SQL
LOAD_COMMITTER_PROJECTS_SQL = _with("SELECT * FROM memberships")
LOAD_USERS_TABLE_SQL = _with(
    """SELECT user_id, reputation, r.name AS name, r.location AS location, r.email AS email, r.age AS age FROM (
         SELECT user_id, reputation,
                arg_max(struct_pack(name := name, location := location, email := email, age := age),
                        struct_pack(t := file_time, f := file_name, l := line_no)) AS r
         FROM users GROUP BY user_id, reputation)"""
)
LOAD_USER_HISTORY_SQL = _with(
    """, counted AS (SELECT user_id, file_time, arg_max(
                            struct_pack(reputation := reputation, name := name, location := location, email := email, age := age),
                            struct_pack(f := file_name, l := line_no)) AS r
                    FROM users GROUP BY user_id, file_time),
       marked AS (SELECT *, lag(r) OVER (PARTITION BY user_id ORDER BY file_time) AS previous FROM counted)
       SELECT user_id, file_time AS valid_from, lead(file_time) OVER (PARTITION BY user_id ORDER BY file_time) AS valid_to,
              r.reputation AS reputation, r.name AS name, r.location AS location, r.email AS email, r.age AS age
       FROM marked WHERE previous IS DISTINCT FROM r"""
)
STREAM_RETRY_BACKLOG_SQL = _with(
    """, file_order AS (SELECT file_name, row_number() OVER (ORDER BY file_time, file_name) AS seq
                          FROM (SELECT DISTINCT file_name, file_time FROM post_lines)),
       first_question AS (
         SELECT q.post_id, arg_min(q.file_name, f.seq) AS file_name, min(f.seq) AS seq
         FROM owned q JOIN file_order f USING (file_name) WHERE q.post_type = 1 GROUP BY q.post_id)
       SELECT a.post_id, a.file_name, a.line_no, fq.file_name AS resolved_in
       FROM owned a JOIN file_order fa ON a.file_name = fa.file_name
       JOIN first_question fq ON a.parent_id = fq.post_id
       WHERE a.post_type = 2 AND len(a.tags) = 0 AND fq.seq > fa.seq"""
)

#: Reference SQL of every query that has one, by query name.
REFERENCE_SQL = {
    name.removesuffix("_SQL").lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
