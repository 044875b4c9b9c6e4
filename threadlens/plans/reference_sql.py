"""Plain-SQL statements of what the jobs return, runnable on DuckDB over views named after
the tables.  They are slow, single-machine definitions used to check the Spark jobs.
"""

# The export reduced to one row per name: greatest ups (NULL lowest), longest body,
# greatest body, then greatest remaining columns in table order.
REDUCED_COMMENTS_CTE = """
reduced AS (
  SELECT name, id, link_id, parent_id, subreddit, subreddit_id, author, created_utc, ups, body
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name
      ORDER BY ups DESC NULLS LAST, length(body) DESC NULLS LAST, body DESC NULLS LAST,
               id DESC NULLS LAST, link_id DESC NULLS LAST, parent_id DESC NULLS LAST,
               subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, author DESC NULLS LAST,
               created_utc DESC NULLS LAST) AS version
    FROM comments) v
  WHERE version = 1
)"""

# Depth of each reduced comment by walking down from the roots.
DEPTH_CTE = """
walk AS (
  SELECT name, 0 AS depth FROM reduced WHERE parent_id = link_id
  UNION ALL
  SELECT r.name, w.depth + 1 FROM reduced r JOIN walk w ON r.parent_id = w.name
  WHERE r.parent_id <> r.link_id
),
depths AS (
  SELECT r.name, CAST(coalesce(w.depth, 0) AS BIGINT) AS depth,
         CAST(w.name IS NOT NULL AS INT) AS rooted
  FROM reduced r LEFT JOIN walk w ON w.name = r.name
)"""

# Parent score and delay of each reduced comment.
PARENTS_CTE = """
parents AS (
  SELECT c.*, CAST(p.name IS NOT NULL AS INT) AS parent_found, p.ups AS parent_ups,
         c.created_utc - p.created_utc AS time_since_parent
  FROM reduced c LEFT JOIN reduced p ON p.name = c.parent_id AND c.parent_id <> c.link_id
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + body
