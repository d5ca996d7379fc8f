"""Shared SQL fragments (DuckDB dialect) for the test SQL of the jobs.

The jobs themselves are DataFrame code; these fragments only let the SQL
constants beside them state the same rules once: the normalized manifest,
backup commits and each dataset's current commit.
"""

# Normalized manifest: file rows outside the metadata folders, one row per
# (dataset, version, path); annexed rows use the annex key and size.
NORMALIZED = """
nm AS (
  SELECT DISTINCT dataset_id, version_id, path,
    CASE WHEN coalesce(backend, '') <> '' THEN bytesize ELSE blob_size END AS size,
    CASE WHEN coalesce(backend, '') <> '' THEN key ELSE gitshasum END AS key,
    CASE WHEN regexp_matches(path, '^sub-[^/]+/')
         THEN regexp_extract(path, '^sub-([^/]+)/', 1) END AS subject,
    coalesce(backend, '') <> '' AS annexed
  FROM manifest_raw
  WHERE type = 'file'
    AND split_part(path, '/', 1) NOT IN ('.archive', '.meta', '.gitattributes', 'dataset.yaml')
)"""

# Backup commits, one row per commit.
BACKUP = """
bc AS (
  SELECT DISTINCT dataset_id, committish, short_id, created, tz_offset, log_pos, parents
  FROM commits
  WHERE contains(message, '[snapbackup]') OR contains(message, 'Ran snapbackup.py')
)"""

# Current commit of each dataset: greatest (created, log_pos) over all commits.
CURRENT = """
cur AS (
  SELECT dataset_id, committish AS version_id, created FROM (
    SELECT dataset_id, committish, created,
      row_number() OVER (PARTITION BY dataset_id ORDER BY created DESC, log_pos DESC) AS r
    FROM (SELECT DISTINCT dataset_id, committish, created, log_pos FROM commits)
  ) WHERE r = 1
)"""

# First and last backup commit per dataset with at least two of them.
RANGE_PAIRS = """
ranked AS (
  SELECT dataset_id, committish,
    row_number() OVER (PARTITION BY dataset_id ORDER BY created, log_pos) AS r_first,
    row_number() OVER (PARTITION BY dataset_id ORDER BY created DESC, log_pos DESC) AS r_last,
    count(*) OVER (PARTITION BY dataset_id) AS n
  FROM bc
),
pairs AS (
  SELECT a.dataset_id, a.committish AS from_version, b.committish AS to_version
  FROM ranked a JOIN ranked b ON a.dataset_id = b.dataset_id
  WHERE a.r_first = 1 AND b.r_last = 1 AND a.n >= 2
)"""

# Per pair and key: copies in each snapshot and the key's size (newer first).
PAIR_KEYS = """
pk AS (
  SELECT p.dataset_id, p.from_version, p.to_version, m.key,
    sum(CASE WHEN m.version_id = p.from_version THEN 1 ELSE 0 END) AS n1,
    sum(CASE WHEN m.version_id = p.to_version THEN 1 ELSE 0 END) AS n2,
    coalesce(max(CASE WHEN m.version_id = p.to_version THEN m.size END),
             max(CASE WHEN m.version_id = p.from_version THEN m.size END)) AS sz
  FROM pairs p JOIN nm m
    ON m.dataset_id = p.dataset_id AND m.version_id IN (p.from_version, p.to_version)
  WHERE m.key IS NOT NULL
  GROUP BY ALL
)"""

# Asset and duplicate deltas per pair (pairs without file rows give zeros).
PAIR_DELTAS = """
pd AS (
  SELECT p.dataset_id, p.from_version, p.to_version,
    CAST(coalesce(sum(CASE WHEN n1 = 0 AND n2 > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS added_qty,
    CAST(coalesce(sum(CASE WHEN n1 = 0 AND n2 > 0 THEN coalesce(sz, 0) ELSE 0 END), 0) AS BIGINT) AS added_bytes,
    CAST(coalesce(sum(CASE WHEN n2 = 0 AND n1 > 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS removed_qty,
    CAST(coalesce(sum(CASE WHEN n2 = 0 AND n1 > 0 THEN coalesce(sz, 0) ELSE 0 END), 0) AS BIGINT) AS removed_bytes,
    CAST(coalesce(sum(greatest(n2 - 1, 0)) - sum(greatest(n1 - 1, 0)), 0) AS BIGINT) AS dup_delta,
    CAST(coalesce(sum(greatest(n2 - 1, 0) * coalesce(sz, 0))
                - sum(greatest(n1 - 1, 0) * coalesce(sz, 0)), 0) AS BIGINT) AS dup_delta_size,
    CAST(coalesce(sum(greatest(n2 - 1, 0)), 0) AS BIGINT) AS dup_remaining
  FROM pairs p LEFT JOIN pk
    ON pk.dataset_id = p.dataset_id AND pk.from_version = p.from_version
   AND pk.to_version = p.to_version
  GROUP BY p.dataset_id, p.from_version, p.to_version
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
