-- Connected components of legacy ids linked through shared new ids.
WITH RECURSIVE edges AS (
    SELECT DISTINCT legacy_id, new_id FROM legacy_users WHERE new_id IS NOT NULL
),
adj AS (
    SELECT DISTINCT a.legacy_id AS src, b.legacy_id AS dst
    FROM edges a JOIN edges b ON a.new_id = b.new_id
),
reach(src, dst) AS (
    SELECT src, dst FROM adj
    UNION
    SELECT r.src, a.dst FROM reach r JOIN adj a ON a.src = r.dst
),
ids AS (SELECT DISTINCT legacy_id FROM legacy_users),
labels AS (
    SELECT i.legacy_id, coalesce(min(r.dst), i.legacy_id) AS cluster_id
    FROM ids i LEFT JOIN reach r ON r.src = i.legacy_id
    GROUP BY i.legacy_id
)
SELECT l.legacy_id, l.cluster_id,
       (SELECT count(*) FROM labels x WHERE x.cluster_id = l.cluster_id) AS cluster_legacy_ids,
       (SELECT count(DISTINCT e.new_id) FROM edges e JOIN labels y ON y.legacy_id = e.legacy_id
        WHERE y.cluster_id = l.cluster_id) AS cluster_new_ids
FROM labels l
