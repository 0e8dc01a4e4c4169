"""DuckDB reference queries for `tablehaul.jobs.planning`."""

_CATALOG_CTE = """
WITH RECURSIVE relations AS (
    SELECT *, db_name || '.' || schema_name || '.' || rel_name AS full_name,
           db_name IN ('template0', 'template1') OR starts_with(schema_name, 'pg_temp_')
           OR schema_name IN ('gp_toolkit', 'gpexpand', 'information_schema', 'pg_bitmapindex', 'pg_ext_aux')
           AS is_system,
           kind IN ('table', 'leaf') AND NOT is_system AS is_data,
           kind IN ('table', 'root', 'middle', 'leaf') AS is_table
    FROM catalog_relations
), src AS (FROM relations WHERE side = 'src'), dst AS (FROM relations WHERE side = 'dst')"""

_ANCESTORS_CTE = f"""{_CATALOG_CTE}, climb AS (
    SELECT rel_id, rel_id AS ancestor_id, parent_id, 0 AS steps FROM src
    UNION ALL
    SELECT c.rel_id, p.rel_id, p.parent_id, steps + 1 FROM climb c JOIN src p ON p.rel_id = c.parent_id WHERE steps < 16
), ancestors AS (
    SELECT rel_id, ancestor_id, min(steps) AS steps FROM climb WHERE rel_id <> ancestor_id GROUP BY ALL
)"""

PLAN_FULL_COPY = f"""{_CATALOG_CTE}
SELECT rel_id, full_name, if(dist_policy = 'replicated' OR row_estimate <= 1000000, 'single', 'parallel') AS route,
       if(route = 'single', 'snappy', 'zstd') AS codec,
       row_number() OVER (PARTITION BY db_name ORDER BY page_count DESC, schema_name, rel_name) AS copy_order
FROM src WHERE is_data
"""

PLAN_LISTED_COPY = f"""{_ANCESTORS_CTE}, named AS (
    SELECT rel_id, list_name FROM src JOIN table_lists ON line = full_name WHERE NOT is_system
), covered AS (
    FROM named UNION SELECT a.rel_id, list_name FROM ancestors a JOIN named n ON n.rel_id = a.ancestor_id
)
SELECT full_name, rel_id, CASE WHEN rel_id IN (SELECT rel_id FROM covered WHERE list_name = 'exclude') THEN 'excluded'
                               WHEN is_data THEN 'copy' ELSE 'define_only' END AS action
FROM src WHERE NOT is_system AND kind NOT IN ('root', 'middle')
           AND rel_id IN (SELECT rel_id FROM covered WHERE list_name = 'include')
UNION ALL
SELECT DISTINCT line, NULL, 'not_found' FROM table_lists
WHERE list_name = 'include' AND line NOT IN (SELECT full_name FROM src WHERE NOT is_system)
"""

PLAN_SKIP_EXISTING = f"""{_ANCESTORS_CTE}, found AS (
    SELECT s.*, EXISTS (
        FROM dst d WHERE d.is_table AND d.db_name = s.db_name AND d.schema_name = s.mapped AND d.rel_name = s.rel_name
    ) AS present
    FROM (SELECT *, if(schema_name = 'stage', 'landing', schema_name) AS mapped FROM src) s
), roots AS (
    SELECT a.rel_id, arg_min(present, steps) AS root_present
    FROM ancestors a JOIN found r ON r.rel_id = a.ancestor_id AND r.kind = 'root' GROUP BY a.rel_id
)
SELECT rel_id, db_name || '.' || mapped || '.' || rel_name AS dest_name,
       CASE WHEN kind IN ('middle', 'leaf') AND root_present THEN 'root_exists'
            WHEN kind IN ('table', 'root') AND present THEN 'exists'
            WHEN kind = 'leaf' AND present THEN 'half_built_leaf' ELSE 'create' END AS decision,
       is_data AND decision = 'create' AS moves_rows
FROM found LEFT JOIN roots USING (rel_id) WHERE is_table AND NOT is_system
"""

PLAN_CHANGED_TABLES = f"""{_CATALOG_CTE}
SELECT db_name, schema_name, rel_name,
       CASE WHEN d.rel_id IS NULL THEN 'new' WHEN s.rel_id IS NULL THEN 'dropped'
            WHEN s.mod_count IS NULL OR d.mod_count IS NULL OR s.last_ddl_at IS NULL OR d.last_ddl_at IS NULL
            THEN 'unknown' WHEN s.last_ddl_at <> d.last_ddl_at THEN 'definition'
            WHEN s.mod_count <> d.mod_count THEN 'rows' ELSE 'unchanged' END AS change_kind,
       change_kind NOT IN ('dropped', 'unchanged') AS recopy
FROM (FROM src WHERE is_data) s FULL JOIN (FROM dst WHERE is_data) d USING (db_name, schema_name, rel_name)
"""

PLAN_RETRY = f"""{_CATALOG_CTE}
SELECT rel_id, full_name, count(DISTINCT entry_id) FILTER (status = 'failed') AS failures,
       coalesce(last(status ORDER BY entry_id), 'never_tried') AS last_status,
       last(error_text ORDER BY entry_id) FILTER (status = 'failed') AS last_error
FROM src LEFT JOIN copy_log USING (db_name, schema_name, rel_name) WHERE is_data
GROUP BY rel_id, full_name HAVING count(*) FILTER (status = 'succeeded') = 0
"""

PLAN_TABLE_DEFINITIONS = f"""{_CATALOG_CTE}, declared AS (
    SELECT rel_id, string_agg(concat(col_name, ' ', type_name, ' DEFAULT ' || default_expr,
                                     if(not_null, ' NOT NULL', '')), ', ' ORDER BY col_num) AS column_list
    FROM catalog_columns WHERE NOT is_dropped GROUP BY rel_id
)
SELECT rel_id,
       CASE owner_name WHEN 'etl' THEN 'loader' WHEN 'loader' THEN 'svc_load' ELSE owner_name END AS dest_owner,
       CASE space_name WHEN 'fast' THEN 'bulk' WHEN 'bulk' THEN 'deep' ELSE space_name END AS dest_space,
       nullif(array_to_string([
           CASE WHEN o IN ('compresstype=zlib', 'compresstype=quicklz') THEN 'compresstype=zstd'
                WHEN o = 'appendonly=false' THEN 'appendonly=true' ELSE o END
           FOR o IN pieces
           IF o <> '' AND o NOT LIKE 'blocksize=%'
              AND NOT (o LIKE 'fillfactor=%' AND list_contains(pieces, 'appendonly=true'))], ', '), '') AS dest_opts,
       coalesce(column_list, '') AS column_list
FROM (SELECT *, [trim(piece, ' ') FOR piece IN string_split(storage_opts, ',')] AS pieces FROM src)
LEFT JOIN declared USING (rel_id) WHERE is_table AND NOT is_system
"""

FIND_SCHEMA_DRIFT = f"""{_CATALOG_CTE}, pairs AS (
    SELECT s.rel_id AS src_id, d.rel_id AS dst_id FROM src s JOIN dst d USING (db_name, schema_name, rel_name)
    WHERE s.is_data AND d.is_data
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY rel_id ORDER BY col_num))::INT AS col_pos
    FROM catalog_columns WHERE NOT is_dropped
)
SELECT src_id AS rel_id, col_pos, s.col_name AS src_name, s.type_name AS src_type,
       d.col_name AS dst_name, d.type_name AS dst_type,
       CASE WHEN d.col_name IS NULL THEN 'missing' WHEN s.col_name IS NULL THEN 'extra'
            WHEN s.type_name <> d.type_name THEN 'type_differs'
            WHEN s.col_name <> d.col_name THEN 'name_differs' END AS problem
FROM (FROM pairs JOIN placed ON rel_id = src_id) s
FULL JOIN (FROM pairs JOIN placed ON rel_id = dst_id) d USING (src_id, col_pos)
WHERE problem IS NOT NULL
"""

ROLLUP_PARTITION_TREES = f"""{_ANCESTORS_CTE}, leaves AS (FROM ancestors JOIN src USING (rel_id) WHERE kind = 'leaf')
SELECT p.rel_id, (SELECT count(*) FROM ancestors a WHERE a.rel_id = p.rel_id)::INT AS tree_level,
       count(l.rel_id) AS leaf_count, count(*) FILTER (l.row_estimate < 0) AS unknown_leaves,
       coalesce(sum(l.row_estimate) FILTER (l.row_estimate >= 0), 0)::BIGINT AS row_estimate,
       coalesce(sum(l.page_count), 0)::BIGINT AS page_count,
       first(l.rel_id ORDER BY l.page_count DESC, l.rel_id) AS largest_leaf
FROM src p LEFT JOIN leaves l ON l.ancestor_id = p.rel_id WHERE p.kind IN ('root', 'middle') GROUP BY p.rel_id
"""

ORDER_OBJECT_CREATION = f"""{_CATALOG_CTE}, links AS (
    SELECT DISTINCT rel_id, ref_id FROM catalog_depends
    WHERE rel_id <> ref_id AND rel_id IN (SELECT rel_id FROM src) AND ref_id IN (SELECT rel_id FROM src)
), reach AS (
    SELECT rel_id, ref_id FROM links UNION SELECT r.rel_id, l.ref_id FROM reach r JOIN links l ON l.rel_id = r.ref_id
), sound AS (
    SELECT rel_id FROM src
    EXCEPT SELECT rel_id FROM reach WHERE ref_id IN (SELECT rel_id FROM reach WHERE rel_id = ref_id)
), chains AS (
    SELECT rel_id, 0 AS steps FROM sound
    UNION
    SELECT l.rel_id, steps + 1 FROM chains c JOIN (FROM links SEMI JOIN sound USING (rel_id)) l ON l.ref_id = c.rel_id
)
SELECT rel_id, (SELECT count(*) FROM links l WHERE l.rel_id = s.rel_id)::INT AS needs,
       (SELECT max(steps) FROM chains c WHERE c.rel_id = s.rel_id) AS wave
FROM src s
"""

TRACE_FAILURE_IMPACT = f"""{_CATALOG_CTE}, views AS (SELECT rel_id FROM src WHERE kind IN ('view', 'matview')), spread AS (
    SELECT c.rel_id AS from_id, p.rel_id AS to_id FROM src c JOIN src p ON p.rel_id = c.parent_id
    UNION SELECT ref_id, rel_id FROM catalog_depends SEMI JOIN views USING (rel_id)
), failed AS (
    SELECT rel_id FROM src JOIN copy_log USING (db_name, schema_name, rel_name) WHERE kind IN ('table', 'leaf')
    GROUP BY rel_id HAVING arg_max(status, entry_id) = 'failed'
), damaged(rel_id, hops, failed_rel_id) USING KEY (rel_id) AS (
    SELECT rel_id, 0, rel_id FROM failed
    UNION ALL
    SELECT to_id, min(hops) + 1, min(failed_rel_id) FROM damaged JOIN spread ON from_id = rel_id
    WHERE to_id NOT IN (SELECT rel_id FROM recurring.damaged) GROUP BY to_id
)
SELECT * FROM damaged SEMI JOIN views USING (rel_id)
"""

RUN_REPORT = """
SELECT run_stamp, db_name, count(*) FILTER (status = 'succeeded') AS succeeded,
       count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'skipped' AND reason = 'empty') AS skipped_empty,
       coalesce(sum(rows_loaded) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_loaded
FROM (FROM copy_log
      QUALIFY row_number() OVER (PARTITION BY run_stamp, db_name, schema_name, rel_name ORDER BY entry_id DESC) = 1)
GROUP BY run_stamp, db_name
"""

COMPACT_SKIP_LIST = """
SELECT run_stamp, dest_name, arg_min(db_name || '.' || schema_name || '.' || rel_name, entry_id) AS source_name,
       CASE WHEN bool_or(l.reason = 'half_built_leaf') THEN 'half_built_leaf'
            WHEN bool_or(l.reason = 'root_exists') THEN 'root_exists' ELSE 'exists' END AS reason,
       row_number() OVER (PARTITION BY run_stamp ORDER BY min(entry_id)) AS list_pos
FROM copy_log l WHERE status = 'skipped' AND l.reason IN ('exists', 'root_exists', 'half_built_leaf')
GROUP BY run_stamp, dest_name
"""
