WITH old AS (
    SELECT DISTINCT 'business' AS entity_type, business_id AS entity_id, column_name, old_value
    FROM (
        SELECT COLUMNS(* EXCLUDE snapshot_at)::VARCHAR
        FROM business_snapshots
        WHERE snapshot_at = (SELECT max(snapshot_at) FROM business_snapshots)
    ) UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE business_id)))
    UNION ALL
    SELECT DISTINCT 'client', client_id, column_name, old_value
    FROM (
        SELECT COLUMNS(* EXCLUDE snapshot_at)::VARCHAR
        FROM retail_snapshots
        WHERE snapshot_at = (SELECT max(snapshot_at) FROM retail_snapshots)
    ) UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE client_id)))
), new AS (
    SELECT 'business' AS entity_type, business_id AS entity_id, column_name, new_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM business_clients)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE business_id)))
    UNION ALL
    SELECT 'client', client_id, column_name, new_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_clients)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE client_id)))
)
SELECT entity_type, entity_id, column_name, 'changed' AS change_kind, old_value, new_value
FROM old JOIN new USING (entity_type, entity_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
UNION
SELECT entity_type, entity_id, '', 'added', NULL, NULL FROM new ANTI JOIN old USING (entity_type, entity_id)
UNION
SELECT entity_type, entity_id, '', 'deleted', NULL, NULL FROM old ANTI JOIN new USING (entity_type, entity_id)
