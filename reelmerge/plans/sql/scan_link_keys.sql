-- Every stored link row of the old store, exactly as stored.
SELECT row_id, title_id, name_id, relation_type FROM link_snapshot
