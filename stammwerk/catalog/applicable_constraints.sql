WITH selected AS (SELECT object_id FROM ${selection_reasons} WHERE in_entities)
SELECT * FROM ${composite_fks} WHERE parent_object_id IN (FROM selected) AND ref_object_id IN (FROM selected)
