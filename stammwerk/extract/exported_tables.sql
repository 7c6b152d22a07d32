-- The tables that are both selected and delivered.
SELECT * FROM ${delivered_tables} WHERE object_id IN (SELECT object_id FROM ${selection_reasons} WHERE in_entities)
