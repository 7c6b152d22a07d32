WITH lists (pos, report, column_count) AS (
    VALUES (1, 'Artikelnummern_Mapping', 5),
           (2, 'Migrationsliste', 11),
           (3, 'Verwendungsnachweis', 7),
           (4, 'Preise_Vollstaendigkeit', 5),
           (5, 'Lieferanten', 8),
           (6, 'Warengruppen', 11),
           (7, 'Duplikate_Kandidaten', 5),
           (8, 'Nummernkreise', 8)
),
listed (pos, cells) AS (
    SELECT 1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${successor_mapping})
    UNION ALL SELECT 2, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${migration_scope})
    UNION ALL SELECT 3, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${bom_where_used})
    UNION ALL SELECT 4, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${price_completeness})
    UNION ALL SELECT 5, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${supplier_summary})
    UNION ALL SELECT 6, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${group_hierarchy})
    UNION ALL SELECT 7, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${duplicate_candidates})
    UNION ALL SELECT 8, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ${number_ranges})
)
SELECT pos, report, count(cells) AS row_count, column_count,
       coalesce(sum(len([cell FOR cell IN cells IF coalesce(cell, '') = ''])), 0)::BIGINT AS empty_values
FROM lists LEFT JOIN listed USING (pos)
GROUP BY pos, report, column_count
