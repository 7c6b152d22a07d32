SELECT 1 AS pos, 'Uebersicht' AS report, count(*) + 3 AS row_count, 2 AS column_count FROM ${quality_overview}
UNION ALL SELECT 2, 'Artikelstamm', count(*), 29 FROM ${article_master}
UNION ALL SELECT 3, 'Warengruppen', count(*), 6 FROM ${group_article_counts}
UNION ALL SELECT 4, 'Stuecklisten', count(*), 6 FROM ${bom_listing}
UNION ALL SELECT 5, 'Lieferanten_je_Artikel', count(*), 10 FROM ${supplier_listing}
