SELECT 'part' AS table_name, 'seed' AS reason, count(*) AS row_count, 0::BIGINT AS orphan_rows FROM part
UNION ALL SELECT 'region', 'linked', count(*), 0 FROM region
UNION ALL SELECT 'nation', 'linked', count(*), count(n_regionkey) - count(r_regionkey)
          FROM nation LEFT JOIN (SELECT DISTINCT r_regionkey FROM region) ON r_regionkey = n_regionkey
UNION ALL SELECT 'customer', 'linked', count(*), count(c_nationkey) - count(n_nationkey)
          FROM customer LEFT JOIN (SELECT DISTINCT n_nationkey FROM nation) ON n_nationkey = c_nationkey
UNION ALL SELECT 'supplier', 'linked', count(*), count(s_nationkey) - count(n_nationkey)
          FROM supplier LEFT JOIN (SELECT DISTINCT n_nationkey FROM nation) ON n_nationkey = s_nationkey
UNION ALL SELECT 'orders', 'linked', count(*), count(o_custkey) - count(c_custkey)
          FROM orders LEFT JOIN (SELECT DISTINCT c_custkey FROM customer) ON c_custkey = o_custkey
UNION ALL SELECT 'lineitem', 'excluded', NULL, NULL
UNION ALL SELECT 'events', 'unrelated', NULL, NULL
UNION ALL SELECT 'embeddings', 'extra', count(*), 0 FROM embeddings
