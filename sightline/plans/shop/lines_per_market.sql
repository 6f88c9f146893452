SELECT c_mktsegment AS segment,
       CASE WHEN segment = 'BUILDING' THEN 'predict' WHEN segment IS NULL THEN 'dropped' ELSE 'train' END AS split,
       count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
GROUP BY c_mktsegment
