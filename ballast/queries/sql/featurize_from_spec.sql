SELECT *, balance + price AS exposure, (nation_no = 0)::INT AS is_home
FROM (
    SELECT
        o_orderkey,
        CASE WHEN c_mktsegment = 'BUILDING' THEN 1 ELSE 0 END AS segment,
        CASE o_orderstatus WHEN 'F' THEN 1 WHEN 'P' THEN 2 ELSE 0 END AS status,
        CASE WHEN NOT isnan(c_acctbal) THEN c_acctbal ELSE 4500 END AS balance,
        CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice ELSE 250000 END AS price,
        coalesce(c_nationkey, 0) AS nation_no
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
)
