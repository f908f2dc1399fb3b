SELECT count(*) AS n_makers, count(s_suppkey) AS n_maker_ids
FROM supplier
