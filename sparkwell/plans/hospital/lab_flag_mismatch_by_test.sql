WITH f AS (
  SELECT test_name, abnormal_flag,
    CASE WHEN result_value IS NULL THEN NULL
         WHEN regexp_matches(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$') THEN
           CASE WHEN result_value < CAST(regexp_extract(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$', 1) AS DOUBLE)
                  OR result_value > CAST(regexp_extract(reference_range, '^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)$', 2) AS DOUBLE)
                THEN 'Y' ELSE 'N' END
         ELSE abnormal_flag END AS c
  FROM lab_results),
g AS (SELECT test_name, count(*) AS results, count(*) FILTER (WHERE c = 'Y') AS abnormal,
             count(*) FILTER (WHERE c IS NOT NULL AND abnormal_flag IS NOT NULL AND c <> abnormal_flag) AS mismatches
      FROM f GROUP BY test_name)
SELECT test_name, results, abnormal, mismatches,
       CAST((20000 * mismatches + results) // (2 * results) AS DOUBLE) / 100 AS mismatch_pct
FROM g
