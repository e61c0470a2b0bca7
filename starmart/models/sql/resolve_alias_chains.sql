-- Every alias followed one step at a time.
WITH RECURSIVE walk (origin, reached, visited) AS (
    SELECT alias_name, target_name, [alias_name] FROM name_alias
    UNION ALL
    SELECT origin, target_name, list_append(visited, reached)
    FROM walk JOIN name_alias ON alias_name = reached
    WHERE reached NOT IN (SELECT match_key FROM named_store)
        AND NOT list_contains(visited, reached)),
ends AS (
    SELECT origin, reached, len(visited) AS steps, store_code,
        CASE WHEN store_code IS NOT NULL THEN 'store'
            WHEN list_contains(visited, reached) THEN 'cycle' ELSE 'dead_end' END AS outcome
    FROM walk LEFT JOIN named_store ON match_key = reached
    QUALIFY steps = max(steps) OVER (PARTITION BY origin))
SELECT origin AS alias_name, outcome, if(outcome = 'cycle', NULL, reached) AS final_name,
    CAST(if(outcome = 'cycle', NULL, steps) AS INTEGER) AS hops, store_code
FROM ends
