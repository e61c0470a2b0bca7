-- Staged spellings keep their keys; those of the feed follow.
SELECT spelling_key, category, category_group, is_new, if(is_new, NULL, place) AS key_before,
    place AS key_after
FROM (
    SELECT spelling_key, category, category_group, bool_and(update_id IS NOT NULL) AS is_new,
        row_number() OVER (ORDER BY is_new, spelling_key) AS place
    FROM any_fact GROUP BY spelling_key, category, category_group)
