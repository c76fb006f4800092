-- The merge of `incoming` into `kept`, whose `merge_key` is null if any part of the key is.
WITH updates AS (FROM incoming QUALIFY count() OVER (PARTITION BY merge_key) = 1)
SELECT * EXCLUDE (merge_key)
FROM (
    FROM kept ANTI JOIN updates USING (merge_key)
    UNION ALL
    SELECT updates.* FROM kept JOIN updates USING (merge_key)
    UNION ALL
    FROM incoming ANTI JOIN kept USING (merge_key)
)
