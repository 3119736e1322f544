-- Fragment: each row of spans that starts inside an earlier one of its person, by comparing all pairs.
overlapping AS (
    SELECT s.key, s.person, o.key AS overlaps_key,
           if(s.ends IS NULL, NULL, greatest(date_diff('minute', s.starts, least(s.ends, o.ends)), 0)) AS overlap_minutes
    FROM spans s JOIN spans o ON o.person = s.person AND (o.starts, o.key) < (s.starts, s.key) AND o.ends > s.starts
    WHERE s.ends IS DISTINCT FROM TIMESTAMP 'infinity'
    QUALIFY row_number() OVER (PARTITION BY s.key ORDER BY o.ends DESC, o.key DESC) = 1
)
