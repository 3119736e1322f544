WITH
-- include: reports/dated_stays.sql
,
spans AS (
    SELECT room_number, coalesce(admitted_at, admitted) AS arrival,
           coalesce(discharged_at, discharged, TIMESTAMP 'infinity') AS departure
    FROM stays WHERE room_number IS NOT NULL AND departure > arrival
),
at_arrival AS (
    SELECT *, (SELECT count(*) FROM spans other
               WHERE other.room_number = spans.room_number AND other.arrival <= spans.arrival
                   AND other.departure > spans.arrival) AS present
    FROM spans
)
SELECT room_number, count(*) AS stays, max(present) AS peak_stays,
       first(arrival ORDER BY present DESC, arrival) AS first_peak_at
FROM at_arrival GROUP BY 1
