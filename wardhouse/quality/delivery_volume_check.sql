WITH
-- include: quality/delivered_rows.sql
,
dated AS (SELECT feed, stamp::DATE AS load_date, stamp FROM delivered WHERE stamp IS NOT NULL),
days AS (
    SELECT feed,
           unnest(generate_series(min(load_date), greatest(max(load_date), DATE '2025-05-30'), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM dated GROUP BY feed
),
counts AS (
    SELECT feed, load_date, count(stamp) AS delivered_rows
    FROM days LEFT JOIN dated USING (feed, load_date) GROUP BY ALL
),
compared AS (
    SELECT c.*, avg(b.delivered_rows) AS usual_rows
    FROM counts c JOIN counts b ON b.feed = c.feed AND c.load_date - b.load_date IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) = 4
)
SELECT *, if(delivered_rows > usual_rows, 'surge', 'drop') AS anomaly
FROM compared WHERE delivered_rows > 3 * usual_rows OR 3 * delivered_rows < usual_rows
