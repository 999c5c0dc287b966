SELECT event_id::DATE AS data_date,
       row_number() OVER (
           PARTITION BY data_date ORDER BY round(quantity, 6) DESC, tank, event_id
       )::INTEGER AS place,
       tank, event_id, quantity, railcars, minutes,
       quantity / nullif(sum(quantity) OVER (PARTITION BY data_date), 0) AS share_of_day
FROM (${unloadings})
WHERE quantity IS NOT NULL
QUALIFY place <= 10
