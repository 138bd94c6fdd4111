SELECT driver_number, count(*) AS samples FROM raw_positions GROUP BY ALL
HAVING count(*) >= 0.05 * (SELECT count(*) FROM raw_positions)
