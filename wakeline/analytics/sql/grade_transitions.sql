WITH totals AS (
    SELECT ship_id, month_num, sum(distance) AS distance, sum(fuel_consumption) AS fuel_consumption,
           sum(co2_emissions) AS co2_emissions
    FROM $dated_facts GROUP BY ship_id, month_num
), grades AS $graded(totals)
SELECT t.month_num, p.co2_grade AS from_grade, t.co2_grade AS to_grade, count(*) AS ships,
       count(*) / sum(count(*)) OVER (PARTITION BY t.month_num, p.co2_grade) AS share
FROM grades AS t JOIN grades AS p ON p.ship_id = t.ship_id AND p.month_num = t.month_num - 1
GROUP BY t.month_num, p.co2_grade, t.co2_grade
