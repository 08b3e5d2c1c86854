SELECT route_id,
       sum(co2_emissions) FILTER (month_num = 1) / sum(distance) FILTER (month_num = 1) AS m01,
       sum(co2_emissions) FILTER (month_num = 2) / sum(distance) FILTER (month_num = 2) AS m02,
       sum(co2_emissions) FILTER (month_num = 3) / sum(distance) FILTER (month_num = 3) AS m03,
       sum(co2_emissions) FILTER (month_num = 4) / sum(distance) FILTER (month_num = 4) AS m04,
       sum(co2_emissions) FILTER (month_num = 5) / sum(distance) FILTER (month_num = 5) AS m05,
       sum(co2_emissions) FILTER (month_num = 6) / sum(distance) FILTER (month_num = 6) AS m06,
       sum(co2_emissions) FILTER (month_num = 7) / sum(distance) FILTER (month_num = 7) AS m07,
       sum(co2_emissions) FILTER (month_num = 8) / sum(distance) FILTER (month_num = 8) AS m08,
       sum(co2_emissions) FILTER (month_num = 9) / sum(distance) FILTER (month_num = 9) AS m09,
       sum(co2_emissions) FILTER (month_num = 10) / sum(distance) FILTER (month_num = 10) AS m10,
       sum(co2_emissions) FILTER (month_num = 11) / sum(distance) FILTER (month_num = 11) AS m11,
       sum(co2_emissions) FILTER (month_num = 12) / sum(distance) FILTER (month_num = 12) AS m12,
       sum(co2_emissions) / sum(distance) AS all_months
FROM stored_routes LEFT JOIN $measured(stored_facts) USING (route_id) LEFT JOIN stored_months USING (month_id)
GROUP BY route_id
