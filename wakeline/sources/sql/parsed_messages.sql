-- Every delivery with whether its payload is readable, and the ten columns where it is.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM voyage_messages
), judged AS (
    SELECT *, coalesce(json_type(document) = 'OBJECT' AND list_has_all(
               ['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'],
               [coalesce(json_type(document -> measure), 'NULL')
                FOR measure IN ['distance', 'fuel_consumption', 'CO2_emissions', 'engine_efficiency']]
           ), false) AS readable,
           CASE WHEN readable THEN document END AS report
    FROM documents
)
SELECT delivery_id, report_id, sent_at, received_at, payload, readable,
       report ->> 'ship_id' AS ship_id, report ->> 'ship_type' AS ship_type, report ->> 'route_id' AS route_id,
       report ->> 'month' AS month, (report ->> 'distance')::DOUBLE AS distance, report ->> 'fuel_type' AS fuel_type,
       (report ->> 'fuel_consumption')::DOUBLE AS fuel_consumption,
       (report ->> 'CO2_emissions')::DOUBLE AS co2_emissions,
       report ->> 'weather_conditions' AS weather_conditions,
       (report ->> 'engine_efficiency')::DOUBLE AS engine_efficiency
FROM judged
